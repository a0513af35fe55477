"""Repeated passages across documents, word for word, by parsing texts into factors seen earlier.

A factor is a stretch of words that occurs earlier in the corpus.  To find the
factors of all documents against all others at once, the corpus is indexed in
phrases: neighbouring windows that contain the same anchor, the eight words
with the smallest hash within the window.  Equal windows choose equal anchors,
so a repeated passage is cut into the same phrases wherever it lies, and each
phrase is looked up in the one block of the index that can hold it.

A document's factors are its runs of known phrases.  At a factor's ends, and
where passages are too short to fill a phrase, the phrase as a whole is new
while its anchor isn't.  There the windows are looked up one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countyflow.llm.texts import keyed_texts, mix, powers, word_hashes
from countyflow.sinks import materialize

WINDOW = 20
ANCHOR = 8
WORDS_TOGETHER = 1 << 18
_PLACE_BITS = np.uint64((1 << 20) - 1)


class Sequences:
    """Hashes of any runs of words within an array of word hashes."""

    def __init__(self, words: np.ndarray):
        self.base, self.inverse = powers()
        self.total = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * self.base[: len(words)], out=self.total[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.total[ends] - self.total[starts]) * self.inverse[starts])


def phrases(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Phrases of texts laid end to end: anchor, hash of all words, first window and number of windows."""
    sequences = Sequences(words)
    starts = np.arange(max(0, len(words) - ANCHOR + 1))
    anchors = sequences.of(starts, starts + ANCHOR)
    smallest = (anchors & ~_PLACE_BITS) | starts.astype(np.uint64)
    for step in (1, 2, 4, WINDOW - ANCHOR + 1 - 8):
        smallest = np.minimum(smallest[:-step], smallest[step:])
    chosen = (smallest & _PLACE_BITS).astype(np.int64)
    whole = np.ones(len(chosen), bool)
    for end in bounds[1:-1].tolist():
        whole[max(0, end - WINDOW + 1) : end] = False
    windows = np.flatnonzero(whole)
    chosen = chosen[windows]
    first = np.flatnonzero(_changes(chosen, windows - np.arange(len(windows))))
    low, sizes, place = windows[first], np.diff(np.append(first, len(windows))), chosen[first]
    return anchors[place], mix(sequences.of(low, low + sizes - 1 + WINDOW) + (place - low).astype(np.uint64)), low, sizes


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where any of the columns differs from the row before."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return new


def _texts_together(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(doc_ids, words before each part, word hashes, bounds) of several texts, or of an overlapping part of a long one."""
    held: list[tuple[int, int, np.ndarray]] = []
    size = 0

    def together():
        doc_ids, before, words = zip(*held)
        held.clear()
        return np.array(doc_ids), np.array(before), np.concatenate(words), np.append(0, np.cumsum([len(w) for w in words]))

    for doc_id, words in zip(batch.column(0).to_pylist(), word_hashes(batch.column(1), "exact")):
        for at in range(0, max(1, len(words) - WINDOW + 1), WORDS_TOGETHER):
            part = words[at : at + WORDS_TOGETHER + WINDOW - 1]
            if len(part) >= WINDOW:
                held.append((doc_id, at, part))
                size += len(part)
            if size >= WORDS_TOGETHER:
                yield together()
                size = 0
    if held:
        yield together()


def _settle(keys: list[np.ndarray], doc_id: np.ndarray, place: np.ndarray) -> None:
    """Mark, in place, rows whose keys these rows have earlier: their place is inverted and their keys are spread."""
    order = np.lexsort((place, doc_id, *reversed(keys)))
    first = np.flatnonzero(_changes(*[k[order] for k in keys]))
    earliest = np.repeat(order[first], np.diff(np.append(first, len(order))))
    known = order[(doc_id[order] != doc_id[earliest]) | (place[order] != place[earliest])]
    keys[0][known] = mix(doc_id[known].astype(np.uint64) + place[known].astype(np.uint64)).view(np.int64)
    keys[1][known] = 0
    place[known] = ~place[known]


def _phrase_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The phrases of all texts; ``place`` packs the first window and the number of windows."""
    for batch in batches:
        for doc_ids, before, words, bounds in _texts_together(batch):
            anchor, phrase, low, sizes = phrases(words, bounds)
            owner = np.searchsorted(bounds, low, "right") - 1
            keys, doc_id = [anchor.view(np.int64), phrase.view(np.int64)], doc_ids[owner]
            place = (low - bounds[owner] + before[owner]) << 5 | sizes
            _settle(keys, doc_id, place)
            yield pa.RecordBatch.from_pydict({"anchor": keys[0], "phrase": keys[1], "doc_id": doc_id, "place": place})


def _look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From phrases in the order of their keys and places: known ones, and new ones whose anchor another phrase has too."""

    def found(doc_id: np.ndarray, place: np.ndarray, known: bool) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"doc_id": doc_id, "place": place, "known": np.full(len(place), known)})

    before: tuple | None = None
    held = [np.zeros(0, np.int64)] * 3
    shared_anchor = None
    for batch in batches:
        rows = [batch.column(i).to_numpy() for i in range(4)]
        settled = rows[3] < 0
        yield found(rows[2][settled], ~rows[3][settled], True)
        anchor, phrase, doc_id, place = (r[~settled] for r in rows)
        if not len(anchor):
            continue
        new = _changes(anchor, phrase)
        earliest = np.stack([doc_id[new], place[new]])[:, np.cumsum(new) - 1]
        if before and before[:2] == (anchor[0], phrase[0]):
            same = np.cumsum(new) == 1
            earliest[:, same] = np.array(before[2:])[:, None]
            new[0] = False
        before = anchor[-1], phrase[-1], *earliest[:, -1]
        later = (doc_id != earliest[0]) | (place != earliest[1])
        yield found(doc_id[later], place[later], True)

        anchor, doc_id, place = (np.concatenate([h, r[new]]) for h, r in zip(held, (anchor, doc_id, place)))
        if len(anchor):
            first = np.flatnonzero(_changes(anchor))
            sizes = np.diff(np.append(first, len(anchor)))
            shared = np.repeat(sizes > 1, sizes) | (anchor == shared_anchor if shared_anchor is not None else False)
            yield found(doc_id[shared], place[shared], False)
            shared_anchor = anchor[-1] if shared[-1] else None
            held = [column[-1:][~shared[-1:]] for column in (anchor, doc_id, place)]


def _window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each window of the phrases in question, under 128 bits of its words."""
    for batch in batches:
        for doc_id, words, places in zip(batch.column(0).to_pylist(), word_hashes(batch.column(1), "exact"), batch.column(2)):
            places = np.sort(places.values.to_numpy())
            low, sizes = places >> 5, places & 31
            for at in range(0, len(words), WORDS_TOGETHER):
                mine = (low >= at) & (low < at + WORDS_TOGETHER)
                if mine.any():
                    part = words[at : at + WORDS_TOGETHER + 2 * WINDOW]
                    starts = np.repeat(low[mine] - np.cumsum(sizes[mine]) + sizes[mine], sizes[mine]) + np.arange(sizes[mine].sum())
                    keys = [Sequences(w).of(starts - at, starts - at + WINDOW).view(np.int64) for w in (part, mix(part))]
                    doc_ids, place = np.full(len(starts), doc_id), starts << 5 | 1
                    _settle(keys, doc_ids, place)
                    yield pa.RecordBatch.from_pydict({"anchor": keys[0], "phrase": keys[1], "doc_id": doc_ids, "place": place})


def _indexed(rows: DataFrame) -> DataFrame:
    """Rows dealt to the blocks of the index by their first key, in order, and looked up there."""
    ordered = rows.repartition("anchor").sortWithinPartitions("anchor", "phrase", "doc_id", "place")
    return ordered.mapInArrow(_look_up, "doc_id long, place long, known boolean")


def drop_repeated_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_words, kept, removed) of each whole text, without passages of 20 words that occur earlier.

    Words are runs of characters other than white space, compared as they are.
    Every word is removed that lies in a window of 20 words which also starts
    earlier: in a document with a smaller doc_id, or earlier in its own.  All
    texts are judged as they came in, and windows never cross documents.
    ``kept`` has the other words, joined by blanks, and ``removed`` the removed
    ones as (start, end).

    NULL counts as empty; a text of fewer than 20 words stays whole.  Rows
    without a doc_id are left out.  Rows that share a doc_id are taken for
    copies of one document and don't count as repeats of each other.
    """
    docs = keyed_texts(docs, id_col, text_col)
    schema = "anchor long, phrase long, doc_id long, place long"
    looked_up = materialize(_indexed(docs.mapInArrow(_phrase_rows, schema)), "known-phrases")
    unsure = looked_up.where("NOT known").groupBy("doc_id").agg(F.collect_set("place").alias("places"))
    windows = docs.join(unsure, "doc_id").select("doc_id", "text", "places").mapInArrow(_window_rows, schema)
    known = looked_up.unionByName(_indexed(windows)).where("known")
    places = known.groupBy("doc_id").agg(F.collect_list("place").alias("places"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        for batch in batches:
            sizes, kept, spans = [], [], []
            for text, places in zip(batch.column(1), batch.column(2)):
                words = (text.as_py() or "").encode().split()
                removed = covered(places.values.to_numpy(), len(words)) if places.is_valid else np.zeros((0, 2), np.int64)
                keep = np.ones(len(words), bool)
                for start, end in removed.tolist():
                    keep[start:end] = False
                sizes.append(len(words))
                kept.append(b" ".join(compress(words, keep.tolist()) if len(removed) else words))
                spans.append([{"start": a, "end": b} for a, b in removed.tolist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(spans, pa.list_(span))],
                names=["doc_id", "n_words", "kept", "removed"],
            )

    return docs.join(places, "doc_id", "left").select("doc_id", "text", "places").mapInArrow(
        cut, "doc_id long, n_words long, kept string, removed array<struct<start: long, end: long>>"
    )


def covered(places: np.ndarray, words: int) -> np.ndarray:
    """Words covered by packed runs of windows, as sorted (start, end) that neither touch nor overlap."""
    change = np.zeros(words + 1, np.int64)
    low = places >> 5
    np.add.at(change, low, 1)
    np.add.at(change, np.minimum(low + (places & 31) - 1 + WINDOW, words), -1)
    inside = np.concatenate([[False], np.cumsum(change) > 0])
    return np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2)


def repeated_words_report(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_sha256) of every document."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return drop_repeated_words(docs).select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
