"""Repeated passages across documents, byte for byte, by sorting suffixes in buckets.

A suffix matters only up to ``LENGTH`` bytes.  Suffixes are dealt to buckets
by a short string that each of them contains: the one with the smallest hash
among its strings of ``GRAM`` bytes.  Equal suffixes choose the same string
at the same place, so they meet in one bucket, and neighbours mostly choose
the same one, so a whole run of suffixes travels as one row.  Buckets are
sorted one after the other, with the sort spilling to disk.  Runs that equal
a run of a smaller document are repeats as a whole; only where runs begin to
differ are their suffixes sorted one by one.

Texts that lie together are compared before anything is sent: what repeats a
smaller document among them is settled, and travels apart from its bucket.  So
a passage that every document holds doesn't fill one bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countyflow.llm.texts import flat_bytes, keyed_texts, mix
from countyflow.sinks import materialize

LENGTH = 50
GRAM = 20
CHOICES = LENGTH - GRAM + 1
_SEGMENT = 1 << 20
_ROWS_TOGETHER = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_tables: dict[str, np.ndarray] = {}


class RollingHash:
    """Hashes of any strings within one segment of bytes."""

    def __init__(self, data: np.ndarray):
        if not _tables:
            size = _SEGMENT + 2 * LENGTH
            for name, factor in (("base", _BASE), ("inverse", pow(_BASE, -1, 1 << 64))):
                powers = np.full(size, factor, np.uint64)
                powers[0] = 1
                _tables[name] = np.multiply.accumulate(powers)
            _tables["byte"] = mix(np.arange(1, 257, dtype=np.uint64))
        self.total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_tables["byte"][data] * _tables["base"][: len(data)], out=self.total[1:])

    def every(self, length: int) -> np.ndarray:
        """The hash of the string of ``length`` bytes from each place on."""
        count = len(self.total) - length
        return mix((self.total[length:] - self.total[:count]) * _tables["inverse"][:count])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.total[ends] - self.total[starts]) * _tables["inverse"][starts])


def suffix_runs(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring suffixes that choose the same string, over texts laid end to end.

    Gives the string's hash and place, the run's first and last suffix, and
    the hash of all that the run covers.
    """
    hashes = RollingHash(data)
    grams = hashes.every(GRAM)
    smallest = (grams & ~np.uint64(0xFFFFFF)) | np.arange(len(grams), dtype=np.uint64)
    for step in (1, 2, 4, 8, CHOICES - 16):
        smallest = np.minimum(smallest[:-step], smallest[step:])
    chosen = (smallest & np.uint64(0xFFFFFF)).astype(np.int64)
    whole = np.ones(len(chosen), bool)
    for end in bounds[1:-1].tolist():
        whole[max(0, end - LENGTH + 1) : end] = False
    starts = np.flatnonzero(whole)
    if not len(starts):
        return (starts,) * 5
    chosen = chosen[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts)) - 1
    place, low, high = chosen[first], starts[first], starts[last]
    return grams[place], place, low, high, mix(hashes.of(low, high + LENGTH) + (place - low).astype(np.uint64))


def _segments(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, offset in it, bytes, bounds of rows): some whole texts, or part of a long one that overlaps the next part."""
    data, offsets = flat_bytes(column)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + _SEGMENT, "right")) - 1)
        if offsets[end] - offsets[row] <= _SEGMENT:
            yield row, 0, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        else:
            text = data[offsets[row] : offsets[end]]
            for at in range(0, len(text), _SEGMENT):
                part = text[at : at + _SEGMENT + LENGTH - 1]
                yield row, at, part, np.array([0, len(part)])
        row = end


def _first_of(*columns: np.ndarray) -> np.ndarray:
    """Where any of the columns differs from the row before."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return new


def _settle(doc_id: np.ndarray, place: np.ndarray, *keys: np.ndarray) -> None:
    """Mark, in place, rows whose keys a smaller doc_id has among these rows.

    Their place is inverted (negative), and their keys no longer bring them
    together with their equals.
    """
    order = np.lexsort((doc_id, *reversed(keys)))
    new = _first_of(*[k[order] for k in keys])
    ids = doc_id[order]
    known = order[ids > ids[np.flatnonzero(new)][np.cumsum(new) - 1]]
    place[known] = ~place[known]
    keys[0][known] = mix(doc_id[known].astype(np.uint64)).view(np.int64)
    for key in keys[1:]:
        key[known] = 0


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (gram, covered, doc_id, place); place packs the string's offset and how far before it the run begins and ends."""
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for row, at, data, bounds in _segments(batch.column(1)):
            if len(data) < LENGTH:
                continue
            gram, place, low, high, covered = suffix_runs(data, bounds)
            owner = np.searchsorted(bounds, place, "right") - 1
            if not len(gram):
                continue
            gram, covered, doc_id = gram.view(np.int64), covered.view(np.int64), ids[row + owner]
            place = (place - bounds[owner] + at) << 10 | (place - low) << 5 | (place - high)
            _settle(doc_id, place, gram, covered)
            yield pa.RecordBatch.from_pydict({"gram": gram, "covered": covered, "doc_id": doc_id, "place": place})


def _compare_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From sorted runs: those that repeat a smaller document as a whole, and those still open.

    Open runs share their string with a different run of another document.
    Rows are held back only while their string has been seen in one document.
    """

    def found(doc_id: np.ndarray, place: np.ndarray, whole: bool) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"doc_id": doc_id, "place": place, "whole": np.full(len(place), whole)})

    held = [np.zeros(0, np.int64)] * 4
    run = shared_gram = None
    for batch in batches:
        rows = [batch.column(i).to_numpy() for i in range(4)]
        known = rows[3] < 0
        yield found(rows[2][known], ~rows[3][known], True)
        gram, covered, doc_id, place = rows = [r[~known] for r in rows]
        if not len(gram):
            continue
        new = _first_of(gram, covered)
        number = np.cumsum(new) - 1
        least = doc_id[np.flatnonzero(new)]
        if run is not None and run[:2] == (gram[0], covered[0]):
            least[0] = run[2]
        run = gram[-1], covered[-1], least[-1]
        repeats = doc_id > least[number]
        yield found(doc_id[repeats], place[repeats], True)

        gram, covered, doc_id, place = rows = [np.concatenate([h, r[~repeats]]) for h, r in zip(held, rows)]
        if not len(gram):
            continue
        first = np.flatnonzero(_first_of(gram))
        low, high = np.minimum.reduceat(doc_id, first), np.maximum.reduceat(doc_id, first)
        if gram[0] == shared_gram:
            low[0] = np.iinfo(np.int64).min
        low, high = (np.repeat(x, np.diff(np.append(first, len(gram)))) for x in (low, high))
        last = gram == gram[-1]
        # The smallest document needs each of its runs once; for the last string it isn't known yet.
        useful = (low < high) & ((doc_id > low) | _first_of(gram, covered) | last)
        yield found(doc_id[useful], place[useful], False)
        shared_gram = gram[-1] if low[-1] < high[-1] else None
        held = [r[last & (low == high)] for r in rows]


def _unpack(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last suffix of packed runs."""
    offset = places >> 10
    return offset - (places >> 5 & 31), offset - (places & 31)


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each suffix of the open runs: hash of its bytes, document and place."""
    found: list[tuple[np.ndarray, ...]] = []
    rows = 0

    def together() -> pa.RecordBatch:
        suffix, doc_id, place = (np.concatenate(c) for c in zip(*found))
        found.clear()
        _settle(doc_id, place, suffix)
        return pa.RecordBatch.from_pydict({"suffix": suffix, "doc_id": doc_id, "place": place})

    for batch in batches:
        for i in range(len(batch)):
            data, _ = flat_bytes(batch.column(1).slice(i, 1))
            low, high = _unpack(np.sort(batch.column(2)[i].values.to_numpy()))
            for at in range(0, len(data), _SEGMENT):
                mine = (low >= at) & (low < at + _SEGMENT)
                if mine.any():
                    counts = (high - low + 1)[mine]
                    starts = np.repeat(low[mine] - np.append(0, np.cumsum(counts)[:-1]), counts) + np.arange(counts.sum())
                    hashes = RollingHash(data[at : at + _SEGMENT + 2 * LENGTH])
                    suffix = hashes.of(starts - at, starts - at + LENGTH).view(np.int64)
                    found.append((suffix, np.full(len(starts), batch.column(0)[i].as_py()), starts << 10))
                    rows += len(starts)
                    if rows >= _ROWS_TOGETHER:
                        yield together()
                        rows = 0
    if found:
        yield together()


def _later_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From sorted suffixes: those that a smaller document has too."""
    before = None
    for batch in batches:
        suffix, doc_id, place = (batch.column(i).to_numpy() for i in range(3))
        known = place < 0
        yield pa.RecordBatch.from_pydict({"doc_id": doc_id[known], "place": ~place[known]})
        suffix, doc_id, place = suffix[~known], doc_id[~known], place[~known]
        if not len(suffix):
            continue
        new = _first_of(suffix)
        least = doc_id[np.flatnonzero(new)][np.cumsum(new) - 1]
        if before is not None and before[0] == suffix[0]:
            least[suffix == suffix[0]] = before[1]
        before = suffix[-1], least[-1]
        yield pa.RecordBatch.from_pydict({"doc_id": doc_id[doc_id > least], "place": place[doc_id > least]})


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, places): runs of suffixes of ``docs`` (doc_id, text) that also begin in a smaller doc_id, packed."""
    runs = docs.mapInArrow(_runs, "gram long, covered long, doc_id long, place long")
    compared = materialize(
        runs.repartition("gram").sortWithinPartitions("gram", "covered", "doc_id").mapInArrow(_compare_runs, "doc_id long, place long, whole boolean"),
        "suffix-runs",
    )
    still_open = compared.where("NOT whole").groupBy("doc_id").agg(F.collect_list("place").alias("places"))
    suffixes = docs.join(still_open, "doc_id").select("doc_id", "text", "places").mapInArrow(_suffixes, "suffix long, doc_id long, place long")
    later = suffixes.repartition("suffix").sortWithinPartitions("suffix", "doc_id").mapInArrow(_later_suffixes, "doc_id long, place long")
    return compared.where("whole").select("doc_id", "place").unionByName(later).groupBy("doc_id").agg(F.collect_list("place").alias("places"))


def drop_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, kept, spans) of each whole text as UTF-8 bytes; NULL counts as empty.

    Every byte is removed that lies in a string of 50 bytes which also begins
    in a document with a smaller doc_id; ``kept`` has the other bytes and
    ``spans`` the removed ones as (start, end).  Matches never cross
    documents, and all texts are judged as they came in.  Rows with the same
    doc_id don't count as repeats of each other.  Rows without a doc_id are
    left out.  Texts under 50 bytes stay whole.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, spans = [], []
            for text, places in zip(batch.column(1), batch.column(2)):
                data = (text.as_py() or "").encode()
                removed = merged_spans(places.values.to_numpy()) if places.is_valid else np.zeros((0, 2), np.int64)
                edges = [0, *removed.reshape(-1).tolist(), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
                spans.append([{"start": a, "end": b} for a, b in removed.tolist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(kept, pa.binary()), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                names=["doc_id", "kept", "spans"],
            )

    docs = keyed_texts(docs, id_col, text_col)
    found = repeated_spans(docs)
    return docs.join(found, "doc_id", "left").select("doc_id", "text", "places").mapInArrow(
        cut, "doc_id long, kept binary, spans array<struct<start: long, end: long>>"
    )


def merged_spans(places: np.ndarray) -> np.ndarray:
    """Bytes covered by packed runs of suffixes, as sorted (start, end) that neither touch nor overlap."""
    low, high = _unpack(places)
    order = np.argsort(low, kind="stable")
    low, end = low[order], np.maximum.accumulate(high[order] + LENGTH)
    new = np.flatnonzero(np.append(True, low[1:] > end[:-1]))
    return np.stack([low[new], end[np.append(new[1:], len(low)) - 1]], 1)


def repeats_report(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256) of every document."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return drop_repeats(docs).select(
        "doc_id",
        (F.octet_length("kept") + removed).cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
