"""Benchmark decontamination: passages of test items found in documents, whole or lightly edited.

Each item is compared with windows of its own length in words.  Windows and
items get 64-bit SimHash fingerprints over their five-word shingles.  A
fingerprint within the Hamming radius of another must agree with it to
within a few bits in at least one of eight blocks, so eight small tables find
all of them.  Every pair found is then measured on the shingles themselves,
weighted by how often they occur.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countyflow.llm.texts import keyed_texts, shingles, word_hashes

RADIUS = 20
BLOCKS = 8
ITEMS_AT_ONCE = 20_000
# Words of a text with fingerprints at a time, and pairs of windows and items compared at a time.
PART = 1 << 14
COMPARED_AT_ONCE = 1 << 21
_GATE_BITS = 20

_BITS_SET = np.array([bin(v).count("1") for v in range(256)], np.uint8)
_NEAR_VALUES = _BITS_SET[np.arange(256)[:, None] ^ np.arange(256)] <= RADIUS // BLOCKS


def bit_totals(grams: np.ndarray) -> np.ndarray:
    """For each of 64 bits, how many of the first 0, 1, 2... shingles have it."""
    total = np.zeros((len(grams) + 1, 64), np.int32)
    np.cumsum(np.unpackbits(grams.view(np.uint8).reshape(-1, 8), axis=1), 0, out=total[1:])
    return total


def simhashes(totals: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Eight fingerprint bytes for each run of ``width`` shingles: for each bit, what most of them have."""
    return np.packbits(2 * (totals[starts + width] - totals[starts]) > width, axis=1)


def similarity(a: Counter, b: Counter) -> float:
    """Weight of the shared shingles over the weight of all, each shingle weighing as often as it occurs."""
    shared = (a & b).total()
    return shared / (a.total() + b.total() - shared)


@dataclass
class ItemsOfSize:
    """Benchmark items with the same number of words, and for each block and byte value the items near it."""

    words: int
    ids: list[int] = field(default_factory=list)
    grams: list[np.ndarray] = field(default_factory=list)

    def index(self) -> None:
        """Build the fingerprint tables once all items are in."""
        self.counts = [Counter(g.tolist()) for g in self.grams]
        self.prints = np.concatenate([simhashes(bit_totals(g), np.array([0]), len(g)) for g in self.grams])
        self.near = [_NEAR_VALUES[:, self.prints[:, block]] for block in range(BLOCKS)]

    def matches(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(window, item) pairs whose fingerprints are within the radius."""
        maybe = np.zeros((len(prints), len(self.ids)), bool)
        for block in range(BLOCKS):
            maybe |= self.near[block][prints[:, block]]
        window, item = np.nonzero(maybe)
        close = _BITS_SET[prints[window] ^ self.prints[item]].sum(1) <= RADIUS
        return window[close], item[close]


def _prepare(items: list, words: int) -> list[ItemsOfSize]:
    sizes: dict[int, ItemsOfSize] = {}
    texts = pa.array([text for _, text in items], pa.string())
    for (item_id, _), hashes in zip(items, word_hashes(texts)):
        if len(hashes):
            group = sizes.setdefault(len(hashes), ItemsOfSize(len(hashes)))
            group.ids.append(item_id)
            group.grams.append(shingles(hashes, words))
    for group in sizes.values():
        group.index()
    return list(sizes.values())


def _search(hashes: np.ndarray, groups: list[ItemsOfSize], gates: dict, words: int, least: float) -> Iterator[tuple[int, float, int]]:
    """(item, similarity, first word) of each item's best window in one text."""
    for size, (gate, known) in gates.items():
        grams = shingles(hashes, size)
        hits = np.flatnonzero(gate[grams >> np.uint64(64 - _GATE_BITS)])
        # ``known`` is sorted and not empty.
        place = np.minimum(np.searchsorted(known, grams[hits]), len(known) - 1)
        hits = hits[known[place] == grams[hits]]
        if not len(hits):
            continue
        hits_before = np.zeros(len(grams) + 1, np.int64)
        hits_before[hits + 1] = 1
        np.cumsum(hits_before, out=hits_before)
        chosen = []
        for group in groups:
            item_width = group.words - size + 1
            width = min(item_width, len(grams))
            needed = least / (1 + least) * (width + item_width) - 1e-6
            if min(group.words, words) == size and len(hits) >= needed:
                chosen.append((group, width, needed, {}))
        for at in range(0, len(grams), PART) if chosen else ():
            # Fingerprints take 256 bytes a word, so only a part of a long text has them at a time.
            totals = None
            for group, width, needed, best in chosen:
                end = min(at + PART, len(grams) - width + 1)
                starts = at + np.flatnonzero(hits_before[at + width : end + width] - hits_before[at:end] >= needed) if end > at else ()
                for k in range(0, len(starts), step := max(1, COMPARED_AT_ONCE // len(group.ids))):
                    if totals is None:
                        totals = bit_totals(grams[at : at + PART + max(w for _, w, _, _ in chosen)])
                    some = starts[k : k + step]
                    for window, item in zip(*group.matches(simhashes(totals, some - at, width))):
                        start = int(some[window])
                        value = similarity(Counter(grams[start : start + width].tolist()), group.counts[item])
                        if value >= least and value > best.get(int(item), (0.0, 0))[0]:
                            best[int(item)] = (value, start)
        for group, _, _, best in chosen:
            for item, (value, start) in best.items():
                yield group.ids[item], value, start


def contaminated(docs: DataFrame, items: DataFrame, words: int = 5, least: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, item_id, similarity, start_word): documents holding a benchmark item, each item's best window once.

    ``items`` has item_id and text.  It is read in blocks of 20,000 items, and
    every block is compared with all documents, so its size doesn't matter.
    An item shorter than ``words`` words is one shingle; items and texts that
    are NULL or have no words match nothing.  Rows without doc_id are left
    out; documents or items that repeat match once each.

    Only windows with enough shingles of any items are fingerprinted; others
    can't reach the similarity.
    """
    docs = keyed_texts(docs, id_col, text_col)
    rows = ((r["item_id"], r["text"]) for r in items.select("item_id", "text").toLocalIterator())
    schema = "doc_id long, item_id long, similarity double, start_word long"
    found = docs.sparkSession.createDataFrame([], schema)
    while block := list(islice(rows, ITEMS_AT_ONCE)):
        found = found.unionByName(docs.mapInArrow(_searcher(docs, block, words, least), schema))
    return found


def _searcher(docs: DataFrame, block: list, words: int, least: float):
    shared = docs.sparkSession.sparkContext.broadcast(block)
    return lambda batches: _search_items(shared.value, words, least)(batches)


def _search_items(block: list, words: int, least: float):
    """Finds these (item_id, text) in batches of (doc_id, text)."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = _prepare(block, words)
        gates = {}
        for size in {min(g.words, words) for g in groups}:
            known = np.unique(np.concatenate([gram for g in groups if min(g.words, words) == size for gram in g.grams]))
            gate = np.zeros(1 << _GATE_BITS, bool)
            gate[known >> np.uint64(64 - _GATE_BITS)] = True
            gates[size] = gate, known
        for batch in batches:
            found = [
                (doc_id, *match)
                for doc_id, hashes in zip(batch.column(0).to_pylist(), word_hashes(batch.column(1)))
                if len(hashes)
                for match in _search(hashes, groups, gates, words, least)
            ]
            columns = list(zip(*found)) or [[], [], [], []]
            types = (pa.int64(), pa.int64(), pa.float64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], names=["doc_id", "item_id", "similarity", "start_word"]
            )

    return search


def keep_uncontaminated(docs: DataFrame, items: DataFrame, words: int = 5, least: float = 0.8) -> DataFrame:
    """``docs`` without those that hold a benchmark item."""
    gone = contaminated(docs, items, words, least).select(F.col("doc_id").alias("_dropped")).distinct()
    return docs.join(gone, docs["doc_id"] == gone["_dropped"], "left_anti")
