"""Reversible line deduplication: exact reference counts behind sharded cuckoo filters.

Every long line is a key.  A reference table records which document holds
which key, so documents can be added and taken out again at any time.  Keys
held by enough documents are repeated lines; their fingerprints sit in cuckoo
filters, which (unlike Bloom filters) also forget a key when deletions make
it rare again.  To clean documents, each task asks the filters first, and only
lines they may know are looked up in the exact table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countyflow.llm.texts import LOWER, WHITE_SPACE, keyed_texts, mix
from countyflow.sinks import materialize

SHARDS = 64
BUCKETS = 1 << 14
SLOTS = 4
MAX_KICKS = 500


class CuckooFilter:
    """A set of 64-bit keys in 16,384 buckets of four 16-bit fingerprints; it may say yes to a key it doesn't hold.

    A filter that runs out of room answers yes to every key from then on, so
    it never loses one; the exact table behind it decides.
    """

    def __init__(self, table: np.ndarray | None = None, full: bool = False):
        self.table = np.zeros((BUCKETS, SLOTS), np.uint16) if table is None else table
        self.full = full

    @staticmethod
    def _places(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        prints = (keys & np.uint64(0xFFFF)).astype(np.uint16)
        prints[prints == 0] = 1
        first = ((keys >> np.uint64(16)) % np.uint64(BUCKETS)).astype(np.int64)
        return prints, first, CuckooFilter._other(prints, first)

    @staticmethod
    def _other(prints: np.ndarray, bucket: np.ndarray) -> np.ndarray:
        return bucket ^ (mix(np.atleast_1d(prints).astype(np.uint64)) % np.uint64(BUCKETS)).astype(np.int64)

    def add(self, keys: np.ndarray) -> None:
        """Add keys that aren't in the filter yet."""
        for mark, first, second in zip(*(x.tolist() for x in self._places(keys))):
            self._add_one(mark, first, second)

    def _add_one(self, mark: int, first: int, second: int) -> None:
        if self.full:
            return
        bucket = first if (self.table[first] == 0).any() else second
        for kick in range(MAX_KICKS):
            free = np.flatnonzero(self.table[bucket] == 0)
            if len(free):
                self.table[bucket, free[0]] = mark
                return
            slot = (mark + kick) % SLOTS
            mark, self.table[bucket, slot] = int(self.table[bucket, slot]), mark
            bucket = int(self._other(np.array([mark], np.uint16), np.array([bucket]))[0])
        self.full = True

    def remove(self, keys: np.ndarray) -> None:
        """Take out keys that were added before."""
        for mark, *buckets in zip(*(x.tolist() for x in self._places(keys))):
            for bucket in buckets:
                slots = np.flatnonzero(self.table[bucket] == mark)
                if len(slots):
                    self.table[bucket, slots[0]] = 0
                    break

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        if self.full:
            return np.ones(len(keys), bool)
        prints, first, second = self._places(keys)
        return ((self.table[first] == prints[:, None]) | (self.table[second] == prints[:, None])).any(1)


def line_keys(text: str, min_chars: int) -> list[bytes | None]:
    """For each line its 16-byte key, or None if it is short.

    White space around a line and the case of A-Z don't matter.
    """
    keys = []
    for line in text.split("\n"):
        line = line.strip(WHITE_SPACE)
        keys.append(hashlib.blake2b(line.encode().translate(LOWER), digest_size=16).digest() if len(line) >= min_chars else None)
    return keys


def _references(docs: DataFrame, min_chars: int) -> DataFrame:
    """(key, doc_id): which document holds which long line, once each."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, owners = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = set(line_keys(text or "", min_chars)) - {None}
                keys.extend(found)
                owners.extend([doc_id] * len(found))
            yield pa.RecordBatch.from_pydict({"key": pa.array(keys, pa.binary()), "doc_id": pa.array(owners, pa.int64())})

    return docs.mapInArrow(read, "key binary, doc_id long")


def _short(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(keys), np.uint64)[::2]


def _repeated(references: DataFrame, min_docs: int) -> DataFrame:
    """(key, docs, keeper): lines held by at least ``min_docs`` documents and the largest doc_id holding each."""
    return references.groupBy("key").agg(F.count("*").alias("docs"), F.max("doc_id").alias("keeper")).where(F.col("docs") >= min_docs)


def _update_filters(filters: dict[int, CuckooFilter], changes: DataFrame) -> dict[int, CuckooFilter]:
    """Filters after adding (``sign`` 1) and removing (-1) the keys in ``changes``; shards are worked on side by side.

    Filters have a fixed size, so all shards together never exceed 8 MB.
    """
    held = changes.sparkSession.sparkContext.broadcast({k: (f.table, f.full) for k, f in filters.items()})

    def change(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, CuckooFilter] = {}
        for batch in batches:
            if not len(batch):
                continue
            short, signs = _short(batch.column(1).to_pylist()), batch.column(2).to_numpy()
            shards = batch.column(0).to_numpy()
            for shard in np.unique(shards).tolist():
                if shard not in found:
                    table, full = held.value.get(shard, (None, False))
                    found[shard] = CuckooFilter(None if table is None else table.copy(), full)
                mine = shards == shard
                found[shard].remove(short[mine & (signs < 0)])
                found[shard].add(short[mine & (signs > 0)])
        for shard, f in found.items():
            yield pa.RecordBatch.from_pydict({"shard": [shard], "slots": [f.table.tobytes()], "full": [f.full]})

    shard = (F.conv(F.hex(F.expr("substring(key, 16, 1)")), 16, 10).cast("long") % SHARDS).alias("shard")
    rows = changes.select(shard, "key", "sign").repartition("shard").sortWithinPartitions("sign")
    result = dict(filters)
    for row in rows.mapInArrow(change, "shard long, slots binary, full boolean").toLocalIterator():
        result[row["shard"]] = CuckooFilter(np.frombuffer(row["slots"], np.uint16).reshape(BUCKETS, SLOTS), row["full"])
    return result


@dataclass(frozen=True)
class LineIndex:
    """The lines of a growing and shrinking set of documents.

    ``references`` is the exact table of who holds what, ``repeated`` the
    lines to drop with the document that keeps each, ``filters`` their cuckoo
    filters by shard.  ``insert`` and ``remove`` give a new index and leave
    this one usable.
    """

    references: DataFrame
    repeated: DataFrame
    filters: dict[int, CuckooFilter]
    min_chars: int
    min_docs: int

    @classmethod
    def of(cls, docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> LineIndex:
        """Index ``docs`` (doc_id, text): lines of ``min_chars`` characters count, from ``min_docs`` documents on they repeat."""
        references = materialize(_references(keyed_texts(docs), min_chars), "line-references")
        repeated = materialize(_repeated(references, min_docs), "repeated-lines")
        return cls(references, repeated, _update_filters({}, repeated.select("key", F.lit(1).alias("sign"))), min_chars, min_docs)

    def _with(self, references: DataFrame, touched: DataFrame) -> LineIndex:
        """The index over new references, of which only the ``touched`` keys changed."""
        fresh = _repeated(references.join(touched, "key", "left_semi"), self.min_docs)
        repeated = materialize(self.repeated.join(touched, "key", "left_anti").unionByName(fresh), "repeated-lines")
        old, new = self.repeated.select("key"), repeated.select("key")
        changes = new.join(old, "key", "left_anti").withColumn("sign", F.lit(1)).unionByName(
            old.join(new, "key", "left_anti").withColumn("sign", F.lit(-1))
        )
        return LineIndex(references, repeated, _update_filters(self.filters, changes), self.min_chars, self.min_docs)

    def insert(self, docs: DataFrame) -> LineIndex:
        """The index with more documents; their doc_ids must be new."""
        added = materialize(_references(keyed_texts(docs), self.min_chars), "line-references")
        return self._with(self.references.unionByName(added), added.select("key").distinct())

    def remove(self, doc_ids: DataFrame) -> LineIndex:
        """The index without the documents in ``doc_ids`` (doc_id)."""
        gone = self.references.join(doc_ids.select("doc_id").distinct(), "doc_id", "left_semi")
        left = materialize(self.references.join(doc_ids.select("doc_id").distinct(), "doc_id", "left_anti"), "line-references")
        return self._with(left, gone.select("key").distinct())

    def lines_to_drop(self, docs: DataFrame) -> DataFrame:
        """(doc_id, keys): the repeated lines that each document must give up."""
        filters = docs.sparkSession.sparkContext.broadcast({k: (f.table, f.full) for k, f in self.filters.items()})
        min_chars = self.min_chars

        def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            shards = {k: CuckooFilter(*shard) for k, shard in filters.value.items()}
            for batch in batches:
                keys, owners = [], []
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    found = set(line_keys(text or "", min_chars)) - {None}
                    keys.extend(found)
                    owners.extend([doc_id] * len(found))
                short, known = _short(keys), np.zeros(len(keys), bool)
                owner = np.fromiter((key[-1] % SHARDS for key in keys), np.int64, len(keys))
                for shard in np.unique(owner).tolist():
                    if shard in shards:
                        mine = owner == shard
                        known[mine] = shards[shard].may_hold(short[mine])
                yield pa.RecordBatch.from_pydict(
                    {"key": pa.array(keys, pa.binary()), "doc_id": pa.array(owners, pa.int64())}
                ).filter(pa.array(known))

        asked = keyed_texts(docs).mapInArrow(screen, "key binary, doc_id long")
        return asked.join(self.repeated, "key").where("doc_id <> keeper").groupBy("doc_id").agg(F.collect_set("key").alias("keys"))

    def clean(self, docs: DataFrame) -> DataFrame:
        """``docs`` with ``text`` cleaned of repeated lines, plus ``n_lines`` before and ``n_dropped``.

        A repeated line stays only in the largest doc_id that holds it.  NULL
        text counts as one empty line and comes out empty; rows without a
        doc_id keep their text.  Rows that repeat a doc_id count once each.
        Other columns are carried along, whatever their names.
        """
        min_chars = self.min_chars

        @F.pandas_udf("text string, n_lines long, n_dropped long")
        def strip_lines(texts, dropped):
            import pandas as pd

            rows = []
            for text, keys in zip(texts, dropped):
                lines = (text or "").split("\n")
                if keys is None or not len(keys):
                    rows.append((text or "", len(lines), 0))
                    continue
                gone = {bytes(k) for k in keys}
                kept = [line for line, key in zip(lines, line_keys(text or "", min_chars)) if key not in gone]
                rows.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
            return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

        drop = self.lines_to_drop(docs).select(F.struct("doc_id", "keys").alias("_drop"))
        row = docs.select(F.struct("*").alias("_row"))
        joined = row.join(drop, F.col("_row.doc_id") == F.col("_drop.doc_id"), "left")
        cleaned = joined.select("_row", strip_lines("_row.text", "_drop.keys").alias("_new"))
        columns = [F.col("_new.text").alias("text") if c == "text" else F.col(f"_row.`{c}`") for c in docs.columns]
        return cleaned.select(*columns, "_new.n_lines", "_new.n_dropped")


def line_report(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """(doc_id, n_lines, n_dropped, kept_sha256) of every document after line deduplication."""
    docs = keyed_texts(docs)
    cleaned = LineIndex.of(docs, min_chars, min_docs).clean(docs)
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text"), 256).alias("kept_sha256"))
