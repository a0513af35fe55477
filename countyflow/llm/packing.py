"""Packing of token pieces into fixed-length training sequences with little padding.

Pieces are dealt at random into groups of a few thousand.  Each group is
packed on its own, longest piece first, each into the first sequence with
room for it (first-fit decreasing).  A tournament tree over the room left in
each sequence finds that sequence in a few steps.
"""

from __future__ import annotations

import zlib
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from countyflow.llm.tokens import token_pieces
from countyflow.sinks import materialize

_SEQUENCES_PER_GROUP = 1 << 24


class TournamentTree:
    """Room left in each of a fixed number of bins; every inner node knows the most room below it."""

    def __init__(self, bins: int, room: int):
        self.leaves = 1 << max(0, bins - 1).bit_length()
        self.room = [room] * (2 * self.leaves)

    def place(self, size: int) -> tuple[int, int]:
        """Put ``size`` into the first bin with room; return the bin and the room it had."""
        room, node = self.room, 1
        while node < self.leaves:
            node *= 2
            if room[node] < size:
                node += 1
        had = room[node]
        room[node] = had - size
        bin_ = node - self.leaves
        while node > 1:
            node //= 2
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
        return bin_, had


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each piece; pieces of equal size keep their order."""
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    tree = TournamentTree(len(sizes), capacity)
    for i in np.argsort(-sizes, kind="stable").tolist():
        bins[i], had = tree.place(int(sizes[i]))
        offsets[i] = capacity - had
    return bins, offsets


def pack(pieces: DataFrame, capacity: int = 2048, pieces_per_group: int = 8192, seed: int = 0) -> DataFrame:
    """``pieces`` with sequence_id and offset: no sequence holds more than ``capacity`` ids, without gaps from 0.

    ``pieces`` needs doc_id, start and length (at most ``capacity``); other
    columns are carried along.  The table is written to shared storage first,
    so that a repeated task packs the same rows.  An empty table stays empty.
    """
    pieces = materialize(pieces, "pieces")
    groups = max(1, ceil(pieces.count() / pieces_per_group))

    def pack_group(key: tuple, group: pa.Table) -> pa.Table:
        group = group.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        bins, offsets = first_fit_decreasing(group["length"].to_numpy(), capacity)
        return (
            group.drop_columns(["_group"])
            .append_column("sequence_id", pa.array(key[0].as_py() * _SEQUENCES_PER_GROUP + bins))
            .append_column("offset", pa.array(offsets))
        )

    schema = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    group = F.pmod(F.xxhash64("doc_id", "start", F.lit(seed)), F.lit(groups))
    return pieces.withColumn("_group", group).groupBy("_group").applyInArrow(pack_group, schema)


def pack_documents(docs: DataFrame, capacity: int = 2048, path: str | None = None, with_ids: bool = True) -> DataFrame:
    """Each document's ids in sequences: its pieces (see ``token_pieces``) with sequence_id and offset."""
    return pack(token_pieces(docs, capacity, path, with_ids), capacity)


def placement(packed: DataFrame) -> DataFrame:
    """Packed pieces with a checksum in place of their ids, taken from the ids as they were packed."""

    @F.pandas_udf("long")
    def checksum(ids, length):
        import pandas as pd

        return pd.Series([zlib.crc32(np.frombuffer(i, f"<u{len(i) // n}").astype("<u4").tobytes()) for i, n in zip(ids, length)], dtype="int64")

    return packed.withColumn("ids_crc32", checksum("ids", "length")).drop("ids")


def assemble(packed: DataFrame) -> DataFrame:
    """(sequence_id, ids): the ids of each sequence as one binary, from packed pieces that carry theirs."""
    parts = F.transform(F.array_sort(F.collect_list(F.struct("offset", "ids"))), lambda p: p["ids"])
    return packed.groupBy("sequence_id").agg(F.reduce(parts, F.lit(b""), lambda a, b: F.concat(a, b)).alias("ids"))
