"""Training order on disk: every sequence gets a pseudo-random slot, and shards hold the slots in order.

The slot is a keyed permutation of the sequence's number: a balanced Feistel
network shuffles the numbers below the next power of four, and a number that
lands past the end is permuted again until it fits (cycle-walking).  No
random numbers are stored, and the order can be recomputed from the key.
Every shard holds the same number of slots and every row the same number of
bytes, so a reader that stopped can go on from any slot.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countyflow.llm.texts import mix
from countyflow.sinks import scratch_folder

ROUNDS = 6
_ROW_BITS = 33


def permute(numbers: np.ndarray, total: int, key: int) -> np.ndarray:
    """The slot below ``total`` of each number below ``total``; no two share one."""
    half = max(1, ((total - 1).bit_length() + 1) // 2)
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(key % (1 << 64)))

    def shuffle(x: np.ndarray) -> np.ndarray:
        left, right = x >> shift, x & mask
        for k in keys:
            left, right = right, left ^ (mix(right + k) & mask)
        return left << shift | right

    slots = shuffle(numbers.astype(np.uint64))
    while (outside := slots >= total).any():
        slots[outside] = shuffle(slots[outside])
    return slots.astype(np.int64)


def write_in_order(sequences: DataFrame, path: str, stride: int, key: int = 0, rows_per_shard: int = 8192) -> DataFrame:
    """Write ``sequences`` to ``path`` in the order that ``key`` gives, and read them back.

    ``ids`` (binary, at most ``stride`` bytes) is padded with zeros to
    ``stride``; longer ids are an error.  Other columns are kept, and ``slot``
    and ``shard`` are added.
    Shard ``k`` holds the slots from ``k * rows_per_shard`` on, sorted, in one
    file.  The sequences are first stored with their numbers, so a task that
    runs again finds the same ones.  NULL ids count as empty; an empty table
    gives an empty one.
    """
    spark = sequences.sparkSession
    stored = scratch_folder(spark, "sequences")
    sequences.withColumn("_row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(stored)
    rows = spark.read.parquet(stored)

    ids = F.coalesce("ids", F.lit(b""))
    too_long = F.raise_error(F.format_string(f"%d bytes of ids exceed the stride of {stride}", F.octet_length(ids)))
    padded = F.when(F.octet_length(ids) > stride, too_long).otherwise(F.rpad(ids, F.lit(stride), F.lit(b"\0")))
    part = F.shiftright("_row", _ROW_BITS)
    sizes = rows.groupBy(part.alias("part")).count().orderBy("part").collect()
    firsts, total = [], 0
    for size in sizes:
        firsts.append((size["part"], total))
        total += size["count"]
    first = spark.createDataFrame(firsts, "_part long, _first long")

    @F.pandas_udf("long")
    def slot(number):
        import pandas as pd

        return pd.Series(permute(number.to_numpy(), total, key))

    numbered = rows.join(F.broadcast(first), part == F.col("_part")).withColumn(
        "slot", slot(F.col("_first") + F.col("_row").bitwiseAND((1 << _ROW_BITS) - 1))
    )
    (
        numbered.drop("_row", "_part", "_first")
        .withColumn("shard", F.floor(F.col("slot") / rows_per_shard))
        .repartitionByRange("shard")
        .sortWithinPartitions("shard", "slot")
        .withColumn("ids", padded)
        .write.partitionBy("shard")
        .option("compression", "zstd")
        .parquet(path)
    )
    return spark.read.schema(numbered.drop("_row", "_part", "_first").withColumn("shard", F.lit(0).cast("long")).schema).parquet(path)


def read_from(spark: SparkSession, path: str, slot: int, rows: int, rows_per_shard: int = 8192) -> DataFrame:
    """The next ``rows`` sequences from ``slot`` on, in training order; only the shards that hold them are read."""
    last = slot + rows - 1
    shards = F.col("shard").between(slot // rows_per_shard, last // rows_per_shard)
    return spark.read.parquet(path).where(shards & F.col("slot").between(slot, last)).orderBy("slot")
