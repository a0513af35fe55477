"""Exact deduplication as a stream: digests in keyed state that never expires, full texts compared on hits.

The stream keeps, for each text digest, how many documents had it, the
largest doc_id among them and where that document's content lies (file and
row).  The state is on disk and in the stream's checkpoint, so new files are
added to it at any time.  The contents of documents that hit the same digest
are fetched by file and row and compared byte by byte.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countyflow.sinks import materialize, scratch_folder

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "4",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalised(text: Column) -> Column:
    """The text with A-Z in lower case; NULL counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower())


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]):
    """Session settings that hold while a stream starts and runs."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _located(table: DataFrame) -> DataFrame:
    """doc_id and text with the file and row that hold them."""
    return table.select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")
    ).where("doc_id IS NOT NULL")


def _digest(digits: int) -> Column:
    return F.substring(F.sha2(normalised(F.col("text")), 256), 1, digits)


def update_state(spark: SparkSession, path: str, checkpoint: str, digits: int = 64) -> DataFrame:
    """Add the Parquet files at ``path`` that ``checkpoint`` hasn't seen to its state; return the state.

    One row per digest: digest, keeper (doc_id, file, row) and documents.
    """
    schema = spark.read.parquet(path).schema
    # As a pattern, the path may name a single file as well as a folder.
    stream = _located(spark.readStream.schema(schema).parquet(f"{path[:-1]}[{path[-1]}]"))
    state = stream.withColumn("digest", _digest(digits)).groupBy("digest").agg(
        F.max(F.struct("doc_id", "file", "row")).alias("keeper"), F.count("*").alias("documents")
    )
    with _settings(spark, _STATE_SETTINGS):
        query = state.writeStream.format("noop").outputMode("update").option("checkpointLocation", checkpoint)
        query.trigger(availableNow=True).start().awaitTermination()
        held = spark.read.format("statestore").load(checkpoint)
        keeper, documents = (F.col(f"value.`{name}`") for name in held.schema["value"].dataType.names[-2:])
        return materialize(held.select(F.col("key.digest").alias("digest"), keeper.alias("keeper"), documents.alias("documents")), "digests")


def exact_duplicates(spark: SparkSession, path: str, checkpoint: str | None = None, digits: int = 64) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) of every document in the Parquet files at ``path``.

    Texts are equal if they are the same after lower-casing A-Z; NULL counts
    as empty.  Of equal texts the largest doc_id stays; of rows that repeat
    it, the last by file and row.  Rows without a doc_id are left out; no
    files with rows give an empty result.  ``digits`` shortens the digest in
    the state: texts that share a digest but differ are then told apart by
    their bytes.  A ``checkpoint`` of an earlier run is continued.
    """
    state = update_state(spark, path, checkpoint or scratch_folder(spark, "exact-state"), digits)
    rows = _located(spark.read.parquet(path))
    digests = materialize(
        rows.withColumn("text_sha256", F.sha2(normalised(F.col("text")), 256)).withColumn("digest", F.substring("text_sha256", 1, digits)).drop("text"),
        "documents-by-digest",
    )
    found = digests.join(state.select("digest", "keeper", "documents"), "digest")

    hits = found.where("documents > 1").select("digest", "file", "row")
    texts = rows.select("file", "row", normalised(F.col("text")).alias("text")).join(hits, ["file", "row"]).groupBy("digest")
    clashing = materialize(texts.agg(F.min("text").alias("low"), F.max("text").alias("high")).where("low <> high").select("digest"), "clashes")

    told_apart = rows.join(digests.join(clashing, "digest").select("file", "row", "text_sha256"), ["file", "row"]).withColumn(
        "text", normalised(F.col("text"))
    )
    groups = told_apart.groupBy("text").agg(F.max(F.struct("doc_id", "file", "row")).alias("keeper"), F.count("*").alias("documents"))
    apart = told_apart.join(groups, "text").select("doc_id", "file", "row", "text_sha256", "keeper", "documents")
    together = found.join(clashing, "digest", "left_anti").select(apart.columns)
    return together.unionByName(apart).select(
        "doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        F.col("documents").alias("group_size"),
        F.expr("file = keeper.file AND row = keeper.row").alias("kept"),
        "text_sha256",
    )
