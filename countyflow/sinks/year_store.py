"""A table that grows by whole years, each committed by one small file.

New years are written to a data folder of their own.  They belong to the
table only once a commit file names that folder and its years, so a stop at
any point leaves every year either absent or complete.  Nothing is renamed,
and so this holds on object stores too, where renaming a folder copies it
file by file.

A store is laid out as
``data-<id>/`` (Parquet files of the years of one commit),
``_commits/<number>-<id>.json`` (folder and years) and, for tables written by
``write_year_partitions``, ``year=<y>/`` folders, which count as committed.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countyflow.sinks.writers import _exists, _fs

COMMITS = "_commits"


def _names(spark: SparkSession, folder: str) -> list[str]:
    if not _exists(spark, folder):
        return []
    fs, path = _fs(spark, folder)
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def _read_text(spark: SparkSession, file: str) -> str:
    fs, path = _fs(spark, file)
    stream = fs.open(path)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def committed_years(spark: SparkSession, store: str) -> tuple[list[int], list[tuple[str, list[int]]]]:
    """Years in plain ``year=`` folders, and (data folder, its years) of each commit.

    A commit file that was cut off while it was written doesn't count.  If two
    runs committed the same year at the same time, the first commit has it.
    """
    root = store.rstrip("/")
    plain = [int(name[5:]) for name in _names(spark, root) if name.startswith("year=")]
    seen, commits = set(plain), []
    for name in _names(spark, f"{root}/{COMMITS}"):
        try:
            commit = json.loads(_read_text(spark, f"{root}/{COMMITS}/{name}"))
        except ValueError:
            continue
        years = [year for year in commit["years"] if year not in seen]
        seen.update(years)
        if years:
            commits.append((f"{root}/{commit['folder']}", years))
    return plain, commits


def commit(spark: SparkSession, store: str, folder: str, years: list[int]) -> None:
    """Make the years in a finished data folder part of the table."""
    root = store.rstrip("/")
    number = len(_names(spark, f"{root}/{COMMITS}"))
    fs, path = _fs(spark, f"{root}/{COMMITS}/{number:08d}-{uuid.uuid4().hex}.json")
    stream = fs.create(path, False)
    stream.write(bytearray(json.dumps({"folder": folder, "years": years}).encode()))
    stream.close()


def read_years(spark: SparkSession, store: str, like: DataFrame) -> DataFrame:
    """The committed rows, with the columns of ``like``."""
    root = store.rstrip("/")
    plain, commits = committed_years(spark, store)
    table = like.where(F.lit(False))
    if plain:
        folders = [f"{root}/year={year}" for year in plain]
        table = table.unionByName(spark.read.schema(like.schema).option("basePath", root).parquet(*folders).select(*like.columns))
    if commits:
        rows = spark.read.schema(like.schema).parquet(*[folder for folder, _ in commits])
        # Years that another commit had first stay out, folder by folder.
        owner = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2)
        owned = [F.struct(F.lit(folder.rsplit("/", 1)[1]).alias("folder"), F.lit(year).alias("year")) for folder, years in commits for year in years]
        mine = F.struct(owner.alias("folder"), F.col("year").cast("int").alias("year"))
        table = table.unionByName(rows.where(F.array_contains(F.array(*owned), mine)).select(*like.columns))
    return table


def load_missing_years(spark: SparkSession, panel: DataFrame, store: str) -> tuple[DataFrame, list[int]]:
    """Add to ``store`` the years of ``panel`` it doesn't hold yet, whole years only.

    Stored years keep exactly their rows.  Running again, or after a stop,
    adds what is absent and duplicates nothing.  Returns the stored table and
    the years added.
    """
    plain, commits = committed_years(spark, store)
    stored = plain + [year for _, years in commits for year in years]
    todo = panel.where(~F.col("year").isin(stored)) if stored else panel
    folder = f"data-{uuid.uuid4().hex}"
    target = f"{store.rstrip('/')}/{folder}"
    todo.write.mode("errorifexists").parquet(target)
    added = sorted(row[0] for row in spark.read.schema(panel.schema).parquet(target).select("year").distinct().collect() if row[0] is not None)
    if added:
        commit(spark, store, folder, added)
    return read_years(spark, store, panel), added
