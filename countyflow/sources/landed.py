"""Readers for extracts landed as files rather than tables.

Landed CSVs are read with every column as text, so codes keep their leading
zeros and junk values survive until the cleaning rules parse them.  Yearly
extracts are stacked with the name of the file each row came from, which is
where the cleaning rules find the year.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _by_name(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    present = set(df.columns)
    return df.select(*[F.col(f"`{c}`") if c in present else F.lit(None).cast(StringType()).alias(c) for c in columns])


def read_text_csv(spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str] | None) -> DataFrame:
    """CSV files of one header layout, read as text and selected by column name.

    Values stay text (no type inference).  Columns are taken by header name:
    declared columns missing from the header are NULL and extra columns are
    dropped.  A multi-file CSV scan takes its header from one file and binds
    the others by position, so files with different layouts must be read
    separately and unioned by name, as ``read_layouts`` does.  Without
    ``columns`` all columns of the header are returned.
    """
    df = spark.read.option("header", True).option("inferSchema", False).csv(
        list(paths) if not isinstance(paths, str) else paths
    )
    return df if columns is None else _by_name(df, columns)


def read_yearly_files(spark: SparkSession, folder: str, pattern: str, columns: Sequence[str]) -> DataFrame:
    """Stack the CSV files of ``folder`` whose names match ``pattern`` (one layout).

    Adds ``source_file``, each row's own file name, from which the cleaning
    rules take the year (files whose name has no four-digit year are skipped
    there).
    """
    df = spark.read.option("header", True).option("inferSchema", False).option("pathGlobFilter", pattern).csv(folder)
    return _by_name(df.withColumn("source_file", F.col("_metadata.file_name")), ["source_file", *columns])


def read_layouts(spark: SparkSession, layouts: dict[str, Sequence[str]], folder: str, all_columns: Sequence[str]) -> DataFrame:
    """Stack yearly files whose header layout changes over time.

    ``layouts`` maps a file-name pattern to the columns of that layout; each
    layout is scanned on its own and the scans are unioned by name, so a
    column absent from a layout is NULL rather than shifted.
    """
    parts = [read_yearly_files(spark, folder, pattern, cols) for pattern, cols in layouts.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out.select("source_file", *all_columns)


SERIES_JSON_SCHEMA = "geo_id string, variable string, series map<string, double>, fetched_at timestamp"


def read_series_json(spark: SparkSession, path: str) -> DataFrame:
    """Fetched statistical series landed as JSON lines.

    Each line holds ``geo_id``, ``variable``, ``series`` (an object of date text
    to value) and ``fetched_at``.  The map becomes the list of (date, value)
    points of the series table, in date order.
    """
    raw = spark.read.schema(SERIES_JSON_SCHEMA).json(path)
    points = F.transform(
        F.array_sort(F.map_keys("series")),
        lambda d: F.struct(d.alias("date"), F.element_at("series", d).alias("value")),
    )
    return raw.select("geo_id", "variable", points.alias("series"), "fetched_at")
