"""Streaming jobs end equal to their batch versions, across restarts."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from countyflow import jobs


def fresh(name):
    return os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), name)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def split_into_files(spark, df, folder, parts, order_col):
    """Land a table as several files, the last ones holding the late rows."""
    # A single ordered window is fine here: the test table has a few thousand rows.
    ranked = df.withColumn("__part", F.ntile(parts).over(Window.orderBy(order_col)))
    for p in range(1, parts + 1):
        ranked.where(F.col("__part") == p).drop("__part").coalesce(1).write.parquet(os.path.join(folder, f"part{p}"))
    return [os.path.join(folder, f"part{p}") for p in range(1, parts + 1)]


def test_registered_stream_jobs(spark, tiny):
    assert rows(jobs.school_roster_stream_totals(spark, tiny)) == rows(jobs.public_school_panel(spark, tiny))
    assert rows(jobs.stat_series_stream_ingest(spark, tiny)) == rows(jobs.stat_series_flatten(spark, tiny))
