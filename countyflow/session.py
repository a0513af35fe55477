"""Session settings the jobs are designed for.

The jobs never hard-code partition counts: shuffles follow
``spark.sql.shuffle.partitions`` and adaptive execution coalesces small
partitions, splits skewed join partitions and turns joins with measured
small sides into broadcasts.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings for a large cluster: adaptive execution with skew handling, and a
# scan split size that keeps tasks around 256 MB of Parquet.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(app_name: str = "countyflow", shuffle_partitions: int | None = None, **extra: str) -> SparkSession:
    """A session with the recommended settings; ``extra`` overrides any of them."""
    builder = SparkSession.builder.appName(app_name)
    settings = dict(CLUSTER_SETTINGS)
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra)
    for k, v in settings.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
