"""Writers of derived tables.

Paths name shared storage (HDFS, object stores or a local folder in tests).
Scratch space comes from the session's ``spark.checkpoint.dir``, the folder
the cluster shares between executors; nothing is written to a machine-local
temporary folder.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def scratch_root(spark: SparkSession) -> str:
    """The session's shared scratch space (checkpoint directory, else warehouse)."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or spark.conf.get("spark.sql.warehouse.dir")
    )
    return root.rstrip("/")


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the session's shared scratch space.

    That is ``spark.checkpoint.dir`` (or ``SparkContext.setCheckpointDir``),
    else the warehouse directory, both shared by the cluster.  Each call gets
    a new sub-folder so that runs never overwrite each other.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or spark.conf.get("spark.sql.warehouse.dir")
    )
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path``, replacing it."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh scratch folder and read it back.

    Cuts the lineage of a long plan before it is reused several times, and
    survives the loss of executors (unlike a local checkpoint).
    """
    path = scratch_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_year_partitions(df: DataFrame, path: str, year_col: str = "year") -> None:
    """Write one folder per year present, replacing only those years.

    Dynamic partition overwrite leaves the other stored years untouched.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(year_col)
        .parquet(path)
    )


def export_csv(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as CSV with a header of lower-cased names, replacing the folder.

    Returns the files read back with the table's own types, so the caller
    sees exactly what a consumer of the export would read.
    """
    lowered = df.select(*[F.col(f"`{c}`").alias(c.lower()) for c in df.columns])
    lowered.write.mode("overwrite").option("header", True).option("nullValue", "").csv(folder)
    schema = StructType([f for f in lowered.schema.fields])
    return df.sparkSession.read.schema(schema).option("header", True).option("nullValue", "").csv(folder)


def delete_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling step has made itself; one that doesn't exist is fine."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def source_signature(spark: SparkSession, path: str, *extra: object) -> str:
    """A short digest of the files under ``path`` (names, sizes, modification
    times) and of ``extra`` parameters; it changes whenever the input does."""
    fs, p = _fs(spark, path)
    parts = []
    it = fs.listFiles(p, True)
    while it.hasNext():
        st = it.next()
        parts.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    parts.sort()
    parts.extend(repr(e) for e in extra)
    return hashlib.sha1("\n".join(parts).encode()).hexdigest()[:16]


def stored_once(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Read the table at ``path``, writing ``df`` there first if it is not stored yet.

    The table is written to a sibling temporary folder and renamed into place,
    so a reader never sees it half-written and two concurrent writers leave
    one complete copy.
    """
    if not _exists(spark, f"{path}/_SUCCESS"):
        tmp = f"{path}.tmp-{uuid.uuid4().hex}"
        df.write.parquet(tmp)
        fs, src = _fs(spark, tmp)
        dest = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        fs.mkdirs(dest.getParent())
        if not fs.rename(src, dest):
            # Another run stored it first; drop the copy this call made.
            fs.delete(src, True)
    return spark.read.parquet(path)
