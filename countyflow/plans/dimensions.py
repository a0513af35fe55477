"""State and county dimensions and simple lookups over them."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countyflow.config import EXCLUDED_STATE_CODES
from countyflow.functions.codes import fips_code, pad_code
from countyflow.functions.numeric import strip
from countyflow.operators.transforms import filter_by_keys, keep_latest


def state_dimension(state_names: DataFrame) -> DataFrame:
    """Contiguous states: ``state_fips`` (trimmed, padded to 2) and ``state_name``.

    Alaska, DC, Hawaii, Puerto Rico and the Virgin Islands are dropped.  When
    two raw codes pad to the same code, the one already two characters long wins.
    """
    t = strip("STATE")
    rows = state_names.select(
        pad_code(t, 2).alias("state_fips"),
        (F.length(t) == 2).alias("__was_padded"),
        F.col("STATE").alias("__raw"),
        F.col("NAME").alias("state_name"),
    ).where(~F.col("state_fips").isin(EXCLUDED_STATE_CODES))
    return keep_latest(rows, ["state_fips"], ["__was_padded", "__raw"]).select("state_fips", "state_name")


def state_boundaries(state_shapes: DataFrame) -> DataFrame:
    """``state`` (trimmed, padded to 2) and its WKT ``geometry``; a code written that way already wins."""
    t = strip("STATE")
    code = pad_code(t, 2)
    rows = state_shapes.select(code.alias("state"), (F.col("STATE") == code).alias("__as_written"), F.col("STATE").alias("__raw"), "geometry")
    return keep_latest(rows, ["state"], ["__as_written", "__raw"]).select("state", "geometry")


def county_dimension_history(county_shapes: DataFrame) -> DataFrame:
    """One row per county code and boundary vintage, with the name in the vintage before and whether it changed.

    Of rows that pad to the same code, one that was already padded wins.
    """
    rows = county_shapes.select(
        fips_code("STATE", "COUNTY").alias("county_fips"),
        "vintage",
        ((F.length("STATE") == 2) & (F.length("COUNTY") == 3)).alias("__was_padded"),
        F.col("STATE").alias("__st"),
        F.col("COUNTY").alias("__co"),
        F.col("NAME").alias("name"),
        "geometry",
    ).where(F.col("county_fips").isNotNull())
    best = keep_latest(rows, ["county_fips", "vintage"], ["__was_padded", "__st", "__co"])
    previous = F.lag("name").over(Window.partitionBy("county_fips").orderBy("vintage"))
    return best.select(
        "county_fips",
        "vintage",
        F.substring("county_fips", 1, 2).alias("state"),
        F.expr("substring(county_fips, 3)").alias("county"),
        "name",
        "geometry",
        previous.alias("previous_name"),
    ).withColumn("renamed", F.coalesce(F.col("previous_name") != F.col("name"), F.lit(False)))


def county_dimension(county_shapes: DataFrame) -> DataFrame:
    """One row per county code found in either boundary vintage.

    The 2020 vintage wins and codes found only in 2010 survive; within a
    vintage a row whose raw codes were already padded beats one that needed
    padding.  Names and WKT geometry are kept exactly as given.
    """
    rows = county_shapes.select(
        fips_code("STATE", "COUNTY").alias("county_fips"),
        "vintage",
        ((F.length("STATE") == 2) & (F.length("COUNTY") == 3)).alias("__was_padded"),
        F.col("STATE").alias("__st"),
        F.col("COUNTY").alias("__co"),
        F.col("NAME").alias("name"),
        "geometry",
    ).where(F.col("county_fips").isNotNull())
    best = keep_latest(rows, ["county_fips"], ["vintage", "__was_padded", "__st", "__co"])
    return best.select(
        "county_fips",
        F.substring("county_fips", 1, 2).alias("state"),
        F.expr("substring(county_fips, 3)").alias("county"),
        "name",
        "geometry",
    )


def counties_by_state(county_dim: DataFrame) -> DataFrame:
    """Sorted distinct three-character county codes of each state.

    A state has at most a few hundred counties, so the collected list is bounded.
    """
    return county_dim.groupBy("state").agg(F.sort_array(F.collect_set("county")).alias("counties"))


def county_code_lookup(county_dim: DataFrame, names: DataFrame | Iterable[str]) -> DataFrame:
    """Smallest county code whose name equals each given name exactly, else NULL.

    ``names`` is a DataFrame with a ``name`` column or a list of names.
    """
    if not isinstance(names, DataFrame):
        spark = SparkSession.getActiveSession()
        names = spark.createDataFrame([(n,) for n in names], "name string")
    wanted = names.select("name").distinct()
    codes = county_dim.groupBy("name").agg(F.min("county_fips").alias("county_fips"))
    return wanted.join(codes, on="name", how="left").select("name", "county_fips")


def county_metadata(county_dim: DataFrame, codes=None) -> DataFrame:
    """County codes and names (no geometry) for all (``None``), one or several counties."""
    return filter_by_keys(county_dim, codes).select("county_fips", "state", "county", "name")
