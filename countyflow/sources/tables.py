"""Landed raw tables: one Parquet dataset per table under a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "state_names",
    "county_shapes",
    "census_population",
    "census_economic",
    "census_education",
    "census_housing",
    "decennial_history",
    "series_points",
    "job_openings",
    "cbsa_delineation",
    "receiver_places",
    "school_roster",
    "state_shapes",
)


def raw_path(folder: str, name: str) -> str:
    """Location of raw table ``name`` under ``folder``."""
    if name not in RAW_TABLES:
        raise ValueError(f"unknown raw table {name!r}")
    return os.path.join(folder, f"{name}.parquet")


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table; Catalyst prunes its columns and pushes filters into the scan."""
    return spark.read.parquet(raw_path(folder, name))
