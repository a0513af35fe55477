"""Lookups over published tables: all, one or several counties.

Codes may be given as padded strings or as integers (padded to five digits).
A county filter is applied to finished tables, so Catalyst pushes it down
to the scans of the inputs only where that cannot change the result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countyflow.functions.codes import normalize_county_codes
from countyflow.operators.transforms import filter_by_keys


def population_projection_lookup(projection: DataFrame, codes=None) -> DataFrame:
    """2065 projection rows of the given counties (all when ``None``)."""
    cols = ["county_fips", "county_name", "climate_region"] + [
        f"population_2065_{s}" for s in ("s1", "s3", "s5b", "s5a", "s5c")
    ]
    return filter_by_keys(projection, codes).select(*cols)


def population_history_lookup(history: DataFrame, codes=None) -> DataFrame:
    """Decade history rows of the given counties (all when ``None``)."""
    return filter_by_keys(history, codes)


def rent_timeseries(housing: DataFrame, codes=None) -> DataFrame:
    """Median gross rent by year for the given counties (all when ``None``)."""
    return filter_by_keys(housing, codes).select("county_fips", "year", "median_gross_rent")


def projected_indices_lookup(indices: DataFrame, codes=None) -> DataFrame:
    """Projected index rows of the given counties (all when ``None``)."""
    return filter_by_keys(indices, codes)


def scenario_zscores_lookup(metrics: DataFrame, codes, column_name: str) -> DataFrame:
    """The three capacity z-scores of the given counties for the scenario named
    after the last underscore of ``column_name`` (e.g. 'population_2065_s5a')."""
    scenario = column_name.rsplit("_", 1)[-1]
    rows = filter_by_keys(metrics, codes).where(F.col("scenario") == scenario)
    return rows.select("county_fips", "scenario", "z_student_teacher_ratio", "z_available_housing_units", "z_unemployment_rate")


def indicator_series_lookup(panels: dict[str, DataFrame], table: str, measure: str, codes=None, year: int | None = None) -> DataFrame:
    """One measure of one cleaned panel as (county_fips, year, value).

    An unknown panel or column is an error, not an empty result.
    """
    if table not in panels:
        raise ValueError(f"unknown panel {table!r}; expected one of {sorted(panels)}")
    df = panels[table]
    if measure not in df.columns or measure in ("county_fips", "year", "state", "county", "name"):
        raise ValueError(f"unknown measure {measure!r} of panel {table!r}")
    rows = filter_by_keys(df, codes)
    if year is not None:
        rows = rows.where(F.col("year") == year)
    return rows.select("county_fips", "year", F.col(measure).cast("double").alias("value"))


def county_table_rows(tables: dict[str, Callable[[], DataFrame]], table: str, code) -> DataFrame:
    """All rows of one county from any published table chosen by name; only that table is built."""
    if table not in tables:
        raise ValueError(f"unknown table {table!r}; expected one of {sorted(tables)}")
    df = tables[table]()
    if "county_fips" not in df.columns:
        raise ValueError(f"table {table!r} has no county_fips column")
    return filter_by_keys(df, normalize_county_codes(code))


def metro_counties(metro: DataFrame, county_dim: DataFrame, kind: str | None = None, exclude_states=()) -> DataFrame:
    """Counties in metro or micro areas with names; 'metro' or 'micro' keeps one kind."""
    rows = metro.select("county_fips", "cbsa", "type").join(county_dim.select("county_fips", "state", "name"), "county_fips")
    if kind == "metro":
        rows = rows.where(F.col("type") == "Metropolitan Statistical Area")
    elif kind == "micro":
        rows = rows.where(F.col("type") == "Micropolitan Statistical Area")
    if exclude_states:
        rows = rows.where(~F.col("state").isin([str(s).zfill(2) for s in exclude_states]))
    return rows.select("county_fips", "state", "name", "cbsa", "type")
