"""Readers of the landed raw tables and their row-level rules."""

from countyflow.sources.census import census_rows
from countyflow.sources.column_maps import DEFAULT_COLUMN_MAPS, YearRange, mapped_measures, read_mapped_files, uncovered_years
from countyflow.sources.landed import read_layouts, read_series_json, read_text_csv, read_yearly_files
from countyflow.sources.series import flatten_series
from countyflow.sources.tables import RAW_TABLES, read_raw

__all__ = [
    "DEFAULT_COLUMN_MAPS",
    "RAW_TABLES",
    "YearRange",
    "census_rows",
    "flatten_series",
    "mapped_measures",
    "read_layouts",
    "read_mapped_files",
    "read_raw",
    "read_series_json",
    "read_text_csv",
    "read_yearly_files",
    "uncovered_years",
]
