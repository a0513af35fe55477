"""Lasting measure names for extracts whose source codes change over the years.

A column map lists, per dataset, ranges of years (both ends included) with the
source codes of that time and the measure each one holds.  The first range
that holds a year applies.  Years in no range are left out and reported.
Users extend a map by adding ranges:

    maps = DEFAULT_COLUMN_MAPS | {"economic": [YearRange(2024, 2030, {...}), *DEFAULT_COLUMN_MAPS["economic"]]}
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countyflow.config import ECONOMIC_COLUMNS, EDUCATION_COLUMNS, HOUSING_COLUMNS, HOUSING_LAYOUT_CHANGE_YEAR
from countyflow.functions.codes import year_from_text
from countyflow.functions.numeric import parse_census_number
from countyflow.sources.census import census_rows
from countyflow.sources.landed import read_text_csv


class YearRange(NamedTuple):
    """The measures by source code from ``first`` to ``last`` year."""

    first: int
    last: int
    measures: Mapping[str, str]


def _by_code(columns: Mapping[str, str]) -> dict[str, str]:
    """Source codes with their measures; age groups are written as 5-9, not 5_9."""
    return {code: re.sub(r"(\d)_(\d+)$", r"\1-\2", name) if "male_" in name else name for name, code in columns.items()}


DEFAULT_COLUMN_MAPS: dict[str, list[YearRange]] = {
    "economic": [YearRange(2011, 2023, _by_code(ECONOMIC_COLUMNS))],
    "education": [YearRange(2011, 2023, _by_code(EDUCATION_COLUMNS))],
    "housing": [
        YearRange(2010, HOUSING_LAYOUT_CHANGE_YEAR - 1, {old: name for name, (old, _) in HOUSING_COLUMNS.items()}),
        YearRange(HOUSING_LAYOUT_CHANGE_YEAR, 2023, {new: name for name, (_, new) in HOUSING_COLUMNS.items()}),
    ],
}


def _codes(ranges: Sequence[YearRange]) -> list[str]:
    """All codes of some ranges; a range that gives one measure twice is an error."""
    for r in ranges:
        if len(set(r.measures.values())) < len(r.measures):
            raise ValueError(f"the range {r.first}-{r.last} maps two codes to one measure")
    return sorted({code for r in ranges for code in r.measures})


def _in_range(year: Column, ranges: Sequence[YearRange]) -> Column:
    """The position of the first range that holds the year, or NULL."""
    found = F.lit(None).cast("int")
    for i in reversed(range(len(ranges))):
        found = F.when(year.between(ranges[i].first, ranges[i].last), i).otherwise(found)
    return found


def mapped_rows(raw: DataFrame, dataset: str, ranges: Sequence[YearRange]) -> DataFrame:
    """(dataset, county_fips, year, measures) of a stacked census extract, with the measures of that year as a list.

    Rows, years and numbers follow the census rules: one row per county and
    year, and text that isn't a number is NULL.  Each item of ``measures``
    has ``measure`` and ``value``.
    """
    codes = _codes(ranges)
    missing = [code for code in codes if code not in raw.columns]
    if missing:
        raise ValueError(f"the {dataset} extract lacks mapped columns: {', '.join(missing)}")
    rows = census_rows(raw, {code: code for code in codes}, keep_name=False)
    place, measures = _in_range(F.col("year"), ranges), F.lit(None)
    for i, r in enumerate(ranges):
        items = [F.struct(F.lit(name).alias("measure"), parse_census_number(code).alias("value")) for code, name in r.measures.items()]
        measures = F.when(place == i, F.array(*items)).otherwise(measures)
    return rows.select(F.lit(dataset).alias("dataset"), "county_fips", "year", measures.alias("measures")).where("measures IS NOT NULL")


def mapped_measures(tables: Mapping[str, DataFrame], maps: Mapping[str, Sequence[YearRange]] = DEFAULT_COLUMN_MAPS) -> DataFrame:
    """One row per dataset, county, year and measure that the maps have for that year; ``value`` may be NULL."""
    parts = [mapped_rows(tables[dataset], dataset, ranges) for dataset, ranges in maps.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("dataset", "county_fips", "year", F.inline("measures"))


def uncovered_years(tables: Mapping[str, DataFrame], maps: Mapping[str, Sequence[YearRange]] = DEFAULT_COLUMN_MAPS) -> DataFrame:
    """(dataset, year, rows): the years in the extracts that no range covers."""
    parts = []
    for dataset, ranges in maps.items():
        years = tables[dataset].select(F.lit(dataset).alias("dataset"), year_from_text("source_file").alias("year")).where("year IS NOT NULL")
        parts.append(years.where(_in_range(F.col("year"), ranges).isNull()))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.groupBy("dataset", "year").agg(F.count("*").alias("rows"))


def read_mapped_files(
    spark: SparkSession, folder: str, ranges: Sequence[YearRange], identity: Sequence[str] = ("STATE", "COUNTY", "NAME")
) -> tuple[DataFrame, list[str]]:
    """Landed yearly CSV files under their measure names, and the names of the files that no range covers.

    The year is the first four-digit number in a file's name.  It chooses the
    file's column map before the file is read, so each scan reads only the
    codes of its years and files of other years aren't opened.  Values stay
    text.  A measure that a range lacks is NULL; a mapped code that a file
    lacks is an error.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    listed = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    by_range: dict[int, list[str]] = {}
    skipped = []
    for name, full in sorted((f.getPath().getName(), f.getPath().toString()) for f in listed if f.isFile()):
        year = re.search(r"\d{4}", name)
        place = next((i for i, r in enumerate(ranges) if year and r.first <= int(year[0]) <= r.last), None)
        if name.startswith(("_", ".")):
            continue
        if place is None:
            skipped.append(name)
        else:
            by_range.setdefault(place, []).append(full)
    _codes(ranges)
    names = list(dict.fromkeys(name for r in ranges for name in r.measures.values()))
    out = spark.createDataFrame([], ", ".join(f"`{c}` string" for c in ["source_file", *identity, *names]))
    for place, files in sorted(by_range.items()):
        for file in files:
            header = read_text_csv(spark, file, None)
            missing = [code for code in ranges[place].measures if code not in header.columns]
            if missing:
                raise ValueError(f"{file} lacks mapped columns: {', '.join(missing)}")
            out = out.unionByName(
                header.select(
                    F.col("_metadata.file_name").alias("source_file"),
                    *identity,
                    *[F.col(code).alias(name) for code, name in ranges[place].measures.items()],
                ),
                allowMissingColumns=True,
            )
    return out, skipped
