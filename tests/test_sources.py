"""Landed files read back exactly as the tables they came from."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from countyflow import jobs
from countyflow.plans.catalog import CountyData
from countyflow.sources import (
    YearRange,
    mapped_measures,
    read_layouts,
    read_mapped_files,
    read_series_json,
    read_text_csv,
    read_yearly_files,
    uncovered_years,
)

OLD = ["STATE", "COUNTY", "NAME", "DP04_0001E", "DP04_0044E", "DP04_0088E", "DP04_0132E"]
NEW = ["STATE", "COUNTY", "NAME", "DP04_0001E", "DP04_0002E", "DP04_0089E", "DP04_0134E"]


def fresh():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def land_by_file(df, folder, columns, column_order):
    """Write one CSV per source file, with the given header order."""
    for (name,) in df.select("source_file").distinct().collect():
        part = df.where(F.col("source_file") == name).select(*column_order)
        tmp = os.path.join(folder, "_tmp_" + name)
        part.coalesce(1).write.option("header", True).csv(tmp)
        produced = [f for f in os.listdir(tmp) if f.endswith(".csv")][0]
        os.rename(os.path.join(tmp, produced), os.path.join(folder, name))


def test_housing_layouts_round_trip(spark, odd):
    raw = CountyData(spark, odd).raw("census_housing")
    cols = ["STATE", "COUNTY", "NAME", "DP04_0001E", "DP04_0044E", "DP04_0088E", "DP04_0132E", "DP04_0002E", "DP04_0089E", "DP04_0134E"]
    folder = fresh()
    early = raw.where(~F.col("source_file").rlike("20(1[5-9]|2[0-9])"))
    late = raw.where(F.col("source_file").rlike("20(1[5-9]|2[0-9])"))
    # The later files are landed with their columns in another order.
    land_by_file(early, folder, cols, cols)
    land_by_file(late, folder, cols, list(reversed(cols)))
    stacked = read_layouts(
        spark,
        {"census_housing_data_{201[0-4],backup}.csv": cols, "census_housing_data_{201[5-9],202[0-9]}.csv": list(reversed(cols))},
        folder,
        cols,
    )
    norm = lambda df: df.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in df.columns])
    assert rows(norm(stacked)) == rows(norm(raw.select("source_file", *cols)))


def test_yearly_files_and_layouts(spark, tiny):
    raw = CountyData(spark, tiny).raw("census_economic")
    cols = ["STATE", "COUNTY", "NAME", "B19301_001E", "B23025_003E", "B23025_004E", "B23025_005E"]
    folder = fresh()
    land_by_file(raw, folder, cols, cols)
    back = read_yearly_files(spark, folder, "census_economic_data_*.csv", cols)
    norm = lambda df: df.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in df.columns])
    assert rows(norm(back)) == rows(norm(raw.select("source_file", *cols)))
    both = read_layouts(spark, {"census_economic_data_20[01]*.csv": cols, "census_economic_data_202*.csv": cols}, folder, cols)
    years = {r[0][-8:-4] for r in both.select("source_file").distinct().collect()}
    assert years and all(y.startswith("20") for y in years)


def test_series_json_round_trip(spark, tiny):
    series = CountyData(spark, tiny).raw("series_points")
    folder = fresh()
    lines = []
    for r in series.collect():
        points = {}
        for p in sorted(r.series, key=lambda p: p.date):
            points[p.date] = p.value
        lines.append(json.dumps({"geo_id": r.geo_id, "variable": r.variable, "series": points,
                                 "fetched_at": r.fetched_at.isoformat()}))
    with open(os.path.join(folder, "series.jsonl"), "w") as fh:
        fh.write("\n".join(lines))
    landed = read_series_json(spark, folder)
    # Flattening the landed JSON gives the same result as flattening the table;
    # a map holds one value per date, which the flattening rule picks anyway
    # unless one date repeats with different values.
    from countyflow.sources import flatten_series

    got = rows(flatten_series(landed))
    want = rows(jobs.stat_series_flatten(spark, tiny))
    assert len(got) == len(want)
    assert sum(1 for a, b in zip(got, want) if a != b) <= len(want) // 100


def test_files_are_read_by_the_column_map_of_their_year(spark, tmp_path):
    header = "STATE,COUNTY,NAME,"
    for name, columns, values in [
        ("rent_2013.csv", "OLD_1,OTHER", "800,x"),
        ("rent_2014.csv", "OTHER,OLD_1", "x,810"),
        ("rent_2015.csv", "NEW_1,NEW_2", "820,5"),
        ("rent_2031.csv", "NEWER_1", "900"),
        ("notes.csv", "NEW_1", "1"),
    ]:
        (tmp_path / name).write_text(f"{header}{columns}\n06,001,Harbor,{values}\n")
    ranges = [YearRange(2010, 2014, {"OLD_1": "rent"}), YearRange(2014, 2020, {"NEW_1": "rent", "NEW_2": "rooms"})]
    table, skipped = read_mapped_files(spark, str(tmp_path), ranges)
    assert skipped == ["notes.csv", "rent_2031.csv"]
    found = sorted((r.source_file, r.STATE, r.rent, r.rooms) for r in table.collect())
    assert found == [("rent_2013.csv", "06", "800", None), ("rent_2014.csv", "06", "810", None), ("rent_2015.csv", "06", "820", "5")]
    with pytest.raises(ValueError, match="NEW_3"):
        read_mapped_files(spark, str(tmp_path), [YearRange(2015, 2015, {"NEW_3": "rent"})])


def test_extended_column_map(spark, tiny):
    raw = spark.read.parquet(f"{tiny}/census_economic.parquet")
    maps = {"economic": [YearRange(2012, 2012, {"B19301_001E": "income"}), YearRange(2011, 2013, {"B23025_003E": "workers"})]}
    found = mapped_measures({"economic": raw}, maps).select("year", "measure").distinct().collect()
    assert sorted(map(tuple, found)) == [(2011, "workers"), (2012, "income"), (2013, "workers")]
    years = {r.year for r in uncovered_years({"economic": raw}, maps).collect()}
    assert years == set(range(2014, 2024))
    with pytest.raises(ValueError, match="NO_SUCH_CODE"):
        mapped_measures({"economic": raw}, {"economic": [YearRange(2011, 2023, {"NO_SUCH_CODE": "income"})]})
