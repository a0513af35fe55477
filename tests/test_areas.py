"""Needs against thresholds, areas above the county and repaired place names, on rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from countyflow import jobs
from countyflow.plans import areas


def test_needs_are_the_least_that_suffice(spark):
    columns = "county_fips string, scenario string, public_school_students double, occupied_housing_units double, total_labor_force double, " \
        "public_school_teachers double, total_housing_units double, total_employed_population double"
    rows = [
        ("a", "original", 1700.0, 960.0, 1000.0, 100.0, 1000.0, 950.0),
        ("a", "s5b", 1600.0, 950.0, 1000.0, 999.0, 9.0, 9.0),
        ("a", "s5c", None, 4750.0, 25.0, None, None, None),
        ("b", "original", 16.0, 19.0, 100.0, 0.0, 20.0, 96.0),
        ("c", "s3", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0),
    ]
    found = {tuple(r)[:2]: tuple(r)[2:] for r in areas.capacity_needs(spark.createDataFrame(rows, columns)).collect()}
    assert found == {
        ("a", "original"): (7, 11, 10), ("a", "s5b"): (0, 0, 10), ("a", "s5c"): (None, 4000, 0),
        ("b", "original"): (1, 0, 0), ("c", "s3"): (None, None, None),
    }


def test_states_add_up_to_the_nation(spark, tiny):
    rows = jobs.area_indicators(spark, tiny).where("level IN ('nation', 'state')").groupBy("year", "level").agg(
        *[F.sum(c).alias(c) for c in ("counties", "population", *areas.AREA_MEASURES)]
    )
    by_year = {}
    for r in rows.collect():
        by_year.setdefault(r.year, {})[r.level] = tuple(r)[2:]
    assert by_year and all(v["nation"] == pytest.approx(v["state"]) for v in by_year.values())


def test_place_names_are_repaired(spark):
    panel = spark.createDataFrame(
        [("01001", 2010, "01", "Ash County, Alabama"), ("01001", 2020, "01", "New Ash County, Alabama"), ("01003", 2020, "01", "Elm County, Alabama"),
         ("01005", 2011, "01", "Elm County, Alabama"), ("04001", 2020, "04", "Co\u00f1a County, Arizona")],
        "county_fips string, year int, state string, name string",
    )
    schools = spark.createDataFrame(
        [("AL", " ash  CO.", 3), ("AL", "elm county", 1), ("AL", None, 2), ("ZZ", "Ash County", 1), ("AZ", "Cona County", 1), ("AZ", "CO\u00d1A co", 4)],
        "state string, county_name string, rows long",
    )
    receiver = spark.createDataFrame([("New Ash County, AL",), ("new ash co, AL",), ("new ash co, AL",), ("Nowhere",), ("X, DC",)], "county string")
    matched = spark.createDataFrame([("01", "New Ash County")], "code string, county_name string")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in areas.place_name_repair(schools, receiver, matched, panel).collect()}
    assert found == {
        ("school_roster", "AL", " ash  CO."): (3, "found", "01001"),
        ("school_roster", "AL", "elm county"): (1, "ambiguous", None),
        ("school_roster", "AL", None): (2, "not_found", None),
        ("school_roster", "ZZ", "Ash County"): (1, "not_found", None),
        ("school_roster", "AZ", "Cona County"): (1, "not_found", None),
        ("school_roster", "AZ", "CO\u00d1A co"): (4, "found", "04001"),
        ("receiver_places", "AL", "new ash co"): (2, "found", "01001"),
        ("receiver_places", None, "Nowhere"): (1, "not_found", None),
    }
