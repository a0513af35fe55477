"""Column expressions on small rows built here, odd values included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from countyflow.functions import (
    band_index,
    fips_code,
    normalize_county_codes,
    parse_census_number,
    parse_plain_unsigned,
    risk_level,
    round_half_even,
    row_mean,
    series_state,
    split_place_name,
    weighted_sum,
    year_from_text,
    z_rating,
)


def one_col(spark, values, dtype, expr):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_fips_code_pads_and_keeps_long_codes(spark):
    df = spark.createDataFrame([("1", "1"), ("06", "075"), ("123", "4"), (None, "1")], "s string, c string")
    assert [r[0] for r in df.select(fips_code("s", "c")).collect()] == ["01001", "06075", "123004", None]


def test_series_state_and_year_from_text(spark):
    assert one_col(spark, ["JTS000000360000000JOL"], "string", series_state) == ["36"]
    years = one_col(spark, ["census_x_2015.csv", "backup.csv", "a12345b", None], "string", year_from_text)
    assert years == [2015, None, 1234, None]


def test_parse_census_number(spark):
    raw = ["12", "12.0", ".", "1,200", "NaN", " 7 ", "-666666666", "(X)", "", None, "N/A", "+3.5", ".5", "1e5"]
    assert one_col(spark, raw, "string", parse_census_number) == [
        12.0, 12.0, None, None, None, 7.0, -666666666.0, None, None, None, None, 3.5, 0.5, None,
    ]


def test_parse_plain_unsigned_defaults_junk_to_zero(spark):
    raw = ["17.5", "†", "–", "‡", "", "N/A", "1,204", "n<10", "12.0", None, "-3"]
    out = one_col(spark, raw, "string", lambda c: parse_plain_unsigned(c, 0.0))
    assert out == [17.5, 0, 0, 0, 0, 0, 0, 0, 12.0, 0, 0]


def test_round_half_even(spark):
    assert one_col(spark, [2.5, 3.5, -0.5, 0.125], "double", lambda c: round_half_even(c)) == [2.0, 4.0, 0.0, 0.0]
    assert one_col(spark, [0.125, 0.375], "double", lambda c: round_half_even(c, 2)) == [0.12, 0.38]
    # No negative zero after rounding.
    assert str(one_col(spark, [-0.4], "double", lambda c: round_half_even(c))[0]) == "0.0"


def test_risk_level_is_right_closed(spark):
    out = one_col(spark, [0.0, 20.0, 20.01, 40.0, 60.5, 80.0, 100.0, 101.0, -1.0, None], "double", risk_level)
    assert out == ["Very Low", "Very Low", "Low", "Low", "High", "High", "Very High", None, None, None]


def test_band_index_is_left_closed(spark):
    assert one_col(spark, [0.0, 20.0, 100.0, None, 101.0, 19.99], "double", band_index) == [0, 1, 4, None, None, 0]


def test_z_rating_ladder(spark):
    out = one_col(spark, [1.5, 0.5, 0.0, -0.5, -1.5, None, 2.0], "double", z_rating)
    assert out == ["Good", "Average", "Average", "Below Average", "Poor", "N/A", "Excellent"]
    assert one_col(spark, [1.6, None], "double", lambda c: z_rating(c, inverse=True)) == ["Poor", "N/A"]


def test_split_place_name(spark):
    df = spark.createDataFrame([("Erie County, NY",), ("No comma",), ("A, B, C",)], "x string")
    name, rest = split_place_name("x")
    assert [tuple(r) for r in df.select(name, rest).collect()] == [
        ("Erie County", "NY"), ("No comma", None), ("A", "B, C"),
    ]


def test_row_mean_and_weighted_sum(spark):
    df = spark.createDataFrame([(1.0, None, 3.0), (None, None, None)], "a double, b double, c double")
    assert [r[0] for r in df.select(row_mean(["a", "b", "c"])).collect()] == [2.0, None]
    out = df.select(weighted_sum([(0.5, "a"), (2.0, "c")]), weighted_sum([(1.0, "a"), (1.0, "b")])).collect()
    assert tuple(out[0]) == (6.5, None)


def test_normalize_county_codes():
    assert normalize_county_codes(None) is None
    assert normalize_county_codes(1001) == ["01001"]
    assert normalize_county_codes(["36029", 6075]) == ["36029", "06075"]
    with pytest.raises(TypeError):
        normalize_county_codes([True])


def test_labels_and_dates(spark):
    from countyflow.functions import percent_label, thousands_label, title_label, year_start

    df = spark.createDataFrame([(4.25, 1234567, "socioeconomic_index_economy_focused", 2015)], "p double, n long, name string, y int")
    row = df.select(
        percent_label("p"), thousands_label("n"), title_label("name", "socioeconomic_index_"), year_start("y")
    ).collect()[0]
    assert row[0] == "4.2%" and row[1] == "1,234,567" and row[2] == "Economy Focused"
    assert str(row[3]) == "2015-01-01"
