"""Statistics, ranks and row selection on rows built here."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from countyflow.operators import (
    add_approximate_desc_ranks,
    add_desc_average_ranks,
    add_group_zscores,
    add_guarded_zscores,
    add_minmax,
    add_standardized,
    first_middle_last,
    keep_latest,
    keep_latest_of_few,
    quantile_sketches,
)
from countyflow.plans.panels import school_double_count_audit, school_roster_latest, school_size_bands


def values_df(spark, values, group="g"):
    return spark.createDataFrame([(i, group, v) for i, v in enumerate(values)], "id int, grp string, x double")


def col_by_id(df, c):
    return [r[c] for r in df.orderBy("id").collect()]


def test_group_zscores(spark):
    assert col_by_id(add_group_zscores(values_df(spark, [1.0, 2.0, 3.0]), ["x"], by=["grp"]), "x_z_score") == [-1.0, 0.0, 1.0]
    assert col_by_id(add_group_zscores(values_df(spark, [5.0, 5.0, None]), ["x"], by=["grp"]), "x_z_score") == [None] * 3
    assert col_by_id(add_group_zscores(values_df(spark, [5.0]), ["x"], by=["grp"]), "x_z_score") == [None]


def test_guarded_zscores(spark):
    assert col_by_id(add_guarded_zscores(values_df(spark, [1.0, 2.0, 3.0]), ["x"], by=["grp"]), "z_x") == [-1.0, 0.0, 1.0]
    assert col_by_id(add_guarded_zscores(values_df(spark, [5.0, 5.0, None]), ["x"], by=["grp"]), "z_x") == [0.0] * 3
    assert col_by_id(add_guarded_zscores(values_df(spark, [5.0, None]), ["x"], by=["grp"]), "z_x") == [None, None]


def test_standardized_uses_population_std(spark):
    out = col_by_id(add_standardized(values_df(spark, [1.0, 2.0, 3.0]), ["x"]), "x")
    assert out == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)
    assert col_by_id(add_standardized(values_df(spark, [5.0, 5.0, None]), ["x"]), "x") == [0.0, 0.0, None]


def test_minmax_inverted(spark):
    assert col_by_id(add_minmax(values_df(spark, [10.0, 20.0, 30.0]), ["x"], inverted=["x"]), "x") == [1.0, 0.5, 0.0]
    assert col_by_id(add_minmax(values_df(spark, [4.0, 4.0, None]), ["x"]), "x") == [0.0, 0.0, None]


def brute_ranks(values):
    present = [v for v in values if v is not None]
    out = []
    for v in values:
        if v is None:
            out.append(None)
        else:
            larger = sum(1 for w in present if w > v)
            equal = sum(1 for w in present if w == v)
            out.append(1 + larger + (equal - 1) / 2)
    return out


def test_desc_average_ranks_example(spark):
    df = values_df(spark, [9.0, 7.0, 7.0, 1.0, None])
    assert col_by_id(add_desc_average_ranks(df, ["x"], ["r"]), "r") == [1.0, 2.5, 2.5, 4.0, None]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-5, 5).map(float)), min_size=1, max_size=40), st.integers(1, 5))
def test_desc_average_ranks_match_brute_force(spark, values, buckets):
    df = values_df(spark, values)
    out = add_desc_average_ranks(df, ["x"], ["r"], buckets=buckets)
    assert col_by_id(out, "r") == brute_ranks(values)


def test_several_columns_rank_in_one_pass(spark):
    rows = [(i, float(i % 7), None if i % 3 else float(i % 4), None) for i in range(60)]
    df = spark.createDataFrame(rows, "id long, x double, y double, z double")
    out = add_desc_average_ranks(df, ["x", "y", "z"], ["rx", "ry", "rz"], key=["id"])
    assert col_by_id(out, "rx") == brute_ranks([r[1] for r in rows])
    assert col_by_id(out, "ry") == brute_ranks([r[2] for r in rows])
    assert col_by_id(out, "rz") == [None] * 60
    assert add_desc_average_ranks(df.limit(0), ["x", "y"], ["rx", "ry"], key=["id"]).count() == 0


def test_ranks_from_sketches_of_parts(spark):
    rng = random.Random(11)
    values = [None if rng.random() < 0.1 else 0.5 if rng.random() < 0.2 else rng.random() ** 4 for _ in range(6000)]
    df = spark.createDataFrame([(i, v, i % 9, None) for i, v in enumerate(values)], "id long, x double, part int, none double")
    sketches = quantile_sketches(df, ["x", "none"], ["part"])
    assert sketches.count() == 9
    out = add_approximate_desc_ranks(df, ["x", "none"], ["r", "rn"], sketches)
    exact, n = brute_ranks([v if v is None else round(v, 9) for v in values]), sum(v is not None for v in values)
    assert all((a is None) == (e is None) and (a is None or abs(a - e) <= 0.01 * n) for a, e in zip(col_by_id(out, "r"), exact))
    assert set(col_by_id(out, "rn")) == {None}


def test_approximate_ranks_within_one_percent(spark):
    rng = random.Random(7)
    # A third of the rows share one value; the rest are spread with ties.
    values = [50.0] * 1000 + [float(rng.randint(0, 400)) for _ in range(1900)] + [None] * 100
    rng.shuffle(values)
    df = values_df(spark, values)
    got = col_by_id(add_approximate_desc_ranks(df, ["x"], ["r"]), "r")
    exact = brute_ranks(values)
    n = sum(v is not None for v in values)
    for v, a, e in zip(values, got, exact):
        if v is None:
            assert a is None
        else:
            assert abs(a - e) <= 0.01 * n and 1 <= a <= n
    by_value = {}
    for v, a in zip(values, got):
        if v is not None:
            by_value.setdefault(v, set()).add(a)
    assert all(len(s) == 1 for s in by_value.values())
    ordered = sorted((v, next(iter(s))) for v, s in by_value.items())
    assert all(r1 >= r2 for (_, r1), (_, r2) in zip(ordered, ordered[1:]))


def test_keep_latest_picks_greatest_order(spark):
    df = spark.createDataFrame(
        [("a", "f1", 1, "old"), ("a", "f2", 1, "new"), ("a", "f2", 1, "new"), ("b", "f1", 3, "x")],
        "k string, src string, row int, v string",
    )
    out = {r.k: r.v for r in keep_latest(df, ["k"], ["src", "row"]).collect()}
    assert out == {"a": "new", "b": "x"}


def test_first_middle_last(spark):
    years = [2010, 2011, 2012, 2013]
    df = spark.createDataFrame([("c", y) for y in years] + [("d", 2020), ("d", 2021)], "k string, year int")
    out = sorted((r.k, r.year) for r in first_middle_last(df, "k", "year").collect())
    assert out == [("c", 2010), ("c", 2012), ("c", 2013), ("d", 2020), ("d", 2021)]


def test_pick_most_complete_row(spark):
    from countyflow.operators import pick_most_complete_row

    df = spark.createDataFrame(
        [("a", 1, None, 3.0), ("a", 2, 2.0, 3.0), ("a", 3, 2.0, 4.0), ("b", 1, None, None)],
        "k string, seq int, x double, y double",
    )
    out = {r.k: r.seq for r in pick_most_complete_row(df, ["k"], ["seq"]).collect()}
    assert out == {"a": 2, "b": 1}


def test_filter_by_keys_accepts_codes_and_frames(spark):
    from countyflow.operators import filter_by_keys

    df = spark.createDataFrame([("01001",), ("06075",), ("36029",)], "county_fips string")
    assert [r[0] for r in filter_by_keys(df, 1001).collect()] == ["01001"]
    assert sorted(r[0] for r in filter_by_keys(df, ["36029", 6075]).collect()) == ["06075", "36029"]
    keys = spark.createDataFrame([("36029",), ("36029",), ("99999",)], "county_fips string")
    assert [r[0] for r in filter_by_keys(df, keys).collect()] == ["36029"]
    assert filter_by_keys(df, None).count() == 3


def brute_z(values):
    import numpy as np

    present = [v for v in values if v is not None]
    if len(present) < 2 or min(present) == max(present):
        return [None] * len(values)
    mean = sum(present) / len(present)
    sd = (sum((v - mean) ** 2 for v in present) / (len(present) - 1)) ** 0.5
    return [None if v is None else float(np.round((v - mean) / sd, 4)) for v in values]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-50, 50).map(float)), min_size=1, max_size=30))
def test_group_zscores_match_brute_force(spark, values):
    out = col_by_id(add_group_zscores(values_df(spark, values), ["x"], by=["grp"]), "x_z_score")
    want = brute_z(values)
    assert [a is None for a in out] == [b is None for b in want]
    assert all(a is None or abs(a - b) <= 1.01e-4 for a, b in zip(out, want))


def _latest_by_hand(rows):
    """The greatest (at, name) of each key; NULL is lowest."""
    best = {}
    for k, at, name, v in rows:
        rank = (at, name is not None, name or "")
        if k not in best or rank > best[k][0]:
            best[k] = (rank, (k, at, name, v))
    return sorted(row for _, row in best.values())


@pytest.mark.parametrize("often", [1, 20, 100_000])
def test_keep_latest_of_few_whatever_counts_as_often(spark, often):
    chance = random.Random(3)
    names = [None, "", "a", "B", "é"]
    rows = [(7 if i % 3 == 0 else chance.randrange(200), chance.randrange(4), chance.choice(names)) for i in range(900)]
    rows = [(k, at, name, f"{k}-{at}-{name}") for k, at, name in rows]
    df = spark.createDataFrame(rows, "k long, at int, name string, v string").repartition(5)
    found = keep_latest_of_few(df, "k", ["at", "name"], often)
    assert found.columns == df.columns
    assert sorted(map(tuple, found.collect())) == _latest_by_hand(rows)


def test_roster_rows_are_shuffled_once_and_unsorted(spark):
    columns = "school_name agency_name county_name state grades students teachers source_file landed_at".split()
    roster = spark.range(100).select(F.col("id").alias("school_id"), *[F.col("id").cast("string").alias(c) for c in columns])
    plan = school_roster_latest(roster)._jdf.queryExecution().executedPlan().toString()
    before_shuffle = plan.split("REPARTITION_BY_COL")[1].split("Range (")[0]
    assert "Sort" not in before_shuffle and "Aggregate" not in before_shuffle.split("BroadcastExchange")[0]


def _columns_scanned(spark, folder, report):
    """The roster columns that a report reads from a stored table."""
    columns = "school_name agency_name county_name state grades students teachers source_file landed_at".split()
    spark.range(9).select(F.col("id").alias("school_id"), *[F.col("id").cast("string").alias(c) for c in columns]).write.parquet(folder)
    counties = spark.createDataFrame([("01001", 2023, "01", "001", "A County, Alabama", 5)], "county_fips string, year int, state string, county string, name string, population long")
    plan = report(spark.read.parquet(folder), counties)._jdf.queryExecution().executedPlan().toString()
    return {c for c in columns if f"{c}#" in plan}


def test_size_bands_leave_out_columns_that_decide_nothing(spark, tmp_path):
    scanned = _columns_scanned(spark, str(tmp_path / "roster"), school_size_bands)
    assert "school_name" in scanned and not scanned & {"teachers", "source_file"}


def test_double_count_audit_leaves_out_columns_that_decide_nothing(spark, tmp_path):
    scanned = _columns_scanned(spark, str(tmp_path / "roster"), school_double_count_audit)
    assert {"school_name", "teachers"} <= scanned and "source_file" not in scanned
