"""Allocation, projection and capacity rules on rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from countyflow.config import JOB_OPENING_COLUMNS, MONTHS
from countyflow.plans import panels, projection, reports

PANEL = "county_fips string, year int, state string, county string, name string, population bigint"


def pop_rows(spark, rows):
    return spark.createDataFrame(rows, PANEL)


def test_job_openings_allocated_by_share(spark):
    pop = pop_rows(spark, [
        ("01001", 2020, "01", "001", "A County, Alabama", 100),
        ("01003", 2020, "01", "003", "B County, Alabama", 300),
        ("04001", 2020, "04", "001", "C County, Arizona", 50),
        ("01001", 2019, "01", "001", "A County, Alabama", 100),
    ])
    jobs = spark.createDataFrame([("01", 2020, *([2.0] * 12))], "state string, year int, " + ", ".join(f"{m} double" for m in MONTHS))
    out = {(r.county_fips, r.year): r for r in panels.county_job_openings(jobs, pop).collect()}
    assert out[("01001", 2020)].job_opening_jan == 500
    assert out[("01003", 2020)].job_opening_jan == 1500
    # A state without a row that year gets zeros; a year missing from the jobs gets no rows.
    assert all(out[("04001", 2020)][c] == 0 for c in JOB_OPENING_COLUMNS)
    assert ("01001", 2019) not in out


def test_crime_rounds_half_to_even(spark):
    pop = pop_rows(spark, [
        ("01001", 2015, "01", "001", "A County, Alabama", 10),
        ("01003", 2015, "01", "003", "B County, Alabama", 10),
    ])
    # Made-up series rows for the test.
    series = spark.createDataFrame(
        [("geoId/01", "Count_CriminalActivities_CombinedCrime", [("2015", 5.0)], None)],
        "geo_id string, variable string, series array<struct<date:string, value:double>>, fetched_at timestamp",
    )
    out = sorted(r.criminal_activities for r in panels.county_crime_panel(series, pop).collect())
    assert out == [2, 2]


def test_public_school_sums_round_then_divide(spark):
    pop = pop_rows(spark, [
        ("06001", 2023, "06", "001", "Harbor County, California", 1000),
        ("06003", 2023, "06", "003", "Empty County, California", 10),
    ])
    # Made-up roster rows: junk counts, a state outside the panel, a NULL county name.
    roster = spark.createDataFrame(
        [
            ("Harbor County", "CA", "100", "4.5"),
            ("Harbor County", "CA", "†", "2.0"),
            ("Empty County", "CA", "30", "n<10"),
            ("Harbor County", "AK", "5", "1"),
            (None, "CA", "5", "1"),
        ],
        "county_name string, state string, students string, teachers string",
    )
    out = {r.county_fips: r for r in panels.public_school_panel(roster, pop).collect()}
    assert (out["06001"].public_school_students, out["06001"].public_school_teachers) == (100, 6)
    assert out["06001"].student_teacher_ratio == pytest.approx(16.666667, abs=1e-6)
    assert out["06003"].student_teacher_ratio is None


def test_regional_projection_matches_published_arithmetic(spark):
    got = {(r.climate_region, r.scenario): r.projection for r in projection.regional_projection(spark).collect()}
    expected = {
        "Northeast": (45702633, 55114153, 57622671, 60131189, 65148225),
        "Midwest": (51635186, 78111953, 76317538, 74523124, 70934295),
        "South": (169297496, 152085767, 145951799, 139817832, 127549898),
        "West": (50243600, 32152974, 34515009, 36877044, 41601115),
        "California": (49328082, 48742151, 51799980, 54857808, 60973465),
    }
    for region, values in expected.items():
        for s, v in zip(["s1", "s3", "s5a", "s5b", "s5c"], values):
            assert got[(region, s)] == v, (region, s)


def test_quarter_of_a_region_and_dropped_counties(spark):
    regions = spark.createDataFrame(
        [(f"3600{i}", "36", f"C{i}", 1000, "New York", "Northeast") for i in range(4)]
        + [("99001", "99", "X", 5, None, None), ("36009", "36", "Y", None, "New York", "Northeast")],
        "county_fips string, state_fips string, county_name string, population_2010 bigint, state_name string, climate_region string",
    )
    out = {r.county_fips: r for r in projection.county_population_projection(regions, projection.regional_projection(spark)).collect()}
    assert set(out) == {f"3600{i}" for i in range(4)}
    assert out["36000"].population_2065_s3 == 13778538
    assert out["36000"].population_2065_s5c == 16287056
    assert out["36000"].percentage_of_regional_population == 0.25


def capacity_rows(spark, scenario):
    base = spark.createDataFrame(
        [("01001", 2023, "01", "001", "A", 1000.0, 1600.0, 100.0, 10.0, 10.0, 10.0, 960.0, 1000.0, 1000.0, 950.0, *([1.0] * 12))],
        "county_fips string, year int, state string, county string, name string, "
        + ", ".join(f"{c} double" for c in projection.INDICATOR_BASE_ORDER),
    )
    growth = spark.createDataFrame([("01001", s, 1000, 10.0) for s in ["s3", "s5a", "s5b", "s5c"]],
                                   "county_fips string, scenario string, population_2023 bigint, growth_pct double")
    metrics = projection.capacity_metrics(projection.projected_indicators(base, growth))
    return metrics, metrics.where(F.col("scenario") == scenario).collect()[0]


def test_capacity_example(spark):
    metrics, row = capacity_rows(spark, "s5b")
    assert row.student_teacher_ratio == pytest.approx(17.6)
    assert row.available_housing_units == -45
    assert row.unemployment_rate == pytest.approx(12.727273, abs=1e-6)
    assert metrics.count() == 5
    original = metrics.where("scenario = 'original'").collect()[0]
    assert original.unemployment_rate == pytest.approx(4.0)


def test_recommendations_example(spark):
    metrics, _ = capacity_rows(spark, "s5b")
    recs = reports.policy_recommendations(metrics).collect()
    got = {(r.scenario, r.category): (r.trigger, r.value) for r in recs}
    assert got[("s5b", "housing")][0] == "no_vacancy"
    assert got[("s5b", "housing")][1] == pytest.approx(-4.5)
    assert got[("s5b", "employment")][0] == "high_unemployment"
    assert got[("s5b", "education")][0] == "high_student_teacher_ratio"
    assert not [r for r in recs if r.scenario == "s5a"]
    assert len([r for r in recs if r.scenario == "s5b"]) == 3


def test_truncation_law_and_five_rows_per_county(spark, sample):
    from countyflow import jobs

    for r in jobs.projection_truncation_audit(spark, sample).collect():
        assert 0 <= r.shortfall < max(r.counties, 1) + 1
    counts = jobs.projected_indicators(spark, sample).groupBy("county_fips").count()
    assert counts.where("count != 5").count() == 0


def test_rank_sums(spark, sample):
    from countyflow import jobs

    df = jobs.socioeconomic_rankings(spark, sample)
    for c in ["socioeconomic_index_balanced", "socioeconomic_index_safety_focused"]:
        n, total = df.where(F.col(c).isNotNull()).agg(F.count("*"), F.sum(f"{c}_rank")).collect()[0]
        assert total == pytest.approx(n * (n + 1) / 2)


def test_approximate_rankings_close_to_exact(spark, sample):
    from countyflow import jobs

    exact = jobs.socioeconomic_rankings(spark, sample)
    approx = jobs.approximate_index_rankings(spark, sample)
    c = "socioeconomic_index_balanced_rank"
    joined = exact.select("county_fips", "year", F.col(c).alias("e")).join(
        approx.select("county_fips", "year", F.col(c).alias("a")), ["county_fips", "year"]
    )
    n = exact.where(F.col(c).isNotNull()).count()
    worst = joined.agg(F.max(F.abs(F.col("e") - F.col("a")))).collect()[0][0]
    assert worst <= 0.01 * n


def test_regional_shares_sum_to_one(spark, sample):
    from countyflow import jobs

    sums = jobs.county_population_projection(spark, sample).groupBy("climate_region").agg(
        F.sum("percentage_of_regional_population").alias("total")
    ).collect()
    assert len(sums) == 5
    for r in sums:
        assert r.total == pytest.approx(1.0, abs=1e-9)


def test_unmatched_school_group_reasons(spark):
    pop = pop_rows(spark, [("06001", 2023, "06", "001", "Harbor County, California", 1000)])
    # Made-up roster rows: a known county, a county name with trailing space,
    # a NULL county name and a postal code outside the contiguous states.
    roster = spark.createDataFrame(
        [
            ("Harbor County", "CA", "1", "1"),
            ("Harbor County", "CA", "2", "1"),
            ("Harbor County ", "CA", "1", "1"),
            (None, "CA", "1", "1"),
            ("Harbor County", "AK", "1", "1"),
            (None, "PR", "1", "1"),
        ],
        "county_name string, state string, students string, teachers string",
    )
    got = {(r.state, r.county_name): (r.rows, r.reason) for r in panels.unmatched_school_groups(roster, pop).collect()}
    assert got == {
        ("CA", "Harbor County "): (1, "no_match"),
        ("CA", None): (1, "no_county_name"),
        ("AK", "Harbor County"): (1, "unknown_state"),
        ("PR", None): (1, "unknown_state"),
    }


def test_report_edges(spark):
    housing = spark.createDataFrame(
        [("a", 2020, 0.0, 0.0, 1000.0), ("b", 2020, None, 5.0, 1250.0), ("c", 2020, 100.0, 92.0, 500.0)],
        "county_fips string, year int, total_housing_units double, occupied_housing_units double, median_gross_rent double",
    )
    vac = {r.county_fips: (r.vacancy_rate, r.high_vacancy) for r in reports.vacancy_trend(housing).collect()}
    assert vac == {"a": (0.0, False), "b": (0.0, False), "c": (8.0, True)}
    econ = spark.createDataFrame([("a", 2020, 40000.0), ("b", 2020, 0.0), ("c", 2020, 20000.0)],
                                 "county_fips string, year int, median_income double")
    burden = {r.county_fips: (r.rent_burden_pct, r.over_30, r.over_50) for r in reports.rent_burden(housing, econ).collect()}
    assert burden == {"a": (30.0, False, False), "b": (None, None, None), "c": (30.0, False, False)}


def test_hazard_ranking_ties_and_nulls(spark):
    # Made-up hazard series for one county.
    series = spark.createDataFrame(
        [
            ("geoId/01001", "HazardRiskScore_Flood", [("2020", 50.0), ("2023", 60.0)], None),
            ("geoId/01001", "HazardRiskScore_Drought", [("2023", 60.0)], None),
            ("geoId/01001", "HazardRiskScore_Heat", [("2022", 90.0), ("2023", None)], None),
            ("geoId/01001", "HazardRiskScore_Fire", [("2023", 20.0)], None),
        ],
        "geo_id string, variable string, series array<struct<date:string, value:double>>, fetched_at timestamp",
    )
    got = [(r.hazard, r.score, r.rank, r.risk_level) for r in reports.hazard_ranking(series).orderBy("rank").collect()]
    assert got == [
        ("Drought", 60.0, 1, "Moderate"),
        ("Flood", 60.0, 2, "Moderate"),
        ("Fire", 20.0, 3, "Very Low"),
        ("Heat", None, 4, None),
    ]
