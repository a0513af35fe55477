"""County report analytics, computed for every county in one plan.

A single county's report is a filter on these tables; the filter is applied
after the statistics, never to their inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countyflow.config import (
    GROWTH_SCENARIOS,
    HAZARD_SCORE_PREFIX,
    PARTICIPATION_LINES,
    RENT_BURDEN_LINES,
    SCENARIO_LABELS,
    STUDENT_TEACHER_ALERT,
    UNEMPLOYMENT_ALERT,
    VACANCY_EXCESS,
    VACANCY_SHORTAGE,
    VACANCY_TREND_ALERT,
)
from countyflow.functions.numeric import band_index, ratio, risk_level, z_rating
from countyflow.plans.panels import DECADES
from countyflow.plans.projection import climate_region
from countyflow.sources.series import flatten_series

ATTAINMENT_LEVELS = ["bachelors_or_higher", "some_college", "high_school_graduate", "less_than_high_school"]


def rent_burden(housing: DataFrame, economic: DataFrame) -> DataFrame:
    """Yearly share of income spent on rent, against the 30 and 50 percent lines."""
    h = housing.select("county_fips", "year", "median_gross_rent")
    e = economic.select("county_fips", "year", "median_income")
    pct = ratio(F.col("median_gross_rent") * 12, "median_income") * 100
    lo, hi = RENT_BURDEN_LINES
    return h.join(e, ["county_fips", "year"]).select(
        "county_fips", "year", "median_gross_rent", "median_income",
        pct.alias("rent_burden_pct"), (pct > lo).alias("over_30"), (pct > hi).alias("over_50"),
    )


def vacancy_trend(housing: DataFrame) -> DataFrame:
    """Yearly vacant units and vacancy rate (0 when undefined), flagged above 7 percent."""
    vacant = F.col("total_housing_units") - F.col("occupied_housing_units")
    rate = F.coalesce(ratio(vacant, "total_housing_units") * 100, F.lit(0.0))
    return housing.select(
        "county_fips", "year", "total_housing_units", vacant.alias("vacant_units"),
        rate.alias("vacancy_rate"), (rate > VACANCY_TREND_ALERT).alias("high_vacancy"),
    )


def unemployment_trend(economic: DataFrame) -> DataFrame:
    """Yearly labor force, unemployed persons and rate, flagged above 4 percent."""
    return economic.select(
        "county_fips", "year", "total_labor_force", "unemployed_persons", "unemployment_rate",
        (F.col("unemployment_rate") > UNEMPLOYMENT_ALERT).alias("above_4"),
    )


def labor_participation(economic_panel: DataFrame) -> DataFrame:
    """Labor force as a share of population, against the 62 and 65 percent lines."""
    rate = ratio("total_labor_force", F.col("population").cast("double")) * 100
    lo, hi = PARTICIPATION_LINES
    return economic_panel.select(
        "county_fips", "year", "population", "total_labor_force", "total_employed_population",
        rate.alias("participation_rate"), (rate > lo).alias("above_62"), (rate > hi).alias("above_65"),
    )


def _attainment_long(education: DataFrame) -> DataFrame:
    pcts = [ratio(f"{lvl}_total", "total_population_25_64") * 100 for lvl in ATTAINMENT_LEVELS]
    rows = []
    running = None
    for lvl, p in zip(ATTAINMENT_LEVELS, pcts):
        running = p if running is None else running + p
        rows.append(F.struct(F.lit(lvl).alias("level"), p.alias("pct"), running.alias("cumulative_pct")))
    return education.select("county_fips", "year", F.inline(F.array(*rows)))


def education_attainment(education: DataFrame) -> DataFrame:
    """Yearly attainment shares of adults 25-64, with running totals from bachelor's down."""
    return _attainment_long(education)


def latest_attainment(education: DataFrame) -> DataFrame:
    """Attainment shares at each county's latest year."""
    latest = education.groupBy("county_fips").agg(F.max("year").alias("year"))
    return _attainment_long(education.join(latest, ["county_fips", "year"], "left_semi"))


def unemployment_by_education(education: DataFrame) -> DataFrame:
    """Unemployed share of everyone at each attainment level (not of its labor force)."""
    levels = ["less_than_high_school", "high_school_graduate", "some_college", "bachelors_or_higher"]
    return education.select(
        "county_fips", "year",
        *[(ratio(f"{lvl}_unemployed", f"{lvl}_total") * 100).alias(f"{lvl}_unemployed_pct") for lvl in levels],
    )


# ---------------------------------------------------------------- capacity reports


def _vacancy_pct(metrics: DataFrame):
    occ = ratio("occupied_housing_units", F.col("occupied_housing_units") + F.col("available_housing_units")) * 100
    return occ, F.lit(100.0) - occ


def housing_impact(metrics: DataFrame) -> DataFrame:
    """Projected occupancy and vacancy; shortage below 5, excess above 8, negative units."""
    occ, vac = _vacancy_pct(metrics)
    return metrics.select(
        "county_fips", "scenario", occ.alias("occupancy_pct"), vac.alias("vacancy_pct"),
        (vac < VACANCY_SHORTAGE).alias("shortage"), (vac > VACANCY_EXCESS).alias("excess"),
        (F.col("available_housing_units") < 0).alias("negative_available"),
    )


def employment_impact(metrics: DataFrame) -> DataFrame:
    """Scenarios whose projected unemployment exceeds 4 percent, and whether any does per county."""
    flagged = (F.lit(100.0) - F.col("total_employed_percentage")) > UNEMPLOYMENT_ALERT
    rows = metrics.select("county_fips", "scenario", "total_employed_percentage", flagged.alias("flagged"))
    # A county has five scenario rows, so this window is a small group per task.
    anyf = F.coalesce(F.bool_or("flagged").over(Window.partitionBy("county_fips")), F.lit(False))
    return rows.withColumn("any_flagged", anyf)


def education_impact(metrics: DataFrame) -> DataFrame:
    """Per county, the scenarios whose projected student-teacher ratio exceeds 16."""
    hit = F.when(F.col("student_teacher_ratio") > STUDENT_TEACHER_ALERT, F.col("scenario"))
    # At most five scenario names per county.
    return metrics.groupBy("county_fips").agg(
        F.array_join(F.sort_array(F.collect_list(hit)), ", ").alias("flagged_scenarios"),
        F.count(hit).alias("flagged_count"),
    )


def policy_recommendations(metrics: DataFrame, scenarios=("s5b", "s5c")) -> DataFrame:
    """One row per triggered category for the medium and high migration scenarios."""
    _, vac = _vacancy_pct(metrics)
    rows = metrics.where(F.lower("scenario").isin([s.lower() for s in scenarios])).withColumn("__vac", vac)
    u, r, v = F.col("unemployment_rate"), F.col("student_teacher_ratio"), F.col("__vac")
    housing_trigger = F.when(v <= 0, "no_vacancy").when(v < VACANCY_SHORTAGE, "low_vacancy").when(v > VACANCY_EXCESS, "high_vacancy")
    candidates = F.array(
        F.struct(F.lit("employment").alias("category"), F.when(u > UNEMPLOYMENT_ALERT, "high_unemployment").alias("trigger"), u.alias("value")),
        F.struct(F.lit("education").alias("category"), F.when(r > STUDENT_TEACHER_ALERT, "high_student_teacher_ratio").alias("trigger"), r.alias("value")),
        F.struct(F.lit("housing").alias("category"), housing_trigger.alias("trigger"), v.alias("value")),
    )
    fired = F.filter(candidates, lambda x: x["trigger"].isNotNull())
    return rows.select("county_fips", "scenario", F.inline(fired))


def state_stress_summary(metrics: DataFrame) -> DataFrame:
    """Per state and scenario, counts of counties flagged on each capacity line."""
    _, vac = _vacancy_pct(metrics)
    return metrics.groupBy(F.substring("county_fips", 1, 2).alias("state"), "scenario").agg(
        F.count(F.lit(1)).alias("counties"),
        F.count(F.when(F.col("unemployment_rate") > UNEMPLOYMENT_ALERT, 1)).alias("high_unemployment"),
        F.count(F.when(F.col("student_teacher_ratio") > STUDENT_TEACHER_ALERT, 1)).alias("crowded_classrooms"),
        F.count(F.when(vac < VACANCY_SHORTAGE, 1)).alias("shortage"),
        F.count(F.when(vac > VACANCY_EXCESS, 1)).alias("excess"),
    )


def county_ratings(metrics: DataFrame) -> DataFrame:
    """Education (inverse), Housing and Labor (inverse) ratings from the capacity z-scores."""
    cats = F.array(
        F.struct(F.lit("Education").alias("category"), F.col("z_student_teacher_ratio").alias("z"), z_rating("z_student_teacher_ratio", True).alias("rating")),
        F.struct(F.lit("Housing").alias("category"), F.col("z_available_housing_units").alias("z"), z_rating("z_available_housing_units").alias("rating")),
        F.struct(F.lit("Labor").alias("category"), F.col("z_unemployment_rate").alias("z"), z_rating("z_unemployment_rate", True).alias("rating")),
    )
    return metrics.select("county_fips", "scenario", F.inline(cats))


# ---------------------------------------------------------------- trajectories and hazards


def population_trajectory(history: DataFrame, projection: DataFrame) -> DataFrame:
    """Decade history followed by the 2065 value, per county and migration scenario."""
    joined = history.join(projection.select("county_fips", *[f"population_2065_{s}" for s in GROWTH_SCENARIOS]), "county_fips")
    points = F.array(
        *[F.struct(F.lit(y).alias("year"), F.col(str(y)).alias("population")) for y in DECADES]
    )
    per_scenario = F.array(
        *[
            F.struct(
                F.lit(s).alias("scenario"),
                F.lit(SCENARIO_LABELS[s]).alias("label"),
                F.concat(
                    F.filter(points, lambda p: p["population"].isNotNull()),
                    F.array(F.struct(F.lit(2065).alias("year"), F.col(f"population_2065_{s}").alias("population"))),
                ).alias("points"),
            )
            for s in GROWTH_SCENARIOS
        ]
    )
    rows = joined.select("county_fips", F.inline(per_scenario))
    return rows.select("county_fips", "scenario", "label", F.inline("points"))


def hazard_ranking(series_points: DataFrame) -> DataFrame:
    """Each county's hazards ranked by score (latest year), with risk levels."""
    pts = flatten_series(series_points, (2010, 2023), variable_prefix=HAZARD_SCORE_PREFIX).where(F.col("county").isNotNull())
    latest = pts.groupBy(
        F.concat("state", "county").alias("county_fips"),
        F.expr(f"substring(variable, {len(HAZARD_SCORE_PREFIX) + 1})").alias("hazard"),
    ).agg(F.max_by("value", "year").alias("score"))
    # A county has about a dozen hazards: a small window group.
    w = Window.partitionBy("county_fips").orderBy(F.col("score").desc_nulls_last(), F.col("hazard").asc())
    return latest.select("county_fips", "hazard", "score", F.row_number().over(w).alias("rank"), risk_level("score").alias("risk_level"))


def hazard_risk_bands(hazard_panel: DataFrame) -> DataFrame:
    """Named right-closed risk levels and left-closed numeric bands of each score."""
    return hazard_panel.select(
        "county_fips", "year", "fema_nri", risk_level("fema_nri").alias("risk_level"), band_index("fema_nri").alias("band")
    )


def population_at_risk(hazard_panel: DataFrame, state_dim: DataFrame) -> DataFrame:
    """People living at each hazard risk level, by year, for each climate region and for all of them together."""
    states = state_dim.select(F.col("state_fips").alias("state"), climate_region("state_name").alias("region"))
    rows = hazard_panel.join(states, "state", "left").select(
        F.explode(F.array_compact(F.array("region", F.lit("All")))).alias("climate_region"), "year", risk_level("fema_nri").alias("risk_level"), "population"
    )
    levels = rows.groupBy("climate_region", "year", "risk_level").agg(
        F.count("*").alias("counties"), F.coalesce(F.sum("population"), F.lit(0)).cast("long").alias("population")
    )
    # A region and year has six levels at most.
    total = F.sum("population").over(Window.partitionBy("climate_region", "year"))
    return levels.withColumn("population_pct", F.try_divide(F.col("population").cast("double"), total.cast("double")) * 100)


def county_report_card(
    county_dim: DataFrame,
    economic: DataFrame,
    housing: DataFrame,
    education: DataFrame,
    metrics: DataFrame,
    hazard: DataFrame,
    receiver: DataFrame,
    projection: DataFrame,
    centroids: DataFrame,
    scenario: str = "s5a",
) -> DataFrame:
    """One report row per county: latest trends, alerts, ratings, recommendations
    and map values, gathered in one plan.

    Each part is reduced to one row per county first (``max_by`` on the year,
    a partial aggregation), then the parts are joined on the county code.
    """
    def latest(df: DataFrame, cols: list[str]) -> DataFrame:
        return df.groupBy("county_fips").agg(
            F.max("year").alias("__y"), F.max_by(F.struct(*cols), "year").alias("__v")
        ).select("county_fips", *[F.col(f"__v.{c}").alias(c) for c in cols])

    unemp = latest(unemployment_trend(economic), ["unemployment_rate", "above_4"])
    burden = latest(rent_burden(housing, economic), ["rent_burden_pct", "over_30", "over_50"])
    vacancy = latest(vacancy_trend(housing), ["vacancy_rate", "high_vacancy"])
    attain = latest_attainment(education).where(F.col("level") == "bachelors_or_higher").select(
        "county_fips", F.col("year").alias("attainment_year"), F.col("pct").alias("bachelors_or_higher_pct")
    )
    ratings = county_ratings(metrics).where(F.col("scenario") == scenario).groupBy("county_fips").pivot(
        "category", ["Education", "Housing", "Labor"]
    ).agg(F.first("rating")).select(
        "county_fips",
        F.col("Education").alias("education_rating"),
        F.col("Housing").alias("housing_rating"),
        F.col("Labor").alias("labor_rating"),
    )
    recs = policy_recommendations(metrics).groupBy("county_fips").agg(F.count(F.lit(1)).alias("recommendations"))
    crowded = education_impact(metrics).select("county_fips", F.col("flagged_scenarios").alias("crowded_classroom_scenarios"))
    risk = latest(hazard, ["fema_nri"]).withColumn("risk_level", risk_level("fema_nri"))
    status = receiver.where(F.col("county_fips").isNotNull()).groupBy("county_fips").agg(
        F.max("is_receiving_county").alias("receiver_status")
    )
    proj = projection.select(
        "county_fips",
        F.col("population_2065_s3").alias("population_2065_baseline"),
        F.col(f"population_2065_{scenario}").alias("population_2065_scenario"),
    )
    out = county_dim.select("county_fips", "state", "name")
    for part in (unemp, burden, vacancy, attain, ratings, recs, crowded, risk, status, proj, centroids):
        out = out.join(part, "county_fips", "left")
    return out.withColumn("recommendations", F.coalesce("recommendations", F.lit(0)))


def population_change(pop_panel: DataFrame) -> DataFrame:
    """Year-over-year population change per county.

    ``change`` and ``change_pct`` compare each year with the county's previous
    panel year (``previous_year``), which need not be the calendar year
    before.  The window is per county: about fourteen rows per group.
    """
    w = Window.partitionBy("county_fips").orderBy("year")
    prev_year = F.lag("year").over(w)
    prev_pop = F.lag("population").over(w)
    return pop_panel.select(
        "county_fips", "year", "population", prev_year.alias("previous_year"), prev_pop.alias("previous_population"),
    ).select(
        "*",
        (F.col("population") - F.col("previous_population")).alias("change"),
        (ratio(F.col("population") - F.col("previous_population"), F.col("previous_population").cast("double")) * 100).alias("change_pct"),
    )
