"""Figures above and beside the county: areas added up from counties, needs against thresholds, lost place names."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countyflow.config import STUDENT_TEACHER_ALERT, UNEMPLOYMENT_ALERT, VACANCY_SHORTAGE
from countyflow.functions.codes import place_name_part, postal_to_fips, split_place_name
from countyflow.functions.numeric import ratio, strip
from countyflow.plans.projection import climate_region

AREA_MEASURES = ["total_labor_force", "unemployed_persons", "total_housing_units", "occupied_housing_units"]


def area_indicators(
    pop_panel: DataFrame, economic: DataFrame, housing: DataFrame, state_dim: DataFrame, metro: DataFrame
) -> DataFrame:
    """Yearly population, unemployment and vacancy of the nation, climate regions, states and metro areas.

    Every county-year in any of the three panels counts once.  A county is
    added to each of its areas (one that lies in several metro areas, to each)
    in a single aggregation, combined before the shuffle, so the nation isn't
    one task.  Rates use only counties where both of their parts are known.
    """
    keys = ["county_fips", "year"]
    counties = pop_panel.select(*keys, "population").join(economic.select(*keys, *AREA_MEASURES[:2]), keys, "full")
    counties = counties.join(housing.select(*keys, *AREA_MEASURES[2:]), keys, "full").withColumn("state", F.substring("county_fips", 1, 2))
    regions = state_dim.select(F.col("state_fips").alias("state"), climate_region("state_name").alias("region"))
    metros = metro.groupBy("county_fips").agg(F.collect_set("cbsa").alias("metros"))

    def area(level: str, code: Column) -> Column:
        return F.struct(F.lit(level).alias("level"), code.alias("area"))

    areas = F.concat(
        F.array(area("nation", F.lit("US")), area("region", F.col("region")), area("state", F.col("state"))),
        F.transform(F.coalesce("metros", F.array().cast("array<string>")), lambda m: area("metro", m)),
    )
    rows = counties.join(regions, "state", "left").join(metros, "county_fips", "left")
    rows = rows.select("year", F.explode(areas).alias("a"), "population", *AREA_MEASURES).where("a.area IS NOT NULL")

    def rate(part: Column, whole: str, both: Column) -> Column:
        return ratio(F.sum(F.when(both, part)), F.sum(F.when(both, F.col(whole)))) * 100

    workers = F.col("unemployed_persons").isNotNull() & F.col("total_labor_force").isNotNull()
    units = F.col("occupied_housing_units").isNotNull() & F.col("total_housing_units").isNotNull()
    return rows.groupBy("a.level", "a.area", "year").agg(
        F.count("*").alias("counties"),
        F.sum("population").alias("population"),
        F.sum("total_labor_force").alias("total_labor_force"),
        F.sum("unemployed_persons").alias("unemployed_persons"),
        rate(F.col("unemployed_persons"), "total_labor_force", workers).alias("unemployment_rate"),
        F.sum("total_housing_units").alias("total_housing_units"),
        F.sum("occupied_housing_units").alias("occupied_housing_units"),
        rate(F.col("total_housing_units") - F.col("occupied_housing_units"), "total_housing_units", units).alias("vacancy_rate"),
    )


def _least_addition(estimate: Column, enough) -> Column:
    """The least whole number from 0 on for which ``enough`` holds, near an estimate that rounding may have moved."""
    start = F.greatest(F.ceil(estimate).cast("long") - 1, F.lit(0).cast("long"))
    return reduce(lambda later, k: F.when(enough(start + k), start + k).otherwise(later), (1, 0), start + 2)


def capacity_needs(indicators: DataFrame) -> DataFrame:
    """Teachers, homes and jobs each county must add to stay within the alert thresholds, per scenario.

    Demand is that of the scenario; teachers, homes and jobs are those the
    county has today (its original row).  A need is NULL if either is.
    """
    supply = ["public_school_teachers", "total_housing_units", "total_employed_population"]
    today = indicators.where("scenario = 'original'").select("county_fips", *[F.col(c).alias(f"now_{c}") for c in supply])
    rows = indicators.select("county_fips", "scenario", "public_school_students", "occupied_housing_units", "total_labor_force")
    students, occupied, workers = (F.col(c) for c in ("public_school_students", "occupied_housing_units", "total_labor_force"))
    teachers, homes, jobs = (F.col(f"now_{c}") for c in supply)
    most_occupied, most_working = 100 - VACANCY_SHORTAGE, 100 - UNEMPLOYMENT_ALERT
    needs = {
        "teachers_needed": (students, teachers, students / STUDENT_TEACHER_ALERT - teachers, lambda n: students <= STUDENT_TEACHER_ALERT * (teachers + n)),
        "homes_needed": (occupied, homes, occupied * 100 / most_occupied - homes, lambda n: occupied * 100 <= most_occupied * (homes + n)),
        "jobs_needed": (workers, jobs, workers * most_working / 100 - jobs, lambda n: workers * most_working <= 100 * (jobs + n)),
    }
    return rows.join(today, "county_fips", "left").select(
        "county_fips",
        "scenario",
        *[
            F.when(demand.isNotNull() & have.isNotNull(), _least_addition(estimate, enough)).alias(name)
            for name, (demand, have, estimate, enough) in needs.items()
        ],
    )


def _agreed_name(name: Column) -> Column:
    """A place name as it is compared: lower case, single blanks, and County for a last word Co."""
    plain = F.regexp_replace(strip(F.lower(name)), r"\s+", " ")
    return F.regexp_replace(plain, r"(^| )co\.?$", "$1county")


def place_name_repair(
    unmatched_schools: DataFrame, receiver: DataFrame, matched_receivers: DataFrame, pop_panel: DataFrame
) -> DataFrame:
    """The county meant by each place name that matched none as written, if just one county agrees with it.

    ``unmatched_schools`` has (state, county_name, rows); ``receiver`` has the
    raw places and ``matched_receivers`` the (code, county_name) that match as
    written.
    Names agree whatever their case, white space and way to write County.
    Counties of any year are candidates, under every name they have had.
    """
    name, state = split_place_name("county")
    places = receiver.where(~F.col("county").endswith(", DC")).select(state.alias("state"), name.alias("county_name"))
    places = places.groupBy("state", "county_name").agg(F.count("*").alias("rows")).withColumn("code", postal_to_fips("state"))
    lost = places.join(matched_receivers, ["code", "county_name"], "left_anti").select(F.lit("receiver_places").alias("source"), "state", "county_name", "rows")
    lost = unmatched_schools.select(F.lit("school_roster").alias("source"), "state", "county_name", "rows").unionByName(lost)
    candidates = pop_panel.select(F.col("state").alias("code"), _agreed_name(place_name_part("name")).alias("agreed"), "county_fips")
    candidates = candidates.groupBy("code", "agreed").agg(F.min("county_fips").alias("first"), F.max("county_fips").alias("last"))
    found = lost.withColumns({"code": postal_to_fips("state"), "agreed": _agreed_name(F.col("county_name"))}).join(candidates, ["code", "agreed"], "left")
    outcome = F.when(F.col("first").isNull(), "not_found").when(F.col("first") == F.col("last"), "found").otherwise("ambiguous")
    return found.select("source", "state", "county_name", "rows", outcome.alias("outcome"), F.when(outcome == "found", F.col("first")).alias("county_fips"))
