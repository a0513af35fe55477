"""Cleaned yearly county panels.

Every panel is keyed by (county_fips, year), carries the identity columns
(county_fips, year, state, county, name, population) and, for each measure,
a per-year z-score (see ``add_group_zscores``).  Population comes from the
population panel, joined on (county_fips, year).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countyflow.config import (
    CRIME_VARIABLE,
    ECONOMIC_COLUMNS,
    EDUCATION_COLUMNS,
    HAZARD_RISK_VARIABLE,
    HOUSING_COLUMNS,
    HOUSING_LAYOUT_CHANGE_YEAR,
    JOB_OPENING_COLUMNS,
    MONTHS,
    PERSON_COUNT_VARIABLE,
    RECEIVER_COLUMNS,
)
from countyflow.functions.codes import fips_code, pad_code, place_name_part, postal_to_fips, series_state, split_place_name
from countyflow.functions.numeric import parse_census_number, parse_plain_unsigned, ratio, round_half_even
from countyflow.operators.stats import add_group_zscores, allocate_by_share
from countyflow.operators.transforms import keep_latest, keep_latest_of_few, pick_most_complete_row
from countyflow.sources.census import census_rows
from countyflow.sources.column_maps import DEFAULT_COLUMN_MAPS, mapped_rows
from countyflow.sources.series import flatten_series

IDENTITY = ["county_fips", "year", "state", "county", "name", "population"]


def _z(measures: list[str]) -> list[str]:
    return [f"{m}_z_score" for m in measures]


def _with_population(df: DataFrame, pop_panel: DataFrame) -> DataFrame:
    """Attach the population panel value for the same county and year (NULL if absent)."""
    pop = pop_panel.select("county_fips", "year", "population")
    return df.join(pop, on=["county_fips", "year"], how="left")


# ---------------------------------------------------------------- population


def population_panel(census_population: DataFrame) -> DataFrame:
    """Yearly county population: one row per (county_fips, year) of the extracts.

    Population is the parsed count rounded half to even; NULL counts are kept.
    """
    rows = census_rows(census_population, {"population": "B01003_001E"})
    return rows.select(
        "county_fips", "year", "state", "county", "name",
        round_half_even(parse_census_number("population")).try_cast("long").alias("population"),
    )


# ---------------------------------------------------------------- economic

ECONOMIC_MEASURES = list(ECONOMIC_COLUMNS) + ["unemployment_rate"]


def economic_measures(census_economic: DataFrame) -> DataFrame:
    """Economic measures per (county_fips, year), without population or z-scores."""
    rows = census_rows(census_economic, ECONOMIC_COLUMNS)
    parsed = rows.select(
        "county_fips", "year", "state", "county", "name",
        *[parse_census_number(c).alias(c) for c in ECONOMIC_COLUMNS],
    )
    rate = round_half_even(ratio("unemployed_persons", "total_labor_force") * 100, 2)
    return parsed.withColumn("unemployment_rate", rate)


def economic_panel(census_economic: DataFrame, pop_panel: DataFrame) -> DataFrame:
    """Cleaned economic panel with unemployment rate, population and z-scores."""
    scored = add_group_zscores(economic_measures(census_economic), ECONOMIC_MEASURES)
    return _with_population(scored, pop_panel).select(*IDENTITY, *ECONOMIC_MEASURES, *_z(ECONOMIC_MEASURES))


# ---------------------------------------------------------------- education

SCHOOL_AGE_GROUPS = {
    "elementary_school_population": ("male_5_9", "female_5_9"),
    "middle_school_population": ("male_10_14", "female_10_14"),
    "high_school_population": ("male_15_17", "female_15_17"),
}
EDUCATION_MEASURES = list(EDUCATION_COLUMNS) + list(SCHOOL_AGE_GROUPS)


def education_measures(census_education: DataFrame) -> DataFrame:
    """Education measures, plus school-age populations (male + female per age band)."""
    rows = census_rows(census_education, EDUCATION_COLUMNS)
    parsed = rows.select(
        "county_fips", "year", "state", "county", "name",
        *[parse_census_number(c).alias(c) for c in EDUCATION_COLUMNS],
    )
    return parsed.withColumns({k: F.col(a) + F.col(b) for k, (a, b) in SCHOOL_AGE_GROUPS.items()})


def education_panel(census_education: DataFrame, pop_panel: DataFrame) -> DataFrame:
    """Cleaned education panel: attainment, unemployment by attainment,
    enrollment and school-age populations, with population and z-scores."""
    scored = add_group_zscores(education_measures(census_education), EDUCATION_MEASURES)
    return _with_population(scored, pop_panel).select(*IDENTITY, *EDUCATION_MEASURES, *_z(EDUCATION_MEASURES))


# ---------------------------------------------------------------- housing

HOUSING_MEASURES = list(HOUSING_COLUMNS) + ["house_affordability"]


def housing_measures(census_housing: DataFrame, economic: DataFrame) -> DataFrame:
    """Housing measures; source codes switch to the new layout from 2015.

    ``house_affordability = median_gross_rent * 12 / median_income`` with the
    economic panel's income for the same county and year.
    """
    raw_cols = sorted({c for pair in HOUSING_COLUMNS.values() for c in pair})
    rows = census_rows(census_housing, {c: c for c in raw_cols})
    new_layout = F.col("year") >= HOUSING_LAYOUT_CHANGE_YEAR
    picked = rows.select(
        "county_fips", "year", "state", "county", "name",
        *[
            F.when(new_layout, parse_census_number(new)).otherwise(parse_census_number(old)).alias(out)
            for out, (old, new) in HOUSING_COLUMNS.items()
        ],
    )
    income = economic.select("county_fips", "year", "median_income")
    joined = picked.join(income, on=["county_fips", "year"], how="left")
    afford = ratio(F.col("median_gross_rent") * 12, "median_income")
    return joined.withColumn("house_affordability", afford).drop("median_income")


def housing_panel(census_housing: DataFrame, economic: DataFrame, pop_panel: DataFrame) -> DataFrame:
    """Cleaned housing panel with affordability, population and z-scores."""
    scored = add_group_zscores(housing_measures(census_housing, economic), HOUSING_MEASURES)
    return _with_population(scored, pop_panel).select(*IDENTITY, *HOUSING_MEASURES, *_z(HOUSING_MEASURES))


# ---------------------------------------------------------------- job openings

_MONTH_SOURCE = [m.capitalize() for m in MONTHS]


def _usable_series(c) -> F.Column:
    return F.col(c).startswith("JTS") & (F.length(c) >= 13)


def state_job_openings(job_openings: DataFrame) -> DataFrame:
    """State-by-year monthly job openings (thousands) from workbook rows.

    Only rows of usable workbooks (series id ``JTS...`` of 13+ characters)
    with a year and all twelve months count; among duplicates of a state and
    year the greatest source file, then the greatest sheet row, wins.
    """
    complete = F.col("Year").isNotNull()
    for m in _MONTH_SOURCE:
        complete = complete & F.col(m).isNotNull()
    rows = job_openings.where(_usable_series("series_id") & complete).select(
        series_state("series_id").alias("state"),
        F.col("Year").alias("year"),
        "source_file",
        "sheet_row",
        *[F.col(m).alias(m.lower()) for m in _MONTH_SOURCE],
    )
    best = keep_latest(rows, ["state", "year"], ["source_file", "sheet_row"])
    return best.select("state", "year", *MONTHS)


def job_openings_rejects(job_openings: DataFrame) -> DataFrame:
    """Per workbook: usable or not, and how many rows were kept or skipped."""
    complete = F.col("Year").isNotNull()
    for m in _MONTH_SOURCE:
        complete = complete & F.col(m).isNotNull()
    per_file = job_openings.groupBy("source_file").agg(
        F.bool_and(F.coalesce(_usable_series("series_id"), F.lit(False))).alias("usable"),
        F.count(F.lit(1)).alias("__rows"),
        F.count(F.when(complete, 1)).alias("__complete"),
    )
    kept = F.when(F.col("usable"), F.col("__complete")).otherwise(F.lit(0)).cast("long")
    return per_file.select(
        "source_file", "usable", kept.alias("kept_rows"), (F.col("__rows") - kept).alias("skipped_rows")
    )


def county_job_openings(state_jobs: DataFrame, pop_panel: DataFrame, with_z: bool = True) -> DataFrame:
    """Allocate state monthly job openings to counties by population share.

    A year gets rows only when it is in both inputs; then every county-year
    of the population panel gets ``round(share * state value * 1000)`` per
    month, or 0 when its state has no row that year.
    """
    years = state_jobs.select("year").distinct()
    panel = pop_panel.join(years, on="year", how="left_semi")
    shared = allocate_by_share(panel, ["state", "year"], "population")
    state_rows = state_jobs.withColumn("__has_state", F.lit(True))
    joined = shared.join(state_rows, on=["state", "year"], how="left")
    months = {
        col: F.when(F.col("__has_state").isNull(), F.lit(0)).otherwise(
            round_half_even(F.col("share") * F.col(m) * 1000).try_cast("long")
        ).cast("long")
        for col, m in zip(JOB_OPENING_COLUMNS, MONTHS)
    }
    df = joined.select(*IDENTITY, *[v.alias(k) for k, v in months.items()])
    return add_group_zscores(df, JOB_OPENING_COLUMNS) if with_z else df


# ---------------------------------------------------------------- crime


def county_crime_panel(series_points: DataFrame, pop_panel: DataFrame, years=(2010, 2023), with_z: bool = True) -> DataFrame:
    """Allocate state crime counts to counties by population share, per year."""
    counts = flatten_series(series_points, years, variables=[CRIME_VARIABLE]).where(F.col("county").isNull())
    state_counts = counts.select("state", "year", F.col("value").alias("__count"))
    years_df = state_counts.select("year").distinct()
    panel = pop_panel.join(years_df, on="year", how="left_semi")
    shared = allocate_by_share(panel, ["state", "year"], "population")
    joined = shared.join(state_counts, on=["state", "year"], how="left")
    crime = F.when(F.col("__count").isNull(), F.lit(0)).otherwise(
        round_half_even(F.col("share") * F.col("__count")).try_cast("long")
    ).cast("long")
    df = joined.select(*IDENTITY, crime.alias("criminal_activities"))
    return add_group_zscores(df, ["criminal_activities"]) if with_z else df


# ---------------------------------------------------------------- hazard risk


def hazard_risk_panel(series_points: DataFrame, pop_panel: DataFrame, years=(2021, 2023), with_z: bool = True) -> DataFrame:
    """Yearly county natural-hazard risk score with population and z-scores."""
    pts = flatten_series(series_points, years, variables=[HAZARD_RISK_VARIABLE]).where(F.col("county").isNotNull())
    rows = pts.select(
        F.concat("state", "county").alias("county_fips"), "year", "state", "county", F.col("value").alias("fema_nri")
    )
    scored = add_group_zscores(rows, ["fema_nri"]) if with_z else rows
    ident = pop_panel.select("county_fips", "year", "name", "population")
    z = ["fema_nri_z_score"] if with_z else []
    return scored.join(ident, on=["county_fips", "year"], how="left").select(*IDENTITY, "fema_nri", *z)


# ---------------------------------------------------------------- metro areas


def metro_area_panel(cbsa: DataFrame, pop_panel: DataFrame, year: int = 2023) -> DataFrame:
    """County to metropolitan or micropolitan statistical area, stamped ``year``.

    Footnote rows (codes that are not 1-2 and 1-3 digits) are dropped.  The
    CBSA code is an identifier and gets no z-score.
    """
    ok = F.col("fips_state_code").rlike(r"^[0-9]{1,2}$") & F.col("fips_county_code").rlike(r"^[0-9]{1,3}$")
    links = cbsa.where(ok).select(
        fips_code("fips_state_code", "fips_county_code").alias("county_fips"),
        F.col("cbsa_code").alias("cbsa"),
        F.col("metro_micro_area").alias("type"),
    ).distinct()
    ident = pop_panel.where(F.col("year") == year).select("county_fips", "name", "population")
    return links.join(ident, on="county_fips", how="left").select(
        "county_fips",
        F.lit(year).alias("year"),
        F.substring("county_fips", 1, 2).alias("state"),
        F.expr("substring(county_fips, 3)").alias("county"),
        "name",
        "population",
        "cbsa",
        "type",
    )


# ---------------------------------------------------------------- public schools


def school_group_totals(roster: DataFrame) -> DataFrame:
    """Students and teachers summed per (state code, county name as given).

    Every roster row counts; junk counts are 0; rows outside the 48
    contiguous states or without a county name are dropped.  The sum is a
    partial aggregation, so a county holding a large share of all schools is
    combined map-side before the shuffle.
    """
    parsed = roster.select(
        postal_to_fips("state").alias("state"),
        "county_name",
        parse_plain_unsigned("students", 0.0).alias("students"),
        parse_plain_unsigned("teachers", 0.0).alias("teachers"),
    ).where(F.col("state").isNotNull() & F.col("county_name").isNotNull())
    return parsed.groupBy("state", "county_name").agg(
        F.sum("students").alias("students"), F.sum("teachers").alias("teachers")
    )


def _panel_name_keys(pop_panel: DataFrame, year: int) -> DataFrame:
    return pop_panel.where(F.col("year") == year).select(
        "county_fips", "state", "county", "name", "population", place_name_part("name").alias("__name_part")
    )


def public_school_panel_from_totals(totals: DataFrame, pop_panel: DataFrame, year: int = 2023, with_z: bool = True) -> DataFrame:
    """School panel from per-group totals: rounded sums, ratio, county match, z-scores."""
    rounded = totals.select(
        "state",
        "county_name",
        round_half_even("students").try_cast("long").alias("public_school_students"),
        round_half_even("teachers").try_cast("long").alias("public_school_teachers"),
    ).withColumn(
        "student_teacher_ratio",
        F.try_divide(F.col("public_school_students").cast("double"), F.col("public_school_teachers").cast("double")),
    )
    counties = _panel_name_keys(pop_panel, year)
    joined = rounded.join(
        counties,
        on=(rounded["state"] == counties["state"]) & (rounded["county_name"] == counties["__name_part"]),
        how="inner",
    )
    df = joined.select(
        "county_fips",
        F.lit(year).alias("year"),
        counties["state"].alias("state"),
        "county",
        "name",
        "population",
        "public_school_students",
        "public_school_teachers",
        "student_teacher_ratio",
    )
    if not with_z:
        return df
    return add_group_zscores(df, ["public_school_students", "public_school_teachers", "student_teacher_ratio"])


def public_school_panel(roster: DataFrame, pop_panel: DataFrame, year: int = 2023, with_z: bool = True) -> DataFrame:
    """County public school students, teachers and student-teacher ratio."""
    return public_school_panel_from_totals(school_group_totals(roster), pop_panel, year, with_z)


def unmatched_school_groups(roster: DataFrame, pop_panel: DataFrame, year: int = 2023) -> DataFrame:
    """Roster groups (state, county name as given) that the school panel leaves out, with a reason."""
    groups = roster.groupBy("state", "county_name").agg(F.count(F.lit(1)).alias("rows"))
    keyed = groups.withColumn("__fips", postal_to_fips("state"))
    names = _panel_name_keys(pop_panel, year).select(
        F.col("state").alias("__fips"), F.col("__name_part").alias("county_name"), F.lit(True).alias("__matched")
    ).distinct()
    joined = keyed.join(names, on=["__fips", "county_name"], how="left")
    reason = (
        F.when(F.col("__fips").isNull(), "unknown_state")
        .when(F.col("county_name").isNull(), "no_county_name")
        .when(F.col("__matched").isNull(), "no_match")
    )
    return joined.select("state", "county_name", "rows", reason.alias("reason")).where(F.col("reason").isNotNull())


ROSTER_ORDER = ["landed_at", "school_name", "agency_name", "county_name", "state", "grades", "students", "teachers", "source_file"]


def school_roster_latest(roster: DataFrame) -> DataFrame:
    """Each school's latest report, whole and unchanged; equal times are decided by the other columns in order."""
    columns = ["school_id", *ROSTER_ORDER[1:], "landed_at"]
    return keep_latest_of_few(roster.select(columns), "school_id", ROSTER_ORDER).select(columns)


def _latest_counts(roster: DataFrame, last: str) -> DataFrame:
    """``school_roster_latest`` with the columns up to ``last`` in the order that decides; those after it can't change them."""
    columns = ROSTER_ORDER[: ROSTER_ORDER.index(last) + 1]
    return keep_latest_of_few(roster.select("school_id", *columns), "school_id", columns)


def school_double_count_audit(roster: DataFrame, pop_panel: DataFrame, year: int = 2023) -> DataFrame:
    """How far repeated and re-reported schools inflate each county's public school totals."""

    def panel(rows: DataFrame, suffix: str) -> DataFrame:
        group = [postal_to_fips("state").alias("state"), "county_name"]
        sizes = rows.groupBy(*group).agg(F.count("*").cast("double").alias("students"), F.lit(0.0).alias("teachers"))
        counts = public_school_panel_from_totals(sizes, pop_panel, year, with_z=False)
        totals = public_school_panel_from_totals(school_group_totals(rows), pop_panel, year, with_z=False)
        return totals.select(
            "county_fips",
            "name",
            F.col("public_school_students").alias(f"students_{suffix}"),
            F.col("public_school_teachers").alias(f"teachers_{suffix}"),
            F.col("student_teacher_ratio").alias(f"ratio_{suffix}"),
        ).join(counts.select("county_fips", F.col("public_school_students").alias(f"rows_{suffix}")), "county_fips")

    both = panel(roster, "all").join(panel(_latest_counts(roster, "teachers"), "latest").drop("name"), "county_fips", "left")
    both = both.fillna(0, ["rows_latest", "students_latest", "teachers_latest"])
    return both.select(
        "county_fips", "name", "rows_all", "rows_latest",
        "students_all", "students_latest", (F.col("students_all") - F.col("students_latest")).alias("students_excess"),
        "teachers_all", "teachers_latest", (F.col("teachers_all") - F.col("teachers_latest")).alias("teachers_excess"),
        "ratio_all", "ratio_latest",
    )


def classroom_crowding(roster: DataFrame, pop_panel: DataFrame, most: float = 16, year: int = 2023) -> DataFrame:
    """Share of each county's students in schools with more than ``most`` students per teacher, by latest reports."""
    schools = _latest_counts(roster, "teachers").select(
        postal_to_fips("state").alias("__st"),
        F.col("county_name").alias("__name_part"),
        parse_plain_unsigned("students", 0.0).alias("students"),
        parse_plain_unsigned("teachers", 0.0).alias("teachers"),
    ).where("students > 0 AND teachers > 0")
    crowded = F.col("students") / F.col("teachers") > most
    totals = schools.groupBy("__st", "__name_part").agg(
        F.count("*").alias("schools"),
        F.count_if(crowded).alias("crowded_schools"),
        F.sum("students").alias("students"),
        F.sum(F.when(crowded, F.col("students")).otherwise(0.0)).alias("crowded_students"),
        F.sum("teachers").alias("teachers"),
    )
    counties = _panel_name_keys(pop_panel, year).withColumnRenamed("state", "__st")
    return totals.join(counties, ["__st", "__name_part"]).select(
        "county_fips", "name", "schools", "crowded_schools", "students", "crowded_students",
        (F.col("crowded_students") / F.col("students") * 100).alias("crowded_pct"),
        (F.col("students") / F.col("teachers")).alias("student_teacher_ratio"),
    )


def school_size_bands(roster: DataFrame, pop_panel: DataFrame, year: int = 2023) -> DataFrame:
    """Schools and students of each county by school size, by latest reports, with the share of students in the band's largest school.

    Bands start at 1, 100, 500 and 1,000 students.  A high ``largest_pct``
    means that closing one school would move that share of the county's students.
    """
    schools = _latest_counts(roster, "students").select(
        postal_to_fips("state").alias("__st"), F.col("county_name").alias("__name_part"), parse_plain_unsigned("students", 0.0).alias("students")
    ).where("students > 0")
    band = F.when(F.col("students") < 100, "under 100").when(F.col("students") < 500, "100-499").when(F.col("students") < 1000, "500-999").otherwise("1000 and more")
    bands = schools.groupBy("__st", "__name_part", band.alias("size_band")).agg(
        F.count("*").alias("schools"), F.sum("students").alias("students"), F.max("students").alias("largest_school")
    )
    # A county has four bands at most.
    total = F.sum("students").over(Window.partitionBy("__st", "__name_part"))
    counties = _panel_name_keys(pop_panel, year).withColumnRenamed("state", "__st")
    return bands.withColumn("largest_pct", F.col("largest_school") / total * 100).join(counties, ["__st", "__name_part"]).select(
        "county_fips", "name", "size_band", "schools", "students", "largest_school", "largest_pct"
    )


# ---------------------------------------------------------------- receiver places

RECEIVER_NUMERIC = [v for k, v in RECEIVER_COLUMNS.items() if k not in ("pct_of_possible_points", "receiving_county")]


def receiver_candidates(pop_panel: DataFrame, preferred_year: int = 2020) -> tuple[DataFrame, DataFrame]:
    """(state, name, county_fips) of the population panel in ``preferred_year``, or in its latest year; and that year, as one row."""
    ref = pop_panel.agg(
        F.coalesce(F.max(F.when(F.col("year") == preferred_year, F.col("year"))), F.max("year")).alias("__ref_year")
    )
    candidates = (
        pop_panel.join(F.broadcast(ref), F.col("year") == F.col("__ref_year"))
        .groupBy(F.col("state").alias("__st"), place_name_part("name").alias("__nm"))
        .agg(F.min("county_fips").alias("county_fips"))
    )
    return candidates, ref


def receiver_places_panel(receiver: DataFrame, pop_panel: DataFrame, preferred_year: int = 2020, with_z: bool = True) -> DataFrame:
    """Receiver-place scores per county with FIPS codes found by exact name.

    Rows for DC are dropped; unmatched places keep a NULL code.  Names are
    matched against the population panel of ``preferred_year`` (or its latest
    year when that one is missing).  Z-scores run over all output rows.
    """
    candidates, ref = receiver_candidates(pop_panel, preferred_year)
    name, code = split_place_name("county")
    places = receiver.where(~F.col("county").endswith(", DC")).select(
        name.alias("__nm"),
        postal_to_fips(code).alias("__st"),
        *[F.col(k).alias(v) for k, v in RECEIVER_COLUMNS.items()],
    )
    joined = places.join(candidates, on=["__st", "__nm"], how="left").crossJoin(F.broadcast(ref))
    df = joined.select("county_fips", F.col("__ref_year").alias("year"), *RECEIVER_COLUMNS.values())
    return add_group_zscores(df, RECEIVER_NUMERIC, by=()) if with_z else df


# ---------------------------------------------------------------- snapshots and history


def county_snapshots(pop_panel: DataFrame, county_dim: DataFrame) -> DataFrame:
    """Yearly county lists with codes, names and (current) boundaries."""
    geo = county_dim.select("county_fips", "geometry")
    return pop_panel.select("county_fips", "year", "state", "county", "name").join(geo, "county_fips", "left")


DECADES = list(range(1900, 2030, 10))
_INTEGER = r"^[+-]?[0-9]+$"


def population_history(decennial: DataFrame, series_points: DataFrame, county_shapes: DataFrame) -> DataFrame:
    """Decade population 1900-2020 per current county.

    1900-1990 come from the decennial counts, 2000-2020 from the fetched
    ``Count_Person`` series; a county needs a 2020 boundary, a decennial row
    and at least one recent count.
    """
    dec = decennial.select(
        pad_code(F.trim("fips"), 5).alias("county_fips"),
        F.col("fips").alias("__raw"),
        *[
            F.when(F.trim(f"pop{y}").rlike(_INTEGER), F.trim(f"pop{y}").try_cast("long")).alias(str(y))
            for y in range(1900, 2000, 10)
        ],
    ).where(~F.col("county_fips").endswith("000"))
    # Codes such as '1001' and '01001' pad alike: keep the most complete row.
    dec = pick_most_complete_row(dec.select("county_fips", *[str(y) for y in range(1900, 2000, 10)], "__raw"), ["county_fips"], ["__raw"])
    recent = (
        flatten_series(series_points, (2000, 2020), variables=[PERSON_COUNT_VARIABLE])
        .where(F.col("county").isNotNull() & F.col("year").isin(2000, 2010, 2020))
        .groupBy(F.concat("state", "county").alias("county_fips"))
        .agg(*[F.max(F.when(F.col("year") == y, F.col("value"))).try_cast("long").alias(str(y)) for y in (2000, 2010, 2020)])
    )
    current = county_shapes.where(F.col("vintage") == 2020).select(
        fips_code("STATE", "COUNTY").alias("county_fips")
    ).distinct()
    return current.join(dec, "county_fips").join(recent, "county_fips").select(
        "county_fips", *[str(y) for y in DECADES]
    )


def population_history_long(history: DataFrame) -> DataFrame:
    """One row per county and decade, NULL populations kept."""
    long = history.unpivot(["county_fips"], [str(y) for y in DECADES], "__decade", "population")
    return long.select("county_fips", F.col("__decade").cast("int").alias("year"), "population")


# ---------------------------------------------------------------- audit


def raw_value_audit(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Per raw table and text measure column: rows, NULLs and non-NULL values
    that do not parse as a plain signed decimal number.

    One aggregate per table covers all of its columns in a single scan.
    """
    parts = []
    for table_name, (df, cols) in tables.items():
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for i, c in enumerate(cols):
            aggs.append(F.count(F.when(F.col(c).isNull(), 1)).alias(f"n{i}"))
            aggs.append(
                F.count(F.when(F.col(c).isNotNull() & parse_census_number(c).isNull(), 1)).alias(f"u{i}")
            )
        one = df.agg(*aggs)
        rows = F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("nulls"), F.col(f"u{i}").alias("unparsed"))
                    for i, c in enumerate(cols)
                ]
            )
        )
        parts.append(
            one.select(F.lit(table_name).alias("table_name"), F.col("__rows").alias("rows"), rows.alias("r")).select(
                "table_name", "r.column_name", "rows", "r.nulls", "r.unparsed"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- implausible values

# Measures that can't exceed another one of the same dataset.
PART_OF = {
    "total_employed_population": "total_labor_force",
    "unemployed_persons": "total_labor_force",
    "occupied_housing_units": "total_housing_units",
    "total_enrolled": "total_enrolled_and_not_enrolled",
    **{
        f"{level}_{part}": whole.format(level)
        for level in ("less_than_high_school", "high_school_graduate", "some_college", "bachelors_or_higher")
        for part, whole in (("total", "total_population_25_64"), ("unemployed", "{}_total"))
    },
}


def implausible_values(tables: dict[str, DataFrame], pop_panel: DataFrame, maps=DEFAULT_COLUMN_MAPS) -> DataFrame:
    """Census values that can't be true: below zero, or above the whole that they are part of.

    One row per value and rule it breaks; ``whole`` is set where it was
    exceeded.  A county's measures of a year lie in one row until they are
    checked, so nothing is joined.
    """
    population = F.array(F.struct(F.lit("population").alias("measure"), F.col("population").cast("double").alias("value")))
    rows = pop_panel.select(F.lit("population").alias("dataset"), "county_fips", "year", population.alias("measures"))
    for dataset, ranges in maps.items():
        rows = rows.unionByName(mapped_rows(tables[dataset], dataset, ranges))
    values = F.map_from_entries("measures")
    whole_of = F.create_map(*[F.lit(x) for pair in PART_OF.items() for x in pair])

    def broken(m: Column) -> Column:
        whole = F.element_at(values, F.element_at(whole_of, m["measure"]))
        rules = F.array(
            F.when(m["value"] < 0, F.struct(F.lit("negative").alias("rule"), F.lit(None).cast("double").alias("whole"))),
            F.when(m["value"] > whole, F.struct(F.lit("exceeds_whole").alias("rule"), whole.alias("whole"))),
        )
        return F.transform(
            F.filter(rules, lambda r: r.isNotNull()),
            lambda r: F.struct(m["measure"].alias("measure"), r["rule"].alias("rule"), m["value"].alias("value"), r["whole"].alias("whole")),
        )

    return rows.select("dataset", "county_fips", "year", F.inline(F.flatten(F.transform("measures", broken))))
