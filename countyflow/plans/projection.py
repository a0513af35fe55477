"""2065 population scenarios and the capacity stress they cause.

Region -> county downscaling of the published regional shares, growth from
2023, scaling of 2023 indicators, capacity metrics with 2023 teachers, homes
and jobs held fixed, and indices on the standardized metrics.  Everything is
closed-form column arithmetic in doubles, in the published order of
operations, so truncations match exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countyflow.config import (
    GROWTH_SCENARIOS,
    JOB_OPENING_COLUMNS,
    NATIONAL_TOTAL_2065,
    PROJECTED_INDEX_WEIGHTS,
    PROJECTION_SCENARIOS,
    REGION_SHARES,
    REGIONS,
    SCALED_INDICATORS,
    SCENARIO_INTENSITY,
    STATE_NAME_TO_REGION,
)
from countyflow.functions.numeric import ratio, round_half_even, weighted_sum
from countyflow.operators.stats import add_guarded_zscores, add_standardized

# ---------------------------------------------------------------- regions


def climate_region(state_name: str) -> Column:
    """Region of a state by its trimmed, case-insensitive name; NULL for other names."""
    regions = F.create_map(*[F.lit(x) for kv in sorted(STATE_NAME_TO_REGION.items()) for x in kv])
    return F.try_element_at(regions, F.lower(F.trim(state_name)))


def climate_region_assignment(pop_panel: DataFrame, state_dim: DataFrame, base_year: int = 2010) -> DataFrame:
    """Every county of the ``base_year`` panel with its state name and climate region.

    The region is matched by trimmed, case-insensitive state name.
    """
    base = pop_panel.where(F.col("year") == base_year).select(
        "county_fips",
        F.col("state").alias("state_fips"),
        F.col("name").alias("county_name"),
        F.col("population").alias("population_2010"),
    )
    # The state dimension has one row per state code (a few dozen rows).
    states = state_dim.select("state_fips", "state_name")
    joined = base.join(F.broadcast(states), "state_fips", "left")
    return joined.withColumn("climate_region", climate_region("state_name")).select("county_fips", "state_fips", "county_name", "population_2010", "state_name", "climate_region")


def regional_population_shares(regions: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Each region's 2010 population and percentage beside the published share."""
    spark = spark or regions.sparkSession
    sums = regions.where(F.col("climate_region").isNotNull()).groupBy("climate_region").agg(
        F.coalesce(F.sum("population_2010"), F.lit(0)).cast("long").alias("population_2010")
    )
    # At most five regions: the grand total is a one-row broadcast.
    total = sums.agg(F.sum("population_2010").alias("__total"))
    published = spark.createDataFrame(
        [(r, REGION_SHARES[r]["2010"]) for r in REGIONS], "climate_region string, published_percentage double"
    )
    pct = round_half_even(F.col("population_2010") / F.col("__total") * 100, 2)
    return (
        sums.crossJoin(F.broadcast(total))
        .join(F.broadcast(published), "climate_region", "left")
        .select("climate_region", "population_2010", pct.alias("percentage"), "published_percentage")
    )


def regional_projection(spark: SparkSession, national_total: int = NATIONAL_TOTAL_2065) -> DataFrame:
    """2065 population per region and scenario: ``trunc(share * national total)``.

    s1 and s3 use their published percentage over 100.  For the s5 variants,
    ``effect = pct_s5 / pct_s3 - 1`` and ``share = (pct_s3 + pct_s3 * (effect * k)) / 100``
    with intensity k = 0.5, 1 and 2 for s5a, s5b and s5c.
    """
    rows = []
    for region in REGIONS:
        p = REGION_SHARES[region]
        effect = p["s5"] / p["s3"] - 1
        shares = {"s1": p["s1"] / 100, "s3": p["s3"] / 100}
        for s, k in SCENARIO_INTENSITY.items():
            shares[s] = (p["s3"] + p["s3"] * (effect * k)) / 100
        for s in PROJECTION_SCENARIOS:
            rows.append((region, s, float(shares[s])))
    df = spark.createDataFrame(rows, "climate_region string, scenario string, share double")
    return df.withColumn("projection", (F.col("share") * F.lit(float(national_total))).cast("long"))


def county_population_projection(regions: DataFrame, regional: DataFrame) -> DataFrame:
    """Each county's 2065 population per scenario, downscaled by its 2010 share of the region.

    ``trunc(projection(region, s) * (population_2010 / region_2010))``; counties
    without a region or a 2010 population are left out.
    """
    kept = regions.where(F.col("climate_region").isNotNull() & F.col("population_2010").isNotNull())
    region_totals = kept.groupBy("climate_region").agg(F.sum("population_2010").alias("__region_2010"))
    # Five regions x five scenarios: a fixed 25-row table, pivoted to one row per region.
    wide = regional.groupBy("climate_region").pivot("scenario", PROJECTION_SCENARIOS).agg(F.first("projection"))
    wide = wide.select("climate_region", *[F.col(s).alias(f"__p_{s}") for s in PROJECTION_SCENARIOS])
    # Both sides are keyed by climate region: at most five rows each.
    joined = kept.join(F.broadcast(region_totals), "climate_region").join(F.broadcast(wide), "climate_region")
    frac = F.col("population_2010").cast("double") / F.col("__region_2010").cast("double")
    return joined.select(
        "county_fips",
        "state_fips",
        "county_name",
        "population_2010",
        "state_name",
        "climate_region",
        frac.alias("percentage_of_regional_population"),
        *[(F.col(f"__p_{s}").cast("double") * frac).cast("long").alias(f"population_2065_{s}") for s in PROJECTION_SCENARIOS],
    )


def projection_truncation_audit(regional: DataFrame, projection: DataFrame) -> DataFrame:
    """Per region and scenario: how far the county sum falls short of the regional projection."""
    long = projection.select(
        "climate_region",
        F.explode(
            F.array(*[F.struct(F.lit(s).alias("scenario"), F.col(f"population_2065_{s}").alias("p")) for s in PROJECTION_SCENARIOS])
        ).alias("x"),
    ).select("climate_region", "x.scenario", "x.p")
    sums = long.groupBy("climate_region", "scenario").agg(
        F.sum("p").cast("long").alias("county_sum"), F.count(F.lit(1)).alias("counties")
    )
    # The regional projection is the fixed 25-row region x scenario table.
    return sums.join(F.broadcast(regional.select("climate_region", "scenario", "projection")), ["climate_region", "scenario"]).select(
        "climate_region", "scenario", "projection", "county_sum", "counties",
        (F.col("projection") - F.col("county_sum")).alias("shortfall"),
    )


def projection_backtest(projection: DataFrame, pop_panel: DataFrame, base_year: int = 2010) -> DataFrame:
    """What each later year's county population would be had counties kept their ``base_year`` share of the region.

    The region's population is what its projected counties had that year, so
    the errors of a region add up to 0 when none of them lacks a count.
    """
    later = pop_panel.where((F.col("year") > base_year) & F.col("population").isNotNull()).select("county_fips", "year", F.col("population").alias("actual"))
    rows = projection.select("county_fips", "climate_region", "percentage_of_regional_population").join(later, "county_fips")
    # Five regions and a few years.
    regions = rows.groupBy("climate_region", "year").agg(F.sum("actual").alias("regional_population"))
    predicted = F.col("percentage_of_regional_population") * F.col("regional_population")
    return (
        rows.join(F.broadcast(regions), ["climate_region", "year"])
        .withColumn("predicted", predicted)
        .withColumn("error", F.col("predicted") - F.col("actual"))
        .select(
            "county_fips", "year", "climate_region", "actual", "regional_population", "predicted", "error",
            (F.try_divide("error", F.col("actual").cast("double")) * 100).alias("error_pct"),
        )
    )


def migration_impact(projection: DataFrame) -> DataFrame:
    """Extra residents per county and scenario (s1, s5a, s5b, s5c) against the s3 baseline."""
    scen = ["s1", "s5a", "s5b", "s5c"]
    long = projection.select(
        "county_fips",
        F.col("population_2065_s3").alias("baseline"),
        F.explode(
            F.array(*[F.struct(F.lit(s).alias("scenario"), F.col(f"population_2065_{s}").alias("projected")) for s in scen])
        ).alias("x"),
    )
    extra = F.col("x.projected") - F.col("baseline")
    pct = round_half_even(F.try_divide(extra.cast("double"), F.col("baseline").cast("double")) * 100, 1)
    return long.select(
        "county_fips", "x.scenario", "x.projected", "baseline", extra.alias("additional_residents"), pct.alias("additional_pct")
    )


# ---------------------------------------------------------------- growth and indicators


def scenario_growth(projection: DataFrame, pop_panel: DataFrame, base_year: int = 2023) -> DataFrame:
    """Percentage growth from ``base_year`` to 2065 for s3, s5a, s5b and s5c."""
    base = pop_panel.where(F.col("year") == base_year).select(
        "county_fips", F.col("population").alias("population_2023")
    )
    joined = projection.join(base, "county_fips", "left")
    long = joined.select(
        "county_fips",
        "population_2023",
        F.explode(
            F.array(*[F.struct(F.lit(s).alias("scenario"), F.col(f"population_2065_{s}").alias("p")) for s in GROWTH_SCENARIOS])
        ).alias("x"),
    )
    growth = F.try_divide((F.col("x.p") - F.col("population_2023")).cast("double"), F.col("population_2023").cast("double")) * 100
    return long.select("county_fips", "x.scenario", "population_2023", growth.alias("growth_pct"))


BASE_COLUMNS = [
    "population",
    "public_school_students",
    "public_school_teachers",
    "elementary_school_population",
    "middle_school_population",
    "high_school_population",
    "total_employed_population",
    "total_labor_force",
    "total_housing_units",
    "occupied_housing_units",
] + JOB_OPENING_COLUMNS


def indicator_base_panel(
    economic: DataFrame,
    education: DataFrame,
    housing: DataFrame,
    jobs: DataFrame,
    schools: DataFrame,
    year: int = 2023,
) -> DataFrame:
    """Base rows for forecasting: four panels inner-joined, schools full-outer-joined.

    Inputs are measure tables without z-scores.  Each is cut to ``year``
    before joining, so the joins only move one year of data.  Identity columns
    take the first non-NULL value among the panels in order.
    """
    key = ["county_fips", "year"]
    ident = ["state", "county", "name", "population"]
    e = economic.where(F.col("year") == year).select(*key, *[F.col(c).alias(f"e_{c}") for c in ident], "total_employed_population", "total_labor_force")
    d = education.where(F.col("year") == year).select(*key, *[F.col(c).alias(f"d_{c}") for c in ident], "elementary_school_population", "middle_school_population", "high_school_population")
    h = housing.where(F.col("year") == year).select(*key, *[F.col(c).alias(f"h_{c}") for c in ident], "total_housing_units", "occupied_housing_units")
    j = jobs.where(F.col("year") == year).select(*key, *[F.col(c).alias(f"j_{c}") for c in ident], *JOB_OPENING_COLUMNS)
    s = schools.where(F.col("year") == year).select(*key, *[F.col(c).alias(f"s_{c}") for c in ident], "public_school_students", "public_school_teachers")
    inner = e.join(d, key).join(h, key).join(j, key)
    full = inner.join(s, key, "full")
    out = full.select(
        "county_fips",
        "year",
        *[F.coalesce(*[F.col(f"{p}_{c}") for p in "edhjs"]).alias(c) for c in ["state", "county", "name"]],
        F.coalesce(*[F.col(f"{p}_population") for p in "edhjs"]).cast("double").alias("population"),
        *[F.col(c).cast("double").alias(c) for c in BASE_COLUMNS if c != "population"],
    )
    return out.select("county_fips", "year", "state", "county", "name", *[c for c in INDICATOR_BASE_ORDER])


INDICATOR_BASE_ORDER = [
    "population",
    "public_school_students",
    "public_school_teachers",
    "elementary_school_population",
    "middle_school_population",
    "high_school_population",
    "total_employed_population",
    "total_labor_force",
    "total_housing_units",
    "occupied_housing_units",
] + JOB_OPENING_COLUMNS

PROJECTED_ORDER = SCALED_INDICATORS + ["public_school_teachers", "total_housing_units"]


def projected_indicators(base: DataFrame, growth: DataFrame) -> DataFrame:
    """Five rows per county: the unscaled 'original' and s3, s5a, s5b, s5c,
    each scaled measure being ``round(x * (1 + growth_pct / 100))``.

    Counties without growth rows get no rows.  Growth is pivoted to one row
    per county first, so the expansion is a join of two county-keyed tables
    followed by a per-row explode (no second shuffle).
    """
    g = growth.groupBy("county_fips").pivot("scenario", GROWTH_SCENARIOS).agg(F.first("growth_pct"))
    g = g.select("county_fips", *[F.col(s).alias(f"__g_{s}") for s in GROWTH_SCENARIOS])
    joined = base.join(g, "county_fips")
    variants = [F.struct(F.lit("original").alias("scenario"), F.lit(None).cast("double").alias("g"), F.lit(False).alias("scaled"))]
    variants += [F.struct(F.lit(s).alias("scenario"), F.col(f"__g_{s}").alias("g"), F.lit(True).alias("scaled")) for s in GROWTH_SCENARIOS]
    exploded = joined.withColumn("__v", F.explode(F.array(*variants)))
    factor = F.lit(1.0) + F.col("__v.g") / 100
    scaled = {
        c: F.when(F.col("__v.scaled"), round_half_even(F.col(c) * factor)).otherwise(F.col(c)) for c in SCALED_INDICATORS
    }
    return exploded.select(
        "county_fips",
        "year",
        F.col("__v.scenario").alias("scenario"),
        *[v.alias(k) for k, v in scaled.items()],
        "public_school_teachers",
        "total_housing_units",
        F.col("total_employed_population").alias("__employed_2023"),
    )


CAPACITY_METRICS = ["student_teacher_ratio", "available_housing_units", "unemployment_rate"]


def capacity_metrics(projected: DataFrame) -> DataFrame:
    """Capacity stress per county and scenario with 2023 capacity held fixed.

    ``student_teacher_ratio = students / teachers_2023``,
    ``available_housing_units = units_2023 - occupied``,
    ``total_employed_percentage = employed_2023 / labor force * 100`` and
    ``unemployment_rate = 100 - that``; then guarded per-scenario z-scores.
    Teachers and units are never scaled, so each row's own values are the
    2023 ones; 2023 employment rides along from the expansion.
    """
    employed_pct = ratio("__employed_2023", "total_labor_force") * 100
    df = projected.select(
        "county_fips",
        "year",
        "scenario",
        "population",
        "public_school_students",
        "total_labor_force",
        "occupied_housing_units",
        ratio("public_school_students", "public_school_teachers").alias("student_teacher_ratio"),
        (F.col("total_housing_units") - F.col("occupied_housing_units")).alias("available_housing_units"),
        employed_pct.alias("total_employed_percentage"),
        (F.lit(100.0) - employed_pct).alias("unemployment_rate"),
    )
    return add_guarded_zscores(df, CAPACITY_METRICS, by=["scenario"])


def _indices(df: DataFrame, u: str, s: str, a: str) -> list:
    return [
        weighted_sum([(w[0], u), (w[1], s), (w[2], a)]).alias(name) for name, w in PROJECTED_INDEX_WEIGHTS.items()
    ]


def projected_indices(metrics: DataFrame) -> DataFrame:
    """Four weighted indices per county and scenario.

    Rows with students are standardized with the population std over all
    scenarios pooled (one global aggregate, broadcast back as one row).
    """
    rows = metrics.where(F.col("public_school_students") > 0).select(
        "county_fips", "scenario", "unemployment_rate", "student_teacher_ratio", "available_housing_units"
    )
    std = add_standardized(rows, ["unemployment_rate", "student_teacher_ratio", "available_housing_units"])
    return std.select(
        "county_fips", "scenario", *_indices(std, "unemployment_rate", "student_teacher_ratio", "available_housing_units")
    )


def within_county_indices(metrics: DataFrame) -> DataFrame:
    """Compare each county's scenario rows with each other.

    Per-county z-scores (population std) and min-max values, and the
    projected-index weights applied to those z-scores.  A county has about
    five rows, so a window per county is a small group per task.
    """
    w = Window.partitionBy("county_fips")
    out = metrics.select("county_fips", "scenario", *CAPACITY_METRICS)
    cols = {}
    for m in CAPACITY_METRICS:
        lo, hi = F.min(m).over(w), F.max(m).over(w)
        mean, sd = F.avg(m).over(w), F.stddev_pop(m).over(w)
        flat = lo == hi
        cols[f"z_{m}"] = F.when(F.col(m).isNull(), F.lit(None).cast("double")).when(flat, 0.0).otherwise((F.col(m) - mean) / sd)
        cols[f"minmax_{m}"] = F.when(F.col(m).isNull(), F.lit(None).cast("double")).when(flat, 0.0).otherwise((F.col(m) - lo) / (hi - lo))
    out = out.withColumns(cols)
    z = [f"z_{m}" for m in CAPACITY_METRICS]
    mm = [f"minmax_{m}" for m in CAPACITY_METRICS]
    return out.select(
        "county_fips", "scenario", *z, *mm, *_indices(out, "z_unemployment_rate", "z_student_teacher_ratio", "z_available_housing_units")
    )


def state_population_projection(projection: DataFrame, pop_panel: DataFrame, base_year: int = 2023) -> DataFrame:
    """County projections summed to states, with the state's ``base_year``
    population and growth to 2065 per scenario.

    One partial aggregation per side; the state tables have one row per state.
    """
    sums = projection.groupBy(F.col("state_fips").alias("state"), "state_name", "climate_region").agg(
        F.count(F.lit(1)).alias("counties"),
        *[F.sum(f"population_2065_{s}").cast("long").alias(f"population_2065_{s}") for s in PROJECTION_SCENARIOS],
    )
    base = pop_panel.where(F.col("year") == base_year).groupBy("state").agg(
        F.sum("population").cast("long").alias("population_2023")
    )
    joined = sums.join(base, "state", "left")
    long = joined.select(
        "state", "state_name", "climate_region", "counties", "population_2023",
        F.explode(F.array(*[F.struct(F.lit(s).alias("scenario"), F.col(f"population_2065_{s}").alias("p")) for s in PROJECTION_SCENARIOS])).alias("x"),
    )
    growth = F.try_divide((F.col("x.p") - F.col("population_2023")).cast("double"), F.col("population_2023").cast("double")) * 100
    return long.select(
        "state", "state_name", "climate_region", "counties", "x.scenario",
        F.col("x.p").alias("population_2065"), "population_2023", growth.alias("growth_pct"),
    )
