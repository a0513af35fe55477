"""Runnable jobs: each takes a SparkSession and a folder of raw Parquet tables.

Every function here reads the whole raw tables it needs and returns a lazy
DataFrame (jobs that must store something write it first and return what
they stored).  ``python -m countyflow <job> <folder>`` runs one of them.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countyflow.config import GROWTH_SCENARIOS, PROJECTION_SCENARIOS
from countyflow.plans import areas, dimensions, geometry, lookups, panels, projection, reports, socioeconomic
from countyflow.plans.catalog import CountyData
from countyflow.sinks import publish, writers, year_store
from countyflow.sources import column_maps
from countyflow.sources.column_maps import DEFAULT_COLUMN_MAPS, uncovered_years
from countyflow.sources.series import flatten_series

log = logging.getLogger(__name__)

# ---------------------------------------------------------------- dimensions


def state_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Contiguous-state dimension with padded codes."""
    return CountyData(spark, folder).state_dimension


def county_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """County dimension from both boundary vintages (2020 wins)."""
    return CountyData(spark, folder).county_dimension


def county_dimension_history(spark: SparkSession, folder: str) -> DataFrame:
    """County codes, names and boundaries per vintage, with renames."""
    return dimensions.county_dimension_history(CountyData(spark, folder).raw("county_shapes"))


def counties_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted county codes of each state."""
    return dimensions.counties_by_state(CountyData(spark, folder).county_dimension)


def county_code_lookup(spark: SparkSession, folder: str, names=None) -> DataFrame:
    """Codes for full county names; by default every name found in either boundary vintage."""
    d = CountyData(spark, folder)
    if names is None:
        names = d.raw("county_shapes").select(F.col("NAME").alias("name"))
    return dimensions.county_code_lookup(d.county_dimension, names)


def county_metadata_lookup(spark: SparkSession, folder: str, codes=None) -> DataFrame:
    """County codes and names for all, one or several counties."""
    return dimensions.county_metadata(CountyData(spark, folder).county_dimension, codes)


# ---------------------------------------------------------------- panels


def county_population_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly county population panel."""
    return CountyData(spark, folder).population_panel


def economic_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned economic panel."""
    return CountyData(spark, folder).economic_panel


def education_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned education panel."""
    return CountyData(spark, folder).education_panel


def housing_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned housing panel."""
    return CountyData(spark, folder).housing_panel


def state_job_openings(spark: SparkSession, folder: str) -> DataFrame:
    """State monthly job openings from workbook rows."""
    return CountyData(spark, folder).state_job_openings


def job_openings_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Usability and kept/skipped rows per job-openings workbook."""
    return panels.job_openings_rejects(CountyData(spark, folder).raw("job_openings"))


def county_job_openings(spark: SparkSession, folder: str) -> DataFrame:
    """State job openings allocated to counties."""
    return CountyData(spark, folder).county_job_openings


def stat_series_flatten(spark: SparkSession, folder: str, years=(2010, 2023)) -> DataFrame:
    """Fetched series flattened to one value per place, variable and year."""
    return flatten_series(CountyData(spark, folder).raw("series_points"), years)


def county_crime_panel(spark: SparkSession, folder: str) -> DataFrame:
    """State crime counts allocated to counties."""
    return CountyData(spark, folder).county_crime_panel


def hazard_risk_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly county natural-hazard risk score panel."""
    return CountyData(spark, folder).hazard_risk_panel


def metro_area_panel(spark: SparkSession, folder: str) -> DataFrame:
    """County to CBSA links stamped 2023."""
    return CountyData(spark, folder).metro_area_panel


def public_school_panel(spark: SparkSession, folder: str) -> DataFrame:
    """County public school totals from the school roster."""
    return CountyData(spark, folder).public_school_panel


def unmatched_school_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Roster groups left out of the school panel, with a reason."""
    d = CountyData(spark, folder)
    return panels.unmatched_school_groups(d.raw("school_roster"), d.population_panel)


def school_roster_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The school roster with re-reported schools resolved to their latest report."""
    return panels.school_roster_latest(CountyData(spark, folder).raw("school_roster"))


def school_double_count_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Public school totals per county over all roster rows beside those over latest reports."""
    d = CountyData(spark, folder)
    return panels.school_double_count_audit(d.raw("school_roster"), d.population_panel)


def classroom_crowding(spark: SparkSession, folder: str) -> DataFrame:
    """Share of students in crowded schools per county."""
    d = CountyData(spark, folder)
    return panels.classroom_crowding(d.raw("school_roster"), d.population_panel)


def receiver_places_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Receiver-place scores with codes found by name."""
    return CountyData(spark, folder).receiver_places_panel


def county_snapshots(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Yearly county lists with boundaries, written one folder per year and read back."""
    d = CountyData(spark, folder)
    target = target or writers.scratch_folder(spark, "county-snapshots")
    writers.write_year_partitions(panels.county_snapshots(d.population_panel, d.county_dimension), target)
    stored = spark.read.parquet(target)
    return stored.select("county_fips", F.col("year").cast("int").alias("year"), "state", "county", "name", "geometry")


def population_history(spark: SparkSession, folder: str) -> DataFrame:
    """Decade population history 1900-2020 per county."""
    return CountyData(spark, folder).population_history


def population_history_long(spark: SparkSession, folder: str) -> DataFrame:
    """Decade population history, one row per county and decade."""
    return panels.population_history_long(CountyData(spark, folder).population_history)


def raw_value_audit(spark: SparkSession, folder: str) -> DataFrame:
    """NULL and unparsable counts per raw measure column."""
    from countyflow.config import ECONOMIC_COLUMNS, EDUCATION_COLUMNS, HOUSING_COLUMNS

    d = CountyData(spark, folder)
    housing_cols = sorted({c for pair in HOUSING_COLUMNS.values() for c in pair})
    tables = {
        "census_population": (d.raw("census_population"), ["B01003_001E"]),
        "census_economic": (d.raw("census_economic"), list(ECONOMIC_COLUMNS.values())),
        "census_education": (d.raw("census_education"), list(EDUCATION_COLUMNS.values())),
        "census_housing": (d.raw("census_housing"), housing_cols),
        "school_roster": (d.raw("school_roster"), ["students", "teachers"]),
        "decennial_history": (d.raw("decennial_history"), [f"pop{y}" for y in range(1900, 2000, 10)]),
    }
    return panels.raw_value_audit(tables)


# ---------------------------------------------------------------- projections


def climate_region_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """2010 counties with state name and climate region."""
    return CountyData(spark, folder).climate_regions


def regional_population_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Regional 2010 population shares beside the published ones."""
    return projection.regional_population_shares(CountyData(spark, folder).climate_regions, spark)


def county_population_projection(spark: SparkSession, folder: str) -> DataFrame:
    """County 2065 population under five scenarios."""
    return CountyData(spark, folder).county_population_projection


def projection_truncation_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Shortfall of county projection sums against regional projections."""
    d = CountyData(spark, folder)
    return projection.projection_truncation_audit(d.regional_projection, d.county_population_projection)


def migration_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Extra residents per county and scenario against s3."""
    return projection.migration_impact(CountyData(spark, folder).county_population_projection)


def scenario_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Population growth 2023 to 2065 per county and scenario."""
    return CountyData(spark, folder).scenario_growth


def indicator_base_panel(spark: SparkSession, folder: str) -> DataFrame:
    """2023 base rows for indicator forecasting."""
    return CountyData(spark, folder).indicator_base_panel


def projected_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """2023 indicators scaled by scenario growth."""
    return CountyData(spark, folder).projected_indicators.drop("__employed_2023")


def capacity_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Capacity stress per county and scenario."""
    return CountyData(spark, folder).capacity_metrics


def projected_indices(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted indices on pooled standardized capacity metrics."""
    return CountyData(spark, folder).projected_indices


def within_county_indices(spark: SparkSession, folder: str) -> DataFrame:
    """Per-county comparison of scenario rows."""
    return projection.within_county_indices(CountyData(spark, folder).capacity_metrics)


# ---------------------------------------------------------------- historical index


def socioeconomic_index(spark: SparkSession, folder: str) -> DataFrame:
    """Historical county-year socioeconomic index."""
    return CountyData(spark, folder).socioeconomic_index


def socioeconomic_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ranks of county-years on each index profile."""
    index = writers.materialize(CountyData(spark, folder).socioeconomic_index, "socioeconomic-index")
    return socioeconomic.socioeconomic_rankings(index)


def approximate_index_rankings(spark: SparkSession, folder: str, sketches: str | None = None) -> DataFrame:
    """Approximate ranks of county-years on each index profile; ``sketches`` is a folder that keeps what each year adds."""
    index = writers.materialize(CountyData(spark, folder).socioeconomic_index, "socioeconomic-index")
    return socioeconomic.approximate_index_rankings(index, socioeconomic.yearly_index_sketches(index, sketches))


def index_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Index profiles in long form with labels."""
    return socioeconomic.index_trend(CountyData(spark, folder).socioeconomic_index)


def index_profile(spark: SparkSession, folder: str, years=None) -> DataFrame:
    """Index profiles at first, middle and last year of each county."""
    return socioeconomic.index_profile(CountyData(spark, folder).socioeconomic_index, years)


# ---------------------------------------------------------------- reports


def rent_burden(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly rent burden per county."""
    d = CountyData(spark, folder)
    return reports.rent_burden(d.housing_measures, d.economic_measures)


def vacancy_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly vacancy per county."""
    return reports.vacancy_trend(CountyData(spark, folder).housing_measures)


def unemployment_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly unemployment per county."""
    return reports.unemployment_trend(CountyData(spark, folder).economic_measures)


def labor_participation(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly labor force participation per county."""
    d = CountyData(spark, folder)
    pop = d.population_panel.select("county_fips", "year", "population")
    return reports.labor_participation(d.economic_measures.join(pop, ["county_fips", "year"], "left"))


def education_attainment(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly attainment shares per county."""
    return reports.education_attainment(CountyData(spark, folder).education_measures)


def latest_attainment(spark: SparkSession, folder: str) -> DataFrame:
    """Attainment shares at each county's latest year."""
    return reports.latest_attainment(CountyData(spark, folder).education_measures)


def unemployment_by_education(spark: SparkSession, folder: str) -> DataFrame:
    """Unemployed share at each attainment level."""
    return reports.unemployment_by_education(CountyData(spark, folder).education_measures)


def employment_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Scenarios with projected unemployment above 4 percent."""
    return reports.employment_impact(CountyData(spark, folder).capacity_metrics)


def education_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Scenarios with projected student-teacher ratio above 16."""
    return reports.education_impact(CountyData(spark, folder).capacity_metrics)


def housing_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Projected occupancy and vacancy flags."""
    return reports.housing_impact(CountyData(spark, folder).capacity_metrics)


def policy_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommendation rows for the medium and high scenarios."""
    return reports.policy_recommendations(CountyData(spark, folder).capacity_metrics)


def state_stress_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged county counts per state and scenario."""
    return reports.state_stress_summary(CountyData(spark, folder).capacity_metrics)


def county_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Education, housing and labor ratings per county and scenario."""
    return reports.county_ratings(CountyData(spark, folder).capacity_metrics)


def population_trajectory(spark: SparkSession, folder: str) -> DataFrame:
    """Decade history followed by 2065 values per scenario."""
    d = CountyData(spark, folder)
    return reports.population_trajectory(d.population_history, d.county_population_projection)


def hazard_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Hazards of each county ranked by score."""
    return reports.hazard_ranking(CountyData(spark, folder).raw("series_points"))


def hazard_risk_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Risk levels and bands of each county-year hazard score."""
    return reports.hazard_risk_bands(CountyData(spark, folder).hazard_risk_panel)


def population_at_risk(spark: SparkSession, folder: str) -> DataFrame:
    """People at each natural-hazard risk level, by climate region and year."""
    d = CountyData(spark, folder)
    return reports.population_at_risk(d.hazard_risk_panel, d.state_dimension)


def projection_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """How well constant shares of the region predict each later year's county population."""
    d = CountyData(spark, folder)
    return projection.projection_backtest(d.county_population_projection, d.population_panel)


def school_size_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Schools and students per county by school size."""
    d = CountyData(spark, folder)
    return panels.school_size_bands(d.raw("school_roster"), d.population_panel)


# ---------------------------------------------------------------- lookups


def population_projection_lookup(spark: SparkSession, folder: str, codes=None) -> DataFrame:
    """Projection rows for all, one or several counties."""
    return lookups.population_projection_lookup(CountyData(spark, folder).county_population_projection, codes)


def population_history_lookup(spark: SparkSession, folder: str, codes=None) -> DataFrame:
    """History rows for all, one or several counties."""
    return lookups.population_history_lookup(CountyData(spark, folder).population_history, codes)


def rent_timeseries(spark: SparkSession, folder: str, codes=None) -> DataFrame:
    """Median rent by year for all, one or several counties."""
    return lookups.rent_timeseries(CountyData(spark, folder).housing_measures, codes)


def projected_indices_lookup(spark: SparkSession, folder: str, codes=None) -> DataFrame:
    """Projected index rows for all, one or several counties."""
    return lookups.projected_indices_lookup(CountyData(spark, folder).projected_indices, codes)


def scenario_zscores_lookup(spark: SparkSession, folder: str, codes=None, column_name: str = "population_2065_s5a") -> DataFrame:
    """Capacity z-scores of counties for the scenario named in ``column_name``."""
    return lookups.scenario_zscores_lookup(CountyData(spark, folder).capacity_metrics, codes, column_name)


def _panel_tables(d: CountyData) -> dict[str, DataFrame]:
    return {
        "economic": d.economic_panel,
        "education": d.education_panel,
        "housing": d.housing_panel,
        "job openings": d.county_job_openings,
        "crime": d.county_crime_panel,
        "hazard": d.hazard_risk_panel,
        "metro area": d.metro_area_panel,
        "public school": d.public_school_panel,
    }


def indicator_series_lookup(
    spark: SparkSession, folder: str, table: str = "economic", measure: str = "median_income", codes=None, year=None
) -> DataFrame:
    """One measure of one cleaned panel for chosen counties and year."""
    return lookups.indicator_series_lookup(_panel_tables(CountyData(spark, folder)), table, measure, codes, year)


# Published name of each table and where ``CountyData`` has it.
PUBLISHED = {
    "county": "county_dimension",
    "cleaned_population_data": "population_panel",
    "cleaned_economic_data": "economic_panel",
    "cleaned_education_data": "education_panel",
    "cleaned_housing_data": "housing_panel",
    "cleaned_job_openings_data": "county_job_openings",
    "cleaned_crime_data": "county_crime_panel",
    "cleaned_fema_nri_data": "hazard_risk_panel",
    "cleaned_cbsa_data": "metro_area_panel",
    "cleaned_public_school_data": "public_school_panel",
    "cleaned_receiver_places_data": "receiver_places_panel",
    "timeseries_population": "population_history",
    "county_population_projections": "county_population_projection",
    "combined_2065_data": "capacity_metrics",
    "projected_socioeconomic_indices": "projected_indices",
    "socioeconomic_indices": "socioeconomic_index",
}


def _published(d: CountyData) -> dict[str, Callable[[], DataFrame]]:
    """The published tables by name, each built when it is called for."""
    return {name: partial(getattr, d, attribute) for name, attribute in PUBLISHED.items()}


def county_table_rows(spark: SparkSession, folder: str, table: str = "cleaned_economic_data", code="36029") -> DataFrame:
    """All rows of one county from a published table chosen by name."""
    return lookups.county_table_rows(_published(CountyData(spark, folder)), table, code)


def metro_counties(spark: SparkSession, folder: str, kind: str | None = None, exclude_states=()) -> DataFrame:
    """Counties of metro or micro areas with names."""
    d = CountyData(spark, folder)
    return lookups.metro_counties(d.metro_area_panel, d.county_dimension, kind, exclude_states)


# ---------------------------------------------------------------- boundaries and layers


def boundary_parse(spark: SparkSession, folder: str) -> DataFrame:
    """County boundaries as nested coordinate arrays."""
    return CountyData(spark, folder).boundary_parse


def boundary_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Area-weighted centroids of county boundaries."""
    return CountyData(spark, folder).boundary_centroids


def boundary_simplify(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Simplified county boundaries, stored once."""
    return CountyData(spark, folder, store).simplified_boundaries


def geojson_export(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """County dimension as GeoJSON features, written one feature per line."""
    d = CountyData(spark, folder)
    features = geometry.geojson_features(d.county_dimension)
    target = target or writers.scratch_folder(spark, "county-geojson")
    features.select("feature").write.mode("overwrite").text(target)
    return features


def scenario_variation_layer(spark: SparkSession, folder: str, scenario: str = "s5a") -> DataFrame:
    """Map layer of projected change against s3 for one scenario."""
    if scenario not in PROJECTION_SCENARIOS:
        raise ValueError(f"unknown scenario {scenario!r}")
    d = CountyData(spark, folder)
    return geometry.scenario_variation_layer(
        d.county_population_projection, d.county_dimension, d.boundary_centroids, d.simplified_boundaries, scenario
    )


def hazard_risk_layer(spark: SparkSession, folder: str, year: int = 2023) -> DataFrame:
    """Map layer of hazard risk for one year."""
    d = CountyData(spark, folder)
    return geometry.hazard_risk_layer(d.hazard_risk_panel, d.county_dimension, d.simplified_boundaries, year)


def receiver_places_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Map layer of receiver status."""
    d = CountyData(spark, folder)
    return geometry.receiver_places_layer(d.receiver_places_panel, d.county_dimension, d.simplified_boundaries)


def state_map_layer(spark: SparkSession, folder: str, scenario: str = "s5a") -> DataFrame:
    """State map layer of projected change against s3 and of stressed counties, for one scenario."""
    if scenario not in GROWTH_SCENARIOS:
        raise ValueError(f"unknown scenario {scenario!r}")
    d = CountyData(spark, folder)
    stress = reports.state_stress_summary(d.capacity_metrics)
    return geometry.state_map_layer(
        stress, d.county_population_projection, d.state_dimension, d.state_boundaries, geometry.simplified_boundaries(d.state_boundaries, key="state"), scenario
    )


def nearest_receivers(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The nearest climate receiver counties of every other county."""
    d = CountyData(spark, folder)
    return geometry.nearest_receivers(d.receiver_places_panel, d.county_dimension, d.boundary_centroids, k)


# ---------------------------------------------------------------- sinks


def csv_export(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Economic panel exported as CSV, z-scores included, and read back."""
    return writers.export_csv(CountyData(spark, folder).economic_panel, target or writers.scratch_folder(spark, "csv-export"))


def incremental_year_load(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Load the population panel years missing from ``store``; return the stored panel."""
    store = store or writers.scratch_folder(spark, "population-panel-store")
    table, loaded = year_store.load_missing_years(spark, CountyData(spark, folder).population_panel, store)
    log.info("loaded years %s into %s", loaded, store)
    return table


def publish_tables(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Publish every cleaned, projected and index table to the catalog."""
    d = CountyData(spark, folder)
    location = location or writers.scratch_folder(spark, "published")
    return publish.publish_tables(spark, _published(d), location)


def school_roster_stream_totals(spark: SparkSession, folder: str, output: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """School panel maintained by a stream over landed roster files."""
    from countyflow.streaming import school_roster_stream_totals as run

    d = CountyData(spark, folder)
    output = output or writers.scratch_folder(spark, "school-totals")
    checkpoint = checkpoint or writers.scratch_folder(spark, "school-totals-checkpoint")
    schema = d.raw("school_roster").schema
    return run(spark, folder, schema, d.population_panel, output, checkpoint, file_pattern="school_roster*.parquet")


def stat_series_stream_ingest(spark: SparkSession, folder: str, output: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Flattened series maintained by a stream over fetched series files."""
    from countyflow.streaming import stat_series_stream_ingest as run

    d = CountyData(spark, folder)
    output = output or writers.scratch_folder(spark, "series")
    checkpoint = checkpoint or writers.scratch_folder(spark, "series-checkpoint")
    schema = d.raw("series_points").schema
    return run(spark, folder, schema, output, checkpoint, file_pattern="series_points*.parquet")


def county_report_card(spark: SparkSession, folder: str, scenario: str = "s5a") -> DataFrame:
    """One report row per county with trends, alerts, ratings and map values."""
    d = CountyData(spark, folder)
    return reports.county_report_card(
        d.county_dimension,
        d.economic_measures,
        d.housing_measures,
        d.education_measures,
        # Ratings, recommendations and alerts all read these.
        writers.materialize(d.capacity_metrics, "capacity-metrics"),
        panels.hazard_risk_panel(d.raw("series_points"), d.population_panel, with_z=False),
        panels.receiver_places_panel(d.raw("receiver_places"), d.population_panel, with_z=False),
        d.county_population_projection,
        d.boundary_centroids,
        scenario,
    )


def nightly_refresh(spark: SparkSession, folder: str, output_root: str | None = None) -> DataFrame:
    """Run every stage from raw extracts to published tables; a status per stage."""
    from countyflow.plans.refresh import nightly_refresh as run

    return run(spark, folder, output_root or writers.scratch_folder(spark, "refresh"))


def refresh_run_log(spark: SparkSession, folder: str, output_root: str | None = None) -> DataFrame:
    """Run every stage and return the log of all runs into that folder: each stage and published table, with reasons."""
    from countyflow.plans.refresh import refresh_run_log as run

    return run(spark, folder, output_root or writers.scratch_folder(spark, "refresh"))


def regional_projection(spark: SparkSession, folder: str) -> DataFrame:
    """2065 population per climate region and scenario, with the county sums beside it."""
    d = CountyData(spark, folder)
    audit = projection.projection_truncation_audit(d.regional_projection, d.county_population_projection)
    return d.regional_projection.join(audit.select("climate_region", "scenario", "county_sum"), ["climate_region", "scenario"], "left")


def state_population_projection(spark: SparkSession, folder: str) -> DataFrame:
    """County 2065 projections summed to states, with growth from 2023."""
    d = CountyData(spark, folder)
    return projection.state_population_projection(d.county_population_projection, d.population_panel)


def population_change(spark: SparkSession, folder: str) -> DataFrame:
    """Year-over-year population change per county."""
    return reports.population_change(CountyData(spark, folder).population_panel)


# ---------------------------------------------------------------- measures under lasting names


def _census_tables(d: CountyData) -> dict[str, DataFrame]:
    return {name: d.raw(f"census_{name}") for name in ("economic", "education", "housing")}


def mapped_measures(spark: SparkSession, folder: str, maps=DEFAULT_COLUMN_MAPS) -> DataFrame:
    """Census measures under lasting names, by a column map with year ranges; years in no range are logged."""
    tables = _census_tables(CountyData(spark, folder))
    for row in uncovered_years(tables, maps).orderBy("dataset", "year").collect():
        log.warning("no column map covers year %s of the %s extract (%s rows)", row["year"], row["dataset"], row["rows"])
    return column_maps.mapped_measures(tables, maps)


def implausible_values(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Census values that can't be true, written to a quarantine table and read back."""
    d = CountyData(spark, folder)
    target = quarantine or writers.scratch_folder(spark, "implausible-values")
    writers.write_table(panels.implausible_values(_census_tables(d), d.population_panel), target)
    return spark.read.parquet(target)


def state_boundaries(spark: SparkSession, folder: str) -> DataFrame:
    """Codes, names and boundaries of the contiguous states; a state without a shape stays."""
    d = CountyData(spark, folder)
    shapes = d.state_boundaries.withColumnRenamed("state", "state_fips")
    return d.state_dimension.join(shapes, "state_fips", "left").select("state_fips", "state_name", "geometry")


# ---------------------------------------------------------------- areas, needs and lost names


def area_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly population, unemployment and vacancy of the nation, regions, states and metro areas."""
    d = CountyData(spark, folder)
    return areas.area_indicators(d.population_panel, d.economic_measures, d.housing_measures, d.state_dimension, d.metro_area_panel)


def capacity_needs(spark: SparkSession, folder: str) -> DataFrame:
    """Teachers, homes and jobs each county must add by 2065 under each scenario."""
    return areas.capacity_needs(CountyData(spark, folder).projected_indicators)


def place_name_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Counties meant by school and receiver places whose names match none as written."""
    d = CountyData(spark, folder)
    matched = panels.receiver_candidates(d.population_panel)[0].select(F.col("__st").alias("code"), F.col("__nm").alias("county_name"))
    schools = panels.unmatched_school_groups(d.raw("school_roster"), d.population_panel)
    return areas.place_name_repair(schools, d.raw("receiver_places"), matched, d.population_panel)
