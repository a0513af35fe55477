"""Derived tables of one raw folder, each built once per ``CountyData``.

Jobs share intermediate DataFrames (the population panel feeds nearly every
other table).  Reusing the same DataFrame object lets Spark reuse the
exchange of a shared subplan instead of recomputing it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countyflow.plans import dimensions, panels, projection
from countyflow.sources.tables import read_raw


class CountyData:
    """Lazy access to the raw tables of ``folder`` and every table derived from them."""

    def __init__(self, spark: SparkSession, folder: str, store: str | None = None):
        self.spark = spark
        self.folder = folder
        # Where tables that must be stored once (such as simplified
        # boundaries) are written; a scratch folder when not given.
        self.store = store

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.folder, name)

    # dimensions
    @cached_property
    def state_dimension(self) -> DataFrame:
        return dimensions.state_dimension(self.raw("state_names"))

    @cached_property
    def county_dimension(self) -> DataFrame:
        return dimensions.county_dimension(self.raw("county_shapes"))

    # panels
    @cached_property
    def population_panel(self) -> DataFrame:
        return panels.population_panel(self.raw("census_population"))

    @cached_property
    def economic_measures(self) -> DataFrame:
        return panels.economic_measures(self.raw("census_economic"))

    @cached_property
    def economic_panel(self) -> DataFrame:
        return panels.economic_panel(self.raw("census_economic"), self.population_panel)

    @cached_property
    def education_measures(self) -> DataFrame:
        return panels.education_measures(self.raw("census_education"))

    @cached_property
    def education_panel(self) -> DataFrame:
        return panels.education_panel(self.raw("census_education"), self.population_panel)

    @cached_property
    def housing_measures(self) -> DataFrame:
        return panels.housing_measures(self.raw("census_housing"), self.economic_measures)

    @cached_property
    def housing_panel(self) -> DataFrame:
        return panels.housing_panel(self.raw("census_housing"), self.economic_measures, self.population_panel)

    @cached_property
    def state_job_openings(self) -> DataFrame:
        return panels.state_job_openings(self.raw("job_openings"))

    @cached_property
    def county_job_openings(self) -> DataFrame:
        return panels.county_job_openings(self.state_job_openings, self.population_panel)

    @cached_property
    def county_job_measures(self) -> DataFrame:
        return panels.county_job_openings(self.state_job_openings, self.population_panel, with_z=False)

    @cached_property
    def county_crime_panel(self) -> DataFrame:
        return panels.county_crime_panel(self.raw("series_points"), self.population_panel)

    @cached_property
    def hazard_risk_panel(self) -> DataFrame:
        return panels.hazard_risk_panel(self.raw("series_points"), self.population_panel)

    @cached_property
    def metro_area_panel(self) -> DataFrame:
        return panels.metro_area_panel(self.raw("cbsa_delineation"), self.population_panel)

    @cached_property
    def public_school_panel(self) -> DataFrame:
        return panels.public_school_panel(self.raw("school_roster"), self.population_panel)

    @cached_property
    def receiver_places_panel(self) -> DataFrame:
        return panels.receiver_places_panel(self.raw("receiver_places"), self.population_panel)

    @cached_property
    def population_history(self) -> DataFrame:
        return panels.population_history(self.raw("decennial_history"), self.raw("series_points"), self.raw("county_shapes"))

    # projections
    @cached_property
    def climate_regions(self) -> DataFrame:
        return projection.climate_region_assignment(self.population_panel, self.state_dimension)

    @cached_property
    def regional_projection(self) -> DataFrame:
        return projection.regional_projection(self.spark)

    @cached_property
    def county_population_projection(self) -> DataFrame:
        return projection.county_population_projection(self.climate_regions, self.regional_projection)

    @cached_property
    def scenario_growth(self) -> DataFrame:
        return projection.scenario_growth(self.county_population_projection, self.population_panel)

    @cached_property
    def public_school_measures(self) -> DataFrame:
        return panels.public_school_panel(self.raw("school_roster"), self.population_panel, with_z=False)

    @cached_property
    def indicator_base_panel(self) -> DataFrame:
        # Rows of the inner part exist in all four panels, and the job-openings
        # panel already carries the population panel's value, so the other
        # three need no population join of their own.
        none = F.lit(None).cast("long").alias("population")
        return projection.indicator_base_panel(
            self.economic_measures.select("*", none),
            self.education_measures.select("*", none),
            self.housing_measures.select("*", none),
            self.county_job_measures,
            self.public_school_measures,
        )

    @cached_property
    def projected_indicators(self) -> DataFrame:
        return projection.projected_indicators(self.indicator_base_panel, self.scenario_growth)

    @cached_property
    def capacity_metrics(self) -> DataFrame:
        return projection.capacity_metrics(self.projected_indicators)

    @cached_property
    def projected_indices(self) -> DataFrame:
        return projection.projected_indices(self.capacity_metrics)

    # boundaries
    @cached_property
    def boundary_parse(self) -> DataFrame:
        from countyflow.plans import geometry

        return geometry.boundary_parse(self.county_dimension)

    @cached_property
    def boundary_centroids(self) -> DataFrame:
        from countyflow.plans import geometry

        return geometry.boundary_centroids(self.boundary_parse)

    @cached_property
    def simplified_boundaries(self) -> DataFrame:
        """Simplified boundaries, computed once per boundary input and stored.

        The store is keyed by a signature of the raw boundary files and the
        tolerance, so map layers read the stored table instead of simplifying
        again, and a changed input gets a new table.
        """
        from countyflow.config import SIMPLIFY_TOLERANCE
        from countyflow.plans import geometry
        from countyflow.sinks.writers import scratch_root, source_signature, stored_once
        from countyflow.sources.tables import raw_path

        root = self.store or f"{scratch_root(self.spark)}/stored"
        sig = source_signature(self.spark, raw_path(self.folder, "county_shapes"), SIMPLIFY_TOLERANCE)
        path = f"{root}/simplified_boundaries/{sig}"
        return stored_once(self.spark, geometry.simplified_boundaries(self.county_dimension), path)

    @cached_property
    def state_boundaries(self) -> DataFrame:
        return dimensions.state_boundaries(self.raw("state_shapes"))

    # historical index
    @cached_property
    def county_crime_measures(self) -> DataFrame:
        return panels.county_crime_panel(self.raw("series_points"), self.population_panel, with_z=False)

    @cached_property
    def socioeconomic_index(self) -> DataFrame:
        from countyflow.plans import socioeconomic

        pop = self.population_panel.select("county_fips", "year", "population")
        return socioeconomic.socioeconomic_index(
            self.county_crime_measures,
            self.economic_measures.join(pop, ["county_fips", "year"], "left"),
            self.education_measures,
            self.housing_measures,
            self.county_job_measures,
        )

    @cached_property
    def socioeconomic_rankings(self) -> DataFrame:
        from countyflow.plans import socioeconomic

        return socioeconomic.socioeconomic_rankings(self.socioeconomic_index)

    @cached_property
    def county_snapshots(self) -> DataFrame:
        return panels.county_snapshots(self.population_panel, self.county_dimension)
