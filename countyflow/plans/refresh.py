"""The nightly refresh: every stage from raw extracts to published tables.

Stages run in order and each writes its table under one output root; the
next stages read the written table back instead of recomputing it, which
also cuts the lineage of long plans.  The run stops at the first failure.
Every stage and published table is logged with its outcome.
"""

from __future__ import annotations

import logging
import time
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from countyflow.plans.catalog import CountyData
from countyflow.sinks.publish import failure_reason, publish_each
from countyflow.sinks.writers import write_table

log = logging.getLogger(__name__)

# (stage, table written, CountyData attribute, partition column or None)
STAGES = [
    ("boundaries", "county", "county_dimension", None),
    ("states", "state_names", "state_dimension", None),
    ("population", "cleaned_population_data", "population_panel", "year"),
    ("economic", "cleaned_economic_data", "economic_panel", None),
    ("education", "cleaned_education_data", "education_panel", None),
    ("housing", "cleaned_housing_data", "housing_panel", None),
    ("state job openings", "state_job_opening_data", "state_job_openings", "year"),
    ("job openings", "cleaned_job_openings_data", "county_job_openings", None),
    ("crime", "cleaned_crime_data", "county_crime_panel", None),
    ("hazard risk", "cleaned_fema_nri_data", "hazard_risk_panel", None),
    ("metro areas", "cleaned_cbsa_data", "metro_area_panel", None),
    ("public schools", "cleaned_public_school_data", "public_school_panel", None),
    ("receiver places", "cleaned_receiver_places_data", "receiver_places_panel", None),
    ("history", "timeseries_population", "population_history", None),
    ("population projection", "county_population_projections", "county_population_projection", None),
    ("capacity", "combined_2065_data", "capacity_metrics", None),
    ("projected indices", "projected_socioeconomic_indices", "projected_indices", None),
    ("socioeconomic index", "socioeconomic_indices", "socioeconomic_index", None),
    ("socioeconomic rankings", "socioeconomic_indices_rankings", "socioeconomic_rankings", None),
    ("county snapshots", "census_counties_data", "county_snapshots", "year"),
    ("boundary simplification", "simplified_boundaries", "simplified_boundaries", None),
]


LOG_COLUMNS = (
    "run_id string, started_at timestamp, stage string, table_name string, status string, "
    "row_count bigint, seconds double, reason string"
)


def run_refresh(spark: SparkSession, folder: str, output_root: str) -> list[tuple]:
    """Run every stage in order, stopping at the first failure, then publish what was written.

    Returns the rows of ``LOG_COLUMNS``: one for each stage and one for each
    published table, with status 'done', 'replaced', 'failed' or 'skipped'
    and the reason of a failure.  They are also appended to
    ``<output_root>/run_log``, which keeps the log of every run.
    """
    root = output_root.rstrip("/")
    data = CountyData(spark, folder, store=root)
    run_id = uuid.uuid4().hex
    entries = []
    written: dict[str, DataFrame] = {}

    def enter(stage, table, status, rows, started, reason=None):
        seconds = round(time.time() - started.timestamp(), 3) if started else None
        entries.append((run_id, started, stage, table, status, rows, seconds, reason))

    failed = False
    for stage, table, attr, partition in STAGES:
        if failed:
            enter(stage, table, "skipped", None, None)
            continue
        started = datetime.now()
        try:
            if attr == "simplified_boundaries":
                stored = data.simplified_boundaries
            else:
                df = getattr(data, attr)
                path = f"{root}/{table}"
                write_table(df, path, [partition] if partition else None)
                stored = spark.read.parquet(path).select(*df.columns)
                # Later stages read the stored table rather than its plan.
                data.__dict__[attr] = stored
            rows = stored.count()
            written[table] = stored
            enter(stage, table, "done", rows, started)
        except Exception as error:
            failed = True
            enter(stage, table, "failed", None, started, failure_reason(error))
            log.error("stage %s failed: %s", stage, failure_reason(error))
    for table, stored in written.items():
        if failed:
            enter("publish", table, "skipped", None, None)
        else:
            started = datetime.now()
            (outcome,) = publish_each(spark, {table: stored}, f"{root}/published")
            enter("publish", outcome.table_name, outcome.status, outcome.row_count, started, outcome.reason)
    spark.createDataFrame(entries, LOG_COLUMNS).coalesce(1).write.mode("append").parquet(f"{root}/run_log")
    return entries


def nightly_refresh(spark: SparkSession, folder: str, output_root: str) -> DataFrame:
    """Run every stage; returns (stage, table_name, status, row_count, seconds), publishing as one last stage."""
    entries = run_refresh(spark, folder, output_root)
    rows = [e[2:7] for e in entries if e[2] != "publish"]
    published = [e for e in entries if e[2] == "publish"]
    statuses = {e[4] for e in published}
    status = "skipped" if not published or "skipped" in statuses else "failed" if "failed" in statuses else "done"
    rows.append(("publish", None, status, len(published), round(sum(e[6] or 0.0 for e in published), 3)))
    return spark.createDataFrame(rows, "stage string, table_name string, status string, row_count bigint, seconds double")


def refresh_run_log(spark: SparkSession, folder: str, output_root: str) -> DataFrame:
    """Run every stage and return the log of all runs under ``output_root``."""
    run_refresh(spark, folder, output_root)
    return spark.read.schema(LOG_COLUMNS).parquet(f"{output_root.rstrip('/')}/run_log")
