"""Shape of the physical plans: pruned scans, no Cartesian products, Python
only where boundaries are simplified, and results independent of partitioning."""

from __future__ import annotations

import pytest

from countyflow import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["economic_panel", "public_school_panel", "capacity_metrics", "projected_indices", "socioeconomic_index",
     "county_report_card", "approximate_index_rankings", "hazard_ranking", "population_trajectory"],
)
def test_no_cartesian_products_or_python(spark, tiny, name):
    text = plan_text(getattr(jobs, name)(spark, tiny))
    assert "CartesianProduct" not in text
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text
    if name != "county_report_card":
        assert "MapInPandas" not in text and "MapInArrow" not in text


def test_roster_scan_reads_only_needed_columns(spark, tiny):
    text = plan_text(jobs.public_school_panel(spark, tiny))
    schemas = [line for line in text.splitlines() if "ReadSchema" in line and "students" in line]
    assert schemas
    for line in schemas:
        read = line.split("ReadSchema: struct<", 1)[1]
        assert "school_name" not in read and "landed_at" not in read and "grades" not in read


def test_results_do_not_depend_on_partitioning(spark, tiny):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    out = {}
    try:
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            out[n] = sorted(tuple(r) for r in jobs.socioeconomic_rankings(spark, tiny).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert out["3"] == out["11"]
