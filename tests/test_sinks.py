"""Writers: exact round trips, reruns, restarts and failed publishes."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from countyflow import jobs
from countyflow.plans.refresh import refresh_run_log
from countyflow.sinks import export_csv, load_missing_years, year_store


def fresh(name):
    return os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), name)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_csv_round_trip(spark, odd):
    table = jobs.economic_panel(spark, odd).select("county_fips", "year", "name", "population", "unemployment_rate")
    target = fresh("csv")
    back = export_csv(table.withColumnRenamed("name", "NAME"), target)
    assert back.columns == ["county_fips", "year", "name", "population", "unemployment_rate"]
    assert rows(back) == rows(table)
    # Rerunning replaces the folder instead of adding to it.
    assert export_csv(table, target).count() == table.count()


def test_incremental_year_load(spark, tiny):
    panel = jobs.county_population_panel(spark, tiny)
    store = fresh("store")
    # A store that already holds 2010 with different (made-up) values keeps them.
    panel.where("year = 2010").withColumn("population", F.lit(-1).cast("long")).write.partitionBy("year").parquet(store)
    os.makedirs(os.path.join(store, "_staging-leftover", "year=2011"))
    table, loaded = load_missing_years(spark, panel, store)
    assert 2010 not in loaded and 2011 in loaded
    assert table.where("year = 2010").agg(F.max("population")).collect()[0][0] == -1
    assert rows(table.where("year <> 2010")) == rows(panel.where("year <> 2010"))
    again, loaded_again = load_missing_years(spark, panel, store)
    assert loaded_again == [] and again.count() == table.count()


def test_a_stop_at_any_step_leaves_whole_years(spark, monkeypatch):
    def panel(years, value):
        return spark.createDataFrame([(f"0{c}", y, value) for y in years for c in range(3)], "county_fips string, year int, population long")

    store = fresh("store")
    load_missing_years(spark, panel([2010, 2011], 1), store)

    def stop(*args):
        raise KeyboardInterrupt

    # Stopped before the commit: the new year's files lie there but don't count.
    with monkeypatch.context() as stopped:
        stopped.setattr(year_store, "commit", stop)
        with pytest.raises(KeyboardInterrupt):
            load_missing_years(spark, panel([2011, 2012], 2), store)
    assert year_store.read_years(spark, store, panel([2010], 0)).groupBy("year").count().count() == 2
    # Stopped within the commit (a made-up torn file).
    with open(os.path.join(store, "_commits", "00000001-torn.json"), "w") as torn:
        torn.write('{"folder": "data-')
    table, added = load_missing_years(spark, panel([2011, 2012], 3), store)
    assert added == [2012]
    assert rows(table) == rows(panel([2010, 2011], 1).union(panel([2012], 3)))
    # Two runs that add the same year at once: the first commit keeps it.
    panel([2012, 2013], 4).write.parquet(os.path.join(store, "data-late"))
    year_store.commit(spark, store, "data-late", [2012, 2013])
    table, added = load_missing_years(spark, panel([2013], 5), store)
    assert added == [] and rows(table) == rows(panel([2010, 2011], 1).union(panel([2012], 3)).union(panel([2013], 4)))


def test_run_log_has_the_reason_of_a_failure(spark, tiny, tmp_path):
    folder = tmp_path / "raw"
    folder.mkdir()
    for name in os.listdir(tiny):
        if name != "census_economic.parquet":
            os.symlink(os.path.join(tiny, name), folder / name)
    log = refresh_run_log(spark, str(folder), str(tmp_path / "out")).orderBy("started_at").collect()
    by_table = {r.table_name: r for r in log if r.stage != "publish"}
    assert by_table["cleaned_population_data"].status == "done" and by_table["cleaned_population_data"].reason is None
    assert by_table["cleaned_economic_data"].status == "failed" and "census_economic" in by_table["cleaned_economic_data"].reason
    assert by_table["cleaned_education_data"].status == "skipped"
    assert {r.status for r in log if r.stage == "publish"} == {"skipped"}


def test_snapshots_one_folder_per_year(spark, tiny):
    target = fresh("snap")
    out = jobs.county_snapshots(spark, tiny, target)
    years = sorted(d for d in os.listdir(target) if d.startswith("year="))
    assert len(years) == out.select("year").distinct().count()
    assert out.count() == jobs.county_population_panel(spark, tiny).count()


def test_nightly_refresh_runs_every_stage(spark, tiny):
    out = jobs.nightly_refresh(spark, tiny, fresh("refresh")).collect()
    assert [r.status for r in out] == ["done"] * len(out)
    assert out[-1].stage == "publish"


def test_simplified_boundaries_are_stored_once(spark, tiny):
    store = fresh("store")
    first = jobs.boundary_simplify(spark, tiny, store)
    stored = [d for d in os.listdir(os.path.join(store, "simplified_boundaries")) if not d.startswith(".")]
    assert len(stored) == 1 and not any(".tmp-" in d for d in stored)
    again = jobs.boundary_simplify(spark, tiny, store)
    assert os.listdir(os.path.join(store, "simplified_boundaries")) == stored
    assert rows(again) == rows(first)


def test_year_partitions_replace_only_present_years(spark, tiny):
    from countyflow.sinks import write_year_partitions

    panel = jobs.county_population_panel(spark, tiny)
    target = fresh("years")
    write_year_partitions(panel, target)
    # Rewrite 2015 only, with made-up names; the other years stay as written.
    changed = panel.where("year = 2015").withColumn("name", F.lit("renamed"))
    write_year_partitions(changed, target)
    back = spark.read.parquet(target).select(*panel.columns)
    assert rows(back.where("year <> 2015")) == rows(panel.where("year <> 2015"))
    assert {r.name for r in back.where("year = 2015").select("name").distinct().collect()} == {"renamed"}
