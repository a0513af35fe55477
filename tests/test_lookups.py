"""Lookups: key filters, integer codes, and errors for unknown names."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from countyflow import jobs


def test_lookups_filter_and_validate(spark, tiny):
    panel = jobs.economic_panel(spark, tiny)
    code = panel.select("county_fips").orderBy("county_fips").first()[0]
    one = jobs.indicator_series_lookup(spark, tiny, "economic", "unemployment_rate", [int(code)], 2015)
    assert {r.county_fips for r in one.collect()} <= {code}
    assert one.count() == panel.where((F.col("county_fips") == code) & (F.col("year") == 2015)).count()
    with pytest.raises(ValueError):
        jobs.indicator_series_lookup(spark, tiny, "economy", "median_income")
    with pytest.raises(ValueError):
        jobs.indicator_series_lookup(spark, tiny, "economic", "no_such_measure")
    with pytest.raises(ValueError):
        jobs.county_table_rows(spark, tiny, "no_such_table", code)
    rows = jobs.county_table_rows(spark, tiny, "cleaned_economic_data", int(code)).collect()
    assert rows and {r.county_fips for r in rows} == {code}


def test_scenario_zscores_lookup_takes_text_after_last_underscore(spark, tiny):
    metrics = jobs.capacity_metrics(spark, tiny)
    code = metrics.select("county_fips").orderBy("county_fips").first()[0]
    got = jobs.scenario_zscores_lookup(spark, tiny, [code], "population_2065_s5c").collect()
    assert [(r.county_fips, r.scenario) for r in got] == [(code, "s5c")]
    assert jobs.scenario_zscores_lookup(spark, tiny, [code], "population_2065_S5C").count() == 0
