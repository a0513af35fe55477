SELECT climate_region, scenario, CAST(trunc(share * 366207000.0) AS BIGINT) AS projection FROM (
  SELECT climate_region, 's1' AS scenario, s1 / 100 AS share FROM _region_pct
  UNION ALL SELECT climate_region, 's3', s3 / 100 FROM _region_pct
  UNION ALL SELECT climate_region, 's5a', (s3 + s3 * ((s5 / s3 - 1) * 0.5)) / 100 FROM _region_pct
  UNION ALL SELECT climate_region, 's5b', (s3 + s3 * ((s5 / s3 - 1) * 1.0)) / 100 FROM _region_pct
  UNION ALL SELECT climate_region, 's5c', (s3 + s3 * ((s5 / s3 - 1) * 2.0)) / 100 FROM _region_pct
)
