SELECT county_fips, scenario, projected, baseline, projected - baseline AS additional_residents,
  round_even((CAST(projected - baseline AS DOUBLE) / NULLIF(CAST(baseline AS DOUBLE), 0)) * 100 * 10, 0) / 10 AS additional_pct
FROM (
  SELECT county_fips, population_2065_s3 AS baseline, 's1' AS scenario, population_2065_s1 AS projected FROM county_population_projection
  UNION ALL SELECT county_fips, population_2065_s3, 's5a', population_2065_s5a FROM county_population_projection
  UNION ALL SELECT county_fips, population_2065_s3, 's5b', population_2065_s5b FROM county_population_projection
  UNION ALL SELECT county_fips, population_2065_s3, 's5c', population_2065_s5c FROM county_population_projection
)
