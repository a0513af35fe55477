SELECT s.state, n.state_name, s.counties, s.high_unemployment, s.crowded_classrooms, s.shortage, s.excess,
  p.total AS population_2065, p.total - p.baseline AS variation, (p.total - p.baseline) / NULLIF(p.baseline, 0) * 100 AS variation_pct,
  max(abs((p.total - p.baseline) / NULLIF(p.baseline, 0) * 100)) OVER () AS extent
FROM state_stress_summary s
LEFT JOIN state_dimension n ON n.state_fips = s.state
LEFT JOIN (
  SELECT state_fips, CAST(sum(population_2065_s5a) AS BIGINT) AS total, CAST(sum(population_2065_s3) AS BIGINT) AS baseline
  FROM county_population_projection GROUP BY state_fips
) p ON p.state_fips = s.state
WHERE s.scenario = 's5a'
