SELECT county_fips, scenario, population_2023,
  (CAST(p - population_2023 AS DOUBLE) / NULLIF(CAST(population_2023 AS DOUBLE), 0)) * 100 AS growth_pct
FROM (
  SELECT c.county_fips, b.population AS population_2023, s.scenario,
    CASE s.scenario WHEN 's3' THEN population_2065_s3 WHEN 's5a' THEN population_2065_s5a
      WHEN 's5b' THEN population_2065_s5b ELSE population_2065_s5c END AS p
  FROM county_population_projection c
  LEFT JOIN (SELECT county_fips, population FROM county_population_panel WHERE year = 2023) b USING (county_fips)
  CROSS JOIN (VALUES ('s3'), ('s5a'), ('s5b'), ('s5c')) s(scenario)
)
