SELECT s.state, s.state_name, s.climate_region, s.counties, x.scenario, x.p AS population_2065, b.population_2023,
  (CAST(x.p - b.population_2023 AS DOUBLE) / NULLIF(CAST(b.population_2023 AS DOUBLE), 0)) * 100 AS growth_pct
FROM (
  SELECT state_fips AS state, state_name, climate_region, count(*) AS counties,
    CAST(sum(population_2065_s1) AS BIGINT) AS s1, CAST(sum(population_2065_s3) AS BIGINT) AS s3,
    CAST(sum(population_2065_s5b) AS BIGINT) AS s5b, CAST(sum(population_2065_s5a) AS BIGINT) AS s5a,
    CAST(sum(population_2065_s5c) AS BIGINT) AS s5c
  FROM county_population_projection GROUP BY 1, 2, 3
) s
LEFT JOIN (SELECT state, CAST(sum(population) AS BIGINT) AS population_2023 FROM county_population_panel WHERE year = 2023 GROUP BY state) b
  USING (state)
CROSS JOIN LATERAL (VALUES ('s1', s.s1), ('s3', s.s3), ('s5b', s.s5b), ('s5a', s.s5a), ('s5c', s.s5c)) x(scenario, p)
