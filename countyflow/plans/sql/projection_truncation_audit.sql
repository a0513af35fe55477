SELECT a.climate_region, a.scenario, q.projection, a.county_sum, a.counties, q.projection - a.county_sum AS shortfall
FROM (
  SELECT climate_region, scenario, CAST(sum(p) AS BIGINT) AS county_sum, count(*) AS counties FROM (
    SELECT climate_region, 's1' AS scenario, population_2065_s1 AS p FROM county_population_projection
    UNION ALL SELECT climate_region, 's3', population_2065_s3 FROM county_population_projection
    UNION ALL SELECT climate_region, 's5a', population_2065_s5a FROM county_population_projection
    UNION ALL SELECT climate_region, 's5b', population_2065_s5b FROM county_population_projection
    UNION ALL SELECT climate_region, 's5c', population_2065_s5c FROM county_population_projection
  ) GROUP BY 1, 2
) a JOIN _regional_projection q USING (climate_region, scenario)
