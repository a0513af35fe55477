SELECT climate_region, population_2010,
  round_even((CAST(population_2010 AS DOUBLE) / CAST(sum(population_2010) OVER () AS DOUBLE)) * 100 * 100, 0) / 100 AS percentage,
  published_percentage
FROM (
  SELECT climate_region, CAST(coalesce(sum(population_2010), 0) AS BIGINT) AS population_2010
  FROM climate_region_assignment WHERE climate_region IS NOT NULL GROUP BY climate_region
) JOIN (VALUES ('Northeast', 18.70::DOUBLE), ('Midwest', 20.77::DOUBLE), ('South', 39.13::DOUBLE),
               ('West', 8.84::DOUBLE), ('California', 12.56::DOUBLE)) v(climate_region, published_percentage)
  USING (climate_region)
