SELECT county_fips, year, climate_region, actual, regional_population, predicted, predicted - actual AS error,
  (predicted - actual) / NULLIF(actual, 0) * 100 AS error_pct
FROM (
  SELECT *, share * regional_population AS predicted
  FROM (
    SELECT p.county_fips, c.year, p.climate_region, c.population AS actual, p.percentage_of_regional_population AS share,
      CAST(sum(c.population) OVER (PARTITION BY p.climate_region, c.year) AS BIGINT) AS regional_population
    FROM county_population_projection p
    JOIN county_population_panel c ON c.county_fips = p.county_fips AND c.year > 2010 AND c.population IS NOT NULL
  )
)
