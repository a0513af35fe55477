SELECT county_fips, year, population, previous_year, previous_population,
  population - previous_population AS change,
  (CAST(population - previous_population AS DOUBLE) / NULLIF(CAST(previous_population AS DOUBLE), 0)) * 100 AS change_pct
FROM (
  SELECT county_fips, year, population,
    lag(year) OVER (PARTITION BY county_fips ORDER BY year) AS previous_year,
    lag(population) OVER (PARTITION BY county_fips ORDER BY year) AS previous_population
  FROM county_population_panel
)
