SELECT county_fips, year, p.population, e.total_labor_force, e.total_employed_population,
  (e.total_labor_force / NULLIF(CAST(p.population AS DOUBLE), 0)) * 100 AS participation_rate,
  (e.total_labor_force / NULLIF(CAST(p.population AS DOUBLE), 0)) * 100 > 62 AS above_62,
  (e.total_labor_force / NULLIF(CAST(p.population AS DOUBLE), 0)) * 100 > 65 AS above_65
FROM _economic_measures e LEFT JOIN county_population_panel p USING (county_fips, year)
