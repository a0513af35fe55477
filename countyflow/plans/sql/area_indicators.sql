SELECT a.level, a.area, year, count(*) AS counties, sum(population) AS population,
  sum(total_labor_force) AS total_labor_force, sum(unemployed_persons) AS unemployed_persons,
  sum(unemployed_persons) FILTER (total_labor_force IS NOT NULL)
    / NULLIF(sum(total_labor_force) FILTER (unemployed_persons IS NOT NULL), 0) * 100 AS unemployment_rate,
  sum(total_housing_units) AS total_housing_units, sum(occupied_housing_units) AS occupied_housing_units,
  sum(total_housing_units - occupied_housing_units)
    / NULLIF(sum(total_housing_units) FILTER (occupied_housing_units IS NOT NULL), 0) * 100 AS vacancy_rate
FROM (
  SELECT county_fips, year, p.population, e.total_labor_force, e.unemployed_persons, h.total_housing_units, h.occupied_housing_units
  FROM county_population_panel p FULL JOIN _economic_measures e USING (county_fips, year) FULL JOIN _housing_measures h USING (county_fips, year)
) c JOIN (
  SELECT DISTINCT k.county_fips, unnest([
    {'level': 'nation', 'area': 'US'}, {'level': 'state', 'area': substr(k.county_fips, 1, 2)},
    {'level': 'region', 'area': r.region}, {'level': 'metro', 'area': m.cbsa}]) AS a
  FROM (
    SELECT county_fips FROM county_population_panel UNION SELECT county_fips FROM _economic_measures UNION SELECT county_fips FROM _housing_measures
  ) k
  LEFT JOIN state_dimension s ON s.state_fips = substr(k.county_fips, 1, 2)
  LEFT JOIN _state_regions r ON r.state_name = lower(trim(s.state_name))
  LEFT JOIN metro_area_panel m ON m.county_fips = k.county_fips
) x USING (county_fips)
WHERE a.area IS NOT NULL
GROUP BY ALL
