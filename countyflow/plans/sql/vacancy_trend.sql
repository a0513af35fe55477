SELECT county_fips, year, total_housing_units, total_housing_units - occupied_housing_units AS vacant_units,
  coalesce(((total_housing_units - occupied_housing_units) / NULLIF(total_housing_units, 0)) * 100, 0) AS vacancy_rate,
  coalesce(((total_housing_units - occupied_housing_units) / NULLIF(total_housing_units, 0)) * 100, 0) > 7 AS high_vacancy
FROM _housing_measures
