SELECT county_fips, scenario,
  (occupied_housing_units / NULLIF(occupied_housing_units + available_housing_units, 0)) * 100 AS occupancy_pct,
  (100 - (occupied_housing_units / NULLIF(occupied_housing_units + available_housing_units, 0)) * 100) AS vacancy_pct, (100 - (occupied_housing_units / NULLIF(occupied_housing_units + available_housing_units, 0)) * 100) < 5 AS shortage, (100 - (occupied_housing_units / NULLIF(occupied_housing_units + available_housing_units, 0)) * 100) > 8 AS excess, available_housing_units < 0 AS negative_available
FROM capacity_metrics
