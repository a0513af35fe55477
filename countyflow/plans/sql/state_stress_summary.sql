SELECT substr(county_fips, 1, 2) AS state, scenario, count(*) AS counties,
  count(*) FILTER (WHERE unemployment_rate > 4) AS high_unemployment,
  count(*) FILTER (WHERE student_teacher_ratio > 16) AS crowded_classrooms,
  count(*) FILTER (WHERE (100 - (occupied_housing_units / NULLIF(occupied_housing_units + available_housing_units, 0)) * 100) < 5) AS shortage,
  count(*) FILTER (WHERE (100 - (occupied_housing_units / NULLIF(occupied_housing_units + available_housing_units, 0)) * 100) > 8) AS excess
FROM capacity_metrics GROUP BY 1, 2
