SELECT county_fips, scenario, category, "trigger", value FROM (
  SELECT county_fips, scenario, 'employment' AS category, 'high_unemployment' AS "trigger", unemployment_rate AS value, 1 AS k
  FROM capacity_metrics WHERE lower(scenario) IN ('s5b', 's5c') AND unemployment_rate > 4
  UNION ALL
  SELECT county_fips, scenario, 'education', 'high_student_teacher_ratio', student_teacher_ratio, 2
  FROM capacity_metrics WHERE lower(scenario) IN ('s5b', 's5c') AND student_teacher_ratio > 16
  UNION ALL
  SELECT county_fips, scenario, 'housing',
    CASE WHEN v <= 0 THEN 'no_vacancy' WHEN v < 5 THEN 'low_vacancy' ELSE 'high_vacancy' END, v, 3
  FROM (SELECT *, (100 - (occupied_housing_units / NULLIF(occupied_housing_units + available_housing_units, 0)) * 100) AS v FROM capacity_metrics WHERE lower(scenario) IN ('s5b', 's5c'))
  WHERE v <= 0 OR v < 5 OR v > 8
)
