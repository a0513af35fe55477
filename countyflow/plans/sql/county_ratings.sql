SELECT county_fips, scenario, 'Education' AS category, z_student_teacher_ratio AS z, CASE WHEN (-z_student_teacher_ratio) IS NULL THEN 'N/A' WHEN (-z_student_teacher_ratio) > 1.5 THEN 'Excellent' WHEN (-z_student_teacher_ratio) > 0.5 THEN 'Good' WHEN (-z_student_teacher_ratio) > -0.5 THEN 'Average' WHEN (-z_student_teacher_ratio) > -1.5 THEN 'Below Average' ELSE 'Poor' END AS rating FROM capacity_metrics
UNION ALL
SELECT county_fips, scenario, 'Housing', z_available_housing_units, CASE WHEN z_available_housing_units IS NULL THEN 'N/A' WHEN z_available_housing_units > 1.5 THEN 'Excellent' WHEN z_available_housing_units > 0.5 THEN 'Good' WHEN z_available_housing_units > -0.5 THEN 'Average' WHEN z_available_housing_units > -1.5 THEN 'Below Average' ELSE 'Poor' END FROM capacity_metrics
UNION ALL
SELECT county_fips, scenario, 'Labor', z_unemployment_rate, CASE WHEN (-z_unemployment_rate) IS NULL THEN 'N/A' WHEN (-z_unemployment_rate) > 1.5 THEN 'Excellent' WHEN (-z_unemployment_rate) > 0.5 THEN 'Good' WHEN (-z_unemployment_rate) > -0.5 THEN 'Average' WHEN (-z_unemployment_rate) > -1.5 THEN 'Below Average' ELSE 'Poor' END FROM capacity_metrics
