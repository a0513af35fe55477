SELECT county_fips, scenario, z_student_teacher_ratio, z_available_housing_units, z_unemployment_rate
FROM capacity_metrics WHERE scenario = 's5a'
