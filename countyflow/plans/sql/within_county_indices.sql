SELECT county_fips, scenario, zs AS z_student_teacher_ratio, za AS z_available_housing_units, zu AS z_unemployment_rate,
  ms AS minmax_student_teacher_ratio, ma AS minmax_available_housing_units, mu AS minmax_unemployment_rate, (-0.33) * zu + (-0.33) * zs + 0.33 * za AS index_balanced, (-0.6) * zu + (-0.2) * zs + 0.2 * za AS index_employment, (-0.2) * zu + (-0.2) * zs + 0.6 * za AS index_housing, (-0.2) * zu + (-0.6) * zs + 0.2 * za AS index_education
FROM (
  SELECT county_fips, scenario,
    CASE WHEN unemployment_rate IS NULL THEN NULL WHEN min(unemployment_rate) OVER w = max(unemployment_rate) OVER w THEN 0 ELSE (unemployment_rate - avg(unemployment_rate) OVER w) / stddev_pop(unemployment_rate) OVER w END AS zu, CASE WHEN student_teacher_ratio IS NULL THEN NULL WHEN min(student_teacher_ratio) OVER w = max(student_teacher_ratio) OVER w THEN 0 ELSE (student_teacher_ratio - avg(student_teacher_ratio) OVER w) / stddev_pop(student_teacher_ratio) OVER w END AS zs, CASE WHEN available_housing_units IS NULL THEN NULL WHEN min(available_housing_units) OVER w = max(available_housing_units) OVER w THEN 0 ELSE (available_housing_units - avg(available_housing_units) OVER w) / stddev_pop(available_housing_units) OVER w END AS za,
    CASE WHEN unemployment_rate IS NULL THEN NULL WHEN min(unemployment_rate) OVER w = max(unemployment_rate) OVER w THEN 0 ELSE (unemployment_rate - min(unemployment_rate) OVER w) / (max(unemployment_rate) OVER w - min(unemployment_rate) OVER w) END AS mu, CASE WHEN student_teacher_ratio IS NULL THEN NULL WHEN min(student_teacher_ratio) OVER w = max(student_teacher_ratio) OVER w THEN 0 ELSE (student_teacher_ratio - min(student_teacher_ratio) OVER w) / (max(student_teacher_ratio) OVER w - min(student_teacher_ratio) OVER w) END AS ms, CASE WHEN available_housing_units IS NULL THEN NULL WHEN min(available_housing_units) OVER w = max(available_housing_units) OVER w THEN 0 ELSE (available_housing_units - min(available_housing_units) OVER w) / (max(available_housing_units) OVER w - min(available_housing_units) OVER w) END AS ma
  FROM capacity_metrics
  WINDOW w AS (PARTITION BY county_fips)
)
