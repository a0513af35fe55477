SELECT p.county_fips, p.scenario,
  CAST(CASE WHEN p.public_school_students IS NOT NULL AND o.public_school_teachers IS NOT NULL
    THEN greatest(0, ceil(round(p.public_school_students / 16 - o.public_school_teachers, 6))) END AS BIGINT) AS teachers_needed,
  CAST(CASE WHEN p.occupied_housing_units IS NOT NULL AND o.total_housing_units IS NOT NULL
    THEN greatest(0, ceil(round(p.occupied_housing_units / 0.95 - o.total_housing_units, 6))) END AS BIGINT) AS homes_needed,
  CAST(CASE WHEN p.total_labor_force IS NOT NULL AND o.total_employed_population IS NOT NULL
    THEN greatest(0, ceil(round(p.total_labor_force * 0.96 - o.total_employed_population, 6))) END AS BIGINT) AS jobs_needed
FROM projected_indicators p
LEFT JOIN (SELECT * FROM projected_indicators WHERE scenario = 'original') o USING (county_fips)
