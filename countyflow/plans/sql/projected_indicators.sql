SELECT b.county_fips, b.year, v.scenario,  CASE WHEN v.scenario = 'original' THEN b.population ELSE round_even(b.population * (1 + g.growth_pct / 100), 0) END AS population, CASE WHEN v.scenario = 'original' THEN b.public_school_students ELSE round_even(b.public_school_students * (1 + g.growth_pct / 100), 0) END AS public_school_students, CASE WHEN v.scenario = 'original' THEN b.elementary_school_population ELSE round_even(b.elementary_school_population * (1 + g.growth_pct / 100), 0) END AS elementary_school_population, CASE WHEN v.scenario = 'original' THEN b.middle_school_population ELSE round_even(b.middle_school_population * (1 + g.growth_pct / 100), 0) END AS middle_school_population, CASE WHEN v.scenario = 'original' THEN b.high_school_population ELSE round_even(b.high_school_population * (1 + g.growth_pct / 100), 0) END AS high_school_population, CASE WHEN v.scenario = 'original' THEN b.total_employed_population ELSE round_even(b.total_employed_population * (1 + g.growth_pct / 100), 0) END AS total_employed_population, CASE WHEN v.scenario = 'original' THEN b.total_labor_force ELSE round_even(b.total_labor_force * (1 + g.growth_pct / 100), 0) END AS total_labor_force, CASE WHEN v.scenario = 'original' THEN b.occupied_housing_units ELSE round_even(b.occupied_housing_units * (1 + g.growth_pct / 100), 0) END AS occupied_housing_units, CASE WHEN v.scenario = 'original' THEN b.job_opening_jan ELSE round_even(b.job_opening_jan * (1 + g.growth_pct / 100), 0) END AS job_opening_jan, CASE WHEN v.scenario = 'original' THEN b.job_opening_feb ELSE round_even(b.job_opening_feb * (1 + g.growth_pct / 100), 0) END AS job_opening_feb, CASE WHEN v.scenario = 'original' THEN b.job_opening_mar ELSE round_even(b.job_opening_mar * (1 + g.growth_pct / 100), 0) END AS job_opening_mar, CASE WHEN v.scenario = 'original' THEN b.job_opening_apr ELSE round_even(b.job_opening_apr * (1 + g.growth_pct / 100), 0) END AS job_opening_apr, CASE WHEN v.scenario = 'original' THEN b.job_opening_may ELSE round_even(b.job_opening_may * (1 + g.growth_pct / 100), 0) END AS job_opening_may, CASE WHEN v.scenario = 'original' THEN b.job_opening_jun ELSE round_even(b.job_opening_jun * (1 + g.growth_pct / 100), 0) END AS job_opening_jun, CASE WHEN v.scenario = 'original' THEN b.job_opening_jul ELSE round_even(b.job_opening_jul * (1 + g.growth_pct / 100), 0) END AS job_opening_jul, CASE WHEN v.scenario = 'original' THEN b.job_opening_aug ELSE round_even(b.job_opening_aug * (1 + g.growth_pct / 100), 0) END AS job_opening_aug, CASE WHEN v.scenario = 'original' THEN b.job_opening_sep ELSE round_even(b.job_opening_sep * (1 + g.growth_pct / 100), 0) END AS job_opening_sep, CASE WHEN v.scenario = 'original' THEN b.job_opening_oct ELSE round_even(b.job_opening_oct * (1 + g.growth_pct / 100), 0) END AS job_opening_oct, CASE WHEN v.scenario = 'original' THEN b.job_opening_nov ELSE round_even(b.job_opening_nov * (1 + g.growth_pct / 100), 0) END AS job_opening_nov, CASE WHEN v.scenario = 'original' THEN b.job_opening_dec ELSE round_even(b.job_opening_dec * (1 + g.growth_pct / 100), 0) END AS job_opening_dec,
  b.public_school_teachers, b.total_housing_units
FROM indicator_base_panel b
JOIN (SELECT DISTINCT county_fips FROM scenario_growth) gc ON gc.county_fips = b.county_fips
CROSS JOIN (VALUES ('original'), ('s3'), ('s5a'), ('s5b'), ('s5c')) v(scenario)
LEFT JOIN scenario_growth g ON g.county_fips = b.county_fips AND g.scenario = v.scenario
