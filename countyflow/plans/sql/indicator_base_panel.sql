SELECT coalesce(i.county_fips, s.county_fips) AS county_fips, coalesce(i.year, s.year) AS year,
  coalesce(i.e_state, i.d_state, i.h_state, i.j_state, s.state) AS state,
  coalesce(i.e_county, i.d_county, i.h_county, i.j_county, s.county) AS county,
  coalesce(i.e_name, i.d_name, i.h_name, i.j_name, s.name) AS name,
  CAST(coalesce(i.e_population, i.d_population, i.h_population, i.j_population, s.population) AS DOUBLE) AS population,
  CAST(s.public_school_students AS DOUBLE) AS public_school_students,
  CAST(s.public_school_teachers AS DOUBLE) AS public_school_teachers,
  i.elementary_school_population, i.middle_school_population, i.high_school_population,
  i.total_employed_population, i.total_labor_force, i.total_housing_units, i.occupied_housing_units,
  i.job_opening_jan, i.job_opening_feb, i.job_opening_mar, i.job_opening_apr, i.job_opening_may, i.job_opening_jun, i.job_opening_jul, i.job_opening_aug, i.job_opening_sep, i.job_opening_oct, i.job_opening_nov, i.job_opening_dec
FROM (
  SELECT e.county_fips, e.year,
    e.state AS e_state, e.county AS e_county, e.name AS e_name, p.population AS e_population,
    d.state AS d_state, d.county AS d_county, d.name AS d_name, p.population AS d_population,
    h.state AS h_state, h.county AS h_county, h.name AS h_name, p.population AS h_population,
    j.state AS j_state, j.county AS j_county, j.name AS j_name, j.population AS j_population,
    e.total_employed_population, e.total_labor_force,
    d.elementary_school_population, d.middle_school_population, d.high_school_population,
    h.total_housing_units, h.occupied_housing_units , CAST(j.job_opening_jan AS DOUBLE) AS job_opening_jan, CAST(j.job_opening_feb AS DOUBLE) AS job_opening_feb, CAST(j.job_opening_mar AS DOUBLE) AS job_opening_mar, CAST(j.job_opening_apr AS DOUBLE) AS job_opening_apr, CAST(j.job_opening_may AS DOUBLE) AS job_opening_may, CAST(j.job_opening_jun AS DOUBLE) AS job_opening_jun, CAST(j.job_opening_jul AS DOUBLE) AS job_opening_jul, CAST(j.job_opening_aug AS DOUBLE) AS job_opening_aug, CAST(j.job_opening_sep AS DOUBLE) AS job_opening_sep, CAST(j.job_opening_oct AS DOUBLE) AS job_opening_oct, CAST(j.job_opening_nov AS DOUBLE) AS job_opening_nov, CAST(j.job_opening_dec AS DOUBLE) AS job_opening_dec
  FROM (SELECT * FROM _economic_measures WHERE year = 2023) e
  JOIN (SELECT * FROM _education_measures WHERE year = 2023) d USING (county_fips, year)
  JOIN (SELECT * FROM _housing_measures WHERE year = 2023) h USING (county_fips, year)
  JOIN (SELECT * FROM county_job_openings WHERE year = 2023) j USING (county_fips, year)
  LEFT JOIN (SELECT * FROM county_population_panel WHERE year = 2023) p USING (county_fips, year)
) i
FULL JOIN (SELECT * FROM public_school_panel WHERE year = 2023) s ON s.county_fips = i.county_fips AND s.year = i.year
