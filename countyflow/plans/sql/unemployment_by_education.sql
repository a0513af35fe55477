SELECT county_fips, year,
  (less_than_high_school_unemployed / NULLIF(less_than_high_school_total, 0)) * 100 AS less_than_high_school_unemployed_pct,
  (high_school_graduate_unemployed / NULLIF(high_school_graduate_total, 0)) * 100 AS high_school_graduate_unemployed_pct,
  (some_college_unemployed / NULLIF(some_college_total, 0)) * 100 AS some_college_unemployed_pct,
  (bachelors_or_higher_unemployed / NULLIF(bachelors_or_higher_total, 0)) * 100 AS bachelors_or_higher_unemployed_pct
FROM _education_measures
