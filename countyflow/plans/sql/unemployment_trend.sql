SELECT county_fips, year, total_labor_force, unemployed_persons, unemployment_rate, unemployment_rate > 4 AS above_4
FROM _economic_measures
