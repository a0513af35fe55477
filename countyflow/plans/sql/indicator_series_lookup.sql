SELECT county_fips, year, median_income AS value FROM _economic_measures
