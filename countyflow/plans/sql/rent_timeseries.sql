SELECT county_fips, year, median_gross_rent FROM _housing_measures
