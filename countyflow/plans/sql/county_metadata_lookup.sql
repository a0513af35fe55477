SELECT county_fips, state, county, name FROM county_dimension
