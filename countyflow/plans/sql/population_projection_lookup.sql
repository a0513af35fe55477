SELECT county_fips, county_name, climate_region, population_2065_s1, population_2065_s3, population_2065_s5b,
  population_2065_s5a, population_2065_s5c
FROM county_population_projection
