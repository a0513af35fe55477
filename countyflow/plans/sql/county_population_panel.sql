SELECT county_fips, year, substr(county_fips, 1, 2) AS state, substr(county_fips, 3) AS county, NAME AS name,
  CAST(round_even((CASE WHEN regexp_full_match(trim(B01003_001E), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(B01003_001E) AS DOUBLE) END), 0) AS BIGINT) AS population
FROM _census_population
