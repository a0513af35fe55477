SELECT county_fips, year, substr(county_fips, 1, 2) AS state, substr(county_fips, 3) AS county, NAME AS name,
  (CASE WHEN regexp_full_match(trim(B19301_001E), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(B19301_001E) AS DOUBLE) END) AS median_income, (CASE WHEN regexp_full_match(trim(B23025_003E), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(B23025_003E) AS DOUBLE) END) AS total_labor_force,
  (CASE WHEN regexp_full_match(trim(B23025_004E), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(B23025_004E) AS DOUBLE) END) AS total_employed_population, (CASE WHEN regexp_full_match(trim(B23025_005E), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(B23025_005E) AS DOUBLE) END) AS unemployed_persons,
  round_even(((CASE WHEN regexp_full_match(trim(B23025_005E), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(B23025_005E) AS DOUBLE) END) / NULLIF((CASE WHEN regexp_full_match(trim(B23025_003E), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(B23025_003E) AS DOUBLE) END), 0)) * 100 * 100, 0) / 100 AS unemployment_rate
FROM _census_economic
