SELECT h.county_fips, h.year, h.state, h.county, h.name,
  total_housing_units, occupied_housing_units, median_housing_value, median_gross_rent,
  (median_gross_rent * 12) / NULLIF(e.median_income, 0) AS house_affordability
FROM (
  SELECT county_fips, year, substr(county_fips, 1, 2) AS state, substr(county_fips, 3) AS county, NAME AS name,
    (CASE WHEN regexp_full_match(trim(DP04_0001E), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(DP04_0001E) AS DOUBLE) END) AS total_housing_units,
    CASE WHEN year >= 2015 THEN (CASE WHEN regexp_full_match(trim(DP04_0002E), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(DP04_0002E) AS DOUBLE) END) ELSE (CASE WHEN regexp_full_match(trim(DP04_0044E), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(DP04_0044E) AS DOUBLE) END) END AS occupied_housing_units,
    CASE WHEN year >= 2015 THEN (CASE WHEN regexp_full_match(trim(DP04_0089E), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(DP04_0089E) AS DOUBLE) END) ELSE (CASE WHEN regexp_full_match(trim(DP04_0088E), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(DP04_0088E) AS DOUBLE) END) END AS median_housing_value,
    CASE WHEN year >= 2015 THEN (CASE WHEN regexp_full_match(trim(DP04_0134E), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(DP04_0134E) AS DOUBLE) END) ELSE (CASE WHEN regexp_full_match(trim(DP04_0132E), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(DP04_0132E) AS DOUBLE) END) END AS median_gross_rent
  FROM _census_housing
) h LEFT JOIN _economic_measures e USING (county_fips, year)
