SELECT *,
  male_5_9 + female_5_9 AS elementary_school_population,
  male_10_14 + female_10_14 AS middle_school_population,
  male_15_17 + female_15_17 AS high_school_population
FROM (
  SELECT county_fips, year, substr(county_fips, 1, 2) AS state, substr(county_fips, 3) AS county, NAME AS name,
  (CASE WHEN regexp_full_match(trim(B23006_001E), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(B23006_001E) AS DOUBLE) END) AS total_population_25_64,
  (CASE WHEN regexp_full_match(trim(B23006_002E), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(B23006_002E) AS DOUBLE) END) AS less_than_high_school_total,
  (CASE WHEN regexp_full_match(trim(B23006_009E), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(B23006_009E) AS DOUBLE) END) AS high_school_graduate_total,
  (CASE WHEN regexp_full_match(trim(B23006_016E), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(B23006_016E) AS DOUBLE) END) AS some_college_total,
  (CASE WHEN regexp_full_match(trim(B23006_023E), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(B23006_023E) AS DOUBLE) END) AS bachelors_or_higher_total,
  (CASE WHEN regexp_full_match(trim(B23006_007E), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(B23006_007E) AS DOUBLE) END) AS less_than_high_school_unemployed,
  (CASE WHEN regexp_full_match(trim(B23006_014E), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(B23006_014E) AS DOUBLE) END) AS high_school_graduate_unemployed,
  (CASE WHEN regexp_full_match(trim(B23006_021E), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(B23006_021E) AS DOUBLE) END) AS some_college_unemployed,
  (CASE WHEN regexp_full_match(trim(B23006_028E), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(B23006_028E) AS DOUBLE) END) AS bachelors_or_higher_unemployed,
  (CASE WHEN regexp_full_match(trim(B14001_001E), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(B14001_001E) AS DOUBLE) END) AS total_enrolled_and_not_enrolled,
  (CASE WHEN regexp_full_match(trim(B14001_002E), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(B14001_002E) AS DOUBLE) END) AS total_enrolled,
  (CASE WHEN regexp_full_match(trim(B14001_003E), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(B14001_003E) AS DOUBLE) END) AS enrolled_nursery_preschool,
  (CASE WHEN regexp_full_match(trim(B14001_004E), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(B14001_004E) AS DOUBLE) END) AS enrolled_kindergarten,
  (CASE WHEN regexp_full_match(trim(B14001_005E), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(B14001_005E) AS DOUBLE) END) AS enrolled_grade1_4,
  (CASE WHEN regexp_full_match(trim(B14001_006E), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(B14001_006E) AS DOUBLE) END) AS enrolled_grade5_8,
  (CASE WHEN regexp_full_match(trim(B14001_007E), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(B14001_007E) AS DOUBLE) END) AS enrolled_grade9_12,
  (CASE WHEN regexp_full_match(trim(B14001_008E), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(B14001_008E) AS DOUBLE) END) AS enrolled_college_undergrad,
  (CASE WHEN regexp_full_match(trim(B14001_009E), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(B14001_009E) AS DOUBLE) END) AS enrolled_graduate_professional,
  (CASE WHEN regexp_full_match(trim(B01001_004E), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(B01001_004E) AS DOUBLE) END) AS male_5_9,
  (CASE WHEN regexp_full_match(trim(B01001_005E), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(B01001_005E) AS DOUBLE) END) AS male_10_14,
  (CASE WHEN regexp_full_match(trim(B01001_006E), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(B01001_006E) AS DOUBLE) END) AS male_15_17,
  (CASE WHEN regexp_full_match(trim(B01001_028E), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(B01001_028E) AS DOUBLE) END) AS female_5_9,
  (CASE WHEN regexp_full_match(trim(B01001_029E), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(B01001_029E) AS DOUBLE) END) AS female_10_14,
  (CASE WHEN regexp_full_match(trim(B01001_030E), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(B01001_030E) AS DOUBLE) END) AS female_15_17
  FROM _census_education
)
