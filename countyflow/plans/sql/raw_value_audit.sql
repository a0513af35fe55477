SELECT 'census_population' AS table_name, 'B01003_001E' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE B01003_001E IS NULL) AS nulls,
  count(*) FILTER (WHERE B01003_001E IS NOT NULL AND NOT regexp_full_match(trim(B01003_001E), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')) AS unparsed
FROM census_population
UNION ALL
SELECT 'census_economic' AS table_name, 'B19301_001E' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE B19301_001E IS NULL) AS nulls,
  count(*) FILTER (WHERE B19301_001E IS NOT NULL AND NOT regexp_full_match(trim(B19301_001E), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')) AS unparsed
FROM census_economic
UNION ALL
SELECT 'census_economic' AS table_name, 'B23025_003E' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE B23025_003E IS NULL) AS nulls,
  count(*) FILTER (WHERE B23025_003E IS NOT NULL AND NOT regexp_full_match(trim(B23025_003E), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')) AS unparsed
FROM census_economic
UNION ALL
SELECT 'census_economic' AS table_name, 'B23025_004E' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE B23025_004E IS NULL) AS nulls,
  count(*) FILTER (WHERE B23025_004E IS NOT NULL AND NOT regexp_full_match(trim(B23025_004E), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')) AS unparsed
FROM census_economic
UNION ALL
SELECT 'census_economic' AS table_name, 'B23025_005E' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE B23025_005E IS NULL) AS nulls,
  count(*) FILTER (WHERE B23025_005E IS NOT NULL AND NOT regexp_full_match(trim(B23025_005E), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')) AS unparsed
FROM census_economic
UNION ALL
SELECT 'census_education' AS table_name, 'B23006_001E' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE B23006_001E IS NULL) AS nulls,
  count(*) FILTER (WHERE B23006_001E IS NOT NULL AND NOT regexp_full_match(trim(B23006_001E), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')) AS unparsed
FROM census_education
UNION ALL
SELECT 'census_education' AS table_name, 'B23006_002E' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE B23006_002E IS NULL) AS nulls,
  count(*) FILTER (WHERE B23006_002E IS NOT NULL AND NOT regexp_full_match(trim(B23006_002E), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')) AS unparsed
FROM census_education
UNION ALL
SELECT 'census_education' AS table_name, 'B23006_009E' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE B23006_009E IS NULL) AS nulls,
  count(*) FILTER (WHERE B23006_009E IS NOT NULL AND NOT regexp_full_match(trim(B23006_009E), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')) AS unparsed
FROM census_education
UNION ALL
SELECT 'census_education' AS table_name, 'B23006_016E' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE B23006_016E IS NULL) AS nulls,
  count(*) FILTER (WHERE B23006_016E IS NOT NULL AND NOT regexp_full_match(trim(B23006_016E), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')) AS unparsed
FROM census_education
UNION ALL
SELECT 'census_education' AS table_name, 'B23006_023E' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE B23006_023E IS NULL) AS nulls,
  count(*) FILTER (WHERE B23006_023E IS NOT NULL AND NOT regexp_full_match(trim(B23006_023E), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')) AS unparsed
FROM census_education
UNION ALL
SELECT 'census_education' AS table_name, 'B23006_007E' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE B23006_007E IS NULL) AS nulls,
  count(*) FILTER (WHERE B23006_007E IS NOT NULL AND NOT regexp_full_match(trim(B23006_007E), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')) AS unparsed
FROM census_education
UNION ALL
SELECT 'census_education' AS table_name, 'B23006_014E' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE B23006_014E IS NULL) AS nulls,
  count(*) FILTER (WHERE B23006_014E IS NOT NULL AND NOT regexp_full_match(trim(B23006_014E), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')) AS unparsed
FROM census_education
UNION ALL
SELECT 'census_education' AS table_name, 'B23006_021E' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE B23006_021E IS NULL) AS nulls,
  count(*) FILTER (WHERE B23006_021E IS NOT NULL AND NOT regexp_full_match(trim(B23006_021E), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')) AS unparsed
FROM census_education
UNION ALL
SELECT 'census_education' AS table_name, 'B23006_028E' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE B23006_028E IS NULL) AS nulls,
  count(*) FILTER (WHERE B23006_028E IS NOT NULL AND NOT regexp_full_match(trim(B23006_028E), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')) AS unparsed
FROM census_education
UNION ALL
SELECT 'census_education' AS table_name, 'B14001_001E' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE B14001_001E IS NULL) AS nulls,
  count(*) FILTER (WHERE B14001_001E IS NOT NULL AND NOT regexp_full_match(trim(B14001_001E), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')) AS unparsed
FROM census_education
UNION ALL
SELECT 'census_education' AS table_name, 'B14001_002E' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE B14001_002E IS NULL) AS nulls,
  count(*) FILTER (WHERE B14001_002E IS NOT NULL AND NOT regexp_full_match(trim(B14001_002E), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')) AS unparsed
FROM census_education
UNION ALL
SELECT 'census_education' AS table_name, 'B14001_003E' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE B14001_003E IS NULL) AS nulls,
  count(*) FILTER (WHERE B14001_003E IS NOT NULL AND NOT regexp_full_match(trim(B14001_003E), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')) AS unparsed
FROM census_education
UNION ALL
SELECT 'census_education' AS table_name, 'B14001_004E' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE B14001_004E IS NULL) AS nulls,
  count(*) FILTER (WHERE B14001_004E IS NOT NULL AND NOT regexp_full_match(trim(B14001_004E), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')) AS unparsed
FROM census_education
UNION ALL
SELECT 'census_education' AS table_name, 'B14001_005E' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE B14001_005E IS NULL) AS nulls,
  count(*) FILTER (WHERE B14001_005E IS NOT NULL AND NOT regexp_full_match(trim(B14001_005E), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')) AS unparsed
FROM census_education
UNION ALL
SELECT 'census_education' AS table_name, 'B14001_006E' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE B14001_006E IS NULL) AS nulls,
  count(*) FILTER (WHERE B14001_006E IS NOT NULL AND NOT regexp_full_match(trim(B14001_006E), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')) AS unparsed
FROM census_education
UNION ALL
SELECT 'census_education' AS table_name, 'B14001_007E' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE B14001_007E IS NULL) AS nulls,
  count(*) FILTER (WHERE B14001_007E IS NOT NULL AND NOT regexp_full_match(trim(B14001_007E), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')) AS unparsed
FROM census_education
UNION ALL
SELECT 'census_education' AS table_name, 'B14001_008E' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE B14001_008E IS NULL) AS nulls,
  count(*) FILTER (WHERE B14001_008E IS NOT NULL AND NOT regexp_full_match(trim(B14001_008E), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')) AS unparsed
FROM census_education
UNION ALL
SELECT 'census_education' AS table_name, 'B14001_009E' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE B14001_009E IS NULL) AS nulls,
  count(*) FILTER (WHERE B14001_009E IS NOT NULL AND NOT regexp_full_match(trim(B14001_009E), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')) AS unparsed
FROM census_education
UNION ALL
SELECT 'census_education' AS table_name, 'B01001_004E' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE B01001_004E IS NULL) AS nulls,
  count(*) FILTER (WHERE B01001_004E IS NOT NULL AND NOT regexp_full_match(trim(B01001_004E), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')) AS unparsed
FROM census_education
UNION ALL
SELECT 'census_education' AS table_name, 'B01001_005E' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE B01001_005E IS NULL) AS nulls,
  count(*) FILTER (WHERE B01001_005E IS NOT NULL AND NOT regexp_full_match(trim(B01001_005E), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')) AS unparsed
FROM census_education
UNION ALL
SELECT 'census_education' AS table_name, 'B01001_006E' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE B01001_006E IS NULL) AS nulls,
  count(*) FILTER (WHERE B01001_006E IS NOT NULL AND NOT regexp_full_match(trim(B01001_006E), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')) AS unparsed
FROM census_education
UNION ALL
SELECT 'census_education' AS table_name, 'B01001_028E' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE B01001_028E IS NULL) AS nulls,
  count(*) FILTER (WHERE B01001_028E IS NOT NULL AND NOT regexp_full_match(trim(B01001_028E), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')) AS unparsed
FROM census_education
UNION ALL
SELECT 'census_education' AS table_name, 'B01001_029E' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE B01001_029E IS NULL) AS nulls,
  count(*) FILTER (WHERE B01001_029E IS NOT NULL AND NOT regexp_full_match(trim(B01001_029E), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')) AS unparsed
FROM census_education
UNION ALL
SELECT 'census_education' AS table_name, 'B01001_030E' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE B01001_030E IS NULL) AS nulls,
  count(*) FILTER (WHERE B01001_030E IS NOT NULL AND NOT regexp_full_match(trim(B01001_030E), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')) AS unparsed
FROM census_education
UNION ALL
SELECT 'census_housing' AS table_name, 'DP04_0001E' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE DP04_0001E IS NULL) AS nulls,
  count(*) FILTER (WHERE DP04_0001E IS NOT NULL AND NOT regexp_full_match(trim(DP04_0001E), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')) AS unparsed
FROM census_housing
UNION ALL
SELECT 'census_housing' AS table_name, 'DP04_0002E' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE DP04_0002E IS NULL) AS nulls,
  count(*) FILTER (WHERE DP04_0002E IS NOT NULL AND NOT regexp_full_match(trim(DP04_0002E), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')) AS unparsed
FROM census_housing
UNION ALL
SELECT 'census_housing' AS table_name, 'DP04_0044E' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE DP04_0044E IS NULL) AS nulls,
  count(*) FILTER (WHERE DP04_0044E IS NOT NULL AND NOT regexp_full_match(trim(DP04_0044E), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')) AS unparsed
FROM census_housing
UNION ALL
SELECT 'census_housing' AS table_name, 'DP04_0088E' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE DP04_0088E IS NULL) AS nulls,
  count(*) FILTER (WHERE DP04_0088E IS NOT NULL AND NOT regexp_full_match(trim(DP04_0088E), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')) AS unparsed
FROM census_housing
UNION ALL
SELECT 'census_housing' AS table_name, 'DP04_0089E' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE DP04_0089E IS NULL) AS nulls,
  count(*) FILTER (WHERE DP04_0089E IS NOT NULL AND NOT regexp_full_match(trim(DP04_0089E), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')) AS unparsed
FROM census_housing
UNION ALL
SELECT 'census_housing' AS table_name, 'DP04_0132E' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE DP04_0132E IS NULL) AS nulls,
  count(*) FILTER (WHERE DP04_0132E IS NOT NULL AND NOT regexp_full_match(trim(DP04_0132E), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')) AS unparsed
FROM census_housing
UNION ALL
SELECT 'census_housing' AS table_name, 'DP04_0134E' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE DP04_0134E IS NULL) AS nulls,
  count(*) FILTER (WHERE DP04_0134E IS NOT NULL AND NOT regexp_full_match(trim(DP04_0134E), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')) AS unparsed
FROM census_housing
UNION ALL
SELECT 'school_roster' AS table_name, 'students' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE students IS NULL) AS nulls,
  count(*) FILTER (WHERE students IS NOT NULL AND NOT regexp_full_match(trim(students), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')) AS unparsed
FROM school_roster
UNION ALL
SELECT 'school_roster' AS table_name, 'teachers' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE teachers IS NULL) AS nulls,
  count(*) FILTER (WHERE teachers IS NOT NULL AND NOT regexp_full_match(trim(teachers), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')) AS unparsed
FROM school_roster
UNION ALL
SELECT 'decennial_history' AS table_name, 'pop1900' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE pop1900 IS NULL) AS nulls,
  count(*) FILTER (WHERE pop1900 IS NOT NULL AND NOT regexp_full_match(trim(pop1900), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')) AS unparsed
FROM decennial_history
UNION ALL
SELECT 'decennial_history' AS table_name, 'pop1910' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE pop1910 IS NULL) AS nulls,
  count(*) FILTER (WHERE pop1910 IS NOT NULL AND NOT regexp_full_match(trim(pop1910), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')) AS unparsed
FROM decennial_history
UNION ALL
SELECT 'decennial_history' AS table_name, 'pop1920' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE pop1920 IS NULL) AS nulls,
  count(*) FILTER (WHERE pop1920 IS NOT NULL AND NOT regexp_full_match(trim(pop1920), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')) AS unparsed
FROM decennial_history
UNION ALL
SELECT 'decennial_history' AS table_name, 'pop1930' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE pop1930 IS NULL) AS nulls,
  count(*) FILTER (WHERE pop1930 IS NOT NULL AND NOT regexp_full_match(trim(pop1930), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')) AS unparsed
FROM decennial_history
UNION ALL
SELECT 'decennial_history' AS table_name, 'pop1940' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE pop1940 IS NULL) AS nulls,
  count(*) FILTER (WHERE pop1940 IS NOT NULL AND NOT regexp_full_match(trim(pop1940), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')) AS unparsed
FROM decennial_history
UNION ALL
SELECT 'decennial_history' AS table_name, 'pop1950' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE pop1950 IS NULL) AS nulls,
  count(*) FILTER (WHERE pop1950 IS NOT NULL AND NOT regexp_full_match(trim(pop1950), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')) AS unparsed
FROM decennial_history
UNION ALL
SELECT 'decennial_history' AS table_name, 'pop1960' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE pop1960 IS NULL) AS nulls,
  count(*) FILTER (WHERE pop1960 IS NOT NULL AND NOT regexp_full_match(trim(pop1960), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')) AS unparsed
FROM decennial_history
UNION ALL
SELECT 'decennial_history' AS table_name, 'pop1970' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE pop1970 IS NULL) AS nulls,
  count(*) FILTER (WHERE pop1970 IS NOT NULL AND NOT regexp_full_match(trim(pop1970), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')) AS unparsed
FROM decennial_history
UNION ALL
SELECT 'decennial_history' AS table_name, 'pop1980' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE pop1980 IS NULL) AS nulls,
  count(*) FILTER (WHERE pop1980 IS NOT NULL AND NOT regexp_full_match(trim(pop1980), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')) AS unparsed
FROM decennial_history
UNION ALL
SELECT 'decennial_history' AS table_name, 'pop1990' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE pop1990 IS NULL) AS nulls,
  count(*) FILTER (WHERE pop1990 IS NOT NULL AND NOT regexp_full_match(trim(pop1990), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')) AS unparsed
FROM decennial_history
