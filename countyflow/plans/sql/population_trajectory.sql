SELECT * FROM (
  WITH hist AS (
  SELECT county_fips, 1900 AS year, "1900" AS population FROM population_history WHERE "1900" IS NOT NULL
  UNION ALL SELECT county_fips, 1910 AS year, "1910" AS population FROM population_history WHERE "1910" IS NOT NULL
  UNION ALL SELECT county_fips, 1920 AS year, "1920" AS population FROM population_history WHERE "1920" IS NOT NULL
  UNION ALL SELECT county_fips, 1930 AS year, "1930" AS population FROM population_history WHERE "1930" IS NOT NULL
  UNION ALL SELECT county_fips, 1940 AS year, "1940" AS population FROM population_history WHERE "1940" IS NOT NULL
  UNION ALL SELECT county_fips, 1950 AS year, "1950" AS population FROM population_history WHERE "1950" IS NOT NULL
  UNION ALL SELECT county_fips, 1960 AS year, "1960" AS population FROM population_history WHERE "1960" IS NOT NULL
  UNION ALL SELECT county_fips, 1970 AS year, "1970" AS population FROM population_history WHERE "1970" IS NOT NULL
  UNION ALL SELECT county_fips, 1980 AS year, "1980" AS population FROM population_history WHERE "1980" IS NOT NULL
  UNION ALL SELECT county_fips, 1990 AS year, "1990" AS population FROM population_history WHERE "1990" IS NOT NULL
  UNION ALL SELECT county_fips, 2000 AS year, "2000" AS population FROM population_history WHERE "2000" IS NOT NULL
  UNION ALL SELECT county_fips, 2010 AS year, "2010" AS population FROM population_history WHERE "2010" IS NOT NULL
  UNION ALL SELECT county_fips, 2020 AS year, "2020" AS population FROM population_history WHERE "2020" IS NOT NULL
  )
  SELECT h.county_fips, 's3' AS scenario, 'Baseline' AS label, h.year, h.population
  FROM hist h JOIN county_population_projection USING (county_fips)
  UNION ALL
  SELECT p.county_fips, 's3', 'Baseline', 2065, p.population_2065_s3
  FROM county_population_projection p JOIN population_history USING (county_fips)
  UNION ALL
  SELECT h.county_fips, 's5a' AS scenario, 'Low' AS label, h.year, h.population
  FROM hist h JOIN county_population_projection USING (county_fips)
  UNION ALL
  SELECT p.county_fips, 's5a', 'Low', 2065, p.population_2065_s5a
  FROM county_population_projection p JOIN population_history USING (county_fips)
  UNION ALL
  SELECT h.county_fips, 's5b' AS scenario, 'Medium' AS label, h.year, h.population
  FROM hist h JOIN county_population_projection USING (county_fips)
  UNION ALL
  SELECT p.county_fips, 's5b', 'Medium', 2065, p.population_2065_s5b
  FROM county_population_projection p JOIN population_history USING (county_fips)
  UNION ALL
  SELECT h.county_fips, 's5c' AS scenario, 'High' AS label, h.year, h.population
  FROM hist h JOIN county_population_projection USING (county_fips)
  UNION ALL
  SELECT p.county_fips, 's5c', 'High', 2065, p.population_2065_s5c
  FROM county_population_projection p JOIN population_history USING (county_fips)
)
