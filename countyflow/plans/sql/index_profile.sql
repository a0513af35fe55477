SELECT * FROM (
  WITH years AS (
    SELECT county_fips, year, row_number() OVER (PARTITION BY county_fips ORDER BY year) - 1 AS pos,
      count(*) OVER (PARTITION BY county_fips) AS n
    FROM (SELECT DISTINCT county_fips, year FROM socioeconomic_index)
  ),
  kept AS (
    SELECT s.* FROM socioeconomic_index s JOIN years y USING (county_fips, year)
    WHERE y.pos = 0 OR y.pos = y.n // 2 OR y.pos = y.n - 1
  )
  SELECT county_fips, year, 'socioeconomic_index_balanced' AS index_name, socioeconomic_index_balanced AS value FROM kept
  UNION ALL
  SELECT county_fips, year, 'socioeconomic_index_economy_focused' AS index_name, socioeconomic_index_economy_focused AS value FROM kept
  UNION ALL
  SELECT county_fips, year, 'socioeconomic_index_safety_focused' AS index_name, socioeconomic_index_safety_focused AS value FROM kept
  UNION ALL
  SELECT county_fips, year, 'socioeconomic_index_opportunity_focused' AS index_name, socioeconomic_index_opportunity_focused AS value FROM kept
)
