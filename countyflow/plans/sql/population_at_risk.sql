SELECT * FROM (
WITH regions AS (
  SELECT DISTINCT state_fips, climate_region FROM climate_region_assignment
), rows_by_region AS (
  SELECT h.year, b.risk_level, h.population, unnest([r.climate_region, 'All']) AS climate_region
  FROM hazard_risk_panel h
  JOIN hazard_risk_bands b ON b.county_fips = h.county_fips AND b.year = h.year
  LEFT JOIN regions r ON r.state_fips = h.state
), levels AS (
  SELECT climate_region, year, risk_level, count(*) AS counties, CAST(coalesce(sum(population), 0) AS BIGINT) AS population
  FROM rows_by_region WHERE climate_region IS NOT NULL GROUP BY ALL
)
SELECT *, population / NULLIF(sum(population) OVER (PARTITION BY climate_region, year), 0) * 100 AS population_pct FROM levels
)
