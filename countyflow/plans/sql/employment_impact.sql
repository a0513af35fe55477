SELECT county_fips, scenario, total_employed_percentage, (100 - total_employed_percentage) > 4 AS flagged,
  coalesce(bool_or((100 - total_employed_percentage) > 4) OVER (PARTITION BY county_fips), false) AS any_flagged
FROM capacity_metrics
