SELECT county_fips, hazard, score,
  CAST(row_number() OVER (PARTITION BY county_fips ORDER BY score DESC NULLS LAST, hazard ASC) AS INTEGER) AS rank,
  CASE WHEN score < 0 OR score > 100 THEN NULL WHEN score <= 20 THEN 'Very Low' WHEN score <= 40 THEN 'Low' WHEN score <= 60 THEN 'Moderate' WHEN score <= 80 THEN 'High' WHEN score <= 100 THEN 'Very High' END AS risk_level
FROM (
  SELECT county_fips, hazard, value AS score FROM (
    SELECT state || county AS county_fips, substr(variable, 17) AS hazard, value,
      row_number() OVER (PARTITION BY state || county, substr(variable, 17) ORDER BY year DESC) AS rn
    FROM stat_series_flatten WHERE starts_with(variable, 'HazardRiskScore_') AND county IS NOT NULL
  ) WHERE rn = 1
)
