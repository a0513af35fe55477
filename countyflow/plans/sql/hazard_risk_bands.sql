SELECT county_fips, year, fema_nri, CASE WHEN fema_nri < 0 OR fema_nri > 100 THEN NULL WHEN fema_nri <= 20 THEN 'Very Low' WHEN fema_nri <= 40 THEN 'Low' WHEN fema_nri <= 60 THEN 'Moderate' WHEN fema_nri <= 80 THEN 'High' WHEN fema_nri <= 100 THEN 'Very High' END AS risk_level,
  CASE WHEN fema_nri >= 0 AND fema_nri <= 100 THEN CAST(least(floor(fema_nri / 20), 4) AS INTEGER) END AS band
FROM hazard_risk_panel
