SELECT county_fips, year, h.median_gross_rent, e.median_income,
  ((h.median_gross_rent * 12) / NULLIF(e.median_income, 0)) * 100 AS rent_burden_pct,
  ((h.median_gross_rent * 12) / NULLIF(e.median_income, 0)) * 100 > 30 AS over_30,
  ((h.median_gross_rent * 12) / NULLIF(e.median_income, 0)) * 100 > 50 AS over_50
FROM _housing_measures h JOIN _economic_measures e USING (county_fips, year)
