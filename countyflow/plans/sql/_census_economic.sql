SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY county_fips, year ORDER BY source_file DESC, STATE DESC, COUNTY DESC) AS rn
  FROM (
    SELECT *,
      (CASE WHEN length(STATE) >= 2 THEN STATE ELSE lpad(STATE, 2, '0') END) || (CASE WHEN length(COUNTY) >= 3 THEN COUNTY ELSE lpad(COUNTY, 3, '0') END) AS county_fips,
      CAST(NULLIF(regexp_extract(source_file, '([0-9]{4})', 1), '') AS INTEGER) AS year
    FROM census_economic
  ) WHERE year IS NOT NULL
) WHERE rn = 1
