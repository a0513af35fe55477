SELECT geo_id, variable, state, county, year, value FROM (
  SELECT geo_id, variable, substr(code, 1, 2) AS state, CASE WHEN length(code) = 5 THEN substr(code, 3, 3) END AS county,
    year, value,
    row_number() OVER (PARTITION BY geo_id, variable, year ORDER BY date DESC, value DESC NULLS LAST) AS rn
  FROM (
    SELECT geo_id, variable, regexp_extract(geo_id, '^geoId/([0-9]+)$', 1) AS code,
      TRY_CAST(substr(p.date, 1, 4) AS INTEGER) AS year, p.date AS date, p.value AS value
    FROM (SELECT geo_id, variable, unnest(series) AS p FROM series_points
          WHERE regexp_full_match(geo_id, 'geoId/([0-9]{2}|[0-9]{5})'))
  ) WHERE year BETWEEN 2010 AND 2023
) WHERE rn = 1
