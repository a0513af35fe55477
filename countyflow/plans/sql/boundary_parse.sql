SELECT county_fips,
  TRY_CAST(CASE
    WHEN regexp_matches(geometry, '^\s*(?i:POLYGON)\s*\(') THEN '[' || body || ']'
    WHEN regexp_matches(geometry, '^\s*(?i:MULTIPOLYGON)\s*\(') THEN body
  END AS DOUBLE[][][][]) AS polygons
FROM (
  SELECT county_fips, geometry,
    regexp_replace(
      translate(
        regexp_replace(
          regexp_replace(geometry, '^\s*[A-Za-z]+\s*', ''),
          '(-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?)\s+(-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?)', '[\1,\2]', 'g'),
        '()', '[]'),
      '\s+', '', 'g') AS body
  FROM county_dimension
)
