SELECT *, coalesce(previous_name <> name, false) AS renamed FROM (
  SELECT county_fips, vintage, substr(county_fips, 1, 2) AS state, substr(county_fips, 3) AS county, NAME AS name, geometry,
    lag(NAME) OVER (PARTITION BY county_fips ORDER BY vintage) AS previous_name
  FROM (
    SELECT *, (CASE WHEN length(STATE) >= 2 THEN STATE ELSE lpad(STATE, 2, '0') END)
             || (CASE WHEN length(COUNTY) >= 3 THEN COUNTY ELSE lpad(COUNTY, 3, '0') END) AS county_fips
    FROM county_shapes
    QUALIFY row_number() OVER (
      PARTITION BY county_fips, vintage
      ORDER BY (length(STATE) = 2 AND length(COUNTY) = 3) DESC, STATE DESC, COUNTY DESC) = 1
  )
)
