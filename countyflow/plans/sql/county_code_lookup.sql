SELECT n.name, c.county_fips FROM (SELECT DISTINCT NAME AS name FROM county_shapes) n
LEFT JOIN (SELECT name, min(county_fips) AS county_fips FROM county_dimension GROUP BY name) c USING (name)
