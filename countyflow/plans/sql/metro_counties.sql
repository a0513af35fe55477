SELECT m.county_fips, c.state, c.name, m.cbsa, m.type
FROM metro_area_panel m JOIN county_dimension c USING (county_fips)
