SELECT d.state_fips, d.state_name, s.geometry
FROM state_dimension d LEFT JOIN (
  SELECT geometry, lpad(trim(STATE), 2, '0') AS code,
    row_number() OVER (PARTITION BY lpad(trim(STATE), 2, '0') ORDER BY STATE = lpad(trim(STATE), 2, '0') DESC, STATE DESC) AS rn
  FROM state_shapes
) s ON s.code = d.state_fips AND s.rn = 1
