SELECT county_fips, name, rank, receiver_fips, receiver_name, distance_km
FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY county_fips ORDER BY distance_km, receiver_fips) AS INTEGER) AS rank
  FROM (
    SELECT o.county_fips, o.name, r.county_fips AS receiver_fips, r.name AS receiver_name,
      2 * 6371 * asin(sqrt(least(1, pow(sin(radians(r.lat - o.lat) / 2), 2)
        + cos(radians(o.lat)) * cos(radians(r.lat)) * pow(sin(radians(r.lon - o.lon) / 2), 2)))) AS distance_km
    FROM _county_points o JOIN _county_points r ON r.receiver AND NOT o.receiver
  )
)
WHERE rank <= 3
