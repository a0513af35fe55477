SELECT d.county_fips, d.name, c.centroid_lon AS lon, c.centroid_lat AS lat,
  d.county_fips IN (SELECT county_fips FROM receiver_places_panel WHERE is_receiving_county = 'Yes' AND county_fips IS NOT NULL) AS receiver
FROM county_dimension d JOIN boundary_centroids c ON c.county_fips = d.county_fips
WHERE c.centroid_lon IS NOT NULL AND c.centroid_lat IS NOT NULL
