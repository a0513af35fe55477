SELECT * FROM (VALUES
  ('Northeast', 12.48::DOUBLE, 15.05::DOUBLE, 16.42::DOUBLE),
  ('Midwest', 14.10::DOUBLE, 21.33::DOUBLE, 20.35::DOUBLE),
  ('South', 46.23::DOUBLE, 41.53::DOUBLE, 38.18::DOUBLE),
  ('West', 13.72::DOUBLE, 8.78::DOUBLE, 10.07::DOUBLE),
  ('California', 13.47::DOUBLE, 13.31::DOUBLE, 14.98::DOUBLE)
) v(climate_region, s1, s3, s5)
