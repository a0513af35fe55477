SELECT * FROM (VALUES
  ('connecticut', 'Northeast'), ('maine', 'Northeast'), ('massachusetts', 'Northeast'), ('new hampshire', 'Northeast'),
  ('new jersey', 'Northeast'), ('new york', 'Northeast'), ('pennsylvania', 'Northeast'), ('rhode island', 'Northeast'),
  ('vermont', 'Northeast'),
  ('illinois', 'Midwest'), ('indiana', 'Midwest'), ('iowa', 'Midwest'), ('kansas', 'Midwest'), ('michigan', 'Midwest'),
  ('minnesota', 'Midwest'), ('missouri', 'Midwest'), ('montana', 'Midwest'), ('nebraska', 'Midwest'),
  ('north dakota', 'Midwest'), ('ohio', 'Midwest'), ('south dakota', 'Midwest'), ('wisconsin', 'Midwest'),
  ('wyoming', 'Midwest'),
  ('alabama', 'South'), ('arkansas', 'South'), ('delaware', 'South'), ('district of columbia', 'South'),
  ('florida', 'South'), ('georgia', 'South'), ('kentucky', 'South'), ('louisiana', 'South'), ('maryland', 'South'),
  ('mississippi', 'South'), ('north carolina', 'South'), ('oklahoma', 'South'), ('south carolina', 'South'),
  ('tennessee', 'South'), ('texas', 'South'), ('virginia', 'South'), ('west virginia', 'South'),
  ('arizona', 'West'), ('colorado', 'West'), ('idaho', 'West'), ('nevada', 'West'), ('new mexico', 'West'),
  ('oregon', 'West'), ('utah', 'West'), ('washington', 'West'),
  ('california', 'California')
) r(state_name, region)
