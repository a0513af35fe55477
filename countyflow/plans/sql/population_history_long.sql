SELECT county_fips, CAST(x.y AS INTEGER) AS year, x.v AS population FROM (
  SELECT county_fips, unnest([{'y': 1900, 'v': "1900"}, {'y': 1910, 'v': "1910"}, {'y': 1920, 'v': "1920"}, {'y': 1930, 'v': "1930"}, {'y': 1940, 'v': "1940"}, {'y': 1950, 'v': "1950"}, {'y': 1960, 'v': "1960"}, {'y': 1970, 'v': "1970"}, {'y': 1980, 'v': "1980"}, {'y': 1990, 'v': "1990"}, {'y': 2000, 'v': "2000"}, {'y': 2010, 'v': "2010"}, {'y': 2020, 'v': "2020"}]) AS x FROM population_history
)
