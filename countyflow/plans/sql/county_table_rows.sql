SELECT * FROM economic_panel WHERE county_fips = '36029'
