SELECT * FROM county_population_panel
