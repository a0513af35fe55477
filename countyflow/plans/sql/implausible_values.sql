SELECT * FROM (
WITH measured AS (
  SELECT * FROM mapped_measures
  UNION ALL
  SELECT 'population', county_fips, year, 'population', CAST(population AS DOUBLE) FROM county_population_panel
), parts AS (
  SELECT * FROM (VALUES
    ('total_employed_population', 'total_labor_force'),
    ('unemployed_persons', 'total_labor_force'),
    ('occupied_housing_units', 'total_housing_units'),
    ('total_enrolled', 'total_enrolled_and_not_enrolled'),
    ('less_than_high_school_total', 'total_population_25_64'),
    ('high_school_graduate_total', 'total_population_25_64'),
    ('some_college_total', 'total_population_25_64'),
    ('bachelors_or_higher_total', 'total_population_25_64'),
    ('less_than_high_school_unemployed', 'less_than_high_school_total'),
    ('high_school_graduate_unemployed', 'high_school_graduate_total'),
    ('some_college_unemployed', 'some_college_total'),
    ('bachelors_or_higher_unemployed', 'bachelors_or_higher_total')
  ) AS p(part, entire)
)
SELECT dataset, county_fips, year, measure, 'negative' AS rule, value, CAST(NULL AS DOUBLE) AS whole
FROM measured WHERE value < 0
UNION ALL
SELECT v.dataset, v.county_fips, v.year, v.measure, 'exceeds_whole', v.value, w.value
FROM measured v JOIN parts p ON p.part = v.measure
JOIN measured w ON w.dataset = v.dataset AND w.county_fips = v.county_fips AND w.year = v.year AND w.measure = p.entire
WHERE v.value > w.value
)
