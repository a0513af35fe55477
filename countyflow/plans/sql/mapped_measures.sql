SELECT dataset, county_fips, year, m.measure AS measure,
  CASE WHEN regexp_full_match(trim(m.text), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(m.text) AS DOUBLE) END AS value
FROM (
  SELECT 'economic' AS dataset, county_fips, year, unnest([
    {'measure': 'median_income', 'text': B19301_001E},
    {'measure': 'total_labor_force', 'text': B23025_003E},
    {'measure': 'total_employed_population', 'text': B23025_004E},
    {'measure': 'unemployed_persons', 'text': B23025_005E}
  ]) AS m
  FROM _census_economic WHERE year BETWEEN 2011 AND 2023
  UNION ALL
  SELECT 'education' AS dataset, county_fips, year, unnest([
    {'measure': 'total_population_25_64', 'text': B23006_001E},
    {'measure': 'less_than_high_school_total', 'text': B23006_002E},
    {'measure': 'high_school_graduate_total', 'text': B23006_009E},
    {'measure': 'some_college_total', 'text': B23006_016E},
    {'measure': 'bachelors_or_higher_total', 'text': B23006_023E},
    {'measure': 'less_than_high_school_unemployed', 'text': B23006_007E},
    {'measure': 'high_school_graduate_unemployed', 'text': B23006_014E},
    {'measure': 'some_college_unemployed', 'text': B23006_021E},
    {'measure': 'bachelors_or_higher_unemployed', 'text': B23006_028E},
    {'measure': 'total_enrolled_and_not_enrolled', 'text': B14001_001E},
    {'measure': 'total_enrolled', 'text': B14001_002E},
    {'measure': 'enrolled_nursery_preschool', 'text': B14001_003E},
    {'measure': 'enrolled_kindergarten', 'text': B14001_004E},
    {'measure': 'enrolled_grade1_4', 'text': B14001_005E},
    {'measure': 'enrolled_grade5_8', 'text': B14001_006E},
    {'measure': 'enrolled_grade9_12', 'text': B14001_007E},
    {'measure': 'enrolled_college_undergrad', 'text': B14001_008E},
    {'measure': 'enrolled_graduate_professional', 'text': B14001_009E},
    {'measure': 'male_5-9', 'text': B01001_004E},
    {'measure': 'male_10-14', 'text': B01001_005E},
    {'measure': 'male_15-17', 'text': B01001_006E},
    {'measure': 'female_5-9', 'text': B01001_028E},
    {'measure': 'female_10-14', 'text': B01001_029E},
    {'measure': 'female_15-17', 'text': B01001_030E}
  ]) AS m
  FROM _census_education WHERE year BETWEEN 2011 AND 2023
  UNION ALL
  SELECT 'housing' AS dataset, county_fips, year, unnest([
    {'measure': 'total_housing_units', 'text': DP04_0001E},
    {'measure': 'occupied_housing_units', 'text': DP04_0044E},
    {'measure': 'median_housing_value', 'text': DP04_0088E},
    {'measure': 'median_gross_rent', 'text': DP04_0132E}
  ]) AS m
  FROM _census_housing WHERE year BETWEEN 2010 AND 2014
  UNION ALL
  SELECT 'housing' AS dataset, county_fips, year, unnest([
    {'measure': 'total_housing_units', 'text': DP04_0001E},
    {'measure': 'occupied_housing_units', 'text': DP04_0002E},
    {'measure': 'median_housing_value', 'text': DP04_0089E},
    {'measure': 'median_gross_rent', 'text': DP04_0134E}
  ]) AS m
  FROM _census_housing WHERE year BETWEEN 2015 AND 2023
)
