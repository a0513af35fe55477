SELECT county_fips, year, x.level AS level, x.pct AS pct, x.cumulative_pct AS cumulative_pct FROM (
  SELECT county_fips, year, unnest([
    {'level': 'bachelors_or_higher', 'pct': b, 'cumulative_pct': b},
    {'level': 'some_college', 'pct': s, 'cumulative_pct': b + s},
    {'level': 'high_school_graduate', 'pct': h, 'cumulative_pct': (b + s) + h},
    {'level': 'less_than_high_school', 'pct': l, 'cumulative_pct': ((b + s) + h) + l}]) AS x
  FROM (
    SELECT county_fips, year,
      (bachelors_or_higher_total / NULLIF(total_population_25_64, 0)) * 100 AS b,
      (some_college_total / NULLIF(total_population_25_64, 0)) * 100 AS s,
      (high_school_graduate_total / NULLIF(total_population_25_64, 0)) * 100 AS h,
      (less_than_high_school_total / NULLIF(total_population_25_64, 0)) * 100 AS l
    FROM _education_measures 
  )
)
