SELECT p.county_fips, p.name, b.size_band, b.schools, b.students, b.largest_school, b.largest_pct
FROM (
  SELECT state, county_name, size_band, count(*) AS schools, sum(students) AS students, max(students) AS largest_school,
    max(students) / sum(sum(students)) OVER (PARTITION BY state, county_name) * 100 AS largest_pct
  FROM (
    SELECT *, CASE WHEN students < 100 THEN 'under 100' WHEN students < 500 THEN '100-499' WHEN students < 1000 THEN '500-999' ELSE '1000 and more' END AS size_band
    FROM _latest_schools WHERE students > 0
  )
  GROUP BY state, county_name, size_band
) b
JOIN county_population_panel p ON p.year = 2023 AND p.state = b.state AND split_part(p.name, ',', 1) = b.county_name
