SELECT p.county_fips, p.name, count(*) AS schools, count(*) FILTER (students / teachers > 16) AS crowded_schools,
  sum(students) AS students, coalesce(sum(students) FILTER (students / teachers > 16), 0) AS crowded_students,
  coalesce(sum(students) FILTER (students / teachers > 16), 0) / sum(students) * 100 AS crowded_pct,
  sum(students) / sum(teachers) AS student_teacher_ratio
FROM _latest_schools s
JOIN county_population_panel p ON p.year = 2023 AND p.state = s.state AND split_part(p.name, ',', 1) = s.county_name
WHERE students > 0 AND teachers > 0
GROUP BY p.county_fips, p.name
