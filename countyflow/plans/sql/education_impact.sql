SELECT county_fips,
  coalesce(string_agg(scenario, ', ' ORDER BY scenario) FILTER (WHERE student_teacher_ratio > 16), '') AS flagged_scenarios,
  count(*) FILTER (WHERE student_teacher_ratio > 16) AS flagged_count
FROM capacity_metrics GROUP BY county_fips
