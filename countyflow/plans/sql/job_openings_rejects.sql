SELECT source_file, usable,
  CAST(CASE WHEN usable THEN complete ELSE 0 END AS BIGINT) AS kept_rows,
  CAST(total - CASE WHEN usable THEN complete ELSE 0 END AS BIGINT) AS skipped_rows
FROM (
  SELECT source_file,
    bool_and(coalesce(starts_with(series_id, 'JTS') AND length(series_id) >= 13, false)) AS usable,
    count(*) AS total,
    count(*) FILTER (WHERE "Year" IS NOT NULL AND "Jan" IS NOT NULL AND "Feb" IS NOT NULL AND "Mar" IS NOT NULL
      AND "Apr" IS NOT NULL AND "May" IS NOT NULL AND "Jun" IS NOT NULL AND "Jul" IS NOT NULL AND "Aug" IS NOT NULL
      AND "Sep" IS NOT NULL AND "Oct" IS NOT NULL AND "Nov" IS NOT NULL AND "Dec" IS NOT NULL) AS complete
  FROM job_openings GROUP BY source_file
)
