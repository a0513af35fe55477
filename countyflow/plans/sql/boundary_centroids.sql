SELECT county_fips,
  CASE WHEN area IS NOT NULL AND area <> 0 THEN mx / area END AS centroid_lon,
  CASE WHEN area IS NOT NULL AND area <> 0 THEN my / area END AS centroid_lat
FROM (
  SELECT county_fips,
    list_sum(list_transform(rings, lambda q: q.role * abs(q.a) / 2)) AS area,
    list_sum(list_transform(rings, lambda q: q.role * sign(q.a) * q.mx / 6)) AS mx,
    list_sum(list_transform(rings, lambda q: q.role * sign(q.a) * q.my / 6)) AS my
  FROM (
    SELECT county_fips,
      flatten(list_transform(polygons, lambda p: list_transform(range(1, len(p) + 1), lambda j: {
        'role': CASE WHEN j = 1 THEN 1.0 ELSE -1.0 END,
        'a': coalesce(list_sum(list_transform(range(1, len(p[j])), lambda i:
               p[j][i][1] * p[j][i + 1][2] - p[j][i + 1][1] * p[j][i][2])), 0.0),
        'mx': coalesce(list_sum(list_transform(range(1, len(p[j])), lambda i:
               (p[j][i][1] + p[j][i + 1][1]) * (p[j][i][1] * p[j][i + 1][2] - p[j][i + 1][1] * p[j][i][2]))), 0.0),
        'my': coalesce(list_sum(list_transform(range(1, len(p[j])), lambda i:
               (p[j][i][2] + p[j][i + 1][2]) * (p[j][i][1] * p[j][i + 1][2] - p[j][i + 1][1] * p[j][i][2]))), 0.0)
      }))) AS rings
    FROM boundary_parse
  )
)
