SELECT state, list_sort(list_distinct(list(county))) AS counties FROM county_dimension GROUP BY state
