SELECT county_fips, year, 'socioeconomic_index_balanced' AS index_name, 'Balanced' AS label, socioeconomic_index_balanced AS value FROM socioeconomic_index
UNION ALL
SELECT county_fips, year, 'socioeconomic_index_economy_focused' AS index_name, 'Economy Focused' AS label, socioeconomic_index_economy_focused AS value FROM socioeconomic_index
UNION ALL
SELECT county_fips, year, 'socioeconomic_index_safety_focused' AS index_name, 'Safety Focused' AS label, socioeconomic_index_safety_focused AS value FROM socioeconomic_index
UNION ALL
SELECT county_fips, year, 'socioeconomic_index_opportunity_focused' AS index_name, 'Opportunity Focused' AS label, socioeconomic_index_opportunity_focused AS value FROM socioeconomic_index
