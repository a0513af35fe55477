SELECT school_id, school_name, agency_name, county_name, state, grades, students, teachers, source_file, landed_at
FROM school_roster
QUALIFY row_number() OVER (PARTITION BY school_id ORDER BY landed_at DESC NULLS LAST, school_name DESC NULLS LAST,
  agency_name DESC NULLS LAST, county_name DESC NULLS LAST, state DESC NULLS LAST, grades DESC NULLS LAST,
  students DESC NULLS LAST, teachers DESC NULLS LAST, source_file DESC NULLS LAST) = 1
