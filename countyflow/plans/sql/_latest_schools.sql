SELECT MAP {'AL': '01', 'AR': '05', 'AZ': '04', 'CA': '06', 'CO': '08', 'CT': '09', 'DE': '10', 'FL': '12', 'GA': '13', 'IA': '19', 'ID': '16', 'IL': '17', 'IN': '18', 'KS': '20', 'KY': '21', 'LA': '22', 'MA': '25', 'MD': '24', 'ME': '23', 'MI': '26', 'MN': '27', 'MO': '29', 'MS': '28', 'MT': '30', 'NC': '37', 'ND': '38', 'NE': '31', 'NH': '33', 'NJ': '34', 'NM': '35', 'NV': '32', 'NY': '36', 'OH': '39', 'OK': '40', 'OR': '41', 'PA': '42', 'RI': '44', 'SC': '45', 'SD': '46', 'TN': '47', 'TX': '48', 'UT': '49', 'VA': '51', 'VT': '50', 'WA': '53', 'WI': '55', 'WV': '54', 'WY': '56'}[l.state] AS state, county_name,
  coalesce(CASE WHEN regexp_full_match(trim(students), '([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(students) AS DOUBLE) END, 0) AS students,
  coalesce(CASE WHEN regexp_full_match(trim(teachers), '([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(teachers) AS DOUBLE) END, 0) AS teachers
FROM school_roster_latest l
