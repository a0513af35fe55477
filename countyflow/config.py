"""Constants of the county model: codes, regions, shares, weights, thresholds."""

from __future__ import annotations

# The 48 contiguous states plus the District of Columbia:
# postal code, FIPS code, full name, climate region.  DC belongs to a climate
# region but is not one of the 48 states used for postal-code lookups.
STATES = [
    ("AL", "01", "Alabama", "South"),
    ("AZ", "04", "Arizona", "West"),
    ("AR", "05", "Arkansas", "South"),
    ("CA", "06", "California", "California"),
    ("CO", "08", "Colorado", "West"),
    ("CT", "09", "Connecticut", "Northeast"),
    ("DE", "10", "Delaware", "South"),
    ("DC", "11", "District of Columbia", "South"),
    ("FL", "12", "Florida", "South"),
    ("GA", "13", "Georgia", "South"),
    ("ID", "16", "Idaho", "West"),
    ("IL", "17", "Illinois", "Midwest"),
    ("IN", "18", "Indiana", "Midwest"),
    ("IA", "19", "Iowa", "Midwest"),
    ("KS", "20", "Kansas", "Midwest"),
    ("KY", "21", "Kentucky", "South"),
    ("LA", "22", "Louisiana", "South"),
    ("ME", "23", "Maine", "Northeast"),
    ("MD", "24", "Maryland", "South"),
    ("MA", "25", "Massachusetts", "Northeast"),
    ("MI", "26", "Michigan", "Midwest"),
    ("MN", "27", "Minnesota", "Midwest"),
    ("MS", "28", "Mississippi", "South"),
    ("MO", "29", "Missouri", "Midwest"),
    ("MT", "30", "Montana", "Midwest"),
    ("NE", "31", "Nebraska", "Midwest"),
    ("NV", "32", "Nevada", "West"),
    ("NH", "33", "New Hampshire", "Northeast"),
    ("NJ", "34", "New Jersey", "Northeast"),
    ("NM", "35", "New Mexico", "West"),
    ("NY", "36", "New York", "Northeast"),
    ("NC", "37", "North Carolina", "South"),
    ("ND", "38", "North Dakota", "Midwest"),
    ("OH", "39", "Ohio", "Midwest"),
    ("OK", "40", "Oklahoma", "South"),
    ("OR", "41", "Oregon", "West"),
    ("PA", "42", "Pennsylvania", "Northeast"),
    ("RI", "44", "Rhode Island", "Northeast"),
    ("SC", "45", "South Carolina", "South"),
    ("SD", "46", "South Dakota", "Midwest"),
    ("TN", "47", "Tennessee", "South"),
    ("TX", "48", "Texas", "South"),
    ("UT", "49", "Utah", "West"),
    ("VT", "50", "Vermont", "Northeast"),
    ("VA", "51", "Virginia", "South"),
    ("WA", "53", "Washington", "West"),
    ("WV", "54", "West Virginia", "South"),
    ("WI", "55", "Wisconsin", "Midwest"),
    ("WY", "56", "Wyoming", "Midwest"),
]

# Postal code -> FIPS for the 48 contiguous states (DC excluded).
POSTAL_TO_FIPS = {p: f for p, f, _, _ in STATES if p != "DC"}

# Lower-cased full state name -> climate region (DC included).
STATE_NAME_TO_REGION = {n.lower(): r for _, _, n, r in STATES}

# State codes outside the contiguous panel: Alaska, DC, Hawaii, Puerto Rico,
# US Virgin Islands.
EXCLUDED_STATE_CODES = ["02", "11", "15", "72", "78"]

REGIONS = ["Northeast", "Midwest", "South", "West", "California"]

# Published regional population shares in percent: 2010 actual, and 2065
# under scenario s1, s3 (baseline) and s5.
REGION_SHARES = {
    "Northeast": {"2010": 18.70, "s1": 12.48, "s3": 15.05, "s5": 16.42},
    "Midwest": {"2010": 20.77, "s1": 14.10, "s3": 21.33, "s5": 20.35},
    "South": {"2010": 39.13, "s1": 46.23, "s3": 41.53, "s5": 38.18},
    "West": {"2010": 8.84, "s1": 13.72, "s3": 8.78, "s5": 10.07},
    "California": {"2010": 12.56, "s1": 13.47, "s3": 13.31, "s5": 14.98},
}

# 2065 national population total that the regional shares split.
NATIONAL_TOTAL_2065 = 366207000

# Migration intensity applied to the s3 -> s5 effect for the three s5 variants.
SCENARIO_INTENSITY = {"s5a": 0.5, "s5b": 1.0, "s5c": 2.0}

# Scenario order of the wide projection table.
PROJECTION_SCENARIOS = ["s1", "s3", "s5b", "s5a", "s5c"]
# Scenarios that drive indicator forecasting (s1 is not used there).
GROWTH_SCENARIOS = ["s3", "s5a", "s5b", "s5c"]
SCENARIO_LABELS = {"s3": "Baseline", "s5a": "Low", "s5b": "Medium", "s5c": "High"}

# Source column maps of the census extracts.
POPULATION_COLUMNS = {"population": "B01003_001E"}
ECONOMIC_COLUMNS = {
    "median_income": "B19301_001E",
    "total_labor_force": "B23025_003E",
    "total_employed_population": "B23025_004E",
    "unemployed_persons": "B23025_005E",
}
EDUCATION_COLUMNS = {
    "total_population_25_64": "B23006_001E",
    "less_than_high_school_total": "B23006_002E",
    "high_school_graduate_total": "B23006_009E",
    "some_college_total": "B23006_016E",
    "bachelors_or_higher_total": "B23006_023E",
    "less_than_high_school_unemployed": "B23006_007E",
    "high_school_graduate_unemployed": "B23006_014E",
    "some_college_unemployed": "B23006_021E",
    "bachelors_or_higher_unemployed": "B23006_028E",
    "total_enrolled_and_not_enrolled": "B14001_001E",
    "total_enrolled": "B14001_002E",
    "enrolled_nursery_preschool": "B14001_003E",
    "enrolled_kindergarten": "B14001_004E",
    "enrolled_grade1_4": "B14001_005E",
    "enrolled_grade5_8": "B14001_006E",
    "enrolled_grade9_12": "B14001_007E",
    "enrolled_college_undergrad": "B14001_008E",
    "enrolled_graduate_professional": "B14001_009E",
    "male_5_9": "B01001_004E",
    "male_10_14": "B01001_005E",
    "male_15_17": "B01001_006E",
    "female_5_9": "B01001_028E",
    "female_10_14": "B01001_029E",
    "female_15_17": "B01001_030E",
}
# Housing codes change in 2015: (2010-2014 code, 2015-on code).
HOUSING_COLUMNS = {
    "total_housing_units": ("DP04_0001E", "DP04_0001E"),
    "occupied_housing_units": ("DP04_0044E", "DP04_0002E"),
    "median_housing_value": ("DP04_0088E", "DP04_0089E"),
    "median_gross_rent": ("DP04_0132E", "DP04_0134E"),
}
HOUSING_LAYOUT_CHANGE_YEAR = 2015

MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
JOB_OPENING_COLUMNS = [f"job_opening_{m}" for m in MONTHS]

CRIME_VARIABLE = "Count_CriminalActivities_CombinedCrime"
HAZARD_RISK_VARIABLE = "FemaNaturalHazardRiskIndex_NaturalHazardImpact"
PERSON_COUNT_VARIABLE = "Count_Person"
HAZARD_SCORE_PREFIX = "HazardRiskScore_"

# Receiver-place score columns: raw name -> cleaned name.
RECEIVER_COLUMNS = {
    "total_points": "total_points",
    "pct_of_possible_points": "percent_of_possible_points",
    "receiving_county": "is_receiving_county",
    "heat_0_1": "heat_risk",
    "wet_bulb_0_1": "wet_bulb_risk",
    "farm_crop_yields_0_1": "farm_crop_yields_risk",
    "sea_level_rise_0_3": "sea_level_rise_risk",
    "very_large_fires_0_2": "very_large_fires_risk",
    "econ_damages_0_1": "economic_damages_risk",
    "water_stress_0_4": "water_stress_risk",
    "extreme_rainfall_0_1": "extreme_rainfall_risk",
    "hurricanes_0_1": "hurricanes_risk",
}

# The 20 measures scaled by population growth in indicator forecasting.
SCALED_INDICATORS = [
    "population",
    "public_school_students",
    "elementary_school_population",
    "middle_school_population",
    "high_school_population",
    "total_employed_population",
    "total_labor_force",
    "occupied_housing_units",
] + JOB_OPENING_COLUMNS

# Signed weights of the projected indices on the standardized
# (unemployment rate, student-teacher ratio, available housing units).
# The balanced weights add up to 0.99, as published.
PROJECTED_INDEX_WEIGHTS = {
    "index_balanced": (-0.33, -0.33, 0.33),
    "index_employment": (-0.6, -0.2, 0.2),
    "index_housing": (-0.2, -0.2, 0.6),
    "index_education": (-0.2, -0.6, 0.2),
}

# Historical socioeconomic index: category -> [(measure, inverted)].
SOCIOECONOMIC_CATEGORIES = {
    "crime": [("criminal_activities", True)],
    "economic": [
        ("median_income", False),
        ("unemployment_rate", True),
        ("total_employed_population", False),
    ],
    "education": [
        ("bachelors_or_higher_total", False),
        ("total_enrolled", False),
        ("less_than_high_school_unemployed", True),
    ],
    "housing": [
        ("median_housing_value", False),
        ("median_gross_rent", False),
        ("house_affordability", True),
    ],
    "jobs": [(c, False) for c in JOB_OPENING_COLUMNS],
}
# Weights of each profile on (crime, economic, education, housing, jobs).
SOCIOECONOMIC_PROFILES = {
    "balanced": (0.2, 0.2, 0.2, 0.2, 0.2),
    "economy_focused": (0.1, 0.4, 0.2, 0.2, 0.1),
    "safety_focused": (0.4, 0.2, 0.1, 0.2, 0.1),
    "opportunity_focused": (0.1, 0.2, 0.3, 0.1, 0.3),
}

# Report thresholds, in percent or pupils per teacher.
UNEMPLOYMENT_ALERT = 4.0
STUDENT_TEACHER_ALERT = 16.0
VACANCY_SHORTAGE = 5.0
VACANCY_EXCESS = 8.0
VACANCY_TREND_ALERT = 7.0
RENT_BURDEN_LINES = (30.0, 50.0)
PARTICIPATION_LINES = (62.0, 65.0)

# Risk level names of the right-closed 20-point bins.
RISK_LEVELS = ["Very Low", "Low", "Moderate", "High", "Very High"]

# Douglas-Peucker tolerance for county boundaries, in degrees.
SIMPLIFY_TOLERANCE = 0.001
