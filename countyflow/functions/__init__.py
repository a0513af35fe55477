"""Column expressions shared by every job (all JVM-side, no Python UDFs)."""

from countyflow.functions.codes import (
    fips_code,
    normalize_county_codes,
    pad_code,
    place_name_part,
    postal_to_fips,
    series_state,
    split_place_name,
    year_from_text,
)
from countyflow.functions.numeric import (
    band_index,
    parse_census_number,
    parse_plain_unsigned,
    percent_label,
    ratio,
    risk_level,
    round_half_even,
    row_mean,
    thousands_label,
    title_label,
    weighted_sum,
    year_start,
    z_rating,
)

__all__ = [
    "band_index",
    "fips_code",
    "normalize_county_codes",
    "pad_code",
    "parse_census_number",
    "parse_plain_unsigned",
    "percent_label",
    "place_name_part",
    "postal_to_fips",
    "ratio",
    "risk_level",
    "round_half_even",
    "row_mean",
    "series_state",
    "split_place_name",
    "thousands_label",
    "title_label",
    "weighted_sum",
    "year_start",
    "year_from_text",
    "z_rating",
]
