"""Code and name expressions: FIPS padding, place names, years in text."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from countyflow.config import POSTAL_TO_FIPS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pad_code(c: Column | str, width: int) -> Column:
    """Left-pad a code with zeros to ``width``; longer codes are kept whole.

    ``lpad`` alone would cut a code that is already longer than ``width``.
    """
    c = _col(c)
    return F.when(F.length(c) >= width, c).otherwise(F.lpad(c, width, "0"))


def fips_code(state: Column | str, county: Column | str) -> Column:
    """Five-character county FIPS: state padded to 2 plus county padded to 3.

    ``concat`` keeps a NULL part NULL instead of hiding it.
    """
    return F.concat(pad_code(state, 2), pad_code(county, 3))


def year_from_text(c: Column | str) -> Column:
    """Integer year from the first run of four digits in a text, else NULL."""
    y = F.regexp_extract(_col(c), r"(\d{4})", 1)
    return F.when(y != "", y.cast("int"))


def series_state(series_id: Column | str) -> Column:
    """State code held in characters 10-11 of a job-openings series id."""
    return F.substring(_col(series_id), 10, 2)


def split_place_name(c: Column | str) -> tuple[Column, Column]:
    """Split ``"<County>, <ST>"`` at its first ``", "`` into (name, rest).

    Without a separator the rest is NULL.
    """
    c = _col(c)
    pos = F.instr(c, ", ")
    name = F.when(pos > 0, c.substr(F.lit(1), pos - 1)).otherwise(c)
    rest = F.when(pos > 0, c.substr(pos + 2, F.length(c)))
    return name, rest


def place_name_part(c: Column | str) -> Column:
    """County part of a ``"<County>, <State>"`` name: the text before the first comma."""
    return F.substring_index(_col(c), ",", 1)


def postal_to_fips(c: Column | str) -> Column:
    """FIPS state code of a postal code of the 48 contiguous states, else NULL."""
    mapping = F.create_map(*[F.lit(x) for kv in sorted(POSTAL_TO_FIPS.items()) for x in kv])
    return F.try_element_at(mapping, _col(c))


def normalize_county_codes(codes: Iterable[str | int] | str | int | None) -> list[str] | None:
    """Turn a county code or list of codes (strings or integers) into padded strings.

    ``None`` means all counties and is passed through.
    """
    if codes is None:
        return None
    if isinstance(codes, (str, int)):
        codes = [codes]
    out = []
    for code in codes:
        if isinstance(code, bool):
            raise TypeError("county codes must be strings or integers")
        text = str(code).strip()
        out.append(text.zfill(5) if len(text) < 5 else text)
    return out
