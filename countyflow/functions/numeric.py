"""Numeric expressions: parsing, rounding, ratios, bins and ratings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from countyflow.config import RISK_LEVELS

# A trimmed, optionally signed decimal number such as 12, -3.5, .5 or 12.
CENSUS_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
# A trimmed, unsigned decimal number without sign, separators or exponent.
PLAIN_UNSIGNED = r"^([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Text without white space at its ends: blanks, tabs and line ends alike."""
    return F.trim(_col(c), F.lit(" \t\n\x0b\f\r"))


def parse_census_number(c: Column | str) -> Column:
    """Double from text that is a plain signed decimal number, else NULL.

    NULL, empty, ``N/A``, ``(X)``, ``1,200``, ``NaN`` and ``1e5`` all give NULL,
    so no NaN or infinity ever enters a panel.
    """
    t = strip(c)
    return F.when(t.rlike(CENSUS_NUMBER), t.cast("double"))


def parse_plain_unsigned(c: Column | str, default: float | None = None) -> Column:
    """Double from text that is an unsigned decimal number, else ``default``."""
    t = strip(c)
    parsed = F.when(t.rlike(PLAIN_UNSIGNED), t.cast("double"))
    return parsed if default is None else F.coalesce(parsed, F.lit(float(default)))


def round_half_even(c: Column | str, digits: int = 0) -> Column:
    """Round half to even at ``digits`` places, as ``rint(x * 10^d) / 10^d``.

    This is the double arithmetic numpy and pandas use; adding 0.0 turns a
    negative zero into zero.
    """
    c = _col(c)
    if digits == 0:
        return F.rint(c) + F.lit(0.0)
    scale = float(10**digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den``; NULL when either is NULL or ``den`` is 0."""
    return F.try_divide(_col(num), _col(den))


def risk_level(score: Column | str) -> Column:
    """Right-closed 20-point bins from 0 to 100: Very Low .. Very High; else NULL."""
    s = _col(score)
    expr = F.when((s < 0) | (s > 100), F.lit(None).cast("string"))
    for i, name in enumerate(RISK_LEVELS):
        expr = expr.when(s <= (i + 1) * 20, F.lit(name))
    return expr


def band_index(score: Column | str) -> Column:
    """Left-closed band ``least(floor(score / 20), 4)`` for scores 0-100, else NULL."""
    s = _col(score)
    return F.when((s >= 0) & (s <= 100), F.least(F.floor(s / 20), F.lit(4)).cast("int"))


def z_rating(z: Column | str, inverse: bool = False) -> Column:
    """Five-step ladder on a z-score; ``inverse`` rates ``-z``. NULL gives 'N/A'."""
    v = -_col(z) if inverse else _col(z)
    return (
        F.when(v.isNull(), "N/A")
        .when(v > 1.5, "Excellent")
        .when(v > 0.5, "Good")
        .when(v > -0.5, "Average")
        .when(v > -1.5, "Below Average")
        .otherwise("Poor")
    )


def row_mean(cols: Sequence[Column | str]) -> Column:
    """Mean of the non-NULL values among ``cols``; NULL when all are NULL."""
    cols = [_col(c) for c in cols]
    total = sum((F.coalesce(c, F.lit(0.0)) for c in cols[1:]), F.coalesce(cols[0], F.lit(0.0)))
    count = sum((F.when(c.isNotNull(), 1).otherwise(0) for c in cols[1:]),
                F.when(cols[0].isNotNull(), 1).otherwise(0))
    return F.when(count > 0, total / count)


def weighted_sum(terms: Sequence[tuple[float, Column | str]]) -> Column:
    """``w1 * x1 + w2 * x2 + ...`` in the given order; one NULL term makes it NULL."""
    out = None
    for w, c in terms:
        t = F.lit(float(w)) * _col(c)
        out = t if out is None else out + t
    return out


def percent_label(c: Column | str, digits: int = 1) -> Column:
    """Percentage text such as '12.3%', rounded half to even first."""
    return F.concat(F.format_number(round_half_even(c, digits), digits), F.lit("%"))


def thousands_label(c: Column | str) -> Column:
    """Whole number with thousands separators, such as '1,234,567'."""
    return F.format_number(_col(c).cast("double"), 0)


def title_label(c: Column | str, prefix: str = "") -> Column:
    """Readable label from a column name: prefix removed, underscores as spaces, words capitalized."""
    text = _col(c)
    if prefix:
        text = F.regexp_replace(text, "^" + prefix, "")
    return F.initcap(F.regexp_replace(text, "_", " "))


def year_start(c: Column | str) -> Column:
    """1 January of a year, as a date."""
    return F.make_date(_col(c), F.lit(1), F.lit(1))
