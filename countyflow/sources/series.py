"""Fetched statistical series: one value per place, variable and year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_YEARS = (2010, 2023)


def flatten_series(series_points: DataFrame, years: tuple[int, int] = DEFAULT_YEARS, variables=None,
                   variable_prefix: str | None = None) -> DataFrame:
    """Flattened series without the winning date (see ``latest_points``)."""
    return latest_points(series_points, years, variables, variable_prefix).drop("date")


def latest_points(series_points: DataFrame, years: tuple[int, int] = DEFAULT_YEARS, variables=None,
                  variable_prefix: str | None = None) -> DataFrame:
    """Flatten ``series`` lists to (geo_id, variable, state, county, year, value).

    A point's year is the first four characters of its date; points outside
    ``years`` (inclusive) or without a year are dropped.  ``geoId/SS`` gives a
    state row (NULL county), ``geoId/SSCCC`` a county row; other geo_ids are
    dropped.  Per (geo_id, variable, year) the point with the greatest date
    wins, then the greatest value, a NULL value losing to any number.
    Repeated rows add nothing, and the reduction is a partial aggregation.
    """
    sp = series_points
    if variables is not None:
        sp = sp.where(F.col("variable").isin(list(variables)))
    if variable_prefix is not None:
        sp = sp.where(F.col("variable").startswith(variable_prefix))
    geo = F.regexp_extract("geo_id", r"^geoId/([0-9]{2}|[0-9]{5})$", 1)
    points = (
        sp.where(geo != "")
        .select("geo_id", "variable", F.explode("series").alias("p"))
        .select(
            "geo_id",
            "variable",
            F.expr("try_cast(substring(p.date, 1, 4) AS INT)").alias("year"),
            F.col("p.date").alias("date"),
            F.col("p.value").alias("value"),
        )
        .where(F.col("year").between(years[0], years[1]))
    )
    best = points.groupBy("geo_id", "variable", "year").agg(F.max(F.struct("date", "value")).alias("w"))
    code = F.regexp_extract("geo_id", r"^geoId/([0-9]+)$", 1)
    return best.select(
        "geo_id",
        "variable",
        F.substring(code, 1, 2).alias("state"),
        F.when(F.length(code) == 5, F.substring(code, 3, 3)).alias("county"),
        "year",
        F.col("w.date").alias("date"),
        F.col("w.value").alias("value"),
    )

