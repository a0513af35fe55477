"""Row selection and reshaping operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countyflow.functions.codes import normalize_county_codes


def keep_latest(df: DataFrame, key: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` tuple.

    Written as ``max(struct(order..., row...))`` so that it is a partial
    aggregation: duplicates are dropped map-side before the shuffle, and a key
    holding many copies never lands whole in one task.  Rows tied on every
    ``order`` field must be identical (or the tie is broken by the remaining
    columns, deterministically).
    """
    key = list(key)
    rest = [c for c in df.columns if c not in key]
    # A column named in the order is carried once, there.
    leading = [F.col(o) if isinstance(o, str) else o.alias(f"__o{i}") for i, o in enumerate(order)]
    named = {o for o in order if isinstance(o, str)}
    packed = F.struct(*leading, *[F.col(c) for c in rest if c not in named])
    return df.groupBy(*key).agg(F.max(packed).alias("__w")).select(*key, *[F.col(f"__w.{c}").alias(c) for c in rest])


def keep_latest_of_few(df: DataFrame, key: str, order: Sequence[Column | str], often: int = 100_000) -> DataFrame:
    """``keep_latest`` for a large table whose keys mostly have one or a few rows.

    Dropping duplicates before the shuffle sorts all rows that a task scans,
    and spills them, while hardly any row goes.  So rows are dealt out by key
    as they are and sorted once, in small parts.  Only keys with about
    ``often`` rows or more, found by a sketch of the most frequent keys, are
    reduced before the shuffle, so that none lands whole in one task.
    """
    top = df.select(F.expr(f"explode(approx_top_k(`{key}`, 1000, 10000))").alias("__top"))
    heavy = F.broadcast(top.where(F.col("__top.count") >= often).select(F.col("__top.item").alias(key)))
    light = df.join(heavy, key, "left_anti").repartition(key)
    return keep_latest(light, [key], order).unionByName(keep_latest(df.join(heavy, key, "left_semi"), [key], order))


def filter_by_keys(df: DataFrame, codes, column: str = "county_fips") -> DataFrame:
    """Rows for all counties (``None``), one code, a list of codes, or the
    codes held in the ``column`` of a DataFrame.

    Codes may be strings or integers; integers are padded to five digits.
    A DataFrame of codes (any size) is applied as a left semi join, so a
    large key set is never collected to the driver.
    """
    if isinstance(codes, DataFrame):
        return df.join(codes.select(column).distinct(), on=column, how="left_semi")
    wanted = normalize_county_codes(codes)
    if wanted is None:
        return df
    return df.where(F.col(column).isin(wanted))


def unpivot_columns(
    df: DataFrame, ids: Sequence[str], columns: Sequence[str], name_col: str, value_col: str
) -> DataFrame:
    """One row per id and listed column, NULL values kept."""
    return df.unpivot(list(ids), list(columns), name_col, value_col)


def first_middle_last(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Keep, per ``key``, the sorted distinct ``order_col`` values at zero-based
    positions 0, n // 2 and n - 1 (all of them when n < 3).

    The window is per key (one county's years), so each group is small.
    """
    distinct = df.select(key, order_col).distinct()
    w = Window.partitionBy(key).orderBy(order_col)
    ranked = distinct.withColumn("__pos", F.row_number().over(w) - 1).withColumn(
        "__n", F.count(F.lit(1)).over(Window.partitionBy(key))
    )
    keep = ranked.where(
        (F.col("__pos") == 0) | (F.col("__pos") == F.floor(F.col("__n") / 2)) | (F.col("__pos") == F.col("__n") - 1)
    ).select(key, order_col)
    return df.join(keep, on=[key, order_col], how="left_semi")


def pick_most_complete_row(df: DataFrame, key: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per ``key``: the row with the fewest NULL values, ties broken by
    the smallest ``order`` tuple.

    The NULL count is a per-row expression and the pick is a partial
    aggregation (``min`` of a struct), so duplicates are reduced map-side.
    """
    key = list(key)
    rest = [c for c in df.columns if c not in key]
    nulls = sum((F.when(F.col(c).isNull(), 1).otherwise(0) for c in rest), F.lit(0))
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    packed = F.struct(nulls.alias("__nulls"), *[o.alias(f"__o{i}") for i, o in enumerate(order_cols)], *[F.col(c) for c in rest])
    return df.groupBy(*key).agg(F.min(packed).alias("__w")).select(*key, *[F.col(f"__w.{c}").alias(c) for c in rest])
