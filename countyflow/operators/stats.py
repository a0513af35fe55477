"""Group statistics joined back to rows.

Statistics over a year, a scenario or the whole table are never computed
with a window: a window sends each group to one task, and one year can hold
a large part of all rows.  Instead every statistic is a partial aggregation
(``groupBy().agg``, combined map-side) whose small result is joined back on
the group key; adaptive execution turns that join into a broadcast once it
has measured the aggregate.  Statistics over one county (a handful of
scenario rows) use a window, which shuffles once on the county key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from countyflow.functions.numeric import round_half_even
from countyflow.sinks import materialize


def _attach(df: DataFrame, stats: DataFrame, by: Sequence[str]) -> DataFrame:
    """Join per-group statistics back to the rows (one-row stats when ``by`` is empty)."""
    if by:
        return df.join(stats, on=list(by), how="left")
    # A global aggregate has exactly one row, so this cross join is a broadcast
    # of one row, not a Cartesian product of data.
    return df.crossJoin(F.broadcast(stats))


def add_group_zscores(
    df: DataFrame,
    cols: Sequence[str],
    by: Sequence[str] = ("year",),
    digits: int = 4,
    suffix: str = "_z_score",
) -> DataFrame:
    """Add ``<col><suffix> = (x - mean) / sample std`` within each group, rounded.

    NULL when x is NULL, when the group has fewer than two non-NULL values, or
    when they are all equal (detected as min == max, which is exact, rather
    than a floating-point std of zero).
    """
    aggs = []
    for i, c in enumerate(cols):
        aggs += [
            F.avg(c).alias(f"__m{i}"),
            F.stddev_samp(c).alias(f"__s{i}"),
            F.count(c).alias(f"__n{i}"),
            F.min(c).alias(f"__lo{i}"),
            F.max(c).alias(f"__hi{i}"),
        ]
    stats = df.groupBy(*by).agg(*aggs)
    out = _attach(df, stats, by)
    z_cols = {}
    for i, c in enumerate(cols):
        ok = (F.col(f"__n{i}") >= 2) & (F.col(f"__lo{i}") != F.col(f"__hi{i}"))
        z = (F.col(c) - F.col(f"__m{i}")) / F.col(f"__s{i}")
        z_cols[f"{c}{suffix}"] = F.when(ok & F.col(c).isNotNull(), round_half_even(z, digits))
    return out.withColumns(z_cols).select(*df.columns, *z_cols)


def add_guarded_zscores(
    df: DataFrame,
    cols: Sequence[str],
    by: Sequence[str] = ("scenario",),
    digits: int = 4,
    prefix: str = "z_",
) -> DataFrame:
    """Add ``<prefix><col>``: sample-std z-score per group, rounded.

    A group with at least two non-NULL values that are all equal gives 0 on
    every row, NULL rows included; a group with fewer than two gives NULL.
    """
    aggs = []
    for i, c in enumerate(cols):
        aggs += [
            F.avg(c).alias(f"__m{i}"),
            F.stddev_samp(c).alias(f"__s{i}"),
            F.count(c).alias(f"__n{i}"),
            F.min(c).alias(f"__lo{i}"),
            F.max(c).alias(f"__hi{i}"),
        ]
    stats = df.groupBy(*by).agg(*aggs)
    out = _attach(df, stats, by)
    z_cols = {}
    for i, c in enumerate(cols):
        n, lo, hi = F.col(f"__n{i}"), F.col(f"__lo{i}"), F.col(f"__hi{i}")
        z = (F.col(c) - F.col(f"__m{i}")) / F.col(f"__s{i}")
        z_cols[f"{prefix}{c}"] = (
            F.when(n < 2, F.lit(None).cast("double"))
            .when(lo == hi, F.lit(0.0))
            .otherwise(round_half_even(z, digits))
        )
    return out.withColumns(z_cols).select(*df.columns, *z_cols)


def add_standardized(
    df: DataFrame,
    cols: Sequence[str],
    by: Sequence[str] = (),
    prefix: str = "",
) -> DataFrame:
    """Replace (or add, with ``prefix``) ``(x - mean) / population std``, unrounded.

    NULLs are left out of the statistics and stay NULL; a column without
    spread gives 0.
    """
    aggs = []
    for i, c in enumerate(cols):
        aggs += [
            F.avg(c).alias(f"__m{i}"),
            F.stddev_pop(c).alias(f"__s{i}"),
            F.min(c).alias(f"__lo{i}"),
            F.max(c).alias(f"__hi{i}"),
        ]
    stats = df.groupBy(*by).agg(*aggs)
    out = _attach(df, stats, by)
    new = {}
    for i, c in enumerate(cols):
        z = (F.col(c) - F.col(f"__m{i}")) / F.col(f"__s{i}")
        new[f"{prefix}{c}"] = F.when(F.col(c).isNull(), F.lit(None).cast("double")).when(
            F.col(f"__lo{i}") == F.col(f"__hi{i}"), F.lit(0.0)
        ).otherwise(z)
    return out.withColumns(new).select(*df.columns, *[c for c in new if c not in df.columns])


def add_minmax(
    df: DataFrame,
    cols: Sequence[str],
    inverted: Sequence[str] = (),
    by: Sequence[str] = (),
    prefix: str = "",
) -> DataFrame:
    """Replace (or add, with ``prefix``) ``(x - min) / (max - min)``.

    A column without spread gives 0; inverted columns become ``1 - v``.
    NULLs are ignored by the statistics and stay NULL.
    """
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.min(c).alias(f"__lo{i}"), F.max(c).alias(f"__hi{i}")]
    stats = df.groupBy(*by).agg(*aggs)
    out = _attach(df, stats, by)
    new = {}
    inv = set(inverted)
    for i, c in enumerate(cols):
        lo, hi = F.col(f"__lo{i}"), F.col(f"__hi{i}")
        v = F.when(F.col(c).isNull(), F.lit(None).cast("double")).when(lo == hi, F.lit(0.0)).otherwise(
            (F.col(c) - lo) / (hi - lo)
        )
        new[f"{prefix}{c}"] = (F.lit(1.0) - v) if c in inv else v
    return out.withColumns(new).select(*df.columns, *[c for c in new if c not in df.columns])


def allocate_by_share(
    children: DataFrame,
    group: Sequence[str],
    weight: str,
    share_col: str = "share",
) -> DataFrame:
    """Add ``share = weight / sum(weight)`` within each group.

    NULL weights count as nothing; the share is NULL when the row's weight is
    NULL or the group sum is 0.  The group sums are a partial aggregation
    joined back, so a hot group never lands in a single task.
    """
    sums = children.groupBy(*group).agg(F.sum(weight).alias("__group_weight"))
    out = children.join(sums, on=list(group), how="left")
    return out.withColumn(
        share_col, F.try_divide(F.col(weight).cast("double"), F.col("__group_weight").cast("double"))
    ).select(*children.columns, share_col)


def _desc_rank_table(long: DataFrame, by: Sequence[str], buckets: int) -> DataFrame:
    """(by..., __key, __rank) for the non-NULL ``__key`` values of ``long``."""
    counts = long.where(F.col("__key").isNotNull()).groupBy(*by, "__key").agg(F.count(F.lit(1)).alias("__eq"))
    ranged = counts.repartitionByRange(buckets, *[F.col(b) for b in by], F.col("__key").desc()).withColumn(
        "__bucket", F.spark_partition_id()
    )
    in_bucket = Window.partitionBy(*by, "__bucket").orderBy(F.col("__key").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranged = ranged.withColumn("__larger_in_bucket", F.coalesce(F.sum("__eq").over(in_bucket), F.lit(0)))
    totals = ranged.groupBy(*by, "__bucket").agg(F.sum("__eq").alias("__bucket_rows"))
    # One row per (group, bucket): at most ``buckets`` rows per group.
    above = Window.partitionBy(*by).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("__offset", F.coalesce(F.sum("__bucket_rows").over(above), F.lit(0)))
    return ranged.join(F.broadcast(totals.drop("__bucket_rows")), on=[*by, "__bucket"]).select(
        *by,
        "__key",
        (F.lit(1.0) + F.col("__offset") + F.col("__larger_in_bucket") + (F.col("__eq") - 1) / 2.0).alias("__rank"),
    )


def add_desc_average_ranks(
    df: DataFrame,
    value_cols: Sequence[str],
    rank_cols: Sequence[str],
    digits: int | None = 9,
    buckets: int | None = None,
    key: Sequence[str] | None = None,
) -> DataFrame:
    """Exact descending ranks with ties sharing the mean position (1, 2.5, 2.5, 4).

    ``rank = 1 + (#larger values) + (#equal values - 1) / 2`` over all rows,
    per value column; values are compared after rounding to ``digits``
    places; NULLs get NULL and are not counted.

    A global rank is not a window over all rows (that is one task).  Rows
    are reduced to counts per distinct value (a partial aggregation that also
    absorbs hot values), the distinct values are range-partitioned into
    ordered buckets, each bucket ranks its own values with a window, and each
    bucket adds the broadcast total of the buckets above it.  ``buckets``
    defaults to the session's shuffle partition count, so bucket size stays
    bounded as the cluster and data grow.

    All columns are ranked together: narrow rows of (key, column, value) find
    their ranks, are grouped back by row, and join the wide rows once.
    ``key`` names columns that identify a row and are never NULL; without it,
    the rows are stored with a number of their own first.
    """
    if buckets is None:
        buckets = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    rows = df if key else materialize(df.select("*", F.monotonically_increasing_id().alias("__row")), "ranked-rows")
    key = list(key or ["__row"])

    def value(c: str) -> Column:
        return F.col(c) if digits is None else F.round(F.col(c), digits)

    values = F.array(*[F.struct(F.lit(i).alias("__col"), value(c).alias("__key")) for i, c in enumerate(value_cols)])
    long = rows.select(*key, F.explode(values).alias("__x")).select(*key, "__x.*").where(F.col("__key").isNotNull())
    ranked = long.join(_desc_rank_table(long.select("__col", "__key"), ["__col"], buckets), ["__col", "__key"])
    by_row = ranked.groupBy(*key).agg(
        *[F.max(F.when(F.col("__col") == i, F.col("__rank"))).alias(r) for i, r in enumerate(rank_cols)]
    )
    return rows.join(by_row, key, "left").select(*df.columns, *rank_cols)


def quantile_sketches(
    df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), digits: int = 9, accuracy: int = 2000
) -> DataFrame:
    """One mergeable quantile sketch per column and group, of the values rounded to ``digits`` places.

    A sketch takes some 30 KB however many values it has seen; its rank error
    is about 0.25% with ``accuracy`` 2000.  Columns keep their names.
    """
    return df.groupBy(*by).agg(*[F.kll_sketch_agg_double(F.round(c, digits), accuracy).alias(c) for c in cols])


def add_approximate_desc_ranks(
    df: DataFrame,
    value_cols: Sequence[str],
    rank_cols: Sequence[str],
    sketches: DataFrame | None = None,
    intervals: int = 255,
    digits: int = 9,
) -> DataFrame:
    """Approximate descending average ranks without shuffling any row.

    ``sketches`` has quantile sketches of the same columns, in any number of
    rows (one per year, say) that together cover the rows to rank; by default
    they are made here.  Merged, they give the ranks of ``intervals + 1``
    boundary values.  A row with a boundary value gets that value's rank, so
    heavy values rank right; one in between gets the middle of its interval.
    The error is that of the sketch plus half an interval: about 0.5% of the
    rows.  Equal values share a rank, and larger values never rank lower.

    One merged sketch per column passes through the driver, some 30 KB each.
    """
    sketches = quantile_sketches(df, value_cols, digits=digits) if sketches is None else sketches
    merged = sketches.agg(*[F.kll_merge_agg_double(c).alias(c) for c in value_cols]).first()
    places, found = {}, {}
    for i, (c, r, (bounds, ranks)) in enumerate(zip(value_cols, rank_cols, _rank_tables(df.sparkSession, merged, intervals, digits))):
        v = F.round(c, digits)
        places[f"__k{i}"] = _count_below(v, bounds)
        k = F.col(f"__k{i}")
        exact = F.when(F.get(F.lit(bounds), k) == v, 1).otherwise(0)
        found[r] = F.when(v.isNotNull(), F.get(F.lit(ranks), 2 * k + exact))
    return df.withColumns(places).withColumns(found).select(*df.columns, *rank_cols)


def _count_below(value: Column, bounds: list[float]) -> Column:
    """How many of the sorted ``bounds`` are below ``value``, by binary search."""
    table = F.lit(bounds)

    def advance(at: Column, step: Column) -> Column:
        return F.when(F.get(table, at + step - 1) < value, at + step).otherwise(at)

    return F.aggregate(F.lit([1 << k for k in reversed(range(len(bounds).bit_length()))]), F.lit(0), advance)


def _rank_tables(spark: SparkSession, sketches: Row, intervals: int, digits: int) -> list[tuple[list[float], list[float]]]:
    """For each sketch its boundary values in order, and ranks: below the first, at it, between it and the second, at that, ..."""
    one = spark.createDataFrame([tuple(bytes(s) for s in sketches)], ", ".join(f"s{i} binary" for i in range(len(sketches))))
    names = one.columns
    sizes = one.select(*[F.kll_sketch_get_n_double(s) for s in names]).first()
    fractions = F.lit([i / intervals for i in range(intervals + 1)])
    filled = [s for s, n in zip(names, sizes) if n]
    quantiles = dict(zip(filled, one.select(*[F.kll_sketch_get_quantile_double(s, fractions) for s in filled]).first() if filled else []))
    bounds = {s: sorted(set(q)) for s, q in quantiles.items()}
    half_step = 0.5 * 10.0**-digits
    shares = {
        step: dict(
            zip(
                filled,
                one.select(*[F.kll_sketch_get_rank_double(s, F.lit([b + step for b in bounds[s]])) for s in filled]).first() if filled else [],
            )
        )
        for step in (-half_step, half_step)
    }
    tables = []
    for s, n in zip(names, sizes):
        below, up_to = (shares[step].get(s, []) for step in (-half_step, half_step))
        middles = []
        for k in range(len(below) + 1):
            middles.append(((up_to[k - 1] if k else 0.0) + (below[k] if k < len(below) else 1.0)) / 2)
            if k < len(below):
                middles.append((below[k] + up_to[k]) / 2)
        tables.append((bounds.get(s, []) or [0.0], [min(float(n), max(1.0, 0.5 + n * (1 - m))) for m in middles]))
    return tables
