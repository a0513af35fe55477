"""Historical socioeconomic index of county-years, its ranks and long views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countyflow.config import SOCIOECONOMIC_CATEGORIES, SOCIOECONOMIC_PROFILES
from countyflow.functions.numeric import row_mean, title_label, weighted_sum
from countyflow.operators.stats import add_approximate_desc_ranks, add_desc_average_ranks, add_minmax, quantile_sketches
from countyflow.operators.transforms import first_middle_last
from countyflow.sinks import load_missing_years

IDENTITY = ["county_fips", "year", "state", "county", "name", "population"]
CATEGORIES = list(SOCIOECONOMIC_CATEGORIES)
INDEX_COLUMNS = [f"socioeconomic_index_{p}" for p in SOCIOECONOMIC_PROFILES]
RANK_COLUMNS = [f"{c}_rank" for c in INDEX_COLUMNS]


def socioeconomic_index(
    crime: DataFrame, economic: DataFrame, education: DataFrame, housing: DataFrame, jobs: DataFrame
) -> DataFrame:
    """County-year index: min-max scaled measures (all years pooled) averaged
    into five category scores and combined under four weight profiles.

    Inputs are the cleaned panels (z-scores are not needed); identity comes
    from the economic panel.  The pooled minimum and maximum of all 22
    measures are one aggregate row, broadcast back.
    """
    key = ["county_fips", "year"]
    measures = {c: [m for m, _ in ms] for c, ms in SOCIOECONOMIC_CATEGORIES.items()}
    inverted = [m for ms in SOCIOECONOMIC_CATEGORIES.values() for m, inv in ms if inv]

    def pick(df: DataFrame, cols: list[str]) -> DataFrame:
        return df.select(*key, *cols)

    joined = (
        economic.select(*IDENTITY, *measures["economic"])
        .join(pick(crime, measures["crime"]), key)
        .join(pick(education, measures["education"]), key)
        .join(pick(housing, measures["housing"]), key)
        .join(pick(jobs, measures["jobs"]), key)
    )
    all_measures = [m for c in CATEGORIES for m in measures[c]]
    typed = joined.withColumns({m: F.col(m).cast("double") for m in all_measures})
    scaled = add_minmax(typed, all_measures, inverted=inverted)
    scores = {f"{c}_score": row_mean(measures[c]) for c in CATEGORIES}
    with_scores = scaled.select(*IDENTITY, *[v.alias(k) for k, v in scores.items()])
    indices = {
        f"socioeconomic_index_{p}": weighted_sum(list(zip(w, [f"{c}_score" for c in CATEGORIES])))
        for p, w in SOCIOECONOMIC_PROFILES.items()
    }
    return with_scores.withColumns(indices)


def socioeconomic_rankings(index: DataFrame) -> DataFrame:
    """Exact descending average rank of every county-year on each profile.

    Values are compared after rounding to 9 places; NULL indices get NULL ranks.
    """
    df = index.select(*IDENTITY, *INDEX_COLUMNS)
    return add_desc_average_ranks(df, INDEX_COLUMNS, RANK_COLUMNS, digits=9, key=["county_fips", "year"])


def yearly_index_sketches(index: DataFrame, store: str | None = None) -> DataFrame:
    """Quantile sketches of the index profiles, one row per year.

    With a ``store``, sketches of years it holds are read from there, and only
    the other years' rows are read and added to it.  That is right as long as
    the stored years' index values stay as they were.
    """
    sketches = quantile_sketches(index, INDEX_COLUMNS, ["year"])
    return load_missing_years(index.sparkSession, sketches, store)[0] if store else sketches


def approximate_index_rankings(index: DataFrame, sketches: DataFrame | None = None) -> DataFrame:
    """Approximate descending ranks for very large inputs, within 0.01 * n.

    No row is shuffled: ranks come from quantile sketches, which can be those
    of ``yearly_index_sketches``.
    """
    return add_approximate_desc_ranks(index.select(*IDENTITY, *INDEX_COLUMNS), INDEX_COLUMNS, RANK_COLUMNS, sketches)


def index_trend(index: DataFrame) -> DataFrame:
    """Each profile by county and year in long form, with a readable label."""
    long = index.unpivot(["county_fips", "year"], INDEX_COLUMNS, "index_name", "value")
    label = title_label("index_name", "socioeconomic_index_")
    return long.select("county_fips", "year", "index_name", label.alias("label"), "value")


def index_profile(index: DataFrame, years: list[int] | None = None) -> DataFrame:
    """Profiles of each county at its first, middle and last year (or at ``years``)."""
    df = index.select("county_fips", "year", *INDEX_COLUMNS)
    if years:
        kept = df.where(F.col("year").isin(list(years)))
    else:
        kept = first_middle_last(df, "county_fips", "year")
    return kept.unpivot(["county_fips", "year"], INDEX_COLUMNS, "index_name", "value")
