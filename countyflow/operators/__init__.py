"""Reusable DataFrame operators: group statistics, ranks, allocation, reshaping."""

from countyflow.operators.stats import (
    add_approximate_desc_ranks,
    add_desc_average_ranks,
    add_group_zscores,
    add_guarded_zscores,
    add_minmax,
    add_standardized,
    allocate_by_share,
    quantile_sketches,
)
from countyflow.operators.transforms import (
    filter_by_keys,
    first_middle_last,
    keep_latest,
    keep_latest_of_few,
    pick_most_complete_row,
    unpivot_columns,
)

__all__ = [
    "add_group_zscores",
    "add_guarded_zscores",
    "add_minmax",
    "add_standardized",
    "allocate_by_share",
    "add_approximate_desc_ranks",
    "add_desc_average_ranks",
    "filter_by_keys",
    "first_middle_last",
    "keep_latest",
    "keep_latest_of_few",
    "pick_most_complete_row",
    "quantile_sketches",
    "unpivot_columns",
]
