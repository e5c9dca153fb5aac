"""Compute exact medians and percentiles without collecting a group's values in a single task.

Spark's `median` and `percentile` keep all distinct values of a group in one in-memory buffer. Instead,
`rank_values` ranks each distinct value within its group, which reduces a percentile to a regular aggregate.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelens.operators.ordered import BLOCK_COLUMN, assign_blocks, with_window_columns
from wagelens.operators.tallies import FREQUENCY_COLUMN, count_by

COUNT_BELOW_COLUMN = "values_below"
TOTAL_COUNT_COLUMN = "values_total"


def rank_values(df: DataFrame, keys: list[str], value_col: str) -> DataFrame:
    """Build a frequency table of `value_col` within `keys`, adding the count of smaller values and the group total.

    Null values keep a row so that their group is preserved, but are excluded from both counts.
    """
    frequency = F.when(F.isnotnull(value_col), F.col(FREQUENCY_COLUMN))
    blocks = assign_blocks(count_by(df, *keys, value_col), keys, value_col)
    return with_window_columns(
        blocks,
        keys,
        value_col,
        sum_before={COUNT_BELOW_COLUMN: frequency},
        sum_overall={TOTAL_COUNT_COLUMN: frequency},
    ).drop(BLOCK_COLUMN)


def percentile(
    value_col: str,
    fraction: float,
    count_below_col: str = COUNT_BELOW_COLUMN,
    total_count_col: str = TOTAL_COUNT_COLUMN,
) -> Column:
    """Aggregate `rank_values` output to a percentile, interpolating linearly at position `fraction * (n - 1)`."""
    position = (F.col(total_count_col) - 1) * fraction
    lower, upper = (
        F.max(F.when(F.col(count_below_col) <= rank, F.col(value_col))).cast("double")
        for rank in (F.floor(position), F.ceil(position))
    )
    return lower + (upper - lower) * F.max(position - F.floor(position))


def median(
    value_col: str,
    count_below_col: str = COUNT_BELOW_COLUMN,
    total_count_col: str = TOTAL_COUNT_COLUMN,
) -> Column:
    """Aggregate `rank_values` output to the median, averaging the two middle values when the count is even."""
    return percentile(value_col, 0.5, count_below_col, total_count_col)
