"""Running totals and lag/lead values that scale to groups of any size.

A regular window processes each group in a single task. This module splits a group into blocks of consecutive
rows. A small window over per-block summaries computes the values carried over from other blocks. These are added
to each block as leading and trailing boundary rows, so the row-level window never spans more than one block.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagelens.session import materialize

BLOCK_COLUMN = "block"
_BOUNDARY_COLUMN = "_edge"
_BLOCK_BITS = 16


def assign_blocks(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """Add a `block` column that is non-decreasing in `order_col` within `keys`, with at most 65,536 values per block.

    32-bit integers are bucketed by value. For any other type, rows are sorted globally and bucketed by row ID.
    That result is materialized, because re-sorting would sample different partition bounds and change the blocks.
    """
    if dict(df.dtypes)[order_col] == "int":
        return df.withColumn(BLOCK_COLUMN, F.shiftright(order_col, _BLOCK_BITS))
    block_id = F.shiftright(F.monotonically_increasing_id(), _BLOCK_BITS)
    return materialize(df.orderBy(*keys, order_col).withColumn(BLOCK_COLUMN, block_id))


def with_window_columns(
    df: DataFrame,
    keys: list[str],
    order_col: str,
    *,
    sum_before: Mapping[str, Column] | None = None,
    sum_overall: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add window columns partitioned by `keys` and ordered by `order_col`.

    `df` must come from `assign_blocks`, and `order_col` must be unique within a group. Each mapping goes from
    an output column name to its input expression:

    - `sum_before`: the sum over all preceding rows, or 0 for the first row;
    - `sum_overall`: the sum over the whole group;
    - `previous` and `following`: the nearest non-null value in a preceding or following row.
    """
    sum_before, sum_overall = sum_before or {}, sum_overall or {}
    previous, following = previous or {}, following or {}

    def build_window_exprs(
        partition_cols: list[str], sort_cols: list[str]
    ) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols)
        preceding_window = window.orderBy(*sort_cols).rowsBetween(
            Window.unboundedPreceding, -1
        )
        following_window = window.orderBy(*map(F.desc, sort_cols)).rowsBetween(
            Window.unboundedPreceding, -1
        )
        return {
            **{
                name: F.coalesce(F.sum(name).over(preceding_window), F.lit(0))
                for name in sum_before
            },
            **{
                name: F.last(name, ignorenulls=True).over(preceding_window)
                for name in previous
            },
            **{
                name: F.last(name, ignorenulls=True).over(following_window)
                for name in following
            },
        }

    def order_if_not_null(name: str) -> Column:
        return F.when(F.isnotnull(name), F.col(order_col))

    data_rows = df.withColumns(
        {
            **sum_before,
            **sum_overall,
            **previous,
            **following,
            _BOUNDARY_COLUMN: F.lit(0),
        }
    )
    block_summaries = data_rows.groupBy(*keys, BLOCK_COLUMN).agg(
        *[F.sum(name).alias(name) for name in [*sum_before, *sum_overall]],
        *[F.max_by(name, order_if_not_null(name)).alias(name) for name in previous],
        *[F.min_by(name, order_if_not_null(name)).alias(name) for name in following],
    )
    carryover = block_summaries.withColumns(
        build_window_exprs(keys, [BLOCK_COLUMN])
        | {name: F.sum(name).over(Window.partitionBy(*keys)) for name in sum_overall}
    )
    boundary_rows = carryover.withColumn(
        _BOUNDARY_COLUMN, F.explode(F.lit([-1, 1])) if following else F.lit(-1)
    )
    block_window = (
        Window.partitionBy(*keys, BLOCK_COLUMN)
        .orderBy(_BOUNDARY_COLUMN, order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        data_rows.unionByName(boundary_rows, allowMissingColumns=True)
        .withColumns(
            build_window_exprs([*keys, BLOCK_COLUMN], [_BOUNDARY_COLUMN, order_col])
            | {name: F.first(name).over(block_window) for name in sum_overall}
        )
        .filter(F.col(_BOUNDARY_COLUMN) == 0)
        .drop(_BOUNDARY_COLUMN)
    )
