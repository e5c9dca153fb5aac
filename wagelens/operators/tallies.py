"""Frequency tables, in which each row represents `copies` identical rows.

Offers are heavily duplicated, so a frequency table is much smaller than its source, and map-side aggregation
shrinks hot keys before the shuffle. Operators that start with `ensure_frequency_column` or `count_by` accept both
raw rows and frequency tables, so a job can scan the offers once and derive all its metrics from the counts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelens.frames import repartition_by_keys

FREQUENCY_COLUMN = "copies"


def ensure_frequency_column(df: DataFrame) -> DataFrame:
    """Return `df` as a frequency table, adding a `copies` column of 1 if it is missing."""
    return (
        df
        if FREQUENCY_COLUMN in df.columns
        else df.withColumn(FREQUENCY_COLUMN, F.lit(1).cast("bigint"))
    )


def count_by(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Group by `columns` and return the total frequency of each group."""
    return (
        ensure_frequency_column(df)
        .groupBy(*columns)
        .agg(F.sum(FREQUENCY_COLUMN).alias(FREQUENCY_COLUMN))
    )


def count_by_high_cardinality(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition by high-cardinality keys, then apply `count_by`. The input should be cheap to read.

    Map-side aggregation would save little on these keys, and each task would hold its whole input split in memory.
    """
    return count_by(repartition_by_keys(df, *columns), *columns)


def row_count(condition: Column | None = None) -> Column:
    """Return the frequency-weighted row count, optionally filtered by `condition`."""
    frequency = (
        F.col(FREQUENCY_COLUMN)
        if condition is None
        else F.when(condition, F.col(FREQUENCY_COLUMN))
    )
    return F.coalesce(F.sum(frequency), F.lit(0))


def value_count(column: str) -> Column:
    """Return the frequency-weighted count of non-null values."""
    return row_count(F.isnotnull(column))


def value_sum(column: str) -> Column:
    """Return the frequency-weighted sum, which is exact for integers regardless of partitioning."""
    return F.sum(F.col(column) * F.col(FREQUENCY_COLUMN))


def mean(column: str) -> Column:
    """Return the frequency-weighted mean of the non-null values, or null if there are none."""
    return F.try_divide(value_sum(column), value_count(column))


def sample_stddev(column: str, center: Column) -> Column:
    """Return the frequency-weighted sample standard deviation, or null for fewer than two values.

    `center` is any value near the group mean. Subtracting it keeps the squares small for numerical stability.
    """
    deviation = F.col(column).cast("double") - center
    count = value_count(column)
    deviation_sum = F.sum(deviation * F.col(FREQUENCY_COLUMN))
    sum_of_squares = F.sum(
        deviation * deviation * F.col(FREQUENCY_COLUMN)
    ) - F.try_divide(deviation_sum * deviation_sum, count)
    return F.when(
        count > 1, F.sqrt(F.greatest(sum_of_squares, F.lit(0.0)) / (count - 1))
    )
