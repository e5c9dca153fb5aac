"""Metrics from the official statistics tables, each with a label column `region` and a wage column `value`."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagelens.frames import lookup_join
from wagelens.functions.numbers import is_finite, parse_number
from wagelens.operators.quantiles import (
    COUNT_BELOW_COLUMN,
    TOTAL_COUNT_COLUMN,
    rank_values,
)
from wagelens.operators.tallies import FREQUENCY_COLUMN
from wagelens.session import materialize

PERCENTILES = {"p25": 0.25, "median": 0.5, "p75": 0.75, "p90": 0.9}


def filter_published_wages(wages: DataFrame) -> DataFrame:
    """Return `region` and `avg_wage` for rows with a finite wage."""
    return wages.filter(is_finite("value")).select(
        "region", F.col("value").alias("avg_wage")
    )


def latest_wage(numeric_periods: bool = False) -> Column:
    """Return an aggregate for the wage at the maximum period label, breaking ties by highest wage.

    Labels are compared as strings. With `numeric_periods` they are compared numerically if all of them are
    numbers, so that row 10 of a numbered sheet sorts after row 9.
    """
    latest_by_label = F.max(F.struct("region", "value"))["value"]
    if not numeric_periods:
        return latest_by_label
    period_number = parse_number(F.col("region"))
    return F.when(
        F.every(period_number.isNotNull()),
        F.max(F.struct(period_number, "value"))["value"],
    ).otherwise(latest_by_label)


def get_latest_baseline(series: DataFrame, numeric_periods: bool = False) -> DataFrame:
    """Return one row with the latest national wage as `avg_wage`, which is null if the series has no finite value."""
    return series.filter(is_finite("value")).agg(
        latest_wage(numeric_periods).alias("avg_wage")
    )


def compute_wage_deviation(wages: DataFrame) -> DataFrame:
    """Compute each published wage's deviation from the overall unweighted mean."""
    published = filter_published_wages(wages)
    return published.withColumn(
        "diff_from_avg", F.col("avg_wage") - published.agg(F.avg("avg_wage")).scalar()
    )


def get_top_wage_regions(wages: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` highest wages with their deviation from the overall mean."""
    sort_order = [F.desc("avg_wage"), "region"]
    top_regions = compute_wage_deviation(wages).orderBy(sort_order).limit(top_n)
    return top_regions.select(
        F.row_number().over(Window.orderBy(sort_order)).alias("position"), "*"
    )


def rank_wages(wages: DataFrame) -> DataFrame:
    """Rank published wages in descending order. Ties share a rank and leave gaps."""
    count_above = (
        F.col(TOTAL_COUNT_COLUMN) - F.col(COUNT_BELOW_COLUMN) - F.col(FREQUENCY_COLUMN)
    )
    ranks = rank_values(filter_published_wages(wages), [], "avg_wage").select(
        "avg_wage", (count_above + 1).alias("rank")
    )
    ranked_wages = lookup_join(
        compute_wage_deviation(wages), materialize(ranks), "avg_wage"
    )
    return ranked_wages.select("region", "avg_wage", "rank", "diff_from_avg")


def summarize_series(series: DataFrame) -> DataFrame:
    """Return one row with the count, min, max and mean of the published wages in a time series."""
    return filter_published_wages(series).agg(
        F.count("*").alias("records"),
        F.min("avg_wage").alias("min_wage"),
        F.max("avg_wage").alias("max_wage"),
        F.avg("avg_wage").alias("avg_wage"),
    )


def profile_wage_structure(structure: DataFrame) -> DataFrame:
    """Return one row with the record and distinct region counts. Raise ValueError if required columns are missing."""
    if not {"region", "value"} <= set(structure.columns):
        raise ValueError(
            f"expected the columns region and value, found {structure.columns}"
        )
    return structure.agg(
        F.count("*").alias("records"), F.count_distinct("region").alias("regions")
    )


def compute_wage_percentiles(wages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Return one row with the approximate wage quartiles and 90th percentile, with rank error up to `1 / accuracy`."""
    estimates = F.percentile_approx("avg_wage", list(PERCENTILES.values()), accuracy)
    return filter_published_wages(wages).agg(
        F.count("*").alias("wage_rows"),
        *[estimates[index].alias(name) for index, name in enumerate(PERCENTILES)],
    )
