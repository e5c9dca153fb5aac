"""Iterative sigma clipping, which makes regional means robust to misparsed salaries."""

from math import isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelens.frames import drop_nulls
from wagelens.operators.gap import compare_to_national_wage
from wagelens.operators.offers import SALARY_COLUMN
from wagelens.operators.tallies import FREQUENCY_COLUMN, row_count, count_by
from wagelens.session import materialize


def compute_clipped_pay_gap(
    offers: DataFrame, series: DataFrame, num_stddevs: int = 3, max_rounds: int = 50
) -> DataFrame:
    """Compute each region's pay gap after iteratively removing salary outliers.

    An outlier is more than `num_stddevs` standard deviations from the mean. Each round is one aggregation over the
    counts per distinct salary, for the regions that still have outliers. Sums and bounds use exact integer
    arithmetic, so a salary exactly on a bound is retained.
    """
    salary_counts = materialize(
        count_by(drop_nulls(offers, "region", SALARY_COLUMN), "region", SALARY_COLUMN)
    )
    amount = F.col(SALARY_COLUMN).cast("decimal(10,0)")

    def compute_region_stats(
        inliers: DataFrame, round_number: int, total_offers: Column
    ) -> DataFrame:
        stats = inliers.groupBy("region").agg(
            F.lit(round_number).alias("rounds"),
            row_count().alias("kept_offers"),
            (total_offers - row_count()).alias("dropped_offers"),
            (
                F.sum(amount * F.col(FREQUENCY_COLUMN)).cast("double") / row_count()
            ).alias("avg_offer"),
            F.min(SALARY_COLUMN).alias("min_offer"),
            F.max(SALARY_COLUMN).alias("max_offer"),
            F.sum(amount * F.col(FREQUENCY_COLUMN)).alias("total"),
            F.sum(amount * amount * F.col(FREQUENCY_COLUMN)).alias("squares"),
        )
        return stats.withColumn("bounds", _clipping_bounds(num_stddevs))

    lower_bound = F.col("bounds")[0]
    upper_bound = F.col("bounds")[1]
    converged = (F.col("min_offer") >= lower_bound) & (
        F.col("max_offer") <= upper_bound
    )
    regions = materialize(compute_region_stats(salary_counts, 0, row_count()))
    for round_number in range(1, max_rounds + 1):
        if regions.filter(~converged).isEmpty():
            break
        inliers = salary_counts.join(regions.filter(~converged), "region").filter(
            F.col(SALARY_COLUMN).between(lower_bound, upper_bound)
        )
        clipped_stats = compute_region_stats(
            inliers, round_number, F.max(F.col("kept_offers") + F.col("dropped_offers"))
        )
        regions = materialize(
            clipped_stats.union(regions.filter(converged)).hint("rebalance")
        )
    return compare_to_national_wage(regions, series).drop(
        "total", "squares", "bounds", "avg_wage", "pay_gap_pct"
    )


def _clipping_bounds(num_stddevs: int) -> Column:
    """Return a region's inclusive salary bounds. Uses Python ints because the products overflow Spark's decimals."""

    def compute_bounds(count: int, total: int, sum_of_squares: int) -> list[int]:
        scaled_margin = isqrt(
            num_stddevs**2
            * count
            * (count * sum_of_squares - total**2)
            // max(count - 1, 1)
        )
        return [-((scaled_margin - total) // count), (total + scaled_margin) // count]

    @F.arrow_udf("array<bigint>")
    def compute_bounds_udf(
        counts: pa.Array, totals: pa.Array, sums_of_squares: pa.Array
    ) -> pa.Array:
        region_sums = zip(
            counts.to_pylist(), totals.to_pylist(), sums_of_squares.to_pylist()
        )
        return pa.array(
            [compute_bounds(*map(int, sums)) for sums in region_sums],
            pa.list_(pa.int64()),
        )

    return compute_bounds_udf("kept_offers", "total", "squares")
