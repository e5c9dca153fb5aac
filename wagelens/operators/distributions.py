"""Distributions of advertised and official pay: histograms, dispersion and outliers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagelens.frames import drop_nulls, lookup_join, union_all
from wagelens.functions.salaries import MAX_SALARY, MIN_SALARY, is_plausible
from wagelens.operators.offers import SALARY_COLUMN
from wagelens.operators.ordered import assign_blocks, with_window_columns
from wagelens.operators.quantiles import (
    COUNT_BELOW_COLUMN,
    TOTAL_COUNT_COLUMN,
    percentile,
    rank_values,
)
from wagelens.operators.tallies import (
    FREQUENCY_COLUMN,
    ensure_frequency_column,
    row_count,
    count_by,
    value_sum,
)
from wagelens.operators.wages import filter_published_wages
from wagelens.session import materialize


def compute_salary_histogram(offers: DataFrame, bin_width: int = 5_000) -> DataFrame:
    """Compute each region's histogram of plausible salaries, including empty bins. The last bin includes its upper edge."""
    last_bin = (MAX_SALARY - MIN_SALARY - 1) // bin_width
    bin_index = F.least(
        F.floor((F.col(SALARY_COLUMN) - MIN_SALARY) / bin_width).cast("int"),
        F.lit(last_bin),
    )
    plausible_offers = drop_nulls(offers, "region").filter(
        is_plausible(F.col(SALARY_COLUMN))
    )
    bins = (
        count_by(plausible_offers, "region", bin_index.alias("band"))
        .groupBy("region")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("band", FREQUENCY_COLUMN))
            ).alias("filled"),
            row_count().alias("total"),
        )
        .withColumn("band", F.explode(F.sequence(F.lit(0), F.lit(last_bin))))
        .withColumn("offers", F.coalesce(F.try_element_at("filled", "band"), F.lit(0)))
    )
    return bins.select(
        "region",
        (F.col("band") * bin_width + MIN_SALARY).alias("band_start"),
        "offers",
        (
            F.sum("offers").over(Window.partitionBy("region").orderBy("band"))
            / F.col("total")
        ).alias("cumulative_share"),
    )


def rank_offers_against_wages(
    offers: DataFrame, wage_structure: DataFrame
) -> DataFrame:
    """Rank each advertised salary within its region's official wage distribution.

    Unions both datasets and uses a running count ordered by amount to avoid an inequality join.
    """
    is_official = F.col("side") == "official"
    amount_counts = (
        _union_pay_amounts(offers, wage_structure)
        .groupBy("region", "amount")
        .agg(
            row_count(~is_official).alias("offers"),
            row_count(is_official).alias("wages"),
        )
    )
    ranked = with_window_columns(
        assign_blocks(amount_counts, ["region"], "amount"),
        ["region"],
        "amount",
        sum_before={"wages_below": F.col("wages")},
        sum_overall={"region_wages": F.col("wages")},
        following={"next_wage": F.when(F.col("wages") > 0, F.col("amount"))},
    )
    wages_at_or_below = F.col("wages_below") + F.col("wages")
    return ranked.filter(F.col("offers") > 0).select(
        "region",
        F.col("amount").cast("int").alias(SALARY_COLUMN),
        "offers",
        wages_at_or_below.alias("wages_at_or_below"),
        F.try_divide(wages_at_or_below, "region_wages").alias("official_share"),
        "next_wage",
    )


def pay_inequality(offers: DataFrame, wage_structure: DataFrame) -> DataFrame:
    """Compute deciles and the Gini coefficient of offered and of official pay in each region."""
    amounts = _union_pay_amounts(offers, wage_structure).filter(F.col("amount") > 0)
    # In the sum of pairwise differences, an amount is added once per smaller amount and subtracted once per larger one.
    rank_weight = (
        F.col(COUNT_BELOW_COLUMN) * 2
        + F.col(FREQUENCY_COLUMN)
        - F.col(TOTAL_COUNT_COLUMN)
    )
    pairwise_diff_sum = F.sum(F.col("amount") * F.col(FREQUENCY_COLUMN) * rank_weight)
    p10, p50, p90 = (percentile("amount", fraction) for fraction in (0.1, 0.5, 0.9))
    return (
        rank_values(amounts, ["side", "region"], "amount")
        .groupBy("side", "region")
        .agg(
            row_count().alias("amounts"),
            p10.alias("p10"),
            p50.alias("p50"),
            p90.alias("p90"),
            (p90 / p10).alias("decile_ratio"),
            (pairwise_diff_sum / (row_count() * value_sum("amount"))).alias("gini"),
        )
    )


def salary_outliers(
    offers: DataFrame, min_offers: int = 20, iqr_multiplier: float = 3.0
) -> DataFrame:
    """Find salaries more than `iqr_multiplier` interquartile ranges below Q1 or above Q3 for their job title."""
    salary_counts = materialize(
        count_by(
            drop_nulls(offers, "job_title", SALARY_COLUMN), "job_title", SALARY_COLUMN
        )
    )
    quartiles = materialize(
        rank_values(salary_counts, ["job_title"], SALARY_COLUMN)
        .filter(F.col(TOTAL_COUNT_COLUMN) >= min_offers)
        .groupBy("job_title")
        .agg(
            percentile(SALARY_COLUMN, 0.25).alias("q1"),
            percentile(SALARY_COLUMN, 0.75).alias("q3"),
        )
    )
    margin = (F.col("q3") - F.col("q1")) * iqr_multiplier
    direction = F.when(F.col(SALARY_COLUMN) < F.col("q1") - margin, "low").when(
        F.col(SALARY_COLUMN) > F.col("q3") + margin, "high"
    )
    return (
        lookup_join(salary_counts, quartiles, "job_title")
        .select(
            "job_title",
            SALARY_COLUMN,
            F.col(FREQUENCY_COLUMN).alias("offers"),
            "q1",
            "q3",
            direction.alias("direction"),
        )
        .filter(F.isnotnull("direction"))
    )


def _union_pay_amounts(offers: DataFrame, wage_structure: DataFrame) -> DataFrame:
    sources_by_side = {
        "offered": (offers, SALARY_COLUMN),
        "official": (filter_published_wages(wage_structure), "avg_wage"),
    }
    return union_all(
        drop_nulls(ensure_frequency_column(df), "region", column).select(
            F.lit(side).alias("side"),
            "region",
            F.col(column).cast("double").alias("amount"),
            FREQUENCY_COLUMN,
        )
        for side, (df, column) in sources_by_side.items()
    )
