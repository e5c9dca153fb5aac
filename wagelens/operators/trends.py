"""Time series trends in advertised pay."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagelens.frames import drop_nulls
from wagelens.functions.numbers import round_to_int
from wagelens.functions.periods import (
    day_of,
    month_number,
    month_start,
    quarter_label,
    quarter_start,
)
from wagelens.functions.salaries import is_plausible
from wagelens.operators.offers import SALARY_COLUMN, filter_known_regions
from wagelens.operators.ordered import BLOCK_COLUMN
from wagelens.operators.quantiles import (
    COUNT_BELOW_COLUMN,
    TOTAL_COUNT_COLUMN,
    median,
    rank_values,
)
from wagelens.operators.tallies import (
    FREQUENCY_COLUMN,
    ensure_frequency_column,
    mean,
    row_count,
    count_by,
    value_count,
    value_sum,
)
from wagelens.operators.wages import filter_published_wages
from wagelens.session import materialize

# A block width of 4,096 CZK balances the number of blocks per window against the size of the median block.
_ROLLING_BLOCK_BITS = 12


def compute_monthly_region_trend(offers: DataFrame) -> DataFrame:
    """Compute each known region's monthly mean offer, month-over-month and year-over-year ratios, and monthly rank."""
    monthly_means = _compute_monthly_means(
        drop_nulls(offers, SALARY_COLUMN)
    ).withColumn("avg_salary", round_to_int(F.col("avg_salary")))
    region_window = Window.partitionBy("region").orderBy(month_number("month_start"))

    def growth_ratio(lag_months: int) -> Column:
        return F.try_divide(
            "avg_salary",
            F.max("avg_salary").over(
                region_window.rangeBetween(-lag_months, -lag_months)
            ),
        )

    return monthly_means.withColumns(
        {
            "month_ratio": growth_ratio(1),
            "year_ratio": growth_ratio(12),
            "rank": F.rank()
            .over(Window.partitionBy("month_start").orderBy(F.desc("avg_salary")))
            .cast("bigint"),
        }
    )


def matched_pay_growth(offers: DataFrame, series: DataFrame) -> DataFrame:
    """Compute the median year-over-year pay ratio per region and quarter, alongside the national wage ratio.

    A job is keyed by region, title and portal, and its pay is its median plausible salary in the quarter. Only jobs
    present in both quarters are compared, so a changing mix of adverts does not appear as growth.
    """
    job_key = ["region", "job_title", "source"]
    period_key = ["region", "quarter"]
    valid_offers = drop_nulls(offers, *job_key).filter(
        is_plausible(F.col(SALARY_COLUMN))
    )
    pay = rank_values(
        valid_offers.withColumn("quarter", quarter_start("scraped_at")),
        [*job_key, "quarter"],
        SALARY_COLUMN,
    )
    pay = materialize(
        pay.groupBy(*job_key, "quarter").agg(median(SALARY_COLUMN).alias("pay"))
    )
    prior_year_pay = pay.select(
        *job_key,
        F.add_months("quarter", 12).alias("quarter"),
        F.col("pay").alias("earlier_pay"),
    )
    ratios = pay.join(prior_year_pay, [*job_key, "quarter"], "left").withColumn(
        "ratio", F.col("pay") / F.col("earlier_pay")
    )
    count_aggs = [row_count().alias("jobs"), value_count("ratio").alias("matched_jobs")]
    growth = (
        rank_values(ratios, period_key, "ratio")
        .groupBy(period_key)
        .agg(*count_aggs, median("ratio").alias("offer_ratio"))
        .withColumns(
            {
                "quarter": quarter_label("quarter"),
                "earlier": quarter_label(F.add_months("quarter", -12)),
            }
        )
    )
    wages = filter_published_wages(series).groupBy("region").agg(F.max("avg_wage"))
    return (
        growth.join(wages.toDF("quarter", "wage"), "quarter", "left")
        .join(wages.toDF("earlier", "earlier_wage"), "earlier", "left")
        .withColumn("wage_ratio", F.try_divide("wage", "earlier_wage"))
        .select(*period_key, "jobs", "matched_jobs", "offer_ratio", "wage_ratio")
    )


def forecast_region_offers(
    offers: DataFrame, horizon: int = 3, min_months: int = 6
) -> DataFrame:
    """Fit a linear trend to each known region's monthly means and extrapolate past the last month in the data."""
    monthly_means = materialize(
        _compute_monthly_means(offers.filter(is_plausible(F.col(SALARY_COLUMN))))
    )
    observations = monthly_means.withColumn(
        "last_month", monthly_means.agg(F.max("month_start")).scalar()
    )
    # Offsets are relative to the last month, so the intercept is the fitted value for that month.
    month_offset = month_number("month_start") - month_number("last_month")
    coefficients = observations.groupBy("region", "last_month").agg(
        F.count("*").alias("months"),
        F.regr_slope("avg_salary", month_offset).alias("monthly_slope"),
        F.regr_intercept("avg_salary", month_offset).alias("present"),
    )
    return (
        coefficients.filter(F.col("months") >= min_months)
        .withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
        .select(
            "region",
            F.add_months("last_month", "ahead").alias("month_start"),
            "months",
            "monthly_slope",
            (F.col("present") + F.col("monthly_slope") * F.col("ahead")).alias(
                "forecast_offer"
            ),
        )
    )


def rolling_offer_stats(offers: DataFrame, days: int = 28) -> DataFrame:
    """Compute each region's mean and exact median offer over the trailing `days`, for every day it has offers.

    Exploding every salary into all its windows would multiply the data by `days`, so only per-block aggregates
    are exploded. Their counts locate the block containing each window's median, and only that block is joined back.
    """
    valid_offers = drop_nulls(offers, "region", SALARY_COLUMN)
    daily_counts = materialize(
        count_by(
            valid_offers, "region", day_of("scraped_at").alias("seen"), SALARY_COLUMN
        )
    )
    daily_counts = daily_counts.withColumn(
        BLOCK_COLUMN, F.shiftright(SALARY_COLUMN, _ROLLING_BLOCK_BITS)
    )
    lags = F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    window = Window.partitionBy("region", "day")
    block_stats = (
        daily_counts.groupBy("region", "seen", BLOCK_COLUMN)
        .agg(
            F.sum(FREQUENCY_COLUMN).alias(FREQUENCY_COLUMN),
            value_sum(SALARY_COLUMN).alias("salary_sum"),
        )
        .repartition("region", BLOCK_COLUMN)
        .withColumn("lag", lags)
        .groupBy("region", BLOCK_COLUMN, F.date_add("seen", "lag").alias("day"))
        .agg(
            F.sum(FREQUENCY_COLUMN).alias("block_offers"),
            F.sum("salary_sum").alias("salary_sum"),
            row_count(F.col("lag") == 0).alias("day_offers"),
        )
        .withColumns(
            {
                "before_block": F.sum("block_offers").over(window.orderBy(BLOCK_COLUMN))
                - F.col("block_offers"),
                TOTAL_COUNT_COLUMN: F.sum("block_offers").over(window),
                "salary_sum": F.sum("salary_sum").over(window),
                "day_offers": F.sum("day_offers").over(window),
            }
        )
    )
    median_index = (F.col(TOTAL_COUNT_COLUMN) - 1) / 2
    median_blocks = block_stats.filter(
        (F.col("day_offers") > 0)
        & (F.col("before_block") <= F.ceil(median_index))
        & (F.col("before_block") + F.col("block_offers") > F.floor(median_index))
    )
    group_cols = [
        "region",
        "day",
        BLOCK_COLUMN,
        "before_block",
        "day_offers",
        TOTAL_COUNT_COLUMN,
        "salary_sum",
    ]
    salary_counts = count_by(
        median_blocks.withColumn("lag", lags)
        .withColumn("seen", F.date_sub("day", "lag"))
        .join(daily_counts, ["region", BLOCK_COLUMN, "seen"]),
        *group_cols,
        SALARY_COLUMN,
    )
    # A window has one or two median blocks. If it has two, no salary falls between them.
    salary_window = window.orderBy(SALARY_COLUMN)
    count_below = (
        F.first("before_block").over(salary_window)
        + F.sum(FREQUENCY_COLUMN).over(salary_window)
        - F.col(FREQUENCY_COLUMN)
    )
    return (
        salary_counts.withColumn(COUNT_BELOW_COLUMN, count_below)
        .groupBy("region", "day")
        .agg(
            F.max("day_offers").alias("day_offers"),
            F.max(TOTAL_COUNT_COLUMN).alias("offers"),
            (F.max("salary_sum") / F.max(TOTAL_COUNT_COLUMN)).alias("avg_offer"),
            median(SALARY_COLUMN).alias("median_offer"),
        )
    )


def _compute_monthly_means(offers: DataFrame) -> DataFrame:
    return (
        ensure_frequency_column(filter_known_regions(offers))
        .groupBy("region", month_start("scraped_at").alias("month_start"))
        .agg(row_count().alias("offers"), mean(SALARY_COLUMN).alias("avg_salary"))
    )
