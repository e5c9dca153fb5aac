"""Compute the pay gap: advertised salaries minus an official wage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelens.frames import drop_nulls, lookup_join
from wagelens.functions.periods import quarter_label, quarter_start
from wagelens.operators.offers import (
    SALARY_COLUMN,
    compute_mean_offers,
    region_offer_stats,
)
from wagelens.operators.quantiles import median, rank_values
from wagelens.operators.tallies import mean, row_count, count_by
from wagelens.operators.wages import get_latest_baseline, filter_published_wages
from wagelens.session import materialize

# Z-score for a two-sided 95% confidence interval.
_Z_95 = 1.96
_QUARTER_LABEL_PATTERN = r"\A[0-9]{4}Q[1-4]\z"


def attach_baseline(
    df: DataFrame, wage_series: DataFrame, numeric_periods: bool = False
) -> DataFrame:
    """Add the latest national wage to every row as `avg_wage`, using a scalar subquery instead of a join."""
    return df.withColumn(
        "avg_wage", get_latest_baseline(wage_series, numeric_periods).scalar()
    )


def pay_gap() -> Column:
    """Return `avg_offer` minus `avg_wage`."""
    return F.col("avg_offer") - F.col("avg_wage")


def pay_gap_pct() -> Column:
    """Return the gap as a percentage of `avg_wage`, rounded half to even to two decimals. Null if the wage is zero."""
    return F.bround(F.try_divide(pay_gap() * 100, "avg_wage"), 2)


def compare_to_national_wage(
    offer_stats: DataFrame, wage_series: DataFrame, numeric_periods: bool = False
) -> DataFrame:
    """Add the latest national wage and the pay gap to any DataFrame with an `avg_offer` column."""
    with_baseline = attach_baseline(offer_stats, wage_series, numeric_periods)
    return with_baseline.withColumns(
        {"pay_gap": pay_gap(), "pay_gap_pct": pay_gap_pct()}
    )


def compare_to_regional_wages(offer_stats: DataFrame, wages: DataFrame) -> DataFrame:
    """Join each published wage to its region's `avg_offer` and add the pay gap. Unmatched regions are dropped."""
    return (
        filter_published_wages(wages)
        .join(offer_stats, "region")
        .withColumn("pay_gap", pay_gap())
    )


def build_national_comparison(
    offers: DataFrame, wage_series: DataFrame, numeric_periods: bool = False
) -> DataFrame:
    """Compute offer statistics per region and compare them to the latest national wage."""
    return compare_to_national_wage(
        region_offer_stats(offers), wage_series, numeric_periods
    )


def sort_by_gap_desc(comparison: DataFrame) -> DataFrame:
    """Sort a comparison for display: by pay gap descending with nulls last, then by region."""
    return comparison.orderBy(F.desc_nulls_last("pay_gap"), "region")


def summarize_gap(comparison: DataFrame) -> DataFrame:
    """Summarize a national comparison in one row: the unweighted mean gap and the regions with the max and min gap."""
    gap = F.col("pay_gap")

    def first_region_by(sort_key: Column) -> Column:
        return F.min(F.when(gap.isNotNull(), F.struct(sort_key, "region")))["region"]

    return comparison.agg(
        F.count("*").alias("regions"),
        F.avg(gap).alias("mean_gap"),
        F.avg("pay_gap_pct").alias("mean_gap_pct"),
        F.max(gap).alias("max_gap"),
        first_region_by(-gap).alias("max_gap_region"),
        F.min(gap).alias("min_gap"),
        first_region_by(gap).alias("min_gap_region"),
    )


def reconcile_baselines(
    offers: DataFrame, wages: DataFrame, wage_series: DataFrame
) -> DataFrame:
    """Return the regional and national gap for each region in `offers` or `wages`. `coverage` shows which have it."""
    region_stats = compute_mean_offers(
        drop_nulls(offers, SALARY_COLUMN), "region"
    ).join(_aggregate_regional_wages(wages), "region", "full")
    coverage = (
        F.when(F.isnull("wage_rows"), "offers_only")
        .when(F.isnull("offers"), "wages_only")
        .otherwise("both")
    )
    return attach_baseline(region_stats, wage_series).select(
        "region",
        coverage.alias("coverage"),
        F.coalesce("offers", F.lit(0)).alias("offers"),
        F.coalesce("wage_rows", F.lit(0)).alias("wage_rows"),
        "avg_offer",
        "regional_wage",
        (F.col("avg_offer") - F.col("regional_wage")).alias("regional_gap"),
        pay_gap().alias("national_gap"),
    )


def compute_gap_by_quarter(offers: DataFrame, wage_series: DataFrame) -> DataFrame:
    """Compute the pay gap per region and quarter, using the latest official wage as of that quarter."""
    valid_offers = drop_nulls(offers, "region", SALARY_COLUMN).withColumn(
        "quarter", quarter_start("scraped_at")
    )
    quarterly_stats = (
        rank_values(valid_offers, ["region", "quarter"], SALARY_COLUMN)
        .groupBy("region", "quarter")
        .agg(
            row_count().alias("offers"),
            mean(SALARY_COLUMN).alias("avg_offer"),
            median(SALARY_COLUMN).alias("median_offer"),
        )
        .withColumn("quarter", quarter_label("quarter"))
    )
    # The label pattern matches at most 40,000 distinct quarters, which bounds the size of the collected array.
    official_wages = (
        filter_published_wages(wage_series)
        .filter(F.col("region").rlike(_QUARTER_LABEL_PATTERN))
        .groupBy(F.col("region").alias("wage_quarter"))
        .agg(F.max("avg_wage").alias("avg_wage"))
        .agg(F.collect_list(F.struct("wage_quarter", "avg_wage")))
    )
    effective_wage = F.array_max(
        F.filter("official", lambda wage: wage["wage_quarter"] <= F.col("quarter"))
    )
    return (
        quarterly_stats.withColumn("official", official_wages.scalar())
        .withColumn("in_force", effective_wage)
        .select(*quarterly_stats.columns, "in_force.*")
        .withColumn("pay_gap", pay_gap())
    )


def compute_gap_by_title(offers: DataFrame, wages: DataFrame) -> DataFrame:
    """Compare each job title's offers to the official wages of the regions where they are advertised."""
    regional_wages = materialize(_aggregate_regional_wages(wages).drop("wage_rows"))
    offer_counts = count_by(
        drop_nulls(offers, "job_title", "region", SALARY_COLUMN),
        "job_title",
        "region",
        SALARY_COLUMN,
    )
    with_wages = materialize(lookup_join(offer_counts, regional_wages, "region"))
    title_stats = with_wages.groupBy("job_title").agg(
        row_count().alias("offers"),
        F.count_distinct("region").alias("regions"),
        mean(SALARY_COLUMN).alias("avg_offer"),
        mean("regional_wage").alias("avg_wage"),
        row_count(F.col(SALARY_COLUMN) > F.col("regional_wage")).alias("offers_above"),
    )
    medians = (
        rank_values(with_wages, ["job_title"], SALARY_COLUMN)
        .groupBy("job_title")
        .agg(median(SALARY_COLUMN).alias("median_offer"))
    )
    return title_stats.join(medians, "job_title").select(
        "job_title",
        "offers",
        "regions",
        "avg_offer",
        "median_offer",
        "avg_wage",
        "offers_above",
        F.try_divide("avg_offer", "avg_wage").alias("pay_ratio"),
    )


def compute_gap_confidence_intervals(
    offers: DataFrame, wage_series: DataFrame
) -> DataFrame:
    """Compute a 95% confidence interval for each region's pay gap. Duplicate adverts count as one observation."""
    distinct_adverts = (
        drop_nulls(offers, "region", SALARY_COLUMN)
        .select("region", "source", "job_title", SALARY_COLUMN)
        .distinct()
    )
    region_stats = distinct_adverts.groupBy("region").agg(
        F.count("*").alias("adverts"),
        (F.sum(SALARY_COLUMN) / F.count("*")).alias("avg_offer"),
        (F.stddev_samp(SALARY_COLUMN) / F.sqrt(F.count("*"))).alias("std_error"),
    )
    margin_of_error = F.col("std_error") * _Z_95
    return attach_baseline(region_stats, wage_series).select(
        "region",
        "adverts",
        pay_gap().alias("pay_gap"),
        "std_error",
        (pay_gap() - margin_of_error).alias("gap_low"),
        (pay_gap() + margin_of_error).alias("gap_high"),
    )


def _aggregate_regional_wages(wages: DataFrame) -> DataFrame:
    return (
        drop_nulls(filter_published_wages(wages), "region")
        .groupBy("region")
        .agg(F.count("*").alias("wage_rows"), F.avg("avg_wage").alias("regional_wage"))
    )
