"""Jobs that compare advertised salaries with official wages."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelens.frames import union_all
from wagelens.operators import dashboard, gap, trends
from wagelens.operators.offers import (
    SALARY_COLUMN,
    compute_mean_offers,
    compute_offer_totals,
)
from wagelens.operators.tallies import count_by
from wagelens.session import run_concurrently, materialize
from wagelens.sources.csv_files import read_csv_by_header
from wagelens.sources.store import TableStore
from wagelens.sources.tables import read_table


def pay_gap(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Compare each region's advertised salaries with the latest national wage, and export the result."""
    offers = read_table(spark, data_dir, "job_listings")
    series = read_table(spark, data_dir, "wages_timeseries")
    return export_metrics(offers, series, store or TableStore(spark))


def export_metrics(
    offers: DataFrame,
    series: DataFrame,
    store: TableStore,
    numeric_periods: bool = False,
) -> DataFrame:
    """Export `wages_comparison` and `wages_by_source`, report totals and return the comparison by descending gap.

    The offers are scanned once. All metrics are derived from their counts by region, portal and salary.
    """
    salary_counts = materialize(count_by(offers, "region", "source", SALARY_COLUMN))
    comparison, *_ = run_concurrently(
        store.spark,
        lambda: materialize(
            gap.build_national_comparison(salary_counts, series, numeric_periods)
        ),
        lambda: store.export_csv(
            "wages_by_source", compute_mean_offers(salary_counts, "region", "source")
        ),
        lambda: store.report("offer_totals", compute_offer_totals(salary_counts)),
    )
    run_concurrently(
        store.spark,
        lambda: store.export_csv("wages_comparison", gap.sort_by_gap_desc(comparison)),
        lambda: store.report("gap_summary", gap.summarize_gap(comparison)),
    )
    return gap.sort_by_gap_desc(comparison)


def regional_pay_gap(
    spark: SparkSession,
    data_dir: str,
    store: TableStore | None = None,
    *,
    offers_csv: str | None = None,
    wages_csv: str | None = None,
) -> DataFrame:
    """Compare each region's advertised salaries with its own official wage, and export the result.

    Either input can be read from CSV files with a header instead of from its table. The CSV wage column
    must be named `value` or `avg_wage`.
    """
    store = store or TableStore(spark)
    if offers_csv:
        offers = read_csv_by_header(
            spark, offers_csv, f"region string, {SALARY_COLUMN} double"
        )
    else:
        offers = read_table(spark, data_dir, "job_listings")
    if wages_csv:
        wages = read_csv_by_header(
            spark, wages_csv, "region string, value double, avg_wage double"
        )
        wages = wages.select("region", F.coalesce("value", "avg_wage").alias("value"))
    else:
        wages = read_table(spark, data_dir, "wages_by_region")
    mean_offers = materialize(compute_mean_offers(offers, "region"))
    store.export_csv(
        "regional_comparison", gap.compare_to_regional_wages(mean_offers, wages)
    )
    return store.read_csv_export("regional_comparison")


def gap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the national comparison: the mean gap and the regions with the largest and smallest gaps."""
    offers = read_table(spark, data_dir, "job_listings")
    series = read_table(spark, data_dir, "wages_timeseries")
    return gap.summarize_gap(
        gap.compare_to_national_wage(compute_mean_offers(offers, "region"), series)
    )


def dashboard_feed(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Export both comparisons with their chart data, and return the dashboard KPIs for each.

    KPIs and charts are computed from the exported files, so they match what users download.
    """
    store = store or TableStore(spark)

    def export_feed(baseline: str, comparison: DataFrame) -> DataFrame:
        store.export_csv(f"{baseline}_comparison", comparison)
        exported = store.read_csv_export(f"{baseline}_comparison")
        store.export_csv(
            f"{baseline}_bars", dashboard.build_wage_vs_offer_bars(exported)
        )
        store.export_csv(
            f"{baseline}_scatter", dashboard.build_gap_scatter_points(exported)
        )
        return _with_baseline_label(baseline, dashboard.compute_kpis(exported))

    return union_all(
        run_concurrently(
            spark,
            *[
                partial(export_feed, *item)
                for item in _build_comparisons(spark, data_dir).items()
            ],
        )
    )


def wage_vs_offer_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return long-format bar chart data of official and offered pay per region, for both baselines."""
    comparisons = _build_comparisons(spark, data_dir)
    return union_all(
        _with_baseline_label(name, dashboard.build_wage_vs_offer_bars(df))
        for name, df in comparisons.items()
    )


def gap_scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one point per region and baseline for a scatter plot of offered versus official pay."""
    comparisons = _build_comparisons(spark, data_dir)
    return union_all(
        _with_baseline_label(name, dashboard.build_gap_scatter_points(df))
        for name, df in comparisons.items()
    )


def baseline_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each region's national and regional gaps, including regions unmatched on either side."""
    tables = [
        read_table(spark, data_dir, name)
        for name in ("job_listings", "wages_by_region", "wages_timeseries")
    ]
    return gap.reconcile_baselines(*tables)


def pay_gap_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's quarterly gap against the national wage as of that quarter."""
    offers = read_table(spark, data_dir, "job_listings")
    series = read_table(spark, data_dir, "wages_timeseries")
    return gap.compute_gap_by_quarter(offers, series)


def matched_pay_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare year-over-year growth in advertised pay for matched jobs with national wage growth."""
    offers = read_table(spark, data_dir, "job_listings")
    series = read_table(spark, data_dir, "wages_timeseries")
    return trends.matched_pay_growth(offers, series)


def pay_gap_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each job title's offers with the official wages of the regions where it is advertised."""
    offers = read_table(spark, data_dir, "job_listings")
    wages = read_table(spark, data_dir, "wages_by_region")
    return gap.compute_gap_by_title(offers, wages)


def pay_gap_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% confidence interval for each region's gap. Regions with few adverts get wide intervals."""
    offers = read_table(spark, data_dir, "job_listings")
    series = read_table(spark, data_dir, "wages_timeseries")
    return gap.compute_gap_confidence_intervals(offers, series)


def _build_comparisons(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    mean_offers = materialize(
        compute_mean_offers(read_table(spark, data_dir, "job_listings"), "region")
    )
    return {
        "national": gap.compare_to_national_wage(
            mean_offers, read_table(spark, data_dir, "wages_timeseries")
        ),
        "regional": gap.compare_to_regional_wages(
            mean_offers, read_table(spark, data_dir, "wages_by_region")
        ),
    }


def _with_baseline_label(baseline: str, rows: DataFrame) -> DataFrame:
    return rows.select(F.lit(baseline).alias("baseline"), "*")
