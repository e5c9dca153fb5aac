"""Modeling jobs on the offers: adjusted means, title clustering, sector classification and predictions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelens.frames import drop_nulls, create_literal_df, lookup_join, union_all
from wagelens.functions.regions import is_known_region
from wagelens.functions.salaries import is_plausible
from wagelens.models import sector
from wagelens.models.region import RegionModel
from wagelens.models.salary import FEATURES, SalaryModel
from wagelens.operators import adjustments, clipping, effects, titles
from wagelens.operators.offers import SALARY_COLUMN, compute_salary_sums
from wagelens.operators.quantiles import median, rank_values
from wagelens.operators.releases import get_latest_release
from wagelens.operators.tallies import FREQUENCY_COLUMN, mean, row_count, count_by
from wagelens.plans.statistics import clean_released_statistics
from wagelens.session import run_concurrently, materialize
from wagelens.sources import filesystem
from wagelens.sources.csv_files import read_csv_by_header
from wagelens.sources.store import TableStore
from wagelens.sources.tables import SCHEMAS, read_table, table_path

TEST_START_DATE = "2025-10-01"


def clipped_pay_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's pay gap after clipping salary outliers, which are mostly parsing errors."""
    offers = read_table(spark, data_dir, "job_listings")
    wage_series = read_table(spark, data_dir, "wages_timeseries")
    return clipping.compute_clipped_pay_gap(offers, wage_series)


def gap_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each region's pay gap into a job mix effect and a within-job pay effect."""
    return adjustments.decompose_pay_gap(read_table(spark, data_dir, "job_listings"))


def region_pay_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each region's effect on pay, controlling for the job."""
    return effects.estimate_region_pay_effects(
        read_table(spark, data_dir, "job_listings")
    )


def reweighted_offer_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reweight each region's mean offer to correct for uneven crawl coverage across portals and quarters."""
    return adjustments.compute_raked_offer_means(
        read_table(spark, data_dir, "job_listings")
    )


def title_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster job titles that differ only in case, accents, spacing or typos."""
    return titles.cluster_titles(read_table(spark, data_dir, "job_listings"))


def sector_pay_gap(
    spark: SparkSession,
    data_dir: str,
    store: TableStore | None = None,
    *,
    test_from: str = TEST_START_DATE,
    keywords_csv: str | None = None,
) -> DataFrame:
    """Return each job title's economic sector, if unambiguous, and the sector's gap to its latest official wage.

    Trains on the `sector_labels` before `test_from` and writes the evaluation on the rest to the `sector_model_quality`
    report. The `sector_comparison` table has one row per sector, plus a null-sector row for unassigned offers.
    `keywords_csv` is the path to CSV files with `sector` and `phrase` columns, for jobs that no label covers.
    """
    store = store or TableStore(spark)
    if filesystem.exists(spark, table_path(data_dir, "sector_labels")):
        labeled_adverts = read_table(spark, data_dir, "sector_labels")
    else:
        labeled_adverts = create_literal_df(spark, [], SCHEMAS["sector_labels"])
    adverts = union_all([read_table(spark, data_dir, "job_listings"), labeled_adverts])
    wage_releases, salary_sums, labels = run_concurrently(
        spark,
        lambda: materialize(
            clean_released_statistics(spark, data_dir, dataset="wages_by_sector")
        ),
        lambda: materialize(compute_salary_sums(adverts, "job_title").drop("offers")),
        lambda: materialize(
            drop_nulls(labeled_adverts, "job_title", "sector").distinct()
        ),
    )
    wages = get_latest_release(wage_releases, "wages_by_sector")
    is_test = _is_test(test_from, "labelled_at")
    phrases = (
        labels.filter(~is_test)
        .select("sector", F.col("sector").alias("phrase"))
        .distinct()
    )
    if keywords_csv:
        keywords = read_csv_by_header(
            spark, keywords_csv, "sector string, phrase string"
        )
        phrases = phrases.union(
            keywords.join(wages, F.col("sector") == F.col("region"), "left_semi")
        )
    assignments = materialize(
        salary_sums.join(
            sector.assign_sectors(salary_sums, phrases, labels.filter(~is_test)),
            "job_title",
            "left",
        )
    )
    comparison, _ = run_concurrently(
        spark,
        lambda: store.replace(
            "sector_comparison", sector.sector_comparison(assignments, wages)
        ),
        lambda: store.report(
            "sector_model_quality",
            sector.evaluate_assignments(assignments, labels.filter(is_test)),
        ),
    )
    gaps = comparison.select(
        "sector",
        F.col("offers").alias("sector_offers"),
        "avg_offer",
        "avg_wage",
        "pay_gap",
    )
    return lookup_join(
        assignments.select("job_title", "sector", F.col("salaries").alias("offers")),
        gaps,
        "sector",
    )


def predict_salary(
    spark: SparkSession,
    data_dir: str,
    store: TableStore | None = None,
    *,
    test_from: str = TEST_START_DATE,
) -> DataFrame:
    """Fit the salary model on the offers before `test_from`, save it, and predict salaries for the rest.

    The `salary_model_error` report compares its mean absolute error with a baseline that predicts the training median.
    """
    store = store or TableStore(spark)
    offers = read_table(spark, data_dir, "job_listings").filter(
        is_plausible(F.col(SALARY_COLUMN))
    )
    train_df = offers.filter(~_is_test(test_from))
    test_df, train_median, _ = run_concurrently(
        spark,
        lambda: materialize(
            count_by(offers.filter(_is_test(test_from)), *FEATURES, SALARY_COLUMN)
        ),
        lambda: rank_values(train_df, [], SALARY_COLUMN)
        .agg(median(SALARY_COLUMN))
        .first()[0],
        lambda: SalaryModel.fit(train_df).save(store),
    )
    test_features = test_df.groupBy(FEATURES).agg(
        row_count().alias("offers"), mean(SALARY_COLUMN).alias("avg_offer")
    )
    predictions = drop_nulls(
        materialize(SalaryModel.load(store).predict(test_features)), "predicted_salary"
    )
    errors = test_df.join(
        predictions, [test_df[name].eqNullSafe(predictions[name]) for name in FEATURES]
    ).select(
        FREQUENCY_COLUMN,
        F.abs(F.col(SALARY_COLUMN) - F.col("predicted_salary")).alias("model_error"),
        F.abs(F.col(SALARY_COLUMN) - F.lit(train_median).cast("double")).alias(
            "median_error"
        ),
    )
    mean_errors = [mean(name).alias(name) for name in ("model_error", "median_error")]
    store.report(
        "salary_model_error", errors.agg(row_count().alias("test_offers"), *mean_errors)
    )
    return predictions


def impute_region(
    spark: SparkSession,
    data_dir: str,
    store: TableStore | None = None,
    *,
    test_from: str = TEST_START_DATE,
) -> DataFrame:
    """Fit the region model on the offers before `test_from`, save it, and predict a region for every job title.

    The `region_model_accuracy` report compares its test accuracy with a baseline that predicts the most common region.
    """
    store = store or TableStore(spark)
    region_lookup = (
        read_table(spark, data_dir, "region_names")
        .select("region", F.lit(True).alias("listed"))
        .distinct()
    )
    titled_offers = drop_nulls(read_table(spark, data_dir, "job_listings"), "job_title")
    frequencies = materialize(
        count_by(
            titled_offers, "job_title", "region", _is_test(test_from).alias("later")
        )
    )
    frequencies = frequencies.join(region_lookup, "region", "left")
    train_df = frequencies.filter("listed AND NOT later")
    is_test = F.col("listed") & F.col("later")
    RegionModel.fit(train_df).save(store)
    title_counts = frequencies.groupBy("job_title").agg(
        row_count(~is_known_region()).alias("unknown_offers"),
        row_count(is_test).alias("test_offers"),
    )
    predictions = drop_nulls(
        materialize(RegionModel.load(store).predict(title_counts)), "predicted_region"
    )
    largest_region = (
        count_by(train_df, "region")
        .orderBy(F.desc(FREQUENCY_COLUMN), "region")
        .select("region")
        .limit(1)
    )
    test_df = (
        frequencies.filter(is_test)
        .join(predictions, "job_title")
        .withColumn("largest_region", largest_region.scalar())
    )
    accuracies = [
        F.try_divide(
            row_count(F.col("region") == F.col(prediction_column)), row_count()
        ).alias(name)
        for name, prediction_column in {
            "model_accuracy": "predicted_region",
            "largest_region_accuracy": "largest_region",
        }.items()
    ]
    store.report(
        "region_model_accuracy",
        test_df.agg(row_count().alias("test_offers"), *accuracies),
    )
    return predictions


def _is_test(test_from: str, timestamp_column: str = "scraped_at") -> Column:
    return F.col(timestamp_column) >= F.lit(test_from).cast("timestamp_ntz")
