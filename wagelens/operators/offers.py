"""Summaries and rankings of advertised salaries. Every function accepts raw offers or a frequency table of them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagelens.frames import drop_nulls, repartition_by_keys, union_all
from wagelens.functions.numbers import percentage, round_to_int
from wagelens.functions.periods import month_start, quarter_label, quarter_start
from wagelens.functions.regions import is_known_region
from wagelens.functions.salaries import is_plausible
from wagelens.operators.quantiles import median, rank_values
from wagelens.operators.tallies import (
    FREQUENCY_COLUMN,
    ensure_frequency_column,
    count_by_high_cardinality,
    mean,
    row_count,
    sample_stddev,
    count_by,
    value_count,
    value_sum,
)
from wagelens.session import materialize

SALARY_COLUMN = "salary_offer"


def filter_known_regions(offers: DataFrame) -> DataFrame:
    """Filter out offers whose region is null or the placeholder."""
    return offers.filter(is_known_region())


def compute_offer_totals(offers: DataFrame) -> DataFrame:
    """Return one row with the number of offers and of distinct sources."""
    return count_by(offers, "source").agg(
        row_count().alias("offers"), F.count("source").alias("sources")
    )


def compute_mean_offers(offers: DataFrame, *keys: str) -> DataFrame:
    """Compute the mean and count of salaries grouped by `keys`, excluding rows with a null key."""
    return (
        drop_nulls(ensure_frequency_column(offers), *keys)
        .groupBy(*keys)
        .agg(
            mean(SALARY_COLUMN).alias("avg_offer"),
            value_count(SALARY_COLUMN).alias("offers"),
        )
    )


def compute_salary_sums(offers: DataFrame, *keys: str) -> DataFrame:
    """Compute additive aggregates per group: the counts of `offers` and non-null `salaries`, and `salary_sum`."""
    return (
        ensure_frequency_column(offers)
        .groupBy(*keys)
        .agg(
            row_count().alias("offers"),
            value_count(SALARY_COLUMN).alias("salaries"),
            value_sum(SALARY_COLUMN).alias("salary_sum"),
        )
    )


def region_offer_stats(offers: DataFrame) -> DataFrame:
    """Compute the mean, exact median, min, max and count of salaries per region, including the placeholder region."""
    return (
        rank_values(drop_nulls(offers, "region"), ["region"], SALARY_COLUMN)
        .groupBy("region")
        .agg(
            mean(SALARY_COLUMN).alias("avg_offer"),
            median(SALARY_COLUMN).alias("median_offer"),
            F.min(SALARY_COLUMN).alias("min_offer"),
            F.max(SALARY_COLUMN).alias("max_offer"),
            value_count(SALARY_COLUMN).alias("offers"),
        )
    )


def compute_salary_stats(offers: DataFrame, *keys: str) -> DataFrame:
    """Compute the row count (null salaries included) and mean, min and max salary per group. Null keys are kept."""
    return (
        ensure_frequency_column(offers)
        .groupBy(*keys)
        .agg(
            row_count().alias("offers"),
            mean(SALARY_COLUMN).alias("avg_salary"),
            F.min(SALARY_COLUMN).alias("min_salary"),
            F.max(SALARY_COLUMN).alias("max_salary"),
        )
    )


def compute_source_stats(offers: DataFrame) -> DataFrame:
    """Return `compute_salary_stats` per source, sorted by offer count descending."""
    return compute_salary_stats(offers, "source").orderBy(
        F.desc("offers"), F.asc_nulls_last("source")
    )


def compute_source_share(offers: DataFrame) -> DataFrame:
    """Compute each source's offer count and percentage of all offers, sorted by count descending."""
    shares = _with_percentage(_compute_rounded_stats(offers, "source"), offers)
    return shares.orderBy(F.desc("offers"), F.asc_nulls_last("source"))


def salary_distribution(offers: DataFrame) -> DataFrame:
    """Return one row with the offer count and the salary mean, min, max, median and sample stddev in whole crowns."""
    salary_counts = count_by(offers, SALARY_COLUMN)
    ranked_with_mean = rank_values(salary_counts, [], SALARY_COLUMN).withColumn(
        "center", salary_counts.agg(mean(SALARY_COLUMN)).scalar()
    )
    return ranked_with_mean.agg(
        row_count().alias("offers"),
        round_to_int(mean(SALARY_COLUMN)).alias("avg_salary"),
        F.min(SALARY_COLUMN).alias("min_salary"),
        F.max(SALARY_COLUMN).alias("max_salary"),
        round_to_int(median(SALARY_COLUMN)).alias("median_salary"),
        round_to_int(sample_stddev(SALARY_COLUMN, F.rint("center"))).alias(
            "stddev_salary"
        ),
    )


def compute_title_coverage(offers: DataFrame) -> DataFrame:
    """Return one row with the count and percentage of offers that have a job title."""
    counts = ensure_frequency_column(offers).agg(
        value_count("job_title").alias("with_title"), row_count().alias("offers")
    )
    return counts.withColumn(
        "percentage", percentage(F.col("with_title"), F.col("offers"))
    )


def get_top_regions_by_offers(offers: DataFrame, limit: int = 10) -> DataFrame:
    """Return the known regions with the most offers."""
    return _get_top_n(filter_known_regions(offers), "region", F.desc("offers"), limit)


def get_best_paid_regions(offers: DataFrame, limit: int = 5) -> DataFrame:
    """Return the known regions with the highest rounded mean salary."""
    return _get_top_n(
        filter_known_regions(offers), "region", F.desc_nulls_last("avg_salary"), limit
    )


def get_worst_paid_regions(offers: DataFrame, limit: int = 5) -> DataFrame:
    """Return the known regions with the lowest rounded mean salary."""
    return _get_top_n(
        filter_known_regions(offers), "region", F.asc_nulls_last("avg_salary"), limit
    )


def get_top_job_titles(offers: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most frequent job titles."""
    return _get_top_n(
        drop_nulls(offers, "job_title"), "job_title", F.desc("offers"), limit
    )


def offers_report(offers: DataFrame) -> DataFrame:
    """Combine the summaries above into one table with a section for each, scanning the offers only once."""
    # Use separate grouping sets: grouping by all columns at once would yield nearly as many rows as the input.
    frequencies = materialize(
        ensure_frequency_column(offers)
        .groupingSets(
            [["region", "source", SALARY_COLUMN], ["job_title", SALARY_COLUMN]],
            "region",
            "source",
            "job_title",
            SALARY_COLUMN,
        )
        .agg(
            F.sum(FREQUENCY_COLUMN).alias(FREQUENCY_COLUMN),
            (F.grouping("job_title") == 0).alias("by_title"),
        )
    )
    by_title = frequencies.filter("by_title")
    by_region_source = frequencies.filter("NOT by_title")
    # This unpartitioned window holds only one row per source.
    source_window = Window.orderBy(F.desc("offers"), F.asc_nulls_last("source"))
    sections = {
        "total": salary_distribution(by_region_source),
        "titled": _compute_rounded_stats(drop_nulls(by_title, "job_title")),
        "sources": _compute_rounded_stats(by_region_source, "source").withColumn(
            "position", F.row_number().over(source_window)
        ),
        "top_titles": get_top_job_titles(by_title),
    }
    labeled_sections = [
        df.withColumn("section", F.lit(name)) for name, df in sections.items()
    ]
    return _with_percentage(
        union_all([*labeled_sections, _build_regional_sections(by_region_source)]),
        by_region_source,
    ).select(
        "section",
        F.coalesce("position", F.lit(1)).alias("position"),
        F.coalesce("source", "region", "job_title").alias("label"),
        "offers",
        "percentage",
        "avg_salary",
        "min_salary",
        "max_salary",
        "median_salary",
        "stddev_salary",
    )


def top_titles_per_region(offers: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most frequent job titles in each known region, with their regional and national mean salary."""
    salary_sums = materialize(
        compute_salary_sums(drop_nulls(offers, "job_title"), "region", "job_title")
    )
    # Spark pushes the row_number limit below the shuffle, so each region's task receives only a few of its titles.
    position = F.row_number().over(
        Window.partitionBy("region").orderBy(F.desc("offers"), "job_title")
    )
    top_titles = (
        filter_known_regions(salary_sums)
        .withColumn("position", position)
        .filter(F.col("position") <= limit)
    )
    national_means = salary_sums.groupBy("job_title").agg(
        round_to_int(F.try_divide(F.sum("salary_sum"), F.sum("salaries"))).alias(
            "national_avg_salary"
        )
    )
    regional_mean = round_to_int(F.try_divide("salary_sum", "salaries")).alias(
        "avg_salary"
    )
    return top_titles.join(national_means, "job_title").select(
        "region",
        "position",
        "job_title",
        "offers",
        regional_mean,
        "national_avg_salary",
    )


def build_offer_cube(offers: DataFrame) -> DataFrame:
    """Build a cube of offer statistics over region, source and quarter.

    `rolled_up` is a bitmask (region 4, source 2, quarter 1) that distinguishes a rolled-up dimension from a null
    in the data. Rows are pre-aggregated before the 8x cube expansion and partitioned by the measure column, so
    the eight copies are aggregated within their partition. Partitions are sized for the expanded rows.
    """
    dimensions = ["region", "source", "quarter"]
    cube_keys = ["rolled_up", *dimensions]
    valid_offers = drop_nulls(offers, SALARY_COLUMN).withColumn(
        "quarter", quarter_start("scraped_at")
    )

    def expand_cube(measure_col: str) -> DataFrame:
        return (
            repartition_by_keys(
                materialize(count_by(valid_offers, *dimensions, measure_col)),
                measure_col,
                growth=8,
            )
            .withColumn("rolled_up", F.explode(F.sequence(F.lit(0), F.lit(7))))
            .withColumns(
                {
                    name: F.when(F.col("rolled_up").bitwiseAND(bit) == 0, F.col(name))
                    for name, bit in zip(dimensions, (4, 2, 1))
                }
            )
        )

    salary_stats = (
        rank_values(expand_cube(SALARY_COLUMN), cube_keys, SALARY_COLUMN)
        .groupBy(cube_keys)
        .agg(
            row_count().alias("offers"),
            mean(SALARY_COLUMN).alias("avg_offer"),
            median(SALARY_COLUMN).alias("median_offer"),
        )
    )
    title_counts = (
        expand_cube("job_title")
        .groupBy(cube_keys)
        .agg(F.count_distinct("job_title").alias("titles"))
    )
    return (
        union_all([salary_stats, title_counts])
        .groupBy(cube_keys)
        .agg(
            *[
                F.max(name).alias(name)
                for name in ("offers", "titles", "avg_offer", "median_offer")
            ]
        )
        .withColumn("quarter", quarter_label("quarter"))
    )


def compute_offer_quality(offers: DataFrame, region_names: DataFrame) -> DataFrame:
    """Compute data quality counts per source and month: invalid regions and salaries, title coverage and duplicates."""
    distinct_rows = count_by_high_cardinality(
        offers, "region", SALARY_COLUMN, "job_title", "source", "page", "scraped_at"
    )
    by_region = distinct_rows.groupBy(
        "source", month_start("scraped_at").alias("month_start"), "region"
    ).agg(
        row_count().alias(FREQUENCY_COLUMN),
        row_count(F.isnull(SALARY_COLUMN)).alias("missing_salary"),
        row_count(~is_plausible(F.col(SALARY_COLUMN))).alias("implausible_salary"),
        value_count("job_title").alias("with_title"),
        F.sum(F.col(FREQUENCY_COLUMN) - 1).alias("repeated_rows"),
    )
    region_lookup = region_names.select(
        "region", F.lit(True).alias("listed")
    ).distinct()
    return (
        by_region.join(region_lookup, "region", "left")
        .groupBy("source", "month_start")
        .agg(
            row_count().alias("offers"),
            F.sum("missing_salary").alias("missing_salary"),
            F.sum("implausible_salary").alias("implausible_salary"),
            row_count(~is_known_region()).alias("unknown_region"),
            row_count(is_known_region() & F.isnull("listed")).alias("unlisted_region"),
            F.sum("with_title").alias("with_title"),
            F.sum("repeated_rows").alias("repeated_rows"),
        )
    )


def _build_regional_sections(offers: DataFrame) -> DataFrame:
    """Build the three rankings of known regions from a single aggregation."""
    rankings = "'top_regions', 10, -offers, 'best_paid', 5, -bigint(avg_salary), 'worst_paid', 5, bigint(avg_salary)"
    section_window = Window.partitionBy("section").orderBy(
        F.asc_nulls_last("ranked_by"), "region"
    )
    return (
        _compute_rounded_stats(filter_known_regions(offers), "region")
        .selectExpr("*", f"stack(3, {rankings}) AS (section, places, ranked_by)")
        .withColumn("position", F.row_number().over(section_window))
        .filter("position <= 10 AND position <= places")
    )


def _compute_rounded_stats(offers: DataFrame, *keys: str) -> DataFrame:
    return compute_salary_stats(offers, *keys).withColumn(
        "avg_salary", round_to_int(F.col("avg_salary"))
    )


def _with_percentage(group_stats: DataFrame, offers: DataFrame) -> DataFrame:
    group_stats = group_stats.withColumn(
        "all_offers", ensure_frequency_column(offers).agg(row_count()).scalar()
    )
    return group_stats.withColumn(
        "percentage", percentage(F.col("offers"), F.col("all_offers"))
    ).drop("all_offers")


def _get_top_n(
    offers: DataFrame, key: str, sort_order: Column, limit: int
) -> DataFrame:
    top_groups = (
        _compute_rounded_stats(offers, key).orderBy(sort_order, key).limit(limit)
    )
    return top_groups.select(
        F.row_number().over(Window.orderBy(sort_order, key)).alias("position"), "*"
    )
