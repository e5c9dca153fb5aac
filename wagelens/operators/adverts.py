"""Advert-level analysis. Offers have no identifier, so adverts are identified by the composite key `ADVERT_KEY`."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagelens.frames import drop_nulls
from wagelens.functions.periods import day_of, month_start
from wagelens.operators.offers import SALARY_COLUMN
from wagelens.operators.ordered import assign_blocks, with_window_columns
from wagelens.operators.quantiles import COUNT_BELOW_COLUMN, TOTAL_COUNT_COLUMN, median
from wagelens.operators.tallies import (
    FREQUENCY_COLUMN,
    ensure_frequency_column,
    count_by_high_cardinality,
    mean,
    row_count,
    count_by,
)

ADVERT_KEY = ["source", "region", "job_title", SALARY_COLUMN]


def repeat_advert_effect(offers: DataFrame) -> DataFrame:
    """Compute each region's mean and median salary before and after deduplicating adverts."""
    salary_counts = (
        count_by(drop_nulls(offers, "region", SALARY_COLUMN), *ADVERT_KEY)
        .groupBy("region", SALARY_COLUMN)
        .agg(
            F.sum(FREQUENCY_COLUMN).alias(FREQUENCY_COLUMN),
            F.count("*").alias("adverts"),
            F.max(FREQUENCY_COLUMN).alias("max_sightings"),
        )
    )
    cumulative_counts = with_window_columns(
        assign_blocks(salary_counts, ["region"], SALARY_COLUMN),
        ["region"],
        SALARY_COLUMN,
        sum_before={
            COUNT_BELOW_COLUMN: F.col(FREQUENCY_COLUMN),
            "adverts_below": F.col("adverts"),
        },
        sum_overall={
            TOTAL_COUNT_COLUMN: F.col(FREQUENCY_COLUMN),
            "adverts_total": F.col("adverts"),
        },
    )
    return cumulative_counts.groupBy("region").agg(
        row_count().alias("offers"),
        F.sum("adverts").alias("adverts"),
        F.max("max_sightings").alias("max_sightings"),
        mean(SALARY_COLUMN).alias("avg_offer"),
        median(SALARY_COLUMN).alias("median_offer"),
        (F.sum(F.col(SALARY_COLUMN) * F.col("adverts")) / F.sum("adverts")).alias(
            "avg_advert"
        ),
        median(SALARY_COLUMN, "adverts_below", "adverts_total").alias("median_advert"),
    )


def sessionize_adverts(offers: DataFrame, max_gap_days: int = 14) -> DataFrame:
    """Group each advert's observations into sessions of time online. A gap over `max_gap_days` starts a new session.

    Observations are pre-aggregated by day, so each advert's window partition has at most one row per day.
    """
    daily_counts = count_by_high_cardinality(
        drop_nulls(offers, *ADVERT_KEY).withColumn("day", day_of("scraped_at")),
        *ADVERT_KEY,
        "day",
    )
    advert_window = Window.partitionBy(ADVERT_KEY).orderBy("day")
    return (
        daily_counts.withColumn(
            "gap", F.datediff("day", F.lag("day").over(advert_window))
        )
        .withColumn(
            "spell_no",
            (F.count_if(F.col("gap") > max_gap_days).over(advert_window) + 1).cast(
                "int"
            ),
        )
        .groupBy(*ADVERT_KEY, "spell_no")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").alias("days_seen"),
            row_count().alias("sightings"),
        )
    )


def cross_portal_premium(offers: DataFrame) -> DataFrame:
    """Compare salaries advertised for the same title, region and month, returning one row per region and portal pair.

    Each (region, title, month) cell is first aggregated to one mean per portal, then cells with the same portal set
    are summed. Only those sums are self-joined, so the join size scales with portals rather than cells or offers.
    """
    cell_key = ["region", "job_title", "month"]
    valid_offers = drop_nulls(ensure_frequency_column(offers), *ADVERT_KEY).withColumn(
        "month", month_start("scraped_at")
    )
    portal_sums = (
        valid_offers.groupBy(*cell_key, "source")
        .agg(row_count().alias("offers"), mean(SALARY_COLUMN).alias("cell_mean"))
        .withColumn(
            "portals",
            F.sort_array(F.collect_list("source").over(Window.partitionBy(cell_key))),
        )
        .filter(F.size("portals") > 1)
        .groupBy("region", "portals", "source")
        .agg(
            F.count("*").alias("cells"),
            F.sum("offers").alias("offers"),
            F.sum("cell_mean").alias("means"),
        )
    )
    side_a, side_b = (
        portal_sums.withColumnsRenamed(
            {name: f"{name}_{side}" for name in ("source", "cells", "offers", "means")}
        )
        for side in "ab"
    )
    return (
        side_a.join(side_b, ["region", "portals"])
        .filter(F.col("source_a") < F.col("source_b"))
        .groupBy("region", "source_a", "source_b")
        .agg(
            F.sum("cells_a").alias("shared_cells"),
            F.sum("offers_a").alias("offers_a"),
            F.sum("offers_b").alias("offers_b"),
            (F.sum("means_a") / F.sum("cells_a")).alias("avg_a"),
            (F.sum("means_b") / F.sum("cells_b")).alias("avg_b"),
        )
        .withColumn("pay_ratio", F.try_divide("avg_a", "avg_b"))
    )
