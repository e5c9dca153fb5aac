"""Streaming aggregations over job offers. Late rows are never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelens.frames import drop_nulls
from wagelens.functions.periods import day_of
from wagelens.operators import sessions
from wagelens.operators.adverts import ADVERT_KEY
from wagelens.operators.gap import build_national_comparison
from wagelens.operators.offers import SALARY_COLUMN
from wagelens.operators.tallies import count_by
from wagelens.sources.store import UNPARTITIONED, TableStore
from wagelens.sources.tables import read_stream, read_table
from wagelens.streaming.runner import upsert_stream


def stream_pay_gap(
    spark: SparkSession,
    data_dir: str,
    store: TableStore | None = None,
    *,
    poll_interval: str | None = None
) -> DataFrame:
    """Maintain each region's pay gap to the national wage. The state is a count per salary, so medians stay exact."""
    store = store or TableStore(spark)
    offers_df = drop_nulls(read_stream(spark, data_dir, "job_listings"), "region")
    metric_columns = [
        "offers",
        "avg_offer",
        "median_offer",
        "min_offer",
        "max_offer",
        "avg_wage",
        "pay_gap",
    ]

    def update_comparison(_: DataFrame) -> None:
        # Recompute all regions so that they always share the same baseline, even after it changes.
        comparison_df = build_national_comparison(
            store.read("salary_counts"), read_table(spark, data_dir, "wages_timeseries")
        )
        store.upsert(
            "live_comparison",
            comparison_df.select("region", *metric_columns),
            ["region"],
            partitioning=UNPARTITIONED,
        )

    key = ["region", SALARY_COLUMN]
    upsert_stream(
        store,
        "salary_counts",
        count_by(offers_df, *key),
        key,
        poll_interval,
        then=update_comparison,
    )
    return store.read("live_comparison")


def stream_daily_offers(
    spark: SparkSession,
    data_dir: str,
    store: TableStore | None = None,
    *,
    poll_interval: str | None = None
) -> DataFrame:
    """Maintain daily offer counts and mean salaries per region and portal, including updates to past days."""
    store = store or TableStore(spark)
    key = ["day", "region", "source"]
    daily_df = (
        read_stream(spark, data_dir, "job_listings")
        .withColumn("day", day_of("scraped_at"))
        .groupBy(key)
        .agg(
            F.count("*").alias("offers"),
            F.count("job_title").alias("with_title"),
            F.try_divide(F.sum(SALARY_COLUMN), F.count(SALARY_COLUMN)).alias(
                "avg_offer"
            ),
        )
    )
    return upsert_stream(
        store,
        "daily_offers",
        daily_df,
        key,
        poll_interval,
        partitioning="unix_date(day) div 28",
    )


def stream_advert_register(
    spark: SparkSession,
    data_dir: str,
    store: TableStore | None = None,
    *,
    poll_interval: str | None = None
) -> DataFrame:
    """Maintain a table of all distinct adverts with their first-seen and last-seen timestamps."""
    store = store or TableStore(spark)
    adverts_df = (
        drop_nulls(read_stream(spark, data_dir, "job_listings"), *ADVERT_KEY)
        .groupBy(ADVERT_KEY)
        .agg(
            F.min("scraped_at").alias("first_seen"),
            F.max("scraped_at").alias("last_seen"),
            F.count("*").alias("sightings"),
        )
    )
    return upsert_stream(
        store, "advert_register", adverts_df, ADVERT_KEY, poll_interval
    )


def stream_crawl_sessions(
    spark: SparkSession,
    data_dir: str,
    store: TableStore | None = None,
    *,
    poll_interval: str | None = None
) -> DataFrame:
    """Maintain each portal's crawl sessions, splitting offers on inactivity gaps of more than an hour.

    Spark's session windows would need a watermark, which drops late rows, and would process each portal in one task.
    Instead, the state holds hourly aggregates, from which the sessions affected by changed hours are recomputed.
    """
    store = store or TableStore(spark)
    hourly_df = sessions.aggregate_hourly_activity(
        read_stream(spark, data_dir, "job_listings")
    )

    def update_sessions(updates_df: DataFrame) -> None:
        store.create("crawl_sessions", sessions.crawl_sessions(updates_df).schema)
        stale_df = sessions.find_affected_sessions(
            store.read("crawl_sessions"), updates_df
        )
        recomputed_df = sessions.crawl_sessions(
            sessions.get_affected_activity(
                store.read("crawl_hours"), stale_df, updates_df
            )
        )
        weekly_partitioning = "unix_date(date(session_start)) div 7"
        store.upsert(
            "crawl_sessions",
            recomputed_df,
            ["source", "session_start"],
            stale_df,
            weekly_partitioning,
        )

    upsert_stream(
        store,
        "crawl_hours",
        hourly_df,
        sessions.ACTIVITY_KEY,
        poll_interval,
        then=update_sessions,
    )
    return store.read("crawl_sessions")
