"""Streaming jobs over incoming listing pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelens.frames import semi_join
from wagelens.operators.crawls import (
    CRAWL_KEY,
    resolve_pagination,
    get_latest_fetches,
    sum_over_kept_pages,
)
from wagelens.operators.extraction import (
    extract_pages,
    explode_offers,
    with_portal,
    with_region,
)
from wagelens.sources.store import TableStore
from wagelens.sources.tables import read_repartitioned_stream, read_table
from wagelens.streaming.runner import append_stream, upsert_stream


def stream_page_offers(
    spark: SparkSession,
    data_dir: str,
    store: TableStore | None = None,
    *,
    poll_interval: str | None = None
) -> DataFrame:
    """Append each incoming page's offers to the `page_offers` directory exactly once, with no pagination cutoff."""
    store = store or TableStore(spark)
    pages_df = with_region(
        _stream_extracted_pages(spark, data_dir),
        read_table(spark, data_dir, "region_names"),
    )
    offers_df = explode_offers(pages_df).select(
        "page_id",
        "position",
        "region",
        "salary_offer",
        "job_title",
        "source",
        "page",
        F.col("fetched_at").alias("scraped_at"),
    )
    return append_stream(store, "page_offers", offers_df, poll_interval)


def stream_crawl_progress(
    spark: SparkSession,
    data_dir: str,
    store: TableStore | None = None,
    *,
    poll_interval: str | None = None
) -> DataFrame:
    """Maintain each crawl's counts of retained pages and offers.

    The state is the latest fetch per page, so a late page can fill a pagination gap and a failed refetch can open one.
    """
    store = store or TableStore(spark)
    salary_sum = F.aggregate(
        "offers",
        F.lit(0).cast("bigint"),
        lambda total, offer: total + offer["salary_offer"],
    )
    fetches_df = get_latest_fetches(
        _stream_extracted_pages(spark, data_dir), salary_sum=salary_sum
    )
    run_partitioning = store.by_runs(
        "crawl_pages", read_table(spark, data_dir, "listing_pages")
    )

    def update_progress(updates_df: DataFrame) -> None:
        crawls_df = resolve_pagination(
            semi_join(
                store.read_beside("crawl_pages", updates_df), updates_df, CRAWL_KEY
            )
        )
        avg_offer = F.try_divide(
            sum_over_kept_pages("salary_sum"), "kept_offers"
        ).alias("avg_offer")
        progress_df = crawls_df.select(
            *CRAWL_KEY, "kept_pages", "kept_offers", avg_offer
        )
        store.upsert(
            "crawl_progress", progress_df, CRAWL_KEY, partitioning=run_partitioning
        )

    upsert_stream(
        store,
        "crawl_pages",
        fetches_df,
        [*CRAWL_KEY, "page"],
        poll_interval,
        update_progress,
        run_partitioning,
    )
    return store.read("crawl_progress")


def _stream_extracted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    pages_df = read_repartitioned_stream(spark, data_dir, "listing_pages")
    return extract_pages(with_portal(pages_df, read_table(spark, data_dir, "portals")))
