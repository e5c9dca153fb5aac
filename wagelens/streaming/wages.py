"""Streaming ingestion of official wage downloads and uploads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelens.operators.cleaning import with_clean_rows
from wagelens.plans.serving import merge_uploads, set_rejected_uploads_aside
from wagelens.sources.serving import UPLOAD, WAGES, ServingStore, ParquetServingStore
from wagelens.sources.sheets import parse_all_downloads
from wagelens.sources.store import TableStore
from wagelens.sources.tables import read_repartitioned_stream, read_stream
from wagelens.streaming.runner import for_each_batch, upsert_stream


def stream_statistics_files(
    spark: SparkSession,
    data_dir: str,
    store: TableStore | None = None,
    *,
    poll_interval: str | None = None,
) -> DataFrame:
    """Maintain the cleaned rows of the latest valid download per dataset and URL, replacing them atomically."""
    store = store or TableStore(spark)
    key = ["dataset", "url"]
    downloads_df = with_clean_rows(
        parse_all_downloads(read_repartitioned_stream(spark, data_dir, "stat_files"))
    )
    latest_df = (
        downloads_df.filter(F.size("clean_rows") > 0)
        .groupBy(key)
        .agg(
            F.max_by(
                F.struct("file_id", "clean_rows"), F.struct("fetched_at", "file_id")
            ).alias("current")
        )
        .select(*key, "current.file_id", F.inline("current.clean_rows"))
    )
    return upsert_stream(store, "current_statistics", latest_df, key, poll_interval)


def stream_wage_upserts(
    spark: SparkSession,
    data_dir: str,
    store: TableStore | None = None,
    serving: ServingStore | None = None,
    *,
    poll_interval: str | None = None,
) -> DataFrame:
    """Upsert each region's most recently sent wage into `csu_wages`, and return the rows that came from uploads.

    Invalid uploads are quarantined, without duplicates.
    """
    store = store or TableStore(spark)
    serving = serving or ParquetServingStore(store)
    serving.create(WAGES)

    def process_batch(uploads_df: DataFrame) -> None:
        merge_uploads(uploads_df, serving)
        set_rejected_uploads_aside(uploads_df, store)

    for_each_batch(
        store,
        WAGES.name,
        read_stream(spark, data_dir, "wage_uploads"),
        process_batch,
        poll_interval,
    )
    return (
        serving.read(WAGES)
        .filter(F.col("origin") == UPLOAD)
        .select("region", "avg_wage", "upload_id", "sent_at")
    )
