"""Schemas and batch and streaming readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession

from wagelens.session import spread
from wagelens.sources import filesystem

# Session setting for the maximum input bytes per micro-batch, and its default per core.
BATCH_BYTES_SETTING = "spark.wagelens.stream.batchBytes"
_BATCH_BYTES_PER_CORE = 512 * 1024 * 1024

STATISTICS_SCHEMA = "region string, value double"

SCHEMAS = {
    "region_names": "region_slug string, region string",
    "portals": "source string, profile string, max_pages int",
    "job_listings": (
        "region string, salary_offer int, job_title string, source string, page int, scraped_at timestamp_ntz"
    ),
    "listing_pages": (
        "page_id bigint, run_id bigint, source string, region_slug string, page int, "
        "fetched_at timestamp_ntz, status int, html string"
    ),
    "landing_pages": "run_id bigint, dataset string, base_url string, fetched_at timestamp_ntz, html string",
    "stat_files": (
        "file_id bigint, run_id bigint, dataset string, tier int, ordinal int, url string, "
        "fetched_at timestamp_ntz, status int, content binary"
    ),
    "raw_sheets": "sheet_id bigint, row_idx bigint, dataset string, header array<string>, cells array<string>",
    "wages_by_region": STATISTICS_SCHEMA,
    "wages_by_sector": STATISTICS_SCHEMA,
    "wages_timeseries": STATISTICS_SCHEMA,
    "wage_structure": STATISTICS_SCHEMA,
    "wage_uploads": "upload_id bigint, region string, value double, sent_at timestamp_ntz",
    "handoff_files": "batch_id bigint, file_name string, written_at timestamp_ntz, content string",
    "sector_labels": "label_id bigint, job_title string, sector string, labelled_at timestamp_ntz",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single Parquet file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema. Columns missing from the files are null."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream. Any backlog is processed in size-limited micro-batches."""
    path = table_path(data_dir, name)
    if filesystem.is_file(spark, path):
        # The file source requires a directory or a glob, so use a glob that matches only this file.
        parent_dir, _, file_name = path.rpartition("/")
        path = f"{parent_dir}/{{{file_name}}}"
    num_cores = spark.sparkContext.defaultParallelism
    batch_bytes = (
        spark.conf.get(BATCH_BYTES_SETTING, None) or num_cores * _BATCH_BYTES_PER_CORE
    )
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    reader = spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
    )
    return reader.schema(SCHEMAS[name]).parquet(path)


def read_repartitioned_stream(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Like `read_stream`, but repartition across all cores if the table is small when the stream starts."""
    return spread(
        read_stream(spark, data_dir, name), sized_like=read_table(spark, data_dir, name)
    )
