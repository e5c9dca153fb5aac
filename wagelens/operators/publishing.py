"""Validate hand-off files for publishing. Each file is published in full or not at all."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelens.frames import union_all
from wagelens.functions.numbers import parse_integer, parse_number, to_money
from wagelens.operators.handoffs import parse_handoff_records
from wagelens.sources.serving import (
    BATCH_KEY,
    JOB_LISTINGS,
    WAGES,
    WAGES_BY_SECTOR,
    WAGES_TIMESERIES,
    ServingTable,
)

PUBLISHED_TABLES = (WAGES, WAGES_BY_SECTOR, WAGES_TIMESERIES, JOB_LISTINGS)
FILE_KEY = ["batch_id", "table_name"]

# Maps each published column to its accepted header names.
_COLUMN_ALIASES = {
    "region": ["region"],
    "avg_wage": ["value", "avg_wage"],
    "salary_offer": ["salary_offer"],
    "source": ["source"],
    "job_title": ["job_title"],
}


def records_from_files(files: DataFrame) -> DataFrame:
    """Parse the hand-off files that have a serving table into typed records, with any validation error in `problem`."""
    serving_files = files.filter(
        F.col("file_name").isin([f"{table.name}.csv" for table in PUBLISHED_TABLES])
    )
    records = parse_handoff_records(serving_files, _COLUMN_ALIASES).withColumn(
        "table_name", F.substring_index("file_name", ".", 1)
    )
    return _validate_records(records.withColumn("is_record", F.isnotnull("record_no")))


def records_from_table(
    df: DataFrame, table: ServingTable, batch_id: Column
) -> DataFrame:
    """Convert a stored table's rows to records for publishing. Strings are preserved: `NA` means null only in files."""

    def resolve_column(aliases: list[str]) -> Column:
        matches = [alias for alias in aliases if alias in df.columns]
        return (F.col(matches[0]) if matches else F.lit(None)).cast("string")

    return _validate_records(
        df.select(
            batch_id.cast("bigint").alias("batch_id"),
            F.lit(table.name).alias("table_name"),
            F.lit(False).alias("malformed"),
            F.lit(True).alias("is_record"),
            *[
                resolve_column(aliases).alias(column)
                for column, aliases in _COLUMN_ALIASES.items()
            ],
        )
    )


def compute_file_statuses(
    records: DataFrame, expected_batches: DataFrame | None = None
) -> DataFrame:
    """Compute each file's `status`, `published_rows`, failure `reason` and content `digest`.

    Every `batch_id` in `expected_batches` gets a status for each published table, `skipped` if the file is missing.
    """
    unique_key = F.when(F.col("table_name") == WAGES.name, F.col("region"))
    duplicate_error = F.when(
        F.isnotnull("key") & (F.col("records") > 1), "repeated_region"
    )
    row_hash = F.xxhash64(*_COLUMN_ALIASES, *map(F.isnull, _COLUMN_ALIASES)).cast(
        "decimal(20,0)"
    )
    record_counts = (
        records.groupBy(*FILE_KEY, unique_key.alias("key"), "problem")
        .agg(F.count_if("is_record").alias("records"), F.sum(row_hash).alias("content"))
        .select(
            *FILE_KEY,
            "records",
            "content",
            F.coalesce("problem", duplicate_error).alias("problem"),
        )
    )
    if expected_batches is not None:
        table_names = F.explode(
            F.lit([table.name for table in PUBLISHED_TABLES])
        ).alias("table_name")
        record_counts = union_all(
            [
                record_counts,
                expected_batches.select(
                    "batch_id", table_names, F.lit(0).alias("records")
                ),
            ]
        )
    file_stats = record_counts.groupBy(FILE_KEY).agg(
        F.sum("records").alias("records"),
        F.sum("content").alias("content"),
        F.sort_array(F.collect_set("problem")).alias("problems"),
    )
    has_errors = F.size("problems") > 0
    return file_stats.select(
        *FILE_KEY,
        F.when(has_errors, "failed")
        .when(F.col("records") == 0, "skipped")
        .otherwise("published")
        .alias("status"),
        F.when(has_errors, 0).otherwise(F.col("records")).alias("published_rows"),
        F.when(has_errors, F.array_join("problems", ", ")).alias("reason"),
        F.concat_ws(":", "records", "content").alias("digest"),
    )


def get_wages_to_upsert(records: DataFrame, stored_wages: DataFrame) -> DataFrame:
    """Return each region's wage from its latest batch, unless the stored one is from a later batch of the same origin.

    Each region retains its last upload metadata, so that resending that upload does not overwrite a later publication.
    """
    latest_wages = records.groupBy("region", "origin").agg(
        F.max_by("avg_wage", "batch_id").alias("avg_wage"),
        F.max("batch_id").alias("batch_id"),
    )
    stored_metadata = stored_wages.select(
        "region",
        "upload_id",
        "sent_at",
        "upload_action",
        F.struct(*BATCH_KEY).alias("held"),
    )
    is_stale = F.col("origin").eqNullSafe(F.col("held.origin")) & (
        F.col("batch_id") < F.col("held.batch_id")
    )
    return latest_wages.join(stored_metadata, "region", "left").filter(~is_stale)


def _validate_records(records: DataFrame) -> DataFrame:
    table_name = F.col("table_name")
    is_offer = table_name == JOB_LISTINGS.name
    salary = parse_integer(F.col("salary_offer"))
    wage = parse_number(F.col("avg_wage"))
    validation_error = (
        F.when(F.col("malformed"), "malformed_file")
        .when(~F.col("is_record"), None)
        .when(
            table_name.isin(WAGES.name, JOB_LISTINGS.name) & F.isnull("region"),
            "missing_region",
        )
        .when(is_offer & F.isnull("salary_offer"), "missing_salary")
        .when(is_offer & salary.isNull(), "salary_is_no_integer")
        .when(is_offer | F.isnull("avg_wage"), None)
        .when(wage.isNull(), "amount_is_no_number")
        .when(to_money(wage).isNull(), "amount_does_not_fit")
    )
    return records.select(
        *FILE_KEY,
        "is_record",
        validation_error.alias("problem"),
        "region",
        to_money(wage).alias("avg_wage"),
        salary.alias("salary_offer"),
        "source",
        "job_title",
    )
