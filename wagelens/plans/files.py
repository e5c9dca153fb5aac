"""Jobs that read hand-off files and write exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelens.functions.json_text import to_json_line
from wagelens.operators import handoffs
from wagelens.session import materialize, spread
from wagelens.sources.store import TableStore
from wagelens.sources.tables import read_table


def csv_scan(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Parse offer hand-off files with varying schemas into one typed table, and report malformed files."""
    store = store or TableStore(spark)
    records = materialize(
        handoffs.parse_typed_offers(
            spread(read_table(spark, data_dir, "handoff_files"))
        )
    )
    store.report(
        "malformed_files", records.filter("malformed").select("batch_id", "file_name")
    )
    return records.filter(F.isnotnull("record_no")).drop("file_name", "malformed")


def csv_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of every hand-off column, and flag columns added or changed since the previous batch."""
    return handoffs.detect_schema_drift(
        spread(read_table(spark, data_dir, "handoff_files"))
    )


def csv_export(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Export all offers as CSV, overwriting any previous export, and return the rows read back from it."""
    store = store or TableStore(spark)
    store.export_csv(
        "job_listings", spread(read_table(spark, data_dir, "job_listings"))
    )
    return store.read_csv_export("job_listings")


def json_records(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Export all offers as JSON Lines with explicit nulls, and return each exported line with its parsed values."""
    store = store or TableStore(spark)
    offers = spread(read_table(spark, data_dir, "job_listings")).select(
        "region", "salary_offer", "source", "job_title"
    )
    export_dir = store.export_lines(
        "job_listings_json", offers.select(to_json_line(*offers.columns))
    )
    lines = spark.read.text(export_dir).select(F.col("value").alias("payload"))
    return lines.select(
        F.inline(F.array(F.from_json("payload", offers.schema))), "payload"
    )
