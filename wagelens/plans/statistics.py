"""Jobs that parse, clean and load the official statistics."""

import logging
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelens.frames import create_literal_df, union_all
from wagelens.operators import cleaning, releases
from wagelens.plans.wages import export_wage_view, register_wage_view
from wagelens.session import run_concurrently, materialize, spread
from wagelens.sources.sheets import parse_csv_downloads, parse_workbook_downloads
from wagelens.sources.store import TableStore
from wagelens.sources.tables import read_table

log = logging.getLogger(__name__)

# Maps each statistics office dataset to its export names.
DATASET_EXPORTS = {
    "wages_by_region": ["csu_wages_by_region", "csu_wages"],
    "wages_by_sector": ["csu_wages_by_sector"],
    "wages_timeseries": ["csu_wages_timeseries"],
    "wage_structure": ["csu_wage_structure"],
}


def ingest_statistics(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Clean the preferred download for each run and dataset, and store each dataset's latest run.

    Returns the cleaned statistics for all runs. Each stored table is also exported as CSV. If a dataset has no
    usable download, its existing table is left unchanged.
    """
    store = store or TableStore(spark)
    stats_df = materialize(clean_released_statistics(spark, data_dir))
    latest_runs_df = stats_df.agg(
        *[
            F.max(F.when(F.col("dataset") == name, F.col("run_id")))
            for name in DATASET_EXPORTS
        ]
    )
    writes = []
    for dataset, run_id in zip(DATASET_EXPORTS, latest_runs_df.first()):
        if run_id is None:
            log.warning("No usable download of %s; its table stays as it is.", dataset)
            continue
        latest_df = stats_df.filter(
            (F.col("dataset") == dataset) & (F.col("run_id") == run_id)
        )
        writes.append(
            partial(store_dataset, dataset, latest_df, {"run_id": run_id}, store)
        )
    run_concurrently(spark, *writes)
    run_concurrently(
        spark,
        lambda: register_wage_view(store),
        lambda: store.report("statistics_tables", audit_tables(store, DATASET_EXPORTS)),
    )
    return stats_df


def store_dataset(
    dataset: str, figures: DataFrame, properties: dict, store: TableStore
) -> None:
    """Overwrite a dataset's exports before its table, so updated table properties imply the exports are current."""
    df = figures.select("region", "value")
    exports = [partial(store.export_csv, name, df) for name in DATASET_EXPORTS[dataset]]
    if dataset == "wages_by_region":
        exports.append(partial(export_wage_view, df, store))
    run_concurrently(store.spark, *exports)
    store.replace(dataset, df, properties)


def clean_released_statistics(
    spark: SparkSession, data_dir: str, *, dataset: str | None = None
) -> DataFrame:
    """Clean the preferred download for each run and dataset (or only `dataset`) without storing the result."""
    landing_pages, stat_files = _read_landing_pages(spark, data_dir), _read_stat_files(
        spark, data_dir
    )
    if dataset:
        landing_pages, stat_files = (
            df.filter(F.col("dataset") == dataset) for df in (landing_pages, stat_files)
        )
    return releases.extract_release_rows(landing_pages, stat_files)


def discover_data_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the CSV files and workbooks that each landing page links to."""
    return releases.extract_data_links(_read_landing_pages(spark, data_dir))


def first_usable_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first usable download for each run and dataset, or none if no download yields valid rows."""
    return releases.first_usable_source(
        _read_landing_pages(spark, data_dir), _read_stat_files(spark, data_dir)
    )


def statistics_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the official values that were added, removed or changed between two runs."""
    return releases.detect_revisions(
        materialize(clean_released_statistics(spark, data_dir))
    )


def csv_sheet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cells of every readable CSV download."""
    return cleaning.explode_sheet_cells(
        parse_csv_downloads(_read_stat_files(spark, data_dir))
    )


def workbook_scan(
    spark: SparkSession, data_dir: str, *, header_row: int = 1
) -> DataFrame:
    """List the cells below `header_row` on the first sheet of every readable workbook."""
    return cleaning.explode_sheet_cells(
        parse_workbook_downloads(_read_stat_files(spark, data_dir), header_row)
    )


def read_workbook_wages(
    spark: SparkSession,
    data_dir: str,
    *,
    header_row: int = 4,
    region_column: str = "Kraj",
    wage_column: str = "2023"
) -> DataFrame:
    """Read regional wages by column name from the workbooks that have title rows above their header."""
    sheets_df = parse_workbook_downloads(_read_stat_files(spark, data_dir), header_row)
    return cleaning.extract_wages_by_header(sheets_df, region_column, wage_column)


def normalize_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize parsed sheets of any layout to clean labels and numeric values."""
    return cleaning.normalize_sheets(read_table(spark, data_dir, "raw_sheets"))


def sheet_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped during cleaning, by sheet and reason."""
    return cleaning.audit_dropped_rows(read_table(spark, data_dir, "raw_sheets"))


def table_row_counts(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Load the job listings and statistics into the store, then check that all expected tables exist."""
    store = store or TableStore(spark)
    table_names = [
        "job_listings",
        "wages_by_region",
        "wages_timeseries",
        "wage_structure",
    ]
    run_concurrently(
        spark,
        *[
            partial(store.replace, name, read_table(spark, data_dir, name))
            for name in table_names
        ]
    )
    return audit_tables(store, ["job_listings", *DATASET_EXPORTS])


def audit_tables(store: TableStore, names: Iterable[str]) -> DataFrame:
    """Report whether each table exists and its row count, plus a `total` rollup row."""

    def audit_table(name: str) -> DataFrame:
        if not store.exists(name):
            return create_literal_df(
                store.spark, [(name, False)], "table_name string, present boolean"
            )
        count_df = store.read(name).agg(F.count("*").alias("row_count"))
        return count_df.withColumns({"table_name": F.lit(name), "present": F.lit(True)})

    empty_df = create_literal_df(
        store.spark, [], "table_name string, present boolean, row_count bigint"
    )
    return (
        union_all([empty_df, *map(audit_table, names)])
        .rollup("table_name")
        .agg(F.every("present").alias("present"), F.sum("row_count").alias("row_count"))
        .fillna({"table_name": "total"})
    )


def _read_landing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "landing_pages"))


def _read_stat_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "stat_files"))
