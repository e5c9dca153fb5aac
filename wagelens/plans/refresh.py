"""End-to-end refresh pipeline, from stored downloads and pages to published tables and the pay gap."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelens.frames import create_literal_df, union_all
from wagelens.operators import publishing
from wagelens.operators.gap import sort_by_gap_desc, build_national_comparison
from wagelens.operators.releases import get_latest_release
from wagelens.operators.replay import comparison_history
from wagelens.operators.tallies import count_by
from wagelens.plans.comparison import export_metrics
from wagelens.plans.pages import OFFERS_TABLE, crawled_offers, ingest_offers
from wagelens.plans.serving import publish_records
from wagelens.plans.statistics import ingest_statistics, clean_released_statistics
from wagelens.session import run_concurrently, materialize
from wagelens.sources.serving import (
    JOB_LISTINGS,
    REFRESH,
    WAGES,
    WAGES_BY_SECTOR,
    WAGES_TIMESERIES,
    ServingStore,
    ParquetServingStore,
)
from wagelens.sources.store import TableStore
from wagelens.sources.tables import SCHEMAS, read_table

log = logging.getLogger(__name__)

RUN_LOG_TABLE = "run_log"
SERIES_TABLE = "wages_timeseries"

_HISTORY_TABLE = "comparison_history"
_RUN_LOG_SCHEMA = (
    "stage string, started_at timestamp, seconds double, outcome string, error string"
)
_PUBLISHED_DATASETS = {
    "wages_by_region": WAGES,
    "wages_by_sector": WAGES_BY_SECTOR,
    SERIES_TABLE: WAGES_TIMESERIES,
}


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    store: TableStore | None = None,
    serving: ServingStore | None = None,
) -> DataFrame:
    """Ingest the statistics and offers, publish both, and return each region's gap to the national wage.

    If an ingestion stage fails, downstream stages use its existing tables. A publishing or metrics failure aborts the
    run. Every stage is idempotent, so an interrupted run can be safely rerun.
    """
    store = store or TableStore(spark)
    with _track_stage(store, "statistics", essential=False):
        ingest_statistics(spark, data_dir, store)
    with _track_stage(store, "offers", essential=False):
        ingest_offers(spark, data_dir, store)
    with _track_stage(store, "publishing", essential=True):
        publish_store(store, serving or ParquetServingStore(store))
    with _track_stage(store, "metrics", essential=True):
        return export_stored_metrics(store)


def publish_store(
    store: TableStore, serving: ServingStore, runs: DataFrame | None = None
) -> DataFrame:
    """Publish the stored wages and offers using the rules for hand-off files, and return the statuses.

    The rows one run loaded into one table are treated as one file. Offers published by refreshes are synced with the
    stored offers: a run whose offers changed is replaced, and one with no remaining offers is withdrawn. If `runs` is
    given, only offers with those `run_id`s are processed.
    """

    def filter_by_runs(df: DataFrame) -> DataFrame:
        return (
            df
            if runs is None
            else df.join(
                runs.select(F.col("run_id").alias("batch_id")), "batch_id", "semi"
            )
        )

    def get_offer_ledger_entries(ledger: DataFrame) -> DataFrame:
        return filter_by_runs(ledger.filter(F.col("table_name") == JOB_LISTINGS.name))

    is_incremental = runs is not None and store.exists(OFFERS_TABLE)
    offers = (
        store.read_beside(OFFERS_TABLE, runs)
        if is_incremental
        else _read_table_or_empty(store, OFFERS_TABLE)
    )
    run_id = F.col("run_id") if "run_id" in offers.columns else F.lit(0)
    record_dfs = [
        filter_by_runs(publishing.records_from_table(offers, JOB_LISTINGS, run_id))
    ]
    for dataset, table in _PUBLISHED_DATASETS.items():
        if store.exists(dataset):
            run_id = F.lit(store.properties(dataset).get("run_id", 0))
            record_dfs.append(
                publishing.records_from_table(store.read(dataset), table, run_id)
            )
    records = union_all(record_dfs)
    return publish_records(
        records,
        publishing.compute_file_statuses(records),
        REFRESH,
        store,
        serving,
        get_offer_ledger_entries,
    )


def export_stored_metrics(
    store: TableStore, offers_table: str = OFFERS_TABLE
) -> DataFrame:
    """Compare stored offers (raw or pre-aggregated) with the stored national wage; export and return the result."""
    offers = _read_table_or_empty(store, offers_table)
    wage_series = _read_table_or_empty(store, SERIES_TABLE)
    return export_metrics(offers, wage_series, store, numeric_periods=True)


def pay_gap_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pay gap a full refresh of an empty store would return, without publishing or storing anything."""
    salary_counts, wage_releases = run_concurrently(
        spark,
        lambda: materialize(
            count_by(crawled_offers(spark, data_dir), "region", "salary_offer")
        ),
        lambda: materialize(
            clean_released_statistics(spark, data_dir, dataset=SERIES_TABLE)
        ),
    )
    return sort_by_gap_desc(
        build_national_comparison(
            salary_counts,
            get_latest_release(wage_releases, SERIES_TABLE),
            numeric_periods=True,
        )
    )


def refresh_replay(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Backfill the comparison as of each past run, carrying the previous table forward where a load failed."""
    store = store or TableStore(spark)
    runs = union_all(
        read_table(spark, data_dir, name).select("run_id")
        for name in ("listing_pages", "landing_pages", "stat_files")
    )
    offers = crawled_offers(spark, data_dir)
    wage_series = clean_released_statistics(spark, data_dir, dataset=SERIES_TABLE)
    history = comparison_history(runs, offers, wage_series)
    return store.upsert(
        _HISTORY_TABLE,
        history,
        ["run_id"],
        partitioning=store.by_runs(_HISTORY_TABLE, runs),
    )


@contextmanager
def _track_stage(store: TableStore, name: str, essential: bool) -> Iterator[None]:
    """Append a stage's timing and outcome to the run log. Exceptions are re-raised only if `essential` is true."""
    started_at = datetime.now(UTC)

    def log_outcome(outcome: str, error: str | None = None) -> None:
        entry = (
            name,
            started_at,
            (datetime.now(UTC) - started_at).total_seconds(),
            outcome,
            error,
        )
        store.append(
            RUN_LOG_TABLE, create_literal_df(store.spark, [entry], _RUN_LOG_SCHEMA)
        )

    try:
        yield
    except Exception as error:
        log.exception("The stage %s failed.", name)
        log_outcome("failed", f"{type(error).__name__}: {error}")
        if essential:
            raise
    else:
        log_outcome("succeeded")


def _read_table_or_empty(store: TableStore, name: str) -> DataFrame:
    return (
        store.read(name)
        if store.exists(name)
        else create_literal_df(store.spark, [], SCHEMAS[name])
    )
