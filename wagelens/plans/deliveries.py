"""Incremental refresh, one delivery at a time: parse only new input and recompute only the affected results.

The store's `delivered` section holds the parsed pages, downloads and links. Every step derives its rows from these and
upserts by key, so replaying or resuming a delivery is idempotent. All tables are partitioned by run, and the gap is
computed from a frequency table, so pages and offers in unaffected partitions are not read.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wagelens.frames import build_range_predicates, union_all, semi_join, anti_join
from wagelens.functions.periods import load_time_ntz
from wagelens.operators import changes, releases
from wagelens.operators.crawls import CRAWL_KEY, is_within_page_limit
from wagelens.operators.extraction import extract_pages, with_portal, with_region
from wagelens.operators.offers import SALARY_COLUMN
from wagelens.operators.releases import RELEASE_KEY
from wagelens.operators.tallies import count_by
from wagelens.plans.pages import OFFERS_TABLE
from wagelens.plans.refresh import export_stored_metrics, publish_store
from wagelens.plans.statistics import DATASET_EXPORTS, store_dataset
from wagelens.plans.wages import register_wage_view
from wagelens.session import run_concurrently, materialize, spread
from wagelens.sources.serving import ServingStore, ParquetServingStore
from wagelens.sources.store import TableStore
from wagelens.sources.tables import read_table

CHANGE_LOG_TABLE = "offer_changes"
PAGE_ERRORS_TABLE = "reports/page_errors"

_APPLIED_TABLE = "delivered/applied"
_APPLIED_SCHEMA = "page_id bigint, run_id bigint, dataset string, file_id bigint"
_TABLE_KEYS = {
    "listing_pages": ["page_id", "run_id"],
    "landing_pages": RELEASE_KEY,
    "stat_files": ["file_id", "run_id"],
}
_PAGE_KEY = _TABLE_KEYS["listing_pages"]
_SALARY_COUNTS_TABLE = "delivered/salaries"
_CHANGE_LOG_SCHEMA = (
    "cause_page_id bigint, page_id bigint, position int, change string, run_id bigint, region string, "
    "salary_offer int, job_title string, source string, page int, region_slug string"
)


@dataclass(frozen=True)
class Delivery:
    """A batch of new rows from the three raw tables. Any of them may be empty."""

    listing_pages: DataFrame
    landing_pages: DataFrame
    stat_files: DataFrame


def apply_deliveries(
    spark: SparkSession,
    data_dir: str,
    store: TableStore | None = None,
    serving: ServingStore | None = None,
    *,
    deliveries: int = 2,
) -> DataFrame:
    """Apply unprocessed pages and downloads, and return the change log of published and withdrawn offers.

    The backlog is processed in `deliveries` batches, oldest first, and all results are up to date after each batch.
    If there is no backlog, only the input IDs are read and no table is modified.
    """
    if deliveries < 1:
        raise ValueError("There must be at least one delivery.")
    store = store or TableStore(spark)
    lookup_tables = [
        read_table(spark, data_dir, name) for name in ("portals", "region_names")
    ]
    store.create(_APPLIED_TABLE, StructType.fromDDL(_APPLIED_SCHEMA))
    store.create(CHANGE_LOG_TABLE, StructType.fromDDL(_CHANGE_LOG_SCHEMA))
    for delivery, keys in _iter_pending_deliveries(
        spark, data_dir, store.read(_APPLIED_TABLE), deliveries
    ):
        apply_delivery(
            delivery, *lookup_tables, store, serving or ParquetServingStore(store)
        )
        store.upsert(
            _APPLIED_TABLE,
            keys,
            keys.columns,
            partitioning=store.by_runs(_APPLIED_TABLE, keys),
        )
    return store.read(CHANGE_LOG_TABLE).drop("region_slug")


def apply_delivery(
    delivery: Delivery,
    portals: DataFrame,
    region_names: DataFrame,
    store: TableStore,
    serving: ServingStore,
) -> None:
    """Update the offers, their change log, the statistics, the serving tables and the exported gap.

    A page that has no HTML or fails to parse is recorded in the `page_errors` report and terminates only its own crawl.
    """
    pages = delivery.listing_pages
    statistics = (delivery.landing_pages, delivery.stat_files)
    pages_empty, *statistics_empty = run_concurrently(
        store.spark, *[df.isEmpty for df in (pages, *statistics)]
    )
    updates = (
        []
        if pages_empty
        else [
            lambda: _update_crawls(
                with_portal(spread(pages), portals), region_names, store
            )
        ]
    )
    updates += (
        []
        if all(statistics_empty)
        else [lambda: _update_statistics(*map(spread, statistics), store)]
    )
    if updates:
        run_concurrently(store.spark, *updates)
        publish_store(
            store, serving, runs=materialize(pages.select("run_id").distinct())
        )
        export_stored_metrics(
            store,
            _SALARY_COUNTS_TABLE if store.partitioning(OFFERS_TABLE) else OFFERS_TABLE,
        )


def _update_crawls(
    pages: DataFrame, region_names: DataFrame, store: TableStore
) -> None:
    """Parse and upsert the pages, then replay the affected crawls."""
    upsert = partial(store.upsert, partitioning=store.by_runs("delivered/pages", pages))
    parsed_pages = with_region(
        extract_pages(pages.filter(is_within_page_limit())), region_names
    )
    error = F.coalesce(
        "error", F.when(F.col("failed"), "The fetch brought no html.")
    ).alias("error")
    columns = ["page_id", *CRAWL_KEY, "page"]
    new_pages = upsert(
        "delivered/pages",
        parsed_pages.select(*columns, "region", "offers", error),
        _PAGE_KEY,
    )
    crawl_pages = materialize(
        semi_join(store.read_beside("delivered/pages", new_pages), new_pages, CRAWL_KEY)
    )
    page_changes = materialize(changes.detect_page_changes(crawl_pages))
    run_concurrently(
        store.spark,
        lambda: upsert(
            CHANGE_LOG_TABLE,
            changes.offer_changes(crawl_pages, page_changes),
            CRAWL_KEY,
            cleared=new_pages,
        ),
        lambda: _replace_offers(
            crawl_pages, changes.get_active_offers(crawl_pages, page_changes), store
        ),
        lambda: upsert(
            PAGE_ERRORS_TABLE,
            new_pages.filter(F.isnotnull("error")).select(*columns, "error"),
            _PAGE_KEY,
        ),
    )


def _replace_offers(
    crawl_pages: DataFrame, offers: DataFrame, store: TableStore
) -> None:
    """Replace the offers of `crawl_pages` with `offers`, first writing the new salary counts for their partitions.

    If another job has overwritten the offers table, it is not yet partitioned, so the counts are rebuilt in full.
    """
    current_partitioning = store.partitioning(OFFERS_TABLE)
    run_partitioning = store.by_runs(OFFERS_TABLE, crawl_pages)
    partition_col = F.expr(run_partitioning).alias("runs")
    stale_partitions = (
        crawl_pages.select(partition_col)
        if current_partitioning or not store.exists(_SALARY_COUNTS_TABLE)
        else store.read(_SALARY_COUNTS_TABLE)
    )
    active_offer_dfs = [offers]
    if store.exists(OFFERS_TABLE):
        active_offer_dfs.append(
            anti_join(
                store.read_beside(OFFERS_TABLE, crawl_pages), crawl_pages, _PAGE_KEY
            )
        )
    store.upsert(
        _SALARY_COUNTS_TABLE,
        count_by(
            union_all(active_offer_dfs),
            partition_col,
            "region",
            "source",
            SALARY_COLUMN,
        ),
        ["runs"],
        stale_partitions,
        "runs",
    )
    store.upsert(
        OFFERS_TABLE,
        offers.withColumn("scraped_at", load_time_ntz()),
        _PAGE_KEY,
        crawl_pages,
        run_partitioning,
    )


def _update_statistics(
    landing_pages: DataFrame, stat_files: DataFrame, store: TableStore
) -> None:
    """Reselect downloads for runs and datasets with a new file or link, and reload datasets whose source changed."""
    delivered = store.section("delivered")
    runs = union_all(df.select("run_id") for df in (landing_pages, stat_files))
    upsert = partial(
        delivered.upsert, partitioning=delivered.by_runs("downloads", runs)
    )
    upserted_dfs = run_concurrently(
        store.spark,
        lambda: upsert(
            "downloads",
            releases.get_candidate_downloads(stat_files),
            _TABLE_KEYS["stat_files"],
        ),
        lambda: upsert(
            "links", releases.extract_data_links(landing_pages), RELEASE_KEY
        ),
    )
    affected_keys = union_all(df.select(RELEASE_KEY) for df in upserted_dfs).distinct()
    affected_dfs = [
        delivered.read_beside(name, affected_keys).join(
            affected_keys, RELEASE_KEY, "semi"
        )
        for name in ("downloads", "links")
    ]
    upsert(
        "choices",
        releases.select_downloads(*affected_dfs),
        RELEASE_KEY,
        cleared=affected_keys,
    )
    choices_by_dataset = (
        delivered.read("choices")
        .filter(F.col("dataset").isin(*DATASET_EXPORTS))
        .groupBy("dataset")
    )
    latest_sources = dict(
        choices_by_dataset.agg(F.max(F.struct("run_id", "file_id"))).collect()
    )

    def reload_if_changed(dataset: str) -> None:
        current_source = store.properties(dataset) if store.exists(dataset) else {}
        # A late-arriving file can supersede the only usable one, leaving the table empty.
        source = (
            latest_sources[dataset].asDict()
            if dataset in latest_sources
            else current_source | {"file_id": None}
        )
        if source["file_id"] != current_source.get("file_id"):
            download = delivered.read("downloads").filter(
                F.col("file_id") == source["file_id"]
            )
            store_dataset(
                dataset, download.select(F.inline("clean_rows")), source, store
            )

    run_concurrently(
        store.spark,
        *[partial(reload_if_changed, dataset) for dataset in DATASET_EXPORTS],
    )
    register_wage_view(store)


def _iter_pending_deliveries(
    spark: SparkSession, data_dir: str, applied: DataFrame, parts: int
) -> Iterator[tuple[Delivery, DataFrame]]:
    """Yield batches of unprocessed rows with their keys. Keys are resolved first to avoid reading old payloads."""
    raw_tables = {name: read_table(spark, data_dir, name) for name in _TABLE_KEYS}
    new_keys = [
        raw_tables[name].select(key).join(applied, key, "left_anti")
        for name, key in _TABLE_KEYS.items()
    ]

    def split_into_ranges(keys: DataFrame) -> tuple[DataFrame, list]:
        materialized_keys = materialize(keys)
        range_col = keys.columns[0]
        min_key, max_key = materialized_keys.agg(
            F.min(range_col), F.max(range_col)
        ).first()
        return materialized_keys, (
            []
            if min_key is None
            else build_range_predicates(range_col, min_key, max_key, parts)
        )

    pending = dict(
        zip(
            _TABLE_KEYS,
            run_concurrently(
                spark, *[partial(split_into_ranges, keys) for keys in new_keys]
            ),
        )
    )
    for batch_index in range(
        parts if any(ranges for _, ranges in pending.values()) else 0
    ):
        predicates = {
            name: ranges[batch_index] if ranges else F.lit(False)
            for name, (_, ranges) in pending.items()
        }
        batch_keys = {
            name: keys.filter(predicates[name]) for name, (keys, _) in pending.items()
        }
        batch_dfs = {
            name: raw_tables[name]
            .filter(predicates[name])
            .join(batch_keys[name], key, "left_semi")
            for name, key in _TABLE_KEYS.items()
        }
        yield Delivery(**batch_dfs), union_all(batch_keys.values())
