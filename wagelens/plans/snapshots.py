"""Full-snapshot loads of the offers: each run replaces the previous one, and the published means are kept in sync.

The `snapshot_means` table holds the means of the latest run with offers and the last applied run as a high-water mark.
It is overwritten last and every earlier step is idempotent, so an interrupted load can be safely retried.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wagelens.frames import build_range_predicates
from wagelens.functions.numbers import MONEY_TYPE
from wagelens.operators.crawls import extract_crawled_offers
from wagelens.operators.extraction import with_portal
from wagelens.operators.snapshots import diff_run_means, compute_run_means
from wagelens.plans.pages import store_offers
from wagelens.plans.serving import publish_mean_offers
from wagelens.session import run_concurrently, materialize, spread
from wagelens.sources.serving import WAGES_BY_SOURCE, ServingStore, ParquetServingStore
from wagelens.sources.store import TableStore
from wagelens.sources.tables import read_table

MEAN_CHANGES_TABLE = "mean_changes"

_MEANS_TABLE = "snapshot_means"
_PAIR_SCHEMA = "run_id bigint, region string, source string"
_FIGURE_SCHEMA = f"offers bigint, avg_offer {MONEY_TYPE}"
_SCHEMAS = {
    _MEANS_TABLE: f"{_PAIR_SCHEMA}, {_FIGURE_SCHEMA}",
    MEAN_CHANGES_TABLE: f"{_PAIR_SCHEMA}, change string, old_offers bigint, old_avg_offer {MONEY_TYPE}, {_FIGURE_SCHEMA}",
}


def replace_offer_snapshots(
    spark: SparkSession,
    data_dir: str,
    store: TableStore | None = None,
    serving: ServingStore | None = None,
    *,
    loads: int = 2,
) -> DataFrame:
    """Apply each new run as a full snapshot of the offers, sync `wages_by_source`, and return its change log.

    Unprocessed runs are split into `loads` batches and applied oldest first.
    """
    if loads < 1:
        raise ValueError("There must be at least one load.")
    store = store or TableStore(spark)
    serving = serving or ParquetServingStore(store)
    _create_tables(store, serving)
    pages, *lookup_tables = (
        read_table(spark, data_dir, name)
        for name in ("listing_pages", "portals", "region_names")
    )
    first_run_id, last_run_id = (
        pages.filter(_is_new_run(store)).agg(F.min("run_id"), F.max("run_id")).first()
    )
    for predicate in (
        []
        if first_run_id is None
        else build_range_predicates("run_id", first_run_id, last_run_id, loads)
    ):
        load_runs(pages.filter(predicate), *lookup_tables, store, serving)
    return store.read(MEAN_CHANGES_TABLE)


def load_runs(
    pages: DataFrame,
    portals: DataFrame,
    region_names: DataFrame,
    store: TableStore,
    serving: ServingStore,
) -> None:
    """Apply the runs in `pages` that are above the high-water mark. Runs must be complete and arrive in ID order.

    Afterwards the offers table holds the latest run that has offers. A run without offers changes nothing. All of a
    load's changes are applied to the serving table in one merge, and its CSV is re-exported only if there are changes.
    """
    _create_tables(store, serving)
    is_new = _is_new_run(store)
    [last_run_id] = pages.filter(is_new).agg(F.max("run_id")).first()
    if last_run_id is None:
        return
    offers = materialize(
        extract_crawled_offers(
            with_portal(spread(pages.filter(is_new)), portals), region_names
        )
    )
    means = materialize(compute_run_means(offers).unionByName(store.read(_MEANS_TABLE)))
    is_latest = F.col("run_id") == means.agg(F.max("run_id")).first()[0]

    def publish_changes() -> None:
        partitioning = store.by_runs(MEAN_CHANGES_TABLE, means)
        changes = store.upsert(
            MEAN_CHANGES_TABLE,
            diff_run_means(means).filter(is_new),
            ["run_id"],
            partitioning=partitioning,
        )
        if not changes.isEmpty():
            publish_mean_offers(means.filter(is_latest), serving)
            store.export_csv(
                WAGES_BY_SOURCE.name, serving.read(WAGES_BY_SOURCE).drop("created_at")
            )

    run_concurrently(
        store.spark,
        lambda: store_offers(offers.filter(is_latest), store),
        publish_changes,
    )
    store.replace(_MEANS_TABLE, means.filter(is_latest), {"last_run": last_run_id})


def _create_tables(store: TableStore, serving: ServingStore) -> None:
    serving.create(WAGES_BY_SOURCE)
    for name, schema in _SCHEMAS.items():
        store.create(name, StructType.fromDDL(schema))


def _is_new_run(store: TableStore) -> Column:
    last_run_id = store.properties(_MEANS_TABLE).get("last_run")
    return F.lit(True) if last_run_id is None else F.col("run_id") > last_run_id
