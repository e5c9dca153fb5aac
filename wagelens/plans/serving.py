"""Jobs that validate rows against the serving tables' constraints and publish them.

Serving tables are kept in the store unless a job is passed a different `serving`, such as a `JdbcServingStore`.
Rejected rows are always written to the store's `rejects` section.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelens.frames import drop_nulls, create_literal_df, union_all, anti_join
from wagelens.functions.numbers import MONEY_TYPE, exact_mean_money, nan_to_null
from wagelens.operators import publishing, uploads
from wagelens.operators.constraints import (
    REASON_COLUMN,
    conform_to_schema,
    count_violations,
    overflows_type,
    preserve_created_at,
    split_valid,
)
from wagelens.operators.gap import build_national_comparison
from wagelens.session import run_concurrently, materialize, spread
from wagelens.sources.serving import (
    BATCH_KEY,
    BATCH_LEDGER,
    HANDOFF,
    JOB_LISTINGS,
    SERVING_TABLES,
    UPLOAD,
    WAGES,
    WAGES_BY_SOURCE,
    WAGES_COMPARISON,
    ServingStore,
    ServingTable,
    ParquetServingStore,
)
from wagelens.sources.store import UNPARTITIONED, TableStore
from wagelens.sources.tables import read_table

_BATCHES_PER_DELIVERY = 2
_FILE_BATCH_PREFIX = "file:"
_OFFER_SUMS_TABLE = "offer_sums"
_PUBLISH_LOG_TABLE = "publish_log"
_SUM_COLUMNS = ["batch", *WAGES_BY_SOURCE.key, "offers", "salary_sum"]


def publish_tables(
    spark: SparkSession,
    data_dir: str,
    store: TableStore | None = None,
    serving: ServingStore | None = None,
) -> DataFrame:
    """Validate every batch of hand-off files, publish the valid files and return each file's status.

    The `publish_log` table records the statuses, with the reason for each failure.
    """
    store = store or TableStore(spark)
    files = read_table(spark, data_dir, "handoff_files")
    records = materialize(publishing.records_from_files(spread(files)))
    statuses = publishing.compute_file_statuses(records, expected_batches=files)
    logged_statuses = publish_records(
        records, statuses, HANDOFF, store, serving or ParquetServingStore(store)
    )
    return logged_statuses.drop("origin", REASON_COLUMN)


def publish_records(
    records: DataFrame,
    statuses: DataFrame,
    origin: str,
    store: TableStore,
    serving: ServingStore,
    get_expected_files: Callable[[DataFrame], DataFrame] = lambda ledger: ledger.limit(
        0
    ),
) -> DataFrame:
    """Write the records of each file with status `published` to the serving tables; log and return all statuses.

    A file is written only if its digest does not match the ledger, and it then replaces its batch's existing rows.
    `get_expected_files` selects the ledger entries that should be in `statuses`; missing ones are marked `withdrawn`.
    The ledger digest is cleared before the rows are written and set afterwards, so an interrupted run is safe to retry.
    """
    run_concurrently(
        store.spark,
        *[partial(serving.create, table) for table in (*SERVING_TABLES, BATCH_LEDGER)],
    )
    ledger = serving.read(BATCH_LEDGER).filter(F.col("origin") == origin)
    files = materialize(
        statuses.join(
            get_expected_files(ledger).select(publishing.FILE_KEY),
            publishing.FILE_KEY,
            "full",
        )
        .fillna({"status": "withdrawn", "published_rows": 0, "digest": "0"})
        .join(
            ledger.select(*publishing.FILE_KEY, F.col("digest").alias("held")),
            publishing.FILE_KEY,
            "left",
        )
        .withColumn("origin", F.lit(origin))
    )
    pending_files = files.filter(
        F.col("status").isin("published", "withdrawn")
        & ~F.col("digest").eqNullSafe(F.col("held"))
    )

    def publish_table(table: ServingTable) -> None:
        is_target_table = F.col("table_name") == table.name
        batches = pending_files.filter(is_target_table).select(BATCH_KEY)
        pending_records = records.filter(is_target_table).join(batches, "batch_id")
        if table.key:
            serving.upsert(
                table,
                conform_to_schema(
                    publishing.get_wages_to_upsert(
                        pending_records, serving.read(table)
                    ),
                    table,
                ),
            )
        else:
            serving.replace_batches(
                table, batches, conform_to_schema(pending_records, table)
            )

    def log_statuses() -> DataFrame:
        entries = files.drop("digest", "held")
        partitioning = store.by_runs(_PUBLISH_LOG_TABLE, files, "batch_id")
        return store.upsert(
            _PUBLISH_LOG_TABLE,
            entries,
            ["origin", *publishing.FILE_KEY],
            partitioning=partitioning,
        )

    [changed_table_names] = pending_files.agg(F.collect_set("table_name")).first()
    if not changed_table_names:
        return log_statuses()
    tables = [
        table
        for table in publishing.PUBLISHED_TABLES
        if table.name in changed_table_names
    ]
    serving.upsert(
        BATCH_LEDGER, conform_to_schema(pending_files.drop("digest"), BATCH_LEDGER)
    )
    run_concurrently(store.spark, *[partial(publish_table, table) for table in tables])
    logged_statuses, _ = run_concurrently(
        store.spark,
        log_statuses,
        lambda: serving.upsert(
            BATCH_LEDGER, conform_to_schema(pending_files, BATCH_LEDGER)
        ),
    )
    return logged_statuses


def conform_offers(
    spark: SparkSession,
    data_dir: str,
    store: TableStore | None = None,
    serving: ServingStore | None = None,
) -> DataFrame:
    """Overwrite the serving table with the valid offers, quarantine the rest, and return both with a `verdict`."""
    store = store or TableStore(spark)
    serving = serving or ParquetServingStore(store)
    columns = ["region", "salary_offer", "source", "job_title"]
    valid_df, invalid_df = split_valid(
        read_table(spark, data_dir, "job_listings").select(columns), JOB_LISTINGS
    )
    rejection_reason = F.when(
        F.col(REASON_COLUMN) == "missing_salary_offer", "missing_salary"
    ).otherwise(F.col(REASON_COLUMN))

    def replace_offers() -> None:
        for table in (JOB_LISTINGS, BATCH_LEDGER):
            serving.create(table)
        stale_entries = serving.read(BATCH_LEDGER).filter(
            F.col("table_name") == JOB_LISTINGS.name
        )
        serving.upsert(
            BATCH_LEDGER, conform_to_schema(stale_entries.drop("digest"), BATCH_LEDGER)
        )
        serving.replace(JOB_LISTINGS, valid_df)

    rejects, _ = run_concurrently(
        spark,
        lambda: store.section("rejects").replace(
            JOB_LISTINGS.name,
            invalid_df.select(*columns, rejection_reason.alias("verdict")),
        ),
        replace_offers,
    )
    return (
        serving.read(JOB_LISTINGS)
        .select(*columns, F.lit("published").alias("verdict"))
        .unionByName(rejects)
    )


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that would violate a not-null, unique or decimal precision constraint if published as is."""
    region_rule = {"region_not_null": F.isnull("region")}
    salary_rule = {"salary_offer_not_null": F.isnull("salary_offer")}
    overflow_rule = {"value_fits": overflows_type(nan_to_null("value"), MONEY_TYPE)}
    checks = {
        "job_listings": (region_rule | salary_rule, None),
        "wages_by_region": (region_rule | overflow_rule, "region"),
        "wage_uploads": (region_rule | overflow_rule, "region"),
        "wages_timeseries": (overflow_rule, None),
        "wage_structure": (overflow_rule, None),
    }
    return union_all(
        count_violations(read_table(spark, data_dir, name), rules, unique_key).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, (rules, unique_key) in checks.items()
    )


def upsert_wages(
    spark: SparkSession,
    data_dir: str,
    store: TableStore | None = None,
    serving: ServingStore | None = None,
) -> DataFrame:
    """Upsert the uploaded wages into the `csu_wages` serving table, and return the action applied to each region.

    Regions missing from the table are first seeded from the official statistics.
    """
    store = store or TableStore(spark)
    serving = serving or ParquetServingStore(store)
    wage_uploads = read_table(spark, data_dir, "wage_uploads")

    def seed_and_merge() -> None:
        serving.create(WAGES)
        official_wages = uploads.get_initial_wages(
            read_table(spark, data_dir, "wages_by_region")
        )
        serving.upsert(
            WAGES,
            conform_to_schema(
                official_wages.join(serving.read(WAGES), "region", "left_anti"), WAGES
            ),
        )
        merge_uploads(wage_uploads, serving)

    run_concurrently(
        spark, seed_and_merge, partial(set_rejected_uploads_aside, wage_uploads, store)
    )
    is_uploaded = F.col("origin") == UPLOAD
    return serving.read(WAGES).select(
        "region",
        "avg_wage",
        F.when(is_uploaded, F.col("upload_action")).otherwise("kept").alias("action"),
        F.when(is_uploaded, F.col("upload_id")).alias("upload_id"),
    )


def merge_uploads(sent: DataFrame, serving: ServingStore) -> None:
    """Upsert each region's latest valid upload into `csu_wages`. Late-arriving and duplicate uploads are ignored."""
    upserts = uploads.get_wage_upserts(serving.read(WAGES), sent)
    serving.upsert(
        WAGES, conform_to_schema(upserts.withColumn("origin", F.lit(UPLOAD)), WAGES)
    )


def set_rejected_uploads_aside(sent: DataFrame, store: TableStore) -> None:
    """Quarantine uploads that fail validation for `csu_wages`, one row per upload, with the rejection reason."""
    store.section("rejects").upsert(
        WAGES.name, uploads.get_rejected_uploads(sent), ["upload_id"]
    )


def wage_history(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Store each region's uploaded wages as versions with validity intervals (SCD Type 2)."""
    store = store or TableStore(spark)
    return store.replace(
        "wage_history",
        uploads.build_wage_history(read_table(spark, data_dir, "wage_uploads")),
    )


def publish_comparison(
    spark: SparkSession,
    data_dir: str,
    store: TableStore | None = None,
    serving: ServingStore | None = None,
) -> DataFrame:
    """Upsert each region's pay gap into the `wages_comparison` serving table. Invalid rows are quarantined."""
    store = store or TableStore(spark)
    serving = serving or ParquetServingStore(store)
    offers = read_table(spark, data_dir, "job_listings")
    wage_series = read_table(spark, data_dir, "wages_timeseries")
    comparison = materialize(build_national_comparison(offers, wage_series))
    serving.create(WAGES_COMPARISON)
    timestamped_df = preserve_created_at(
        comparison, serving.read(WAGES_COMPARISON), WAGES_COMPARISON
    )
    valid_df, invalid_df = split_valid(timestamped_df, WAGES_COMPARISON)
    run_concurrently(
        spark,
        lambda: serving.upsert(WAGES_COMPARISON, valid_df),
        lambda: store.section("rejects").replace(
            WAGES_COMPARISON.name, invalid_df.drop("created_at")
        ),
    )
    return serving.read(WAGES_COMPARISON).drop("created_at", "updated_at")


def merge_wages_by_source(
    spark: SparkSession,
    data_dir: str,
    store: TableStore | None = None,
    serving: ServingStore | None = None,
) -> DataFrame:
    """Idempotently merge each delivery of offers into the `wages_by_source` serving table.

    A delivery is one file of the offers table, identified by its name and content hash. All deliveries are aggregated
    in one scan, then merged in two batches, each with about half of every delivery. The same merges remove the sums of
    files no longer in the table, so a renamed, appended or replaced file is never double-counted.
    """
    store = store or TableStore(spark)
    serving = serving or ParquetServingStore(store)
    offers = read_table(spark, data_dir, "job_listings")
    file_path = F.substring_index(
        "_metadata.file_path", "/job_listings.parquet", -1
    ).alias("file")
    row_hash = F.xxhash64(*offers.columns, *map(F.isnull, offers.columns))
    sums = materialize(
        offers.groupBy(
            file_path,
            F.pmod(row_hash, F.lit(_BATCHES_PER_DELIVERY)).alias("part"),
            *WAGES_BY_SOURCE.key,
        ).agg(
            *_salary_aggregates(),
            F.sum(row_hash.cast("decimal(20,0)")).alias("content"),
        )
    )
    deliveries = sums.groupBy("file").agg(
        F.concat_ws(":", "file", F.sum("content")).alias("delivery")
    )
    delivery_sums = drop_nulls(sums, *WAGES_BY_SOURCE.key).join(deliveries, "file")
    for bucket in range(_BATCHES_PER_DELIVERY):
        prefix = f"{_FILE_BATCH_PREFIX}{bucket}:"
        batch = delivery_sums.filter(F.col("part") == bucket).withColumn(
            "batch", F.concat(F.lit(prefix), "delivery")
        )
        existing_sums = (
            store.read(_OFFER_SUMS_TABLE)
            if store.exists(_OFFER_SUMS_TABLE)
            else batch.limit(0)
        )
        _merge_salary_aggregates(
            batch,
            existing_sums.filter(F.col("batch").startswith(prefix)),
            store,
            serving,
        )
    return serving.read(WAGES_BY_SOURCE).drop("created_at")


def merge_offer_batch(
    batch_name: str, offers: DataFrame, store: TableStore, serving: ServingStore
) -> None:
    """Incrementally merge one batch of offers into `wages_by_source` without rescanning earlier batches' offers.

    Exact sums are stored by batch name, and the means are derived from them. A redelivered or retried batch overwrites
    its own sums, so the merge is idempotent. Batch names starting with `file:` are reserved.
    """
    grouped_offers = drop_nulls(offers, *WAGES_BY_SOURCE.key).groupBy(
        F.lit(batch_name).alias("batch"), *WAGES_BY_SOURCE.key
    )
    _merge_salary_aggregates(
        grouped_offers.agg(*_salary_aggregates()),
        create_literal_df(store.spark, [(batch_name,)], "batch string"),
        store,
        serving,
    )


def publish_mean_offers(means: DataFrame, serving: ServingStore) -> None:
    """Sync `wages_by_source` with the materialized `means` in a single merge of inserts, updates and deletes.

    Changes are computed against the table's current contents, so this also repairs the effects of an interrupted job.
    """
    table = WAGES_BY_SOURCE
    serving.create(table)
    existing_means = serving.read(table)
    upserts = preserve_created_at(
        anti_join(means, existing_means, [*table.key, "avg_offer", "offers"]),
        existing_means,
        table,
    )
    serving.upsert(
        table,
        conform_to_schema(upserts, table),
        deleted=anti_join(existing_means, means, list(table.key)),
    )


def _salary_aggregates() -> list[Column]:
    return [
        F.count("salary_offer").alias("offers"),
        F.sum("salary_offer").alias("salary_sum"),
    ]


def _merge_salary_aggregates(
    sums: DataFrame,
    replaced_batches: DataFrame | None,
    store: TableStore,
    serving: ServingStore,
) -> None:
    store.upsert(
        _OFFER_SUMS_TABLE,
        sums.select(_SUM_COLUMNS),
        ["batch"],
        replaced_batches,
        UNPARTITIONED,
    )
    avg_offer = exact_mean_money(F.sum("salary_sum"), F.sum("offers")).alias(
        "avg_offer"
    )
    means = (
        store.read(_OFFER_SUMS_TABLE)
        .groupBy(*WAGES_BY_SOURCE.key)
        .agg(avg_offer, F.sum("offers").alias("offers"))
    )
    publish_mean_offers(materialize(means), serving)
