"""Tests for publishing to the Parquet and JDBC serving stores. JDBC tests use Derby, embedded in the test JVM."""

import uuid
from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.brute_force.files import validate_handoffs
from tests.support import to_arrow_table, as_tuples, assert_same_rows, stopping_at
from wagelens.frames import create_literal_df
from wagelens.operators.constraints import conform_to_schema, split_valid
from wagelens.plans import serving as jobs
from wagelens.plans.refresh import publish_store
from wagelens.sources.jdbc import JdbcServingStore
from wagelens.sources.serving import (
    JOB_LISTINGS,
    SERVING_TABLES,
    WAGES,
    WAGES_BY_SECTOR,
    WAGES_BY_SOURCE,
    WAGES_COMPARISON,
    ParquetServingStore,
)
from wagelens.sources.tables import SCHEMAS
from wagelens.streaming.wages import stream_wage_upserts

TIME = datetime(2025, 1, 1)


def make_offer(region, salary, source="portal"):
    return region, salary, "Cook", source, 1, TIME


@pytest.fixture
def database(spark):
    return JdbcServingStore(spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")


@pytest.fixture(params=["stored", "database"])
def serving(request, store):
    return (
        ParquetServingStore(store)
        if request.param == "stored"
        else request.getfixturevalue("database")
    )


def test_publishes_valid_files_once_and_prefers_highest_batch_id(
    spark, tables, store, serving
):
    initial_files = [
        (5, "csu_wages.csv", TIME, "region,value\nNorth,5.005\nSouth,NA\n"),
        (5, "csu_wages_by_sector.csv", TIME, "region,avg_wage\nMining,1\nMining,1\n"),
        (5, "job_listings.csv", TIME, "page,region,salary_offer\nbad,North,30000\n"),
    ]
    late_and_new_files = [
        (4, "csu_wages.csv", TIME, "region,value\nNorth,4\nWest,4\n"),
        (6, "csu_wages.csv", TIME, "region,value\nSouth,6\n"),
        (7, "csu_wages.csv", TIME, "region,value\nNorth,7\nNorth,7\nEast,x\n"),
        (7, "job_listings.csv", TIME, "region,salary_offer\nNorth,1\nNorth,\n"),
        (7, "csu_wages_by_sector.csv", TIME, 'region,"value'),
    ]
    for files in (
        initial_files,
        initial_files + late_and_new_files,
        initial_files + late_and_new_files,
    ):
        jobs.publish_tables(spark, tables(handoff_files=files), store, serving)

    expected_wages = [
        ("North", Decimal("5.01")),
        ("South", Decimal("6.00")),
        ("West", Decimal("4.00")),
    ]
    assert_same_rows(serving.read(WAGES).select("region", "avg_wage"), expected_wages)
    assert_same_rows(
        serving.read(JOB_LISTINGS).drop("created_at"),
        [("North", 30_000, None, None, "handoff", 5)],
    )
    assert serving.read(WAGES_BY_SECTOR).filter("created_at IS NOT NULL").count() == 2
    assert all(
        serving.read(table).columns == list(table.columns) for table in SERVING_TABLES
    )
    failures_df = (
        store.read("publish_log")
        .filter("status = 'failed'")
        .select("table_name", "reason")
    )
    assert dict(as_tuples(failures_df)) == {
        "csu_wages": "amount_is_no_number, repeated_region",
        "csu_wages_by_sector": "malformed_file",
        "job_listings": "missing_salary",
    }


def test_publishing_resumes_after_crash(spark, awkward_dir, store):
    with stopping_at("csu_wages_by_sector", after=1):
        jobs.publish_tables(spark, awkward_dir, store)
    jobs.publish_tables(spark, awkward_dir, store)
    for table in (JOB_LISTINGS, WAGES_BY_SECTOR):
        expected = sum(
            len(records)
            for _, name, _, records in validate_handoffs(awkward_dir)
            if name == table.name
        )
        assert ParquetServingStore(store).read(table).count() == expected > 0


def test_comparison_preserves_created_at_and_quarantines_invalid_rows(
    spark, tables, store, serving
):
    offers = [make_offer("North", 30_000), make_offer("Rich", 330_000)]
    data_dir = tables(job_listings=offers, wages_timeseries=[("2025", 30_000.0)])
    versions = []
    for _ in range(2):
        jobs.publish_comparison(spark, data_dir, store, serving)
        versions += serving.read(WAGES_COMPARISON).collect()
    first, second = versions
    assert first.created_at == first.updated_at == second.created_at < second.updated_at
    rejects_df = store.section("rejects").read("wages_comparison")
    assert as_tuples(rejects_df.select("region", "reason")) == [
        ("Rich", "pay_gap_pct_does_not_fit")
    ]


def test_conform_offers_is_idempotent_and_fills_missing_columns(
    spark, tmp_path, store, serving
):
    partial_df = create_literal_df(
        spark,
        [("North", 1), (None, None), ("", None)],
        "region string, salary_offer int",
    )
    partial_df.write.parquet(str(tmp_path / "job_listings.parquet"))
    jobs.conform_offers(spark, str(tmp_path), store, serving)
    expected = [
        ("North", 1, None, None, "published"),
        (None, None, None, None, "missing_region"),
        ("", None, None, None, "missing_salary"),
    ]
    assert_same_rows(
        jobs.conform_offers(spark, str(tmp_path), store, serving), expected
    )


def test_split_valid_rejects_non_numeric_salary(spark):
    df = create_literal_df(
        spark,
        [("North", "12"), ("South", "twelve")],
        "region string, salary_offer string",
    )
    valid_df, invalid_df = split_valid(df, JOB_LISTINGS)
    assert as_tuples(valid_df.select("salary_offer")) == [(12,)]
    assert as_tuples(invalid_df) == [("South", "twelve", "salary_offer_does_not_fit")]


def test_merge_offer_batch_is_idempotent(spark, store, serving):
    batches = {
        "a": [
            make_offer("North", 10),
            make_offer("North", 11),
            make_offer("South", None),
        ],
        "b": [make_offer("North", 11)],
    }
    for name in "abab":
        jobs.merge_offer_batch(
            name,
            create_literal_df(spark, batches[name], SCHEMAS["job_listings"]),
            store,
            serving,
        )
    expected = [("North", "portal", Decimal("10.67"), 3), ("South", "portal", None, 0)]
    assert_same_rows(serving.read(WAGES_BY_SOURCE).drop("created_at"), expected)


def test_upsert_keys_are_case_and_whitespace_sensitive(spark, serving):
    serving.create(WAGES)
    for region in ("North", "North ", "north", "North"):
        serving.upsert(
            WAGES,
            conform_to_schema(
                create_literal_df(spark, [(region,)], "region string"), WAGES
            ),
        )
    assert_same_rows(
        serving.read(WAGES).select("region"), [("North",), ("North ",), ("north",)]
    )


def test_merging_offers_resumes_after_crash(spark, awkward_dir, store):
    with stopping_at("wages_by_source", after=2):
        jobs.merge_wages_by_source(spark, awkward_dir, store)
    resumed_df = jobs.merge_wages_by_source(spark, awkward_dir, store)
    assert_same_rows(resumed_df, jobs.merge_wages_by_source(spark, awkward_dir))


def test_upsert_wages_ignores_replayed_and_stale_uploads(spark, tables, store):
    wages = [("North", 1.0), ("South", 2.0)]
    uploads = [
        (1, "North", 3.0, TIME),
        (2, "West", 4.0, TIME),
        (3, None, 5.0, TIME),
        (3, None, 5.0, TIME),
    ]
    with stopping_at("serving/csu_wages", after=2):
        jobs.upsert_wages(
            spark, tables(wages_by_region=wages, wage_uploads=uploads), store
        )
    assert (
        store.section("serving").read("csu_wages").filter("upload_id IS NULL").count()
        == 2
    )

    expected = [
        ("North", Decimal("3.00"), "updated", 1),
        ("South", Decimal("2.00"), "kept", None),
        ("West", Decimal("4.00"), "inserted", 2),
    ]
    for batch in (uploads, uploads, [(9, "North", 9.0, datetime(2024, 1, 1))]):
        assert_same_rows(
            jobs.upsert_wages(
                spark, tables(wages_by_region=wages, wage_uploads=batch), store
            ),
            expected,
        )
    assert as_tuples(store.section("rejects").read("csu_wages")) == [
        (3, None, 5.0, TIME, "missing_region")
    ]


@pytest.mark.parametrize("merge", [jobs.upsert_wages, stream_wage_upserts])
def test_uploads_and_publications_share_one_table(
    spark, like_a_cluster, tables, store, serving, merge
):
    def publish(batch_id, amount):
        files = [(batch_id, "csu_wages.csv", TIME, f"region,value\nNorth,{amount}\n")]
        jobs.publish_tables(spark, tables(handoff_files=files), store, serving)

    dst_gap_timestamp = datetime(2025, 3, 30, 2, 30, 0, 5)
    data_dir = tables(
        wages_by_region=[("North", 1.0)],
        wage_uploads=[(1, "North", 200.0, dst_gap_timestamp)],
    )
    publish(1, 100)
    merge(spark, data_dir, store, serving)
    publish(1, 100)
    assert as_tuples(serving.read(WAGES).select("avg_wage", "sent_at")) == [
        (200, dst_gap_timestamp)
    ]
    publish(2, 300)
    merge(spark, data_dir, store, serving)
    assert as_tuples(serving.read(WAGES).select("avg_wage")) == [(300,)]


def test_means_stay_correct_when_source_files_change(
    spark, tmp_path_factory, store, serving
):
    def merge_files(**files):
        table_dir = tmp_path_factory.mktemp("tables") / "job_listings.parquet"
        table_dir.mkdir()
        for name, rows in files.items():
            pq.write_table(
                to_arrow_table("job_listings", rows), table_dir / f"{name}.parquet"
            )
        return as_tuples(
            jobs.merge_wages_by_source(spark, str(table_dir.parent), store, serving)
        )

    first = [make_offer("North", 20_000)] * 2
    second = [make_offer("North", 50_000)]
    assert (
        merge_files(a=first)
        == merge_files(renamed=first)
        == [("North", "portal", Decimal("20000.00"), 2)]
    )
    expected_combined = [("North", "portal", Decimal("30000.00"), 3)]
    assert (
        merge_files(renamed=first, added=second)
        == merge_files(renamed=first + second)
        == expected_combined
    )
    assert merge_files(other=[make_offer("South", 1)]) == [
        ("South", "portal", Decimal("1.00"), 1)
    ]


def test_corrected_named_batch_replaces_old_rows_and_survives_file_merge(
    spark, tables, store
):
    serving = ParquetServingStore(store)
    for region in ("Wrong", "North"):
        jobs.merge_offer_batch(
            "a",
            create_literal_df(spark, [make_offer(region, 10)], SCHEMAS["job_listings"]),
            store,
            serving,
        )
    result_df = jobs.merge_wages_by_source(
        spark, tables(job_listings=[make_offer("North", 20)]), store
    )
    assert as_tuples(result_df) == [("North", "portal", Decimal("15.00"), 2)]


def test_single_day_of_offers_is_merged_in_two_batches(spark, tables, store):
    jobs.merge_wages_by_source(
        spark,
        tables(job_listings=[make_offer("North", salary) for salary in range(20)]),
        store,
    )
    assert store.read("offer_sums").select("batch").distinct().count() == 2


def test_refresh_syncs_stored_offers_and_preserves_handoff_rows(
    spark, tables, store, serving
):
    def refresh_with(*salaries_by_run):
        stored_rows = [
            (run_id, "North", salary, "NA") for run_id, salary in salaries_by_run
        ]
        schema = "run_id long, region string, salary_offer int, job_title string"
        store.replace("job_listings", create_literal_df(spark, stored_rows, schema))
        statuses_df = publish_store(store, serving)
        published_df = serving.read(JOB_LISTINGS).select(
            "batch_id", "region", "salary_offer", "job_title"
        )
        assert_same_rows(published_df, [*stored_rows, (1, "South", 9, None)])
        return sorted(
            as_tuples(statuses_df.select("batch_id", "status", "published_rows"))
        )

    handoff_dir = tables(
        handoff_files=[(1, "job_listings.csv", TIME, "region,salary_offer\nSouth,9\n")]
    )
    jobs.publish_tables(spark, handoff_dir, store, serving)
    assert refresh_with((1, 10), (2, 20)) == [(1, "published", 1), (2, "published", 1)]
    assert refresh_with((1, 11), (1, 12), (1, 12)) == [
        (1, "published", 3),
        (2, "withdrawn", 0),
    ]


def test_unchanged_batch_is_not_rewritten_unless_table_was_replaced(
    spark, tables, store
):
    files = [(1, "job_listings.csv", TIME, "region,salary_offer\nSouth,9\n")]
    data_dir = tables(handoff_files=files, job_listings=[])
    snapshots = []
    for job in (
        jobs.publish_tables,
        jobs.publish_tables,
        jobs.conform_offers,
        jobs.publish_tables,
    ):
        job(spark, data_dir, store)
        snapshots.append(ParquetServingStore(store).read(JOB_LISTINGS).collect())
    assert snapshots[0] == snapshots[1] and list(map(len, snapshots)) == [1, 1, 0, 1]


def test_jdbc_read_is_partitioned(spark, database):
    database.create(JOB_LISTINGS)
    offers_df = create_literal_df(
        spark, [make_offer("North", 1)] * 400, SCHEMAS["job_listings"]
    )
    database.replace(JOB_LISTINGS, conform_to_schema(offers_df, JOB_LISTINGS))
    sizes = [
        row["count"]
        for row in database.read(JOB_LISTINGS)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert len(sizes) == 8 and sum(sizes) == 400


def test_duplicates_staged_by_task_retry_are_not_published(
    spark, database, monkeypatch
):
    database.create(JOB_LISTINGS)
    original_write = database._write
    write_counts = iter([2, 1])

    def write_with_duplicates(table, name, df, mode):
        for _ in range(next(write_counts) if mode == "append" else 1):
            original_write(table, name, df, mode)

    monkeypatch.setattr(database, "_write", write_with_duplicates)
    offers_df = create_literal_df(
        spark, [make_offer("North", 1)], SCHEMAS["job_listings"]
    )
    database.replace(JOB_LISTINGS, conform_to_schema(offers_df, JOB_LISTINGS))
    assert database.read(JOB_LISTINGS).count() == 1
