"""Test that incremental deliveries match a full refresh regardless of batching, reruns or interruptions."""

from pathlib import Path
from unittest import mock

from tests import awkward
from tests.brute_force import files, pages
from tests.support import as_tuples, assert_same_rows, stopping_at, get_file_mtimes
from wagelens.plans.deliveries import apply_deliveries
from wagelens.plans.pages import ingest_offers
from wagelens.plans.refresh import publish_store
from wagelens.sources.serving import ParquetServingStore
from wagelens.sources.store import RUNS_PER_PARTITION_SETTING

CONFIG_TABLES = {"portals": awkward.PORTALS, "region_names": awkward.REGION_NAMES}


def test_late_page_publishes_subsequent_pages_and_failed_refetch_withdraws_them(
    spark, tables, store
):
    fetches = [(2, "<p>22 000 Kč"), (1, "<p>21 000 Kč"), (1, None), (1, "<p>23 000 Kč")]
    rows = [
        (i, 1, "link.test", "north", page, awkward.START, 200, html)
        for i, (page, html) in enumerate(fetches, 1)
    ]
    change_log = apply_deliveries(
        spark,
        tables(listing_pages=rows, landing_pages=[], stat_files=[], **CONFIG_TABLES),
        store,
    )
    expected = [
        (2, 1, "published"),
        (2, 2, "published"),
        (3, 1, "withdrawn"),
        (3, 2, "withdrawn"),
    ]
    expected += [(4, 1, "published"), (4, 4, "published")]
    assert_same_rows(change_log.select("cause_page_id", "page_id", "change"), expected)
    assert_same_rows(
        store.read("serving/job_listings").select("salary_offer"),
        [(22_000,), (23_000,)],
    )
    assert as_tuples(store.read("reports/page_errors").select("page_id")) == [(3,)]


def test_incremental_load_recovers_from_crash_and_is_idempotent(
    spark, configure, tables, awkward_dir, store
):
    configure({RUNS_PER_PARTITION_SETTING: "3"})
    initial_data = awkward.generate_tables()
    initial_data |= {
        "listing_pages": initial_data["listing_pages"][20:170],
        "landing_pages": initial_data["landing_pages"][1::2],
    }
    apply_deliveries(
        spark,
        tables(**initial_data | {"stat_files": initial_data["stat_files"][::3]}),
        store,
        deliveries=1,
    )
    with stopping_at("serving/job_listings"):
        apply_deliveries(spark, awkward_dir, store, deliveries=1)
    apply_deliveries(spark, awkward_dir, store, deliveries=1)
    mtimes_before = get_file_mtimes(store)
    change_log = apply_deliveries(spark, awkward_dir, store)

    assert get_file_mtimes(store) == mtimes_before
    assert_same_rows(change_log, pages.apply_deliveries(awkward_dir))
    serving_df = store.read("serving/job_listings").select(
        "batch_id", "region", "salary_offer", "job_title", "source"
    )
    assert_same_rows(
        serving_df, [offer[2:7] for offer in pages.ingest_offers(awkward_dir)]
    )
    assert_same_rows(
        store.read_csv_export("wages_comparison"), files.full_refresh(awkward_dir)
    )
    expected_stats = files.ingest_statistics(awkward_dir)
    for dataset in awkward.DATASETS:
        last_run_id = max(row[0] for row in expected_stats if row[1] == dataset)
        assert_same_rows(
            store.read(dataset),
            [row[4:] for row in expected_stats if row[:2] == (last_run_id, dataset)],
        )
    assert {
        file.parent.name for file in Path(store.path("exports")).rglob("*.csv")
    } == {"current"}


def write_run_tables(tables, *run_ids):
    rows = [
        (n, n, "link.test", "north", 1, awkward.START, 200, f"<p>{20_000 + n} Kč")
        for n in run_ids
    ]
    return tables(listing_pages=rows, landing_pages=[], stat_files=[], **CONFIG_TABLES)


def test_delivery_does_not_read_pages_or_offers_of_unaffected_runs(
    spark, tables, store
):
    apply_deliveries(spark, write_run_tables(tables, 2), store)
    for name in (
        "job_listings",
        "serving/job_listings",
        "delivered/pages",
        "offer_changes",
    ):
        for file in Path(store.path(name)).rglob("*.parquet"):
            # Corrupt the file so that any attempt to read it fails.
            file.write_bytes(b"no longer Parquet")
    apply_deliveries(spark, write_run_tables(tables, 2, 1_000), store)
    assert as_tuples(
        store.read_csv_export("wages_comparison").select("offers", "avg_offer")
    ) == [(2, 20_501.0)]


def test_timestamp_run_ids_do_not_create_one_partition_per_run(spark, tables, store):
    apply_deliveries(
        spark, write_run_tables(tables, *range(0, 128 * 600, 600)), store, deliveries=1
    )
    for name in (
        "job_listings",
        "serving/job_listings",
        "serving/published_batches",
        "publish_log",
        "offer_changes",
    ):
        df = store.read(name)
        assert (
            df.count() == 128
            and len({Path(file).parent for file in df.inputFiles()}) == 2
        )


def test_writes_only_changed_serving_tables(spark, tables, store):
    serving = mock.Mock(wraps=ParquetServingStore(store))

    def get_written_tables():
        return {
            call.args[0].name
            for call in serving.upsert.call_args_list
            + serving.replace_batches.call_args_list
        }

    apply_deliveries(spark, write_run_tables(tables, 2), store, serving)
    assert get_written_tables() == {"job_listings", "published_batches"}
    serving.reset_mock()
    assert as_tuples(publish_store(store, serving).select("batch_id", "status")) == [
        (2, "published")
    ]
    assert not get_written_tables()


def test_pay_gap_reflects_offers_table_overwritten_by_another_job(spark, tables, store):
    apply_deliveries(spark, write_run_tables(tables, 2), store)
    ingest_offers(spark, write_run_tables(tables, 500), store)
    apply_deliveries(spark, write_run_tables(tables, 1_000), store)
    assert as_tuples(
        store.read_csv_export("wages_comparison").select("offers", "avg_offer")
    ) == [(2, 20_750.0)]


def test_late_download_can_supersede_the_only_valid_file(spark, tables, store):
    downloads = [
        (
            file_id,
            1,
            "wages_timeseries",
            2,
            ordinal,
            "/a",
            awkward.START,
            200,
            f"a,{'b' * 100}\n2025,{wage}".encode(),
        )
        for file_id, ordinal, wage in ((1, 2, 30_000), (2, 1, "no number"))
    ]
    apply_deliveries(
        spark,
        tables(
            listing_pages=[], landing_pages=[], stat_files=downloads, **CONFIG_TABLES
        ),
        store,
    )
    assert store.read("wages_timeseries").isEmpty()
