"""Tests that streaming jobs match their batch equivalents regardless of input arrival or interruptions."""

import os
import random
import shutil
import threading
import time
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import awkward
from tests.brute_force import files, pages
from tests.support import to_arrow_table, as_tuples, assert_same_rows, run_sql
from wagelens.catalog import get_equivalent_sql, discover_jobs
from wagelens.sources.store import KEY_BUCKETS_SETTING

# Maps each streaming job to its source table and the last table it writes in a micro-batch.
STREAMS = {
    "stream_page_offers": ("listing_pages", None),
    "stream_crawl_progress": ("listing_pages", "crawl_progress"),
    "stream_statistics_files": ("stat_files", "current_statistics"),
    "stream_pay_gap": ("job_listings", "live_comparison"),
    "stream_daily_offers": ("job_listings", "daily_offers"),
    "stream_advert_register": ("job_listings", "advert_register"),
    "stream_crawl_sessions": ("job_listings", "crawl_sessions"),
    "stream_wage_upserts": ("wage_uploads", "serving/csu_wages"),
}


def get_expected_batch_result(name, data_dir):
    if sql := get_equivalent_sql(discover_jobs()[name]):
        return run_sql(data_dir, sql)
    return (vars(pages) | vars(files))[name](data_dir)


@pytest.fixture
def inbox(tmp_path, awkward_dir):
    """Copy the input tables, replacing each streaming source with an empty directory."""
    inbox_dir = tmp_path / "inbox"
    stream_sources = {f"{table}.parquet" for table, _ in STREAMS.values()}
    shutil.copytree(awkward_dir, inbox_dir, ignore=lambda *_: stream_sources)
    for name in stream_sources:
        (inbox_dir / name).mkdir()
    return str(inbox_dir)


def write_to_inbox(inbox, table, rows, days_old=0):
    table_dir = Path(inbox, f"{table}.parquet")
    pq.write_table(to_arrow_table(table, rows), table_dir / ".arriving")
    os.utime(table_dir / ".arriving", (time.time() - days_old * 86_400,) * 2)
    (table_dir / ".arriving").rename(
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )


@pytest.mark.parametrize("name", ["stream_page_offers", "stream_advert_register"])
def test_replaying_uncommitted_batch_is_idempotent(spark, awkward_dir, store, name):
    discover_jobs()[name](spark, awkward_dir, store)
    for commit_file in Path(store.root).glob("streams/*/commits/*"):
        commit_file.unlink()
    assert_same_rows(
        discover_jobs()[name](spark, awkward_dir, store),
        get_expected_batch_result(name, awkward_dir),
    )


def test_uses_rocksdb_state_store_and_restores_session_config(
    spark, awkward_dir, store
):
    discover_jobs()["stream_daily_offers"](spark, awkward_dir, store)
    assert (
        "RocksDBStateStoreProvider"
        in Path(store.path("streams/daily_offers/offsets/0")).read_text()
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_processes_late_file_with_old_mtime(spark, inbox, store):
    for days_old in (0, 90):
        write_to_inbox(
            inbox,
            "job_listings",
            [("North", 1, None, "portal", 1, awkward.START)],
            days_old,
        )
        daily_offers_df = discover_jobs()["stream_daily_offers"](spark, inbox, store)
    assert daily_offers_df.first().offers == 2


def test_run_backlog_writes_one_file_per_partition(spark, tables, store):
    # Synthetic input: one failed fetch per run, with enough runs to fill four partitions.
    fetches = [
        (run_id, run_id, "portal", None, 1, awkward.START, None, None)
        for run_id in range(256)
    ]
    data_dir = tables(listing_pages=fetches, portals=[("portal", "generic", 5)])
    progress_df = discover_jobs()["stream_crawl_progress"](spark, data_dir, store)
    assert_same_rows(
        progress_df, [(run_id, "portal", None, 0, 0, None) for run_id in range(256)]
    )
    for table in ("crawl_pages", "crawl_progress"):
        assert len(list(Path(store.path(table)).rglob("*.parquet"))) == 4


def test_large_partition_is_written_by_multiple_tasks(spark, tables, store, configure):
    configure(
        {
            KEY_BUCKETS_SETTING: "1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        }
    )
    offers = [
        ("North", salary, "cook", "portal", 1, awkward.START) for salary in range(5_000)
    ]
    register_df = discover_jobs()["stream_advert_register"](
        spark, tables(job_listings=offers), store
    )
    assert register_df.count() == 5_000 and len(register_df.inputFiles()) > 1


def test_late_row_merges_two_sessions(spark, inbox, store):
    def make_offer(hour, region):
        return region, 1, None, "portal", 1, awkward.START.replace(hour=hour)

    write_to_inbox(
        inbox, "job_listings", [make_offer(1, "North"), make_offer(3, "North")]
    )
    assert discover_jobs()["stream_crawl_sessions"](spark, inbox, store).count() == 2
    write_to_inbox(inbox, "job_listings", [make_offer(2, "South")])
    assert as_tuples(
        discover_jobs()["stream_crawl_sessions"](spark, inbox, store).select(
            "offers", "regions"
        )
    ) == [(3, 2)]


def test_late_row_rewrites_only_adjacent_sessions(spark, inbox, store):
    def make_offer(day, hour, minute):
        return "North", 1, None, "portal", 1, datetime(2025, 1, day, hour, minute)

    write_to_inbox(
        inbox,
        "job_listings",
        [make_offer(1, 9, 0), make_offer(5, 0, 20), make_offer(9, 9, 0)],
    )
    initial_files = set(
        discover_jobs()["stream_crawl_sessions"](spark, inbox, store).inputFiles()
    )
    write_to_inbox(inbox, "job_listings", [make_offer(4, 23, 20)])
    sessions_df = discover_jobs()["stream_crawl_sessions"](spark, inbox, store)
    assert_same_rows(
        sessions_df.selectExpr("day(session_start)", "offers"), [(1, 1), (4, 2), (9, 1)]
    )
    assert (
        spark.read.parquet(*set(sessions_df.inputFiles()) - initial_files)
        .filter("offers > 0")
        .count()
        == 1
    )


def test_rejected_uploads_are_deduplicated(spark, inbox, store):
    for _ in range(2):
        write_to_inbox(inbox, "wage_uploads", [(1, "North", 1e9, awkward.START)] * 2)
        assert discover_jobs()["stream_wage_upserts"](spark, inbox, store).isEmpty()
    assert as_tuples(store.read("rejects/csu_wages").select("upload_id", "reason")) == [
        (1, "value_does_not_fit")
    ]


def test_polling_stream_processes_files_until_stopped(spark, inbox, store):
    options = {"poll_interval": "1 second"}
    worker = threading.Thread(
        target=discover_jobs()["stream_daily_offers"],
        args=(spark, inbox, store),
        kwargs=options,
    )
    worker.start()
    try:
        write_to_inbox(
            inbox, "job_listings", [("North", 1, None, "portal", 1, awkward.START)]
        )
        deadline = time.monotonic() + 60
        while not store.exists("daily_offers") or store.read("daily_offers").isEmpty():
            assert time.monotonic() < deadline
            time.sleep(0.2)
        assert worker.is_alive()
    finally:
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
        worker.join()
