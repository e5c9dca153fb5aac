"""Tests that snapshot loads produce the same change log and tables regardless of batching, reruns or crashes."""

from decimal import Decimal

import pytest

from tests import awkward
from tests.brute_force import pages
from tests.support import (
    as_tuples,
    assert_same_rows,
    read_export_lines,
    stopping_at,
    get_file_mtimes,
)
from wagelens.plans.snapshots import replace_offer_snapshots

CONFIG_TABLES = {
    "portals": [("p", "link", 10)],
    "region_names": [("n", "North"), ("s", "South")],
}


def page(run_id, slug, *salaries):
    html = "".join(f"<p>{salary} Kč" for salary in salaries)
    return 10 * run_id + (slug == "s"), run_id, "p", slug, 1, awkward.START, 200, html


def test_change_log_records_inserts_updates_and_deletes(spark, tables, store):
    fetches = [
        page(1, "n", *[20_000] * 7, 20_001),
        page(1, "s", 30_000),
        page(2, "n"),
        page(3, "s", 30_000),
    ]
    fetches += [page(4, "n", 21_000), page(4, "s", 29_000, 31_000), page(5, "s")]
    change_log_df = replace_offer_snapshots(
        spark, tables(listing_pages=fetches, **CONFIG_TABLES), store
    )
    rounded_mean = Decimal("20000.13")
    north_mean = Decimal("21000.00")
    south_mean = Decimal("30000.00")
    expected = [
        (1, "North", "inserted", None, None, 8, rounded_mean),
        (1, "South", "inserted", None, None, 1, south_mean),
        (3, "North", "deleted", 8, rounded_mean, None, None),
        (4, "North", "inserted", None, None, 1, north_mean),
        (4, "South", "updated", 1, south_mean, 2, south_mean),
    ]
    assert_same_rows(change_log_df.drop("source"), expected)
    assert as_tuples(store.read("job_listings").select("run_id")) == [(4,)] * 3
    header, *lines = read_export_lines(store, "wages_by_source")
    assert [header, *sorted(lines)] == [
        "region,source,avg_offer,offers",
        "North,p,21000.00,1",
        "South,p,30000.00,2",
    ]


def test_reload_is_noop_and_unchanged_means_are_not_rewritten(spark, tables, store):
    def load(*fetches):
        replace_offer_snapshots(
            spark, tables(listing_pages=fetches, **CONFIG_TABLES), store
        )
        return get_file_mtimes(store)

    initial_mtimes = load(page(1, "n", 20_000, 30_000))
    assert load(page(1, "n", 20_000, 30_000)) == initial_mtimes
    changed_files = initial_mtimes.items() ^ load(page(2, "n", 25_000, 25_000)).items()
    assert not any("wages_by_source" in str(path) for path, _ in changed_files)
    assert (
        as_tuples(store.read("job_listings").select("salary_offer")) == [(25_000,)] * 2
    )


@pytest.mark.parametrize(
    "table", ["serving/wages_by_source", "exports/wages_by_source", "snapshot_means"]
)
def test_interrupted_load_resumes_with_different_batching(
    spark, awkward_dir, store, table
):
    with stopping_at(table, after=1):
        replace_offer_snapshots(spark, awkward_dir, store, loads=1)
    expected_log = pages.replace_offer_snapshots(awkward_dir)
    expected_state = {}
    assert_same_rows(replace_offer_snapshots(spark, awkward_dir, store), expected_log)
    for _, region, source, *_, offers, mean in expected_log:
        expected_state[region, source] = region, source, mean, offers
    for published_df in (
        store.read("serving/wages_by_source"),
        store.read_csv_export("wages_by_source"),
    ):
        assert_same_rows(
            published_df.drop("created_at"),
            [row for row in expected_state.values() if row[-1]],
        )
    offers = pages.ingest_offers(awkward_dir)
    latest_run_id = max(offer[2] for offer in offers)
    assert_same_rows(
        store.read("job_listings").drop("scraped_at"),
        [offer for offer in offers if offer[2] == latest_run_id],
    )
