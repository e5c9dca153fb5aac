"""End-to-end tests for the refresh pipeline: outputs, failure handling and restarts."""

import pytest

from tests import awkward
from tests.brute_force import files, pages
from tests.support import as_tuples, assert_same_rows, read_export_lines, stopping_at
from wagelens import TableStore
from wagelens.plans import comparison, refresh

TABLES = [*awkward.DATASETS, "job_listings", "publish_log"] + [
    f"serving/{name}"
    for name in (
        "csu_wages",
        "csu_wages_by_sector",
        "csu_wages_timeseries",
        "job_listings",
    )
]
EXPORTS = [
    "csu_wages",
    "csu_wage_structure",
    "job_listings",
    "wages_comparison",
    "wages_by_source",
]


def read_store_contents(store):
    dfs = [*map(store.read, TABLES), *map(store.read_csv_export, EXPORTS)]
    return [as_tuples(df.drop("scraped_at", "created_at")) for df in dfs]


def read_run_outcomes(store):
    return as_tuples(
        store.read("run_log").orderBy("started_at").select("stage", "outcome")
    )


@pytest.fixture(scope="module")
def refreshed(spark, awkward_dir):
    store = TableStore(spark)
    refresh.full_refresh(spark, awkward_dir, store)
    return store


def test_all_stages_run_in_order_and_publish_every_offer(refreshed, awkward_dir):
    assert read_run_outcomes(refreshed) == [
        (stage, "succeeded")
        for stage in ("statistics", "offers", "publishing", "metrics")
    ]
    serving_df = refreshed.read("serving/job_listings")
    published_df = serving_df.select(
        "batch_id", "region", "salary_offer", "job_title", "source"
    )
    assert_same_rows(
        published_df, [offer[2:7] for offer in pages.ingest_offers(awkward_dir)]
    )


@pytest.mark.parametrize(
    "table",
    [
        "wages_timeseries",
        "exports/job_listings",
        "publish_log",
        "exports/wages_comparison",
    ],
)
def test_restart_matches_uninterrupted_run(spark, awkward_dir, store, refreshed, table):
    with stopping_at(table):
        refresh.full_refresh(spark, awkward_dir, store)
    assert_same_rows(
        refresh.full_refresh(spark, awkward_dir, store), files.full_refresh(awkward_dir)
    )
    for actual, expected in zip(
        read_store_contents(store), read_store_contents(refreshed)
    ):
        assert_same_rows(actual, expected)


def test_failed_or_empty_loads_preserve_existing_tables(
    spark, awkward_dir, empty_dir, store, refreshed, tmp_path
):
    for data_dir in (awkward_dir, empty_dir, str(tmp_path / "nothing here")):
        assert_same_rows(
            refresh.full_refresh(spark, data_dir, store),
            files.full_refresh(awkward_dir),
        )
    assert [outcome for _, outcome in read_run_outcomes(store)[-4:]] == [
        "failed",
        "failed",
        "succeeded",
        "succeeded",
    ]
    for actual, expected in zip(
        read_store_contents(store), read_store_contents(refreshed)
    ):
        assert_same_rows(actual, expected)


def test_next_refresh_publishes_new_runs_and_late_arriving_pages(
    spark, tables, awkward_dir, store, refreshed
):
    initial_tables = awkward.generate_tables()
    initial_tables["listing_pages"] = [
        row for row in initial_tables["listing_pages"] if row[1] < 9 and row[0] < 300
    ]
    refresh.full_refresh(spark, tables(**initial_tables), store)
    refresh.full_refresh(spark, awkward_dir, store)
    assert_same_rows(
        *[s.read("serving/job_listings").drop("created_at") for s in (store, refreshed)]
    )


def test_publishing_error_aborts_run(spark, awkward_dir, store):
    with stopping_at("serving", error=OSError):
        refresh.full_refresh(spark, awkward_dir, store)
    assert read_run_outcomes(store)[-1] == ("publishing", "failed")


def test_replay_is_idempotent(spark, awkward_dir, store):
    for _ in range(2):
        refresh.refresh_replay(spark, awkward_dir, store)
    assert_same_rows(
        store.read("comparison_history"), files.refresh_replay(awkward_dir)
    )


@pytest.fixture
def worked_example(tables):
    offers = [
        ("Capital", 50_000, "a"),
        ("Capital", 60_003, "b"),
        ("Neznamy", 42_000, "c"),
    ]
    offers += [("South", 30_000, "a"), ("South", 35_000, "a"), ("South", 46_000, "b")]
    return tables(
        job_listings=[
            (region, salary, None, source, 1, awkward.START)
            for region, salary, source in offers
        ],
        wages_timeseries=[("2023Q4", 38_000.0), ("2024Q1", 40_000.0)],
        wages_by_region=[
            ("Capital", 45_000.0),
            ("Centre", 38_000.0),
            ("South", 35_000.0),
        ],
    )


def test_pay_gap_export_is_sorted_by_gap_descending(spark, worked_example, store):
    comparison.pay_gap(spark, worked_example, store)
    assert read_export_lines(store, "wages_comparison") == [
        "region,avg_offer,median_offer,min_offer,max_offer,offers,avg_wage,pay_gap,pay_gap_pct",
        "Capital,55001.5,55001.5,50000,60003,2,40000.0,15001.5,37.5",
        "Neznamy,42000.0,42000.0,42000,42000,1,40000.0,2000.0,5.0",
        "South,37000.0,35000.0,30000,46000,3,40000.0,-3000.0,-7.5",
    ]
    assert ("South", "a", 32_500.0, 2) in as_tuples(
        store.read_csv_export("wages_by_source")
    )
    assert as_tuples(store.read("reports/offer_totals")) == [(6, 3)]
    assert store.read("reports/gap_summary").first().min_gap_region == "South"


def test_regional_pay_gap_reads_external_csv_files(spark, worked_example, tmp_path):
    offers = tmp_path / "offers.csv"
    wages = tmp_path / "wages.csv"
    offers.write_bytes(
        b'note,salary_offer,region\r\n"a\r\nb",30000.0,South\r\n,NA,South\r\n,1,NA\r\n'
    )
    wages.write_text("region,avg_wage\nSouth,29000\nNA,5\n", encoding="utf-8-sig")
    result = comparison.regional_pay_gap(
        spark, worked_example, offers_csv=str(offers), wages_csv=str(wages)
    )
    assert as_tuples(result) == [("South", 29_000.0, 30_000.0, 1, 1_000.0)]


def test_dashboard_feed_writes_chart_data(spark, worked_example, store):
    metrics_df = comparison.dashboard_feed(spark, worked_example, store)
    assert (
        "national",
        3,
        6,
        40_000,
        4_667,
        40_000,
        "Capital",
        40_000,
        "Capital",
    ) in as_tuples(metrics_df)
    assert store.read_csv_export("national_bars").count() == 6
    points = [
        ("Capital", 45_000.0, 55_001.5, 10_001.5, 2),
        ("South", 35_000.0, 37_000.0, 2_000.0, 3),
    ]
    assert_same_rows(store.read_csv_export("regional_scatter"), points)
