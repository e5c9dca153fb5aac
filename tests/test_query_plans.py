"""Check physical plans for performance problems that would not be noticeable on small test data."""

import re

import pytest
from pyspark.sql.readwriter import DataFrameWriter

from wagelens.catalog import discover_jobs
from wagelens.operators.adverts import sessionize_adverts
from wagelens.operators.offers import build_offer_cube, compute_offer_quality

SINGLE_OFFER_SCAN_JOBS = [
    "pay_gap",
    "regional_pay_gap",
    "offers_report",
    "dashboard_feed",
    "region_offer_stats",
    "salary_distribution",
    "pay_gap_by_quarter",
    "pay_gap_by_title",
    "matched_pay_growth",
    "rolling_offer_stats",
    "repeat_advert_effect",
    "cross_portal_premium",
    "salary_outliers",
    "pay_inequality",
]


@pytest.fixture
def plans_of(spark, awkward_dir, configure, monkeypatch, capsys):
    """Return a function that captures the physical plans of all DataFrames a job writes or returns as one string."""
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain()
        original_write(writer, path)

    def capture_plans(name):
        discover_jobs()[name](spark, awkward_dir).explain()
        return capsys.readouterr().out

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return capture_plans


def find_file_scans(plans, table):
    return re.findall(rf"FileScan .*/{table}\.parquet.*", plans)


def generate_distinct_offers(spark, count):
    return spark.range(count).selectExpr(
        "string(id % 14) AS region",
        "int(id % 1000) AS salary_offer",
        "string(id) AS job_title",
        "string(id % 5) AS source",
        "int(id % 10) AS page",
        "timestamp_ntz'2025-01-01' + make_dt_interval(int(id % 100)) AS scraped_at",
    )


@pytest.mark.parametrize("name", SINGLE_OFFER_SCAN_JOBS)
def test_offers_are_scanned_once_in_the_jvm_without_buffering_groups(plans_of, name):
    plans = plans_of(name)
    [scan] = find_file_scans(plans, "job_listings")
    assert "page:int" not in scan
    assert not re.search(
        r"Python|Pandas|Cartesian|NestedLoop|percentile\(|median\(", plans
    )


@pytest.mark.parametrize(
    "name", ["ingest_offers", "pagination_cutoff", "crawl_yield", "extract_card_offers"]
)
def test_each_page_is_decoded_once(plans_of, name):
    plans = plans_of(name)
    assert (
        len(find_file_scans(plans, "listing_pages"))
        == plans.count("ArrowEvalPython")
        == 1
    )
    assert plans.count("regexp_extract(") == 1


def test_csv_is_parsed_once_without_python_udfs(plans_of):
    plans = plans_of("csv_sheet_scan")
    assert plans.count("FEFF") == 1 and "Python" not in plans
    assert "EqualTo(status,200)" in find_file_scans(plans, "stat_files")[0]


def test_each_download_and_landing_page_is_decoded_once(plans_of):
    plans = plans_of("ingest_statistics")
    assert (
        plans.count("FEFF")
        == plans.count("read_workbooks(")
        == plans.count("read_outlines(")
        == 1
    )


def test_top_titles_are_limited_before_the_shuffle(plans_of):
    assert re.search(r"WindowGroupLimit .*Partial", plans_of("top_titles_per_region"))


@pytest.mark.parametrize("name", ["first_usable_source", "ingest_statistics"])
def test_downloads_are_scanned_once_and_selected_without_aggregating_sheet_rows(
    plans_of, name
):
    plans = plans_of(name)
    assert sum("content" in scan for scan in find_file_scans(plans, "stat_files")) == 1
    assert not re.search(
        r"Aggregate.*clean_rows|named_struct\(file_id.*clean_rows, ", plans
    )


def test_cube_partition_count_accounts_for_row_expansion(spark, capsys):
    build_offer_cube(generate_distinct_offers(spark, 1_000_000)).explain()
    [(num_partitions, origin)] = re.findall(
        r"hashpartitioning\(job_title#\d+, (\d+)\), (\w+)", capsys.readouterr().out
    )
    assert 8 * 1_000_000 / int(num_partitions) <= 500_000
    # AQE would coalesce the partitions for any other shuffle origin.
    assert origin == "REPARTITION_BY_NUM"


@pytest.mark.parametrize("count", [5_000_000, 50_000_000])
def test_high_cardinality_offers_are_repartitioned_before_aggregation(
    spark, capsys, count
):
    df = generate_distinct_offers(spark, count)
    for result in (
        compute_offer_quality(df, spark.sql("SELECT 'North' AS region")),
        sessionize_adverts(df),
    ):
        result.explain()
        downstream_plan = capsys.readouterr().out.partition("Range (")[0]
        first_operator = re.findall(r"(?:Exchange|Aggregate).*", downstream_plan)[-1]
        shuffle = re.match(
            r"Exchange hashpartitioning\(.*, (\d+)\), REPARTITION_BY_NUM",
            first_operator,
        )
        assert shuffle and count / int(shuffle[1]) <= 500_000


def test_all_offer_batches_share_one_scan(plans_of):
    assert len(find_file_scans(plans_of("merge_wages_by_source"), "job_listings")) == 1
