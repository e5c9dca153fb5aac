"""Tests for the table store, its exports, and the shared scratch directory."""

import json
import random
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.support import (
    SimulatedCrash,
    as_tuples,
    assert_same_rows,
    read_export_lines,
    load,
    stopping_at,
    get_file_mtimes,
)
from wagelens import TableStore
from wagelens.frames import create_literal_df
from wagelens.plans import files
from wagelens.session import materialize, get_shared_dir
from wagelens.sources import filesystem
from wagelens.sources import store as store_module
from wagelens.sources.store import RETAINED_VERSIONS_SETTING, MissingTableError


@pytest.fixture
def rows(spark):
    return lambda *values: create_literal_df(spark, values, "key string, value int")


def test_distinguishes_missing_and_empty_tables(store, rows):
    with pytest.raises(MissingTableError):
        store.read("t")
    store.create("t", rows().schema)
    assert store.exists("t") and store.read("t").isEmpty()
    store.append("t", rows(("a", 1)))
    store.create("t", rows().schema)
    assert store.read("t").count() == 1


def test_reader_keeps_its_snapshot_and_new_store_reads_latest_version(
    spark, store, rows
):
    store.replace("t", rows(("a", 1)))
    snapshot_df = store.read("t")
    store.replace("t", snapshot_df.withColumn("value", F.col("value") + 1))
    assert as_tuples(snapshot_df) == [("a", 1)]
    assert as_tuples(TableStore(spark, store.root).read("t")) == [("a", 2)]


def test_failed_or_interrupted_write_leaves_table_unchanged(store, rows):
    store.replace("wages", rows(("a", 1)))
    with pytest.raises(Exception, match="broken task"):
        store.replace(
            "wages",
            rows(("b", 2)).repartition(2).filter(F.raise_error("broken task").isNull()),
        )
    with stopping_at("wages"):
        store.append("wages", rows(("c", 3)))
    assert store.replace_unless_empty("wages", rows()) is None
    assert as_tuples(store.read("wages")) == [("a", 1)]


def test_upsert_replaces_all_matching_rows_including_null_keys(store, rows):
    store.replace("t", rows(("a", 1), ("a", 2), (None, 3), ("b", 4)))
    store.upsert("t", rows(("a", 5), (None, 6), ("c", 7)), ["key"])
    store.upsert("t", rows(("c", 8), ("c", 9)), ["key"])
    assert_same_rows(
        store.read("t"), [("a", 5), (None, 6), ("b", 4), ("c", 8), ("c", 9)]
    )


def test_repeated_upserts_keep_directory_count_bounded(store, rows):
    for value in range(20):
        store.upsert("t", rows((str(value % 3), value)), ["key"])
    table_df = store.read("t")
    assert_same_rows(table_df, [("0", 18), ("1", 19), ("2", 17)])
    assert len({Path(file).parent for file in table_df.inputFiles()}) < 8


def test_upsert_rewrites_only_affected_partitions_and_bounds_file_count(
    spark, store, rows
):
    bulk_df = spark.range(100_000).selectExpr(
        "cast(id AS string) AS key", "-1 AS value"
    )
    initial_files = store.upsert(
        "t", bulk_df, ["key"], partitioning="int(key) div 10000"
    ).inputFiles()
    for value in range(25):
        store.upsert(
            "t", rows((str(value), value)), ["key"], cleared=rows((str(value - 1), 0))
        )
    table_df = store.read("t")
    assert {
        Path(file).parent.name for file in {*initial_files} - {*table_df.inputFiles()}
    } == {"_partition=0"}
    assert (
        as_tuples(table_df.filter("key < 25")) == [("24", 24)]
        and table_df.count() == 100_000 - 24
    )
    assert store.read_beside("t", rows(("99999", 0))).count() == 10_000
    assert len(list(Path(store.path("t")).glob("_versions/*.json"))) == 2
    assert len(list(Path(store.path("t")).rglob("*.parquet"))) == 9 + 2 * 2


def test_file_count_stays_bounded_without_adaptive_execution(spark, store, configure):
    num_tasks, num_partitions = 8, 10
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": str(num_tasks),
        }
    )
    ids_df = spark.range(1_000, numPartitions=num_tasks)
    assert_same_rows(
        store.upsert("t", ids_df, ["id"], partitioning=f"id % {num_partitions}"), ids_df
    )
    assert (
        len(list(Path(store.path("t")).rglob("*.parquet"))) < num_partitions + num_tasks
    )


@pytest.mark.parametrize("gap", [1, 16_000_003, 2**54])
def test_consecutive_runs_share_partition_regardless_of_id_gap(spark, store, gap):
    runs_df = spark.range(256).select((F.col("id") * gap).alias("run_id"))
    with_outlier_df = runs_df.union(
        create_literal_df(spark, [(-(2**62),)], "run_id long")
    )
    stored_df = store.upsert(
        "t", runs_df, ["run_id"], partitioning=store.by_runs("t", with_outlier_df)
    )
    assert len({Path(file).parent for file in stored_df.inputFiles()}) == 4
    assert store.read_beside("t", runs_df.filter("run_id = 0")).count() == 64
    assert TableStore(spark, store.root).by_runs(
        "t", runs_df.limit(1)
    ) == store.partitioning("t")


@pytest.mark.parametrize("ids", [[], [None], [7, 7], [-(2**63), 2**63 - 1]])
def test_run_partitioning_handles_edge_case_ids(spark, store, ids):
    runs_df = create_literal_df(spark, [(run_id,) for run_id in ids], "run_id long")
    assert_same_rows(
        store.upsert(
            "t", runs_df, ["run_id"], partitioning=store.by_runs("t", runs_df)
        ),
        runs_df,
    )


def test_data_files_contain_only_current_rows_after_random_writes(spark, store, rows):
    rng, expected = random.Random(1), []
    for step in range(12):
        batch, deletes = (
            [(rng.choice([None, *"abcdefghij"]), step) for _ in range(size)]
            for size in (5, 2)
        )
        if step in (0, 7):
            store.append("t", rows(*batch))
        else:
            store.upsert("t", rows(*batch), ["key"], cleared=rows(*deletes))
            expected = [row for row in expected if row[0] not in dict(batch + deletes)]
        expected += batch
    assert_same_rows(spark.read.parquet(*store.read("t").inputFiles()), expected)


def test_interrupted_or_empty_upsert_leaves_table_unchanged(store, rows):
    initial_files = store.upsert(
        "wages", rows(("a", 1), ("b", 2)), ["key"]
    ).inputFiles()
    with stopping_at("wages"):
        store.upsert("wages", rows(("a", 3)), ["key"], cleared=rows(("b", 0)))
    mtimes_before = get_file_mtimes(store)
    assert store.upsert("wages", rows(), ["key"], cleared=rows()).isEmpty()
    assert (
        sorted(store.read("wages").inputFiles()) == sorted(initial_files)
        and get_file_mtimes(store) == mtimes_before
    )


def test_upsert_rejects_partitioning_by_non_key_column(store, rows):
    with pytest.raises(AnalysisException, match="value"):
        store.upsert("t", rows(("a", 1)), ["key"], partitioning="value")


def test_version_retention_is_configurable(store, rows, configure):
    configure({RETAINED_VERSIONS_SETTING: "3"})
    versions = [store.replace("t", rows(("a", value))) for value in range(5)]
    assert as_tuples(versions[2]) == [("a", 2)] and len(store.unused_folders("t")) == 2


def test_files_from_earlier_process_are_listed_as_unused_but_not_deleted(
    store, rows, monkeypatch
):
    earlier_df = store.replace("t", rows(("a", 0)))
    path = store.export_csv("t", earlier_df)
    monkeypatch.setattr(store_module, "_PROCESS", "later")
    for value in (1, 2, 3):
        assert store.export_csv("t", store.replace("t", rows(("a", value)))) == path
    assert as_tuples(earlier_df) == [("a", 0)] and as_tuples(
        store.read_csv_export("t")
    ) == [("a", 3)]
    assert len(store.unused_folders("exports/t")) == 1


def test_export_keeps_single_copy_at_stable_path_and_survives_crash(store, rows):
    export_dir = Path(store.path("exports/wages"))
    for value in (1, 2):
        assert store.export_csv("wages", rows(("a", value))) == str(
            export_dir / "current"
        )
    assert [file.parent.name for file in export_dir.rglob("*.csv")] == ["current"]
    with stopping_at("wages", after=1):
        store.export_csv("wages", rows(("a", 3)))
    assert read_export_lines(store, "wages") == ["key,value", "a,2"]
    with mock.patch.object(
        filesystem, "rename", side_effect=SimulatedCrash
    ), pytest.raises(SimulatedCrash):
        store.export_csv("wages", rows(("a", 4)))
    assert (
        read_export_lines(store, "wages") == ["key,value", "a,4"]
        and (export_dir / "current").exists()
    )
    store.export_csv("wages", rows(("a", 5)))
    assert [file.parent.name for file in export_dir.rglob("*.csv")] == ["current"]


@pytest.mark.parametrize("next_use", ["opening", "asking"])
def test_export_interrupted_between_renames_recovers_on_next_use(
    spark, store, rows, next_use
):
    current_dir = Path(store.export_csv("wages", rows(("a", 1))))
    original_rename = filesystem.rename

    def crash_on_second_rename(spark, path, new_path):
        if new_path == str(current_dir):
            raise SimulatedCrash
        original_rename(spark, path, new_path)

    with mock.patch.object(filesystem, "rename", crash_on_second_rename), pytest.raises(
        SimulatedCrash
    ):
        store.export_csv("wages", rows(("a", 2)))
    assert not current_dir.exists()
    if next_use == "opening":
        TableStore(spark, store.root)
    else:
        assert store.export_path("wages") == str(current_dir)
    assert [
        line
        for file in current_dir.glob("*.csv")
        for line in file.read_text().split()[1:]
    ] == ["a,2"]


def test_unused_folders_lists_superseded_directories(store, rows, configure):
    configure({RETAINED_VERSIONS_SETTING: "3"})
    old_files = store.replace("t", rows(("0", 1))).inputFiles()
    old_files += store.upsert(
        "t", rows(("1", 2), ("2", 2)), ["key"], partitioning="key"
    ).inputFiles()
    store.upsert("t", rows(("2", 3)), ["key"])
    superseded = {
        str(Path(file.removeprefix("file://")).parent)
        for file in {*old_files} - {*store.read("t").inputFiles()}
    }
    assert store.unused_folders("t") == sorted(superseded) and len(superseded) == 2


def test_append_rejects_schema_mismatch(store, rows):
    store.replace("t", rows(("a", 1)))
    with pytest.raises(ValueError, match="columns"):
        store.append("t", rows(("a", 1)).withColumn("value", F.lit("text")))


def test_csv_export_distinguishes_null_from_empty_string_and_overwrites_previous_export(
    spark, tables, store
):
    scraped_at = datetime(2025, 1, 2, 3, 4, 5, 6)
    data_dir = tables(job_listings=[(None, 1, "", ' a,"b"\\', None, scraped_at)])
    files.csv_export(spark, data_dir, store)
    assert files.csv_export(spark, data_dir, store).count() == 1
    assert read_export_lines(store, "job_listings") == [
        "region,salary_offer,job_title,source,page,scraped_at",
        ',1,""," a,""b""\\",,2025-01-02 03:04:05.000006',
    ]


def test_csv_scan_reports_malformed_handoff_files_and_reads_valid_ones(
    spark, tables, store
):
    # Synthetic inputs: a record with too many fields, an unclosed quote, null content and a valid file.
    contents = ["region\na,b", 'region\n"a', None, "region\nNorth"]
    handoffs = [
        (batch_id, "job_listings.csv", datetime(2025, 1, 1), text)
        for batch_id, text in enumerate(contents)
    ]
    assert as_tuples(
        files.csv_scan(spark, tables(handoff_files=handoffs), store).select("region")
    ) == [("North",)]
    assert_same_rows(
        store.read("reports/malformed_files").select("batch_id"), [(0,), (1,)]
    )


def test_json_records_round_trip(spark, data_dir):
    columns = ["region", "salary_offer", "source", "job_title"]
    records = as_tuples(files.json_records(spark, data_dir))
    offers = [
        tuple(getattr(offer, column) for column in columns)
        for offer in load(data_dir, "job_listings")
    ]
    assert_same_rows([record[:4] for record in records], offers)
    for *values, payload in records:
        assert list(json.loads(payload).items()) == list(zip(columns, values))
        assert len(payload.splitlines()) == 1


def test_materialize_writes_to_shared_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)
