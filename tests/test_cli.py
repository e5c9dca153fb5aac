"""Test the command-line interface."""

import json
import subprocess
import sys
from pathlib import Path

import pytest

from wagelens import cli
from wagelens.catalog import discover_jobs
from wagelens.sources.jdbc import JdbcServingStore
from wagelens.sources.serving import WAGES_COMPARISON


def test_every_job_is_listed_in_help_and_has_docstring():
    help_text = cli.build_parser().format_help()
    assert all(
        name in help_text and job.__doc__ for name, job in discover_jobs().items()
    )


def test_passes_options_to_job(spark, small_dir, tmp_path):
    arguments = [
        "workbook_scan",
        "--data",
        small_dir,
        "--header-row",
        "4",
        "--output",
        str(tmp_path / "cells"),
    ]
    cli.run(spark, cli.build_parser().parse_args(arguments))
    assert (
        not spark.read.parquet(str(tmp_path / "cells"))
        .filter("column_name = 'Kraj'")
        .isEmpty()
    )


def test_jdbc_option_configures_serving_database(spark, small_dir, tmp_path):
    url = "jdbc:derby:memory:command_line;create=true"
    config_path = tmp_path / "database.json"
    config_path.write_text(json.dumps({"url": url}))
    options = [
        "--data",
        small_dir,
        "--store",
        str(tmp_path / "store"),
        "--jdbc",
        str(config_path),
    ]
    cli.run(
        spark,
        cli.build_parser().parse_args(
            ["publish_comparison", *options, "--output-csv", str(tmp_path / "result")]
        ),
    )
    published_count = JdbcServingStore(spark, url).read(WAGES_COMPARISON).count()
    assert (
        spark.read.csv(str(tmp_path / "result"), header=True).count()
        == published_count
        > 0
    )
    assert not (tmp_path / "store" / "serving").exists()


def test_missing_input_dir_exits_with_error(spark, tmp_path):
    arguments = [
        "full_refresh",
        "--data",
        str(tmp_path / "typo"),
        "--store",
        str(tmp_path / "store"),
    ]
    with pytest.raises(SystemExit, match="no input folder"):
        cli.run(spark, cli.build_parser().parse_args(arguments))


def test_run_preserves_store_and_cleans_up_only_its_own_scratch_files(
    small_dir, tmp_path
):
    scratch_dir = tmp_path / "scratch"
    store_dir = tmp_path / "store"
    scratch_dir.mkdir()
    (scratch_dir / "someone else's").write_text("kept")
    options = [
        "--data",
        small_dir,
        "--store",
        store_dir,
        "--scratch",
        scratch_dir,
        "--master",
        "local[2]",
    ]
    result = subprocess.run(
        [sys.executable, "-m", "wagelens", "regional_pay_gap", *options],
        cwd=Path(cli.__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert result.returncode == 0, result.stderr
    assert "pay_gap" in result.stdout
    assert list(store_dir.glob("exports/regional_comparison/*/*.csv"))
    assert [path.name for path in scratch_dir.rglob("*") if path.is_file()] == [
        "someone else's"
    ]
