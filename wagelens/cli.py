"""Command-line interface: `wagelens JOB --data FOLDER [--store FOLDER]`."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from wagelens.catalog import Job, discover_jobs
from wagelens.session import SHARED_DIR_SETTING, build_session, cleanup_scratch_dir
from wagelens.sources import filesystem
from wagelens.sources.csv_files import write_csv
from wagelens.sources.jdbc import JdbcServingStore
from wagelens.sources.store import TableStore


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job in its own Spark session, then clean up its intermediate results."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wagelens").setLevel(logging.INFO)
    spark = build_session(
        args.master, {SHARED_DIR_SETTING: args.scratch} if args.scratch else {}
    )
    try:
        run(spark, args)
    finally:
        cleanup_scratch_dir(spark)
        spark.stop()


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the job selected by `args`, then write or show its result."""
    if not filesystem.exists(spark, args.data):
        # Fail fast: a refresh would treat a mistyped path as two failed loads and continue.
        raise SystemExit(f"wagelens: there is no input folder {args.data}")
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(args.job)
    }
    if "store" in args:
        options["store"] = TableStore(spark, args.store)
    if getattr(args, "jdbc", None):
        options["serving"] = JdbcServingStore(
            spark, **json.loads(args.jdbc.read_text(encoding="utf-8"))
        )
    result_df = args.job(spark, args.data, **options)
    if args.output_csv:
        write_csv(result_df, args.output_csv)
    elif args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=False)
    return result_df


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. A job's keyword-only parameters become its options."""
    parser = argparse.ArgumentParser(
        prog="wagelens", description="Compare advertised salaries with official wages."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        command = subparsers.add_parser(
            name,
            help=description.split("\n")[0].replace("%", "%%"),
            description=description,
        )
        command.set_defaults(job=job)
        command.add_argument("--data", required=True, help="folder of the input tables")
        parameters = inspect.signature(job).parameters
        if "store" in parameters:
            command.add_argument(
                "--store",
                required=True,
                help="folder of the tables and exports that the job keeps",
            )
        if "serving" in parameters:
            command.add_argument(
                "--jdbc",
                type=Path,
                help="JSON file with a serving database's url and properties",
            )
        for option in _get_job_options(job):
            option_type = str if option.default is None else type(option.default)
            command.add_argument(
                f"--{option.name.replace('_', '-')}",
                type=option_type,
                default=option.default,
            )
        output_group = command.add_mutually_exclusive_group()
        output_group.add_argument(
            "--output", help="new folder for the result as Parquet"
        )
        output_group.add_argument(
            "--output-csv", help="new folder for the result as CSV"
        )
        output_group.add_argument(
            "--rows", type=int, default=50, help="how many rows of the result to show"
        )
        command.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        command.add_argument(
            "--scratch", help=f"shared folder to use as {SHARED_DIR_SETTING}"
        )
    return parser


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    return [
        option
        for option in inspect.signature(job).parameters.values()
        if option.kind is option.KEYWORD_ONLY
    ]
