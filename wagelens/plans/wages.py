"""Reports on the stored official statistics."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelens.frames import create_literal_df
from wagelens.operators import wages
from wagelens.session import run_concurrently, materialize
from wagelens.sources.store import MissingTableError, TableStore
from wagelens.sources.tables import read_table, table_path

log = logging.getLogger(__name__)

WAGE_VIEW = "avg_wages_by_region"

_REPORTED_TABLES = ["wage_structure", "wages_by_region", "wages_timeseries"]
_REPORT_SCHEMA = (
    "section string, position int, label string, value double, diff_from_avg double"
)


def create_wage_view(
    spark: SparkSession, data_dir: str, *, from_store: str | None = None
) -> DataFrame:
    """Create and return the SQL view `avg_wages_by_region`, sorted by wage in descending order.

    If `from_store` is set, the view reads the wages from that store's latest refresh.
    """
    if not from_store:
        published_df = wages.filter_published_wages(
            read_table(spark, data_dir, "wages_by_region")
        )
        published_df.orderBy(F.desc("avg_wage"), "region").createOrReplaceTempView(
            WAGE_VIEW
        )
    elif not register_wage_view(TableStore(spark, from_store)):
        raise MissingTableError(f"{from_store} holds no regional wages")
    return spark.table(WAGE_VIEW)


def export_wage_view(wages_by_region: DataFrame, store: TableStore) -> None:
    """Export `avg_wages_by_region` as Parquet to a fixed path in the store."""
    store.export(
        WAGE_VIEW,
        wages.filter_published_wages(wages_by_region),
        lambda df, path: df.write.parquet(path),
    )


def register_wage_view(store: TableStore) -> bool:
    """Register the store's `avg_wages_by_region` export as a temporary view. Return False if it is missing.

    Queries against the view always read the latest refresh.
    """
    if not store.exists(f"exports/{WAGE_VIEW}"):
        return False
    path = store.export_path(WAGE_VIEW).replace("`", "``")
    store.spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW {WAGE_VIEW} AS "
        f"SELECT region, avg_wage FROM parquet.`{path}` ORDER BY avg_wage DESC, region"
    )
    return True


def latest_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest national wage, the baseline for comparing offers."""
    return wages.get_latest_baseline(read_table(spark, data_dir, "wages_timeseries"))


def top_wage_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten highest official wages and their difference from the mean."""
    return wages.get_top_wage_regions(read_table(spark, data_dir, "wages_by_region"))


def series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, minimum, maximum and mean of the national wage time series."""
    return wages.summarize_series(read_table(spark, data_dir, "wages_timeseries"))


def structure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records and regions in the wage structure table, if it has the two expected columns."""
    return wages.profile_wage_structure(
        spark.read.parquet(table_path(data_dir, "wage_structure"))
    )


def wage_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and the 90th percentile of the official regional wages."""
    return wages.compute_wage_percentiles(
        read_table(spark, data_dir, "wages_by_region")
    )


def wage_rank(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Rank all official wages, with their difference from the mean, and export the ranking."""
    store = store or TableStore(spark)
    ranked_df = materialize(
        wages.rank_wages(read_table(spark, data_dir, "wages_by_region"))
    )
    store.export_csv(
        "csu_regional_summary",
        ranked_df.drop("diff_from_avg").orderBy("rank", "region"),
    )
    return ranked_df


def statistics_report(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Report row counts, the highest wages, the national time series and the wage structure in one DataFrame.

    Also writes the percentile report and exports the ranking. Each part runs as a separate Spark action that
    collects at most ten rows to the driver. If a part's table is missing, corrupt or has an unexpected schema, the
    error is recorded in the `statistics_problems` report and the other parts continue.
    """
    store = store or TableStore(spark)

    def collect_row_count(position: int, name: str) -> list[tuple]:
        return [
            ("tables", position, name, read_table(spark, data_dir, name).count(), None)
        ]

    def collect_top_wages() -> list[tuple]:
        return [
            ("top_wages", *row) for row in top_wage_regions(spark, data_dir).collect()
        ]

    def collect_summary(
        section: str, job: Callable[[SparkSession, str], DataFrame]
    ) -> list[tuple]:
        metrics = job(spark, data_dir).first().asDict().items()
        return [
            (section, position, label, value, None)
            for position, (label, value) in enumerate(metrics, 1)
        ]

    sections = {
        **{
            f"size of {name}": partial(collect_row_count, position, name)
            for position, name in enumerate(_REPORTED_TABLES, 1)
        },
        "top_wages": collect_top_wages,
        "series": partial(collect_summary, "series", series_summary),
        "structure": partial(collect_summary, "structure", structure_profile),
    }
    side_outputs = {
        "percentiles": lambda: store.report(
            "wage_percentiles", wage_percentiles(spark, data_dir)
        ),
        "ranking": lambda: wage_rank(spark, data_dir, store),
    }
    results, errors = _run_report_parts(spark, sections | side_outputs)
    store.report(
        "statistics_problems",
        create_literal_df(spark, sorted(errors.items()), "part string, problem string"),
    )
    return create_literal_df(
        spark,
        [row for part in sections for row in results.get(part, [])],
        _REPORT_SCHEMA,
    )


def _run_report_parts(
    spark: SparkSession, parts: dict[str, Callable]
) -> tuple[dict, dict[str, str]]:
    """Run the report parts concurrently and return their results and error messages, keyed by part name."""
    results, errors = {}, {}

    def run_part(name: str) -> None:
        try:
            results[name] = parts[name]()
        except Exception as error:
            log.warning("The statistics report goes without %s: %s", name, error)
            errors[name] = str(error)

    run_concurrently(spark, *[partial(run_part, name) for name in parts])
    return results, errors
