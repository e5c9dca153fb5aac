"""Snapshot diffs of mean offers per region and portal, treating each run as a full refresh."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelens.functions.numbers import exact_mean_money
from wagelens.operators.offers import SALARY_COLUMN
from wagelens.operators.ordered import BLOCK_COLUMN, assign_blocks, with_window_columns

SNAPSHOT_KEY = ["run_id", "region", "source"]
_METRIC_COLUMNS = ["offers", "avg_offer"]


def compute_run_means(offers: DataFrame) -> DataFrame:
    """Compute the `offers` count and exactly rounded `avg_offer` per run, region and portal."""
    mean = exact_mean_money(F.sum(SALARY_COLUMN), F.count(SALARY_COLUMN))
    return offers.groupBy(SNAPSHOT_KEY).agg(
        F.count(SALARY_COLUMN).alias("offers"), mean.alias("avg_offer")
    )


def diff_run_means(run_means: DataFrame) -> DataFrame:
    """Return the rows `inserted`, `updated` or `deleted` by each run, with their old and new values.

    Takes the stored output of `compute_run_means`. Each run's rows are shifted to the next non-empty run,
    so a single full outer join compares all runs.
    """
    runs = assign_blocks(run_means.select("run_id").distinct(), [], "run_id")
    next_runs = (
        with_window_columns(runs, [], "run_id", following={"next_run": F.col("run_id")})
        .drop(BLOCK_COLUMN)
        .dropna()
    )
    old_cols = [f"old_{name}" for name in _METRIC_COLUMNS]
    previous_means = (
        run_means.join(next_runs, "run_id")
        .select("next_run", *SNAPSHOT_KEY[1:], *_METRIC_COLUMNS)
        .toDF(*SNAPSHOT_KEY, *old_cols)
    )
    change_type = (
        F.when(F.isnull("old_offers"), "inserted")
        .when(F.isnull("offers"), "deleted")
        .otherwise("updated")
    )
    return (
        previous_means.join(run_means, SNAPSHOT_KEY, "full")
        .filter("NOT (old_offers <=> offers AND old_avg_offer <=> avg_offer)")
        .select(*SNAPSHOT_KEY, change_type.alias("change"), *old_cols, *_METRIC_COLUMNS)
    )
