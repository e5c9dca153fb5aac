"""Reconstruct the pay gap comparison as of each past run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelens.frames import drop_nulls, union_all
from wagelens.operators.gap import pay_gap
from wagelens.operators.offers import compute_mean_offers
from wagelens.operators.ordered import assign_blocks, with_window_columns
from wagelens.operators.wages import latest_wage
from wagelens.session import run_concurrently, materialize


def comparison_history(
    runs: DataFrame, offers: DataFrame, wage_series: DataFrame
) -> DataFrame:
    """Compute each region's pay gap as of every `run_id` in `runs`, from the `offers` and `wage_series` loaded per run.

    If a run loaded no offers or no wage series, that input is forward-filled from the last run that did.
    """
    mean_offers, baselines = run_concurrently(
        runs.sparkSession,
        lambda: materialize(compute_mean_offers(offers, "run_id", "region")),
        lambda: materialize(
            wage_series.groupBy("run_id").agg(
                latest_wage(numeric_periods=True).alias("avg_wage")
            )
        ),
    )
    run_id = F.col("run_id")
    loads = union_all(
        [
            runs.select(run_id),
            mean_offers.select(run_id, run_id.alias("offers_run")),
            baselines.select(run_id, run_id.alias("baseline_run"), "avg_wage"),
        ]
    )
    fill_cols = ("offers_run", "baseline_run", "avg_wage")
    timeline = with_window_columns(
        assign_blocks(
            loads.groupBy(run_id).agg(*[F.max(name).alias(name) for name in fill_cols]),
            [],
            "run_id",
        ),
        [],
        "run_id",
        previous={f"last_{name}": F.col(name) for name in fill_cols},
    )
    forward_filled = timeline.select(
        run_id,
        F.coalesce("offers_run", "last_offers_run").alias("offers_run_id"),
        F.coalesce("baseline_run", "last_baseline_run").alias("baseline_run_id"),
        F.coalesce("avg_wage", "last_avg_wage").alias("avg_wage"),
    )
    return (
        drop_nulls(forward_filled, "offers_run_id")
        .join(mean_offers.withColumnRenamed("run_id", "offers_run_id"), "offers_run_id")
        .select(
            "run_id",
            "region",
            "offers_run_id",
            "baseline_run_id",
            "offers",
            "avg_offer",
            "avg_wage",
            pay_gap().alias("pay_gap"),
        )
    )
