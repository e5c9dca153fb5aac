"""Approximate aggregates from fixed-size sketches, which can be stored per month and merged later."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelens.frames import drop_nulls
from wagelens.functions.periods import month_label, month_start
from wagelens.operators.offers import SALARY_COLUMN
from wagelens.operators.wages import PERCENTILES

WHOLE_PERIOD = "all"

# These sizes give a KLL rank error of about 0.15% and an HLL count error of about 0.6%.
_KLL_SIZE = 2_000
_HLL_LOG2_REGISTERS = 15


def salary_sketches(offers: DataFrame) -> DataFrame:
    """Build a salary count and KLL quantile sketch for each region and month."""
    sketch = F.kll_sketch_agg_bigint(SALARY_COLUMN, _KLL_SIZE)
    return _build_monthly_sketches(drop_nulls(offers, "region", SALARY_COLUMN), sketch)


def estimate_salary_percentiles(sketches: DataFrame) -> DataFrame:
    """Estimate salary percentiles per region, by month and overall. Filter `sketches` to change the date range."""
    estimates = F.kll_sketch_get_quantile_bigint(
        "sketch", F.lit(list(PERCENTILES.values()))
    )
    return _merge_sketches_by_period(
        sketches, F.kll_merge_agg_bigint("sketch", _KLL_SIZE)
    ).select(
        "region",
        "period",
        "offers",
        *[
            estimates[index].cast("double").alias(name)
            for index, name in enumerate(PERCENTILES)
        ],
    )


def build_advert_sketches(offers: DataFrame) -> DataFrame:
    """Build an offer count and HLL sketch of distinct adverts for each region and month."""
    # xxhash64 skips nulls, so prefix each field with a null indicator.
    advert_hash = F.xxhash64(
        *[
            part
            for name in ("source", "job_title", SALARY_COLUMN)
            for part in (F.isnull(name), name)
        ]
    )
    return _build_monthly_sketches(
        drop_nulls(offers, "region"), F.hll_sketch_agg(advert_hash, _HLL_LOG2_REGISTERS)
    )


def estimate_distinct_adverts(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct advert count per region, by month and overall."""
    merged_sketches = _merge_sketches_by_period(sketches, F.hll_union_agg("sketch"))
    return merged_sketches.select(
        "region",
        "period",
        "offers",
        F.least(F.hll_sketch_estimate("sketch"), "offers").alias("adverts"),
    )


def find_frequent_titles(
    offers: DataFrame, min_share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Return every title with at least `min_share` of a portal's titled offers, and none below `min_share - error`.

    The count error is at most `error` as a fraction of the portal's offers. A frequent-items sketch with m counters
    bounds that fraction by 3.5 / m, so its size depends only on `error`, not on title cardinality.
    """
    threshold = min_share - error / 2
    num_counters = math.ceil(3.5 / (error / 2))
    top_k = math.ceil(1 / (min_share - error))
    top_titles = F.call_function(
        "approx_top_k", "job_title", F.lit(top_k), F.lit(num_counters)
    )
    return (
        drop_nulls(offers, "source", "job_title")
        .groupBy("source")
        .agg(F.count("*").alias("source_offers"), top_titles.alias("leaders"))
        .select(
            "source",
            "source_offers",
            F.inline("leaders").alias("job_title", "estimated_offers"),
        )
        .filter(F.col("estimated_offers") >= F.col("source_offers") * threshold)
        .select("source", "job_title", "source_offers", "estimated_offers")
    )


def _build_monthly_sketches(offers: DataFrame, sketch_agg: Column) -> DataFrame:
    return offers.groupBy("region", month_start("scraped_at").alias("month_start")).agg(
        F.count("*").alias("offers"), sketch_agg.alias("sketch")
    )


def _merge_sketches_by_period(sketches: DataFrame, merge_agg: Column) -> DataFrame:
    return (
        sketches.withColumn(
            "period",
            F.explode(F.array(month_label("month_start"), F.lit(WHOLE_PERIOD))),
        )
        .groupBy("region", "period")
        .agg(F.sum("offers").alias("offers"), merge_agg.alias("sketch"))
    )
