"""Regional mean salaries adjusted for job title mix and crawl sampling bias."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagelens.frames import drop_nulls
from wagelens.functions.periods import quarter_start
from wagelens.operators.offers import (
    SALARY_COLUMN,
    filter_known_regions,
    compute_salary_sums,
)
from wagelens.session import materialize


def decompose_pay_gap(offers: DataFrame) -> DataFrame:
    """Decompose each region's difference from the overall mean offer into a title mix effect and a pay effect."""
    cells = compute_salary_sums(
        drop_nulls(offers, "region", "job_title", SALARY_COLUMN), "job_title", "region"
    )
    # Each window partition has one row per region, regardless of how many offers the title has.
    title_window = Window.partitionBy("job_title")
    region_stats = materialize(
        cells.withColumn(
            "level",
            F.sum("salary_sum").over(title_window) / F.sum("offers").over(title_window),
        )
        .groupBy("region")
        .agg(
            F.sum("offers").alias("offers"),
            F.sum("salary_sum").alias("salary_sum"),
            (F.sum(F.col("level") * F.col("offers")) / F.sum("offers")).alias(
                "expected_offer"
            ),
        )
    )
    overall_mean = region_stats.agg(F.sum("salary_sum") / F.sum("offers")).scalar()
    region_mean = F.col("salary_sum") / F.col("offers")
    expected_mean = F.col("expected_offer")
    return region_stats.select(
        "region",
        "offers",
        region_mean.alias("avg_offer"),
        expected_mean,
        (expected_mean - overall_mean).alias("mix_effect"),
        (region_mean - expected_mean).alias("pay_effect"),
    )


def compute_raked_offer_means(offers: DataFrame, num_iterations: int = 20) -> DataFrame:
    """Compute each known region's mean offer after raking to the overall portal and quarter distributions.

    Offers with the same region, portal and quarter share a weight, so raking (iterative proportional fitting) runs on
    one row per such cell. Regions are independent, so all iterations share one shuffle.
    """
    valid_offers = drop_nulls(
        filter_known_regions(offers), "source", SALARY_COLUMN
    ).withColumn("quarter", quarter_start("scraped_at"))
    cells = materialize(
        compute_salary_sums(valid_offers, "region", "source", "quarter")
    )
    margins = ("source", "quarter")
    raked = cells
    for margin in margins:
        # The results are invariant to the scale of the weights, so targets can be counts rather than shares.
        raked = raked.join(
            cells.groupBy(margin).agg(F.sum("offers").alias(f"{margin}_target")), margin
        )
    raked = raked.repartition("region").withColumn(
        "mass", F.col("offers").cast("double")
    )
    cell_weight = F.col("mass")
    updates = [
        cell_weight
        * F.col(f"{margin}_target")
        / F.sum(cell_weight).over(Window.partitionBy("region", margin))
        for margin in margins
    ]
    for update in updates * num_iterations:
        raked = raked.withColumn("mass", update)
    offer_weight = cell_weight / F.col("offers")
    return raked.groupBy("region").agg(
        F.sum("offers").alias("offers"),
        (F.sum("salary_sum") / F.sum("offers")).alias("avg_offer"),
        (F.sum(offer_weight * F.col("salary_sum")) / F.sum(cell_weight)).alias(
            "weighted_offer"
        ),
        (F.sum(cell_weight) ** 2 / F.sum(offer_weight * cell_weight)).alias(
            "effective_offers"
        ),
    )
