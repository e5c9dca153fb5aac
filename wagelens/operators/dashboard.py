"""KPIs and chart data for a national or regional wage comparison."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelens.functions.numbers import truncate_to_int


def compute_kpis(comparison: DataFrame) -> DataFrame:
    """Return one row with totals, unweighted means and the minimum and maximum official wage, in whole CZK."""
    wage = F.col("avg_wage")

    def first_region_by(sort_key: Column) -> Column:
        display_order = F.struct(
            sort_key, F.isnull("pay_gap"), -F.col("pay_gap"), "region"
        )
        return F.min(F.when(wage.isNotNull(), display_order))["region"]

    return comparison.agg(
        F.count("*").alias("regions"),
        F.coalesce(F.sum("offers"), F.lit(0)).alias("total_offers"),
        truncate_to_int(F.avg(wage)).alias("mean_wage"),
        truncate_to_int(F.avg("pay_gap")).alias("mean_gap"),
        truncate_to_int(F.min(wage)).alias("min_wage"),
        first_region_by(wage).alias("min_wage_region"),
        truncate_to_int(F.max(wage)).alias("max_wage"),
        first_region_by(-wage).alias("max_wage_region"),
    )


def build_wage_vs_offer_bars(comparison: DataFrame) -> DataFrame:
    """Unpivot each comparison row into two rows: its official wage and its mean offer."""
    return comparison.unpivot("region", ["avg_wage", "avg_offer"], "measure", "amount")


def build_gap_scatter_points(comparison: DataFrame) -> DataFrame:
    """Return one scatter point per row: wage against offer, coloured by pay gap and sized by offer count."""
    return comparison.select("region", "avg_wage", "avg_offer", "pay_gap", "offers")
