"""Validation, upserts and history for regional wage uploads, which may be late, duplicated or invalid."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelens.functions.numbers import MONEY_TYPE, nan_to_null, to_money
from wagelens.operators.constraints import REASON_COLUMN, overflows_type
from wagelens.operators.ordered import assign_blocks, with_window_columns


def get_rejected_uploads(uploads: DataFrame) -> DataFrame:
    """Return the deduplicated invalid uploads with their rejection `reason`."""
    return (
        uploads.withColumn(REASON_COLUMN, _rejection_reason())
        .filter(F.isnotnull(REASON_COLUMN))
        .distinct()
    )


def get_accepted_uploads(uploads: DataFrame) -> DataFrame:
    """Return the valid uploads, with `value` cast to the money column `avg_wage`. Null and NaN map to null."""
    accepted = uploads.filter(_rejection_reason().isNull())
    return accepted.select(
        "region", to_money(F.col("value")).alias("avg_wage"), "upload_id", "sent_at"
    )


def get_latest_uploads(uploads: DataFrame) -> DataFrame:
    """Return each region's latest accepted upload by `sent_at`, regardless of arrival order."""
    latest_upload = F.max(F.struct("sent_at", "upload_id", "avg_wage")).alias("newest")
    latest_by_region = (
        get_accepted_uploads(uploads).groupBy("region").agg(latest_upload)
    )
    return latest_by_region.select(
        "region", "newest.avg_wage", "newest.upload_id", "newest.sent_at"
    )


def get_initial_wages(wages: DataFrame) -> DataFrame:
    """Return the wage table before any uploads: each region's maximum official wage that fits the money type."""
    return wages.groupBy("region").agg(
        F.max(to_money(F.col("value"))).alias("avg_wage")
    )


def get_wage_upserts(target: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return the rows to upsert into `target`, ignoring uploads that are not newer than the region's current row."""
    current_versions = target.select(
        "region", F.struct("sent_at", "upload_id").alias("held")
    )
    return (
        get_latest_uploads(uploads)
        .join(current_versions, "region", "left")
        .filter(F.isnull("held") | (F.struct("sent_at", "upload_id") > F.col("held")))
        .withColumn(
            "upload_action", F.when(F.isnull("held"), "inserted").otherwise("updated")
        )
        .drop("held")
    )


def build_wage_history(uploads: DataFrame) -> DataFrame:
    """Build an SCD Type 2 wage history per region, with each numbered version valid until the next wage change."""
    latest_wage = F.max_by("avg_wage", "upload_id").alias("avg_wage")
    deduplicated = (
        get_accepted_uploads(uploads).groupBy("region", "sent_at").agg(latest_wage)
    )
    # Wrap the wage in a struct so that nulls can be carried forward and compared.
    wage_struct = F.struct("avg_wage")
    blocks = assign_blocks(deduplicated, ["region"], "sent_at")
    with_previous_wage = with_window_columns(
        blocks, ["region"], "sent_at", previous={"before": wage_struct}
    )
    versions = with_window_columns(
        with_previous_wage.filter(~wage_struct.eqNullSafe(F.col("before"))),
        ["region"],
        "sent_at",
        sum_before={"earlier_versions": F.lit(1)},
        following={"valid_to": F.col("sent_at")},
    )
    return versions.select(
        "region",
        (F.col("earlier_versions") + 1).alias("version"),
        "avg_wage",
        F.col("sent_at").alias("valid_from"),
        "valid_to",
    )


def _rejection_reason() -> Column:
    is_overflow = overflows_type(nan_to_null("value"), MONEY_TYPE)
    return F.when(F.isnull("region"), "missing_region").when(
        is_overflow, "value_does_not_fit"
    )
