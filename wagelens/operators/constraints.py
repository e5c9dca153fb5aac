"""Validate and conform rows to a serving table. Parquet enforces no constraints, so they are checked before each write."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelens.functions.numbers import nan_to_null
from wagelens.functions.periods import load_time
from wagelens.sources.serving import ServingTable

REASON_COLUMN = "reason"
_AUDIT_TIMESTAMP_COLUMNS = ("created_at", "updated_at")


def overflows_type(value: Column, data_type: str) -> Column:
    """Check whether a non-null value becomes null when cast to `data_type`, e.g. an infinite or out-of-range amount."""
    return value.isNotNull() & value.try_cast(data_type).isNull()


def with_rejection_reason(df: DataFrame, table: ServingTable) -> DataFrame:
    """Add `reason`: the first table constraint that the row violates, such as `missing_region`, or null if valid."""
    source_types = dict(df.dtypes)
    violations = {
        f"missing_{name}": F.isnull(name) if name in source_types else F.lit(True)
        for name in table.required
    }
    for name, data_type in table.columns.items():
        if source_types.get(name, data_type) != data_type:
            value = (
                nan_to_null(name)
                if source_types[name] in ("float", "double")
                else F.col(name)
            )
            violations[f"{name}_does_not_fit"] = overflows_type(value, data_type)
    reasons = [F.when(condition, reason) for reason, condition in violations.items()]
    return df.withColumn(
        REASON_COLUMN, F.coalesce(*reasons, F.lit(None).cast("string"))
    )


def conform_to_schema(df: DataFrame, table: ServingTable) -> DataFrame:
    """Select and cast to the table's schema. Missing columns become null; audit timestamps default to the load time."""
    now = load_time()

    def resolve_column(name: str) -> Column:
        source_value = F.col(name) if name in df.columns else F.lit(None)
        return (
            F.coalesce(source_value, now)
            if name in _AUDIT_TIMESTAMP_COLUMNS
            else source_value
        )

    return df.select(
        *[
            resolve_column(name).try_cast(data_type).alias(name)
            for name, data_type in table.columns.items()
        ]
    )


def split_valid(df: DataFrame, table: ServingTable) -> tuple[DataFrame, DataFrame]:
    """Return the valid rows conformed to the table's schema, and the rejected rows unchanged with their `reason`."""
    validated = with_rejection_reason(df, table)
    return conform_to_schema(
        validated.filter(F.isnull(REASON_COLUMN)), table
    ), validated.filter(F.isnotnull(REASON_COLUMN))


def preserve_created_at(
    updates: DataFrame, existing: DataFrame, table: ServingTable
) -> DataFrame:
    """Carry over `created_at` from the existing rows, so an upsert preserves when each key was first published."""
    return updates.drop("created_at").join(
        existing.select(*table.key, "created_at"), list(table.key), "left"
    )


def count_violations(
    df: DataFrame, rules: Mapping[str, Column], unique_column: str | None = None
) -> DataFrame:
    """Return one row per rule with `checked_rows` and `violations`, computed in a single pass over `df`.

    `rules` maps each rule name to its violation condition. `unique_column` adds the rule `<column>_unique`, which
    is violated by every row whose non-null value occurs more than once.
    """
    counts = df.groupBy(*([unique_column] if unique_column else [])).agg(
        F.count("*").alias("checked_rows"),
        *[F.count_if(is_violated).alias(rule) for rule, is_violated in rules.items()],
    )
    rule_names = list(rules)
    if unique_column:
        rule_names.append(f"{unique_column}_unique")
        duplicate_count = F.when(
            F.isnotnull(unique_column) & (F.col("checked_rows") > 1),
            F.col("checked_rows"),
        )
        counts = counts.withColumn(rule_names[-1], duplicate_count).agg(
            *[
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in ["checked_rows", *rule_names]
            ]
        )
    return counts.unpivot("checked_rows", rule_names, "rule", "violations").select(
        "rule", "checked_rows", "violations"
    )
