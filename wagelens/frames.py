"""General-purpose DataFrame helpers."""

import math
import operator
from collections.abc import Iterable
from functools import reduce
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_MAX_BROADCAST_ROWS = 100_000
_SALT_BUCKETS = 1024
_ROWS_PER_TASK = 500_000
_MAX_ROWS_PER_TASK = 4_000_000
# By default, Spark writes shuffle output straight to disk up to this many partitions. Above it, each task sorts first.
_STREAMING_PARTITIONS = 200


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame. Using Arrow embeds the rows in the plan, so reading them starts no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def drop_nulls(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, this filter is pushed down to the Parquet scan."""
    return rows.where(
        reduce(operator.and_, [F.isnotnull(column) for column in columns])
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def semi_join(rows: DataFrame, other: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the rows whose keys occur in `other`, using null-safe equality."""
    return _null_safe_join(rows, other, keys, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the rows whose keys do not occur in `other`, using null-safe equality."""
    return _null_safe_join(rows, other, keys, "left_anti")


def _null_safe_join(
    rows: DataFrame, other: DataFrame, keys: list[str], how: str
) -> DataFrame:
    join_keys_df = other.select(
        *[F.col(key).alias(f"wanted_{key}") for key in keys]
    ).distinct()
    return rows.join(
        join_keys_df,
        [F.col(key).eqNullSafe(F.col(f"wanted_{key}")) for key in keys],
        how,
    )


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join `rows` to a materialized lookup table with one narrow row per `key`, handling key skew.

    A small lookup table is broadcast unless the session disables broadcast joins. Otherwise the join key is salted,
    and each lookup row is replicated only to the salt buckets where its key occurs. The join is null-safe.
    """
    broadcast_enabled = (
        rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold") != "-1"
    )
    should_broadcast = broadcast_enabled and lookup_df.count() <= _MAX_BROADCAST_ROWS
    salt = (
        F.lit(0)
        if should_broadcast
        else F.pmod(F.xxhash64(*rows.columns), F.lit(_SALT_BUCKETS))
    )
    salted_key = F.struct(key, salt.alias("salt"))
    salted_df = rows.withColumn("_slot", salted_key)
    if should_broadcast:
        salted_lookup_df = F.broadcast(lookup_df.withColumn("_slot", salted_key))
    else:
        salted_lookup_df = (
            salted_df.select("_slot")
            .distinct()
            .join(lookup_df, F.col("_slot")[key].eqNullSafe(F.col(key)))
        )
    return salted_df.join(salted_lookup_df.drop(key), "_slot", how).drop("_slot")


def repartition_by_keys(
    rows: DataFrame, *keys: Column | str, growth: int = 1
) -> DataFrame:
    """Repartition `rows` by `keys` into enough partitions for each task to aggregate in memory.

    Spark sizes tasks by compressed bytes, which is too coarse for a high-cardinality aggregation, or one that first
    explodes each row into `growth` rows. This triggers a count, so the input should be cheap to read.
    """
    estimated_rows = rows.count() * growth
    target_partitions = min(
        math.ceil(estimated_rows / _ROWS_PER_TASK), _STREAMING_PARTITIONS
    )
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        max(
            target_partitions,
            math.ceil(estimated_rows / _MAX_ROWS_PER_TASK),
            parallelism,
        ),
        *keys,
    )


def with_columns_evaluated_once(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    Catalyst inlines a projected expression into the filters and lambdas that use it, so a file would be
    parsed again for every reference. Wrapping the expressions in a generator acts as an optimization barrier.
    """
    values = F.struct(*[column.alias(name) for name, column in columns.items()])
    return rows.select("*", F.inline(F.array(values)))


def build_range_predicates(
    column: str, first: int, last: int, num_ranges: int
) -> list[Column]:
    """Split [`first`, `last`] into `num_ranges` ascending range predicates that push down to the Parquet scan."""
    bounds = [
        first + (last - first + 1) * i // num_ranges for i in range(num_ranges + 1)
    ]
    return [
        F.col(column).between(start, end - 1) if start < end else F.lit(False)
        for start, end in pairwise(bounds)
    ]
