"""Joins and aggregations that keep partitions balanced when keys are skewed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelens.frames import lookup_join
from wagelens.session import materialize


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, num_salts: int = 1024
) -> DataFrame:
    """Left-join `df` to `lookup_df`, which has one row per `key`, salting hot keys across `num_salts` tasks.

    A lookup row is replicated only for the salts its key occurs with, so rare keys are not replicated.
    """
    salted_df = df.withColumn(
        "_salt", F.pmod(F.xxhash64(*df.columns), F.lit(num_salts))
    )
    replicated_df = salted_df.select(key, "_salt").distinct().join(lookup_df, key)
    return salted_df.join(replicated_df, [key, "_salt"], "left").drop("_salt")


def skew_aware_lookup_join(
    df: DataFrame, lookup_df: DataFrame, hot_keys: int = 100_000
) -> DataFrame:
    """Left-join `df` to a materialized `lookup_df` of (key, non-null value, maximum row count for the key).

    Keys with more than 1 / `hot_keys` of the total count are broadcast; there can be at most `hot_keys` of them. Their
    rows pass through the cold-key join with a salt that never matches, so `df` is shuffled at most once, without skew.
    """
    key, value, weight = lookup_df.columns
    is_hot = F.col(weight) > (lookup_df.agg(F.sum(weight)).first()[0] or 0) // hot_keys
    cold_df = lookup_df.select(key, value, is_hot.cast("long").alias("_salt")).filter(
        ~is_hot
    )
    return (
        df.join(
            F.broadcast(
                lookup_df.filter(is_hot).select(key, F.col(value).alias("_hot"))
            ),
            key,
            "left",
        )
        .withColumn(
            "_salt", F.when(F.isnull("_hot"), 0).otherwise(F.xxhash64(*df.columns))
        )
        .join(cold_df, [key, "_salt"], "left")
        .select(*df.columns, F.coalesce("_hot", value).alias(value))
    )


def split_into_tiles(members_df: DataFrame, tile_size: int) -> DataFrame:
    """Group distinct (`bucket`, `member`) rows into tiles of up to roughly `tile_size` members.

    Returns `bucket`, its tile count (`tiles`), the `tile` index and its `members`. Large buckets are hash-partitioned
    into as many tiles as needed, so no member is dropped and list sizes do not grow with the input.
    """
    tile_counts_df = members_df.groupBy("bucket").agg(
        F.ceil(F.count("*") / tile_size).cast("int").alias("tiles")
    )
    return (
        lookup_join(
            members_df,
            materialize(tile_counts_df.filter(F.col("tiles") > 1)),
            "bucket",
            "left",
        )
        .fillna({"tiles": 1})
        .groupBy(
            "bucket", "tiles", F.pmod(F.hash("member"), F.col("tiles")).alias("tile")
        )
        .agg(F.collect_list("member").alias("members"))
    )


def drop_singleton_buckets(tiles_df: DataFrame) -> DataFrame:
    """Keep only the tiles of buckets with more than one member."""
    return tiles_df.filter((F.col("tiles") > 1) | (F.size("members") > 1))


def build_self_matches(tiles_df: DataFrame) -> DataFrame:
    """Pair each bucket with itself, in the schema that `build_tile_pairs` expects."""
    buckets_df = tiles_df.select("bucket", "tiles").distinct()
    return buckets_df.select(
        *[
            F.col(name).alias(f"{name}_{side}")
            for side in "ab"
            for name in buckets_df.columns
        ]
    )


def build_tile_pairs(matches_df: DataFrame, tiles_df: DataFrame) -> DataFrame:
    """Return the `members_a` and `members_b` lists to compare for each pair of matching buckets.

    `matches_df` has columns `bucket_a`, `tiles_a`, `bucket_b` and `tiles_b`. The tile is part of the join key, which
    distributes a large bucket's comparisons across the cluster.
    """
    for side in "ab":
        join_keys = [f"bucket_{side}", f"tile_{side}"]
        members_df = tiles_df.select("bucket", "tile", "members").toDF(
            *join_keys, f"members_{side}"
        )
        tile_indices = F.sequence(F.lit(0), F.col(f"tiles_{side}") - 1)
        matches_df = matches_df.withColumn(
            f"tile_{side}", F.explode(tile_indices)
        ).join(members_df, join_keys)
    return matches_df.select("members_a", "members_b")
