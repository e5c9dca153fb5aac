"""Test lookup joins on a heavily skewed join key."""

from pyspark.sql import functions as F

from tests.support import as_tuples, assert_same_rows
from wagelens.llm.skew import skew_aware_lookup_join
from wagelens.session import materialize


def test_joins_hot_cold_and_missing_keys_with_balanced_partitions(
    spark, like_a_cluster
):
    skewed_df = spark.range(8_000).withColumn("key", F.least("id", F.lit(100)))
    lookup_df = materialize(
        skewed_df.filter("key > 0")
        .groupBy("key")
        .count()
        .selectExpr("key", "-key AS value", "count")
    )
    joined_df = skew_aware_lookup_join(skewed_df, lookup_df, hot_keys=10)
    assert_same_rows(
        joined_df, [(n, min(n, 100), -min(n, 100) or None) for n in range(8_000)]
    )
    partition_sizes = [
        size
        for _, size in as_tuples(
            joined_df.groupBy(F.spark_partition_id()).agg(F.count("value"))
        )
    ]
    assert len(partition_sizes) == 8 and max(partition_sizes) < 1_500
