"""Tests for the general-purpose DataFrame helpers."""

import pytest
from pyspark.sql import functions as F

from tests.support import CLUSTER_LIKE_CONF, as_tuples, assert_same_rows
from wagelens.frames import build_range_predicates, create_literal_df, lookup_join


@pytest.mark.parametrize(
    "settings", [{}, CLUSTER_LIKE_CONF], ids=["broadcast", "salted"]
)
def test_lookup_join_preserves_duplicates_and_matches_null_keys(
    spark, configure, settings
):
    configure(settings)
    df = create_literal_df(
        spark, [("a", 1), ("a", 1), (None, 2), ("b", 3)], "key string, value int"
    )
    lookup_df = create_literal_df(
        spark, [("a", "x"), (None, "y"), ("c", "z")], "key string, found string"
    )
    matched = [("a", 1, "x"), ("a", 1, "x"), (None, 2, "y")]
    assert_same_rows(lookup_join(df, lookup_df, "key"), matched)
    assert_same_rows(
        lookup_join(df, lookup_df, "key", "left"), [*matched, ("b", 3, None)]
    )


def test_lookup_join_spreads_skewed_key_across_partitions(spark, like_a_cluster):
    df = spark.range(8_000).withColumn("key", F.lit("hot"))
    joined_df = lookup_join(
        df, create_literal_df(spark, [("hot", 1)], "key string, found int"), "key"
    )
    partition_sizes = [
        size for _, size in as_tuples(joined_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 8_000 and max(partition_sizes) < 1_500


@pytest.mark.parametrize("values", [[7], [1, 2, 3, 4], [-(2**63), 0, 2**63 - 1]])
def test_range_predicates_cover_each_value_once_in_order(spark, values):
    df = create_literal_df(spark, [(value,) for value in values], "id long")
    parts = [
        as_tuples(df.filter(predicate))
        for predicate in build_range_predicates("id", values[0], values[-1], 3)
    ]
    assert len(parts) == 3 and [value for part in parts for [value] in part] == values
