"""Tests for the block-partitioned windows, exact percentiles and connected components used by other operators."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import as_tuples, assert_same_rows
from wagelens.frames import create_literal_df
from wagelens.operators.components import connected_components
from wagelens.operators.ordered import BLOCK_COLUMN, assign_blocks, with_window_columns
from wagelens.operators.quantiles import percentile, rank_values


@pytest.mark.parametrize("order_type", ["int", "bigint"])
@pytest.mark.parametrize("keys", [["key"], []])
def test_window_columns_match_native_windows(spark, like_a_cluster, keys, order_type):
    rng = random.Random(3)
    positions = rng.sample(range(-40_000, 40_000), 400) + [-(2**31), 2**31 - 1]
    rows = [
        (
            rng.choice(["hot"] * 8 + ["cold", None]),
            pos,
            rng.choice([None] * 30 + [1, -5]),
        )
        for pos in positions
    ]
    df = create_literal_df(spark, rows, f"key string, place {order_type}, x bigint")
    x = F.col("x")
    window_columns = {
        "sum_before": {"a": x},
        "sum_overall": {"b": x},
        "previous": {"c": x},
        "following": {"d": x},
    }
    actual_df = with_window_columns(
        assign_blocks(df, keys, "place"), keys, "place", **window_columns
    )

    w = Window.partitionBy(*keys).orderBy("place")
    preceding = w.rowsBetween(Window.unboundedPreceding, -1)
    following = w.rowsBetween(1, Window.unboundedFollowing)
    expected_df = df.select(
        "*",
        F.coalesce(F.sum(x).over(preceding), F.lit(0)),
        F.sum(x).over(Window.partitionBy(*keys)),
        F.last(x, ignorenulls=True).over(preceding),
        F.first(x, ignorenulls=True).over(following),
    )
    assert_same_rows(actual_df.drop(BLOCK_COLUMN), expected_df)


def test_skewed_group_is_split_into_balanced_blocks(spark, like_a_cluster):
    df = spark.range(8_000).select(
        F.lit("hot").alias("key"), F.exp(F.col("id") / 100).alias("place")
    )
    assert (
        assign_blocks(df, ["key"], "place")
        .groupBy(BLOCK_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 2_000
    )


def test_block_size_is_bounded_with_single_shuffle_partition(spark, configure):
    configure({"spark.sql.shuffle.partitions": "1"})
    df = assign_blocks(
        spark.range(200_000).select((199_999 - F.col("id")).alias("place")), [], "place"
    )
    assert df.groupBy(BLOCK_COLUMN).count().agg(F.max("count")).first()[0] == 65_536
    assert (
        with_window_columns(df, [], "place", sum_before={"earlier": F.lit(1)})
        .filter("earlier <> place")
        .isEmpty()
    )


@pytest.mark.parametrize("data_type", ["int", "double"])
def test_percentiles_match_numpy(spark, like_a_cluster, data_type):
    rng = random.Random(5)
    groups = {
        size: rng.choices(range(-20_000, 20_000, 1_024), k=size)
        for size in (1, 2, 3, 10, 11, 500)
    }
    rows = [
        (size, value) for size, group in groups.items() for value in [*group, None]
    ] + [(0, None)]
    fractions = [0, 0.1, 0.25, 0.5, 0.9, 1]
    ranked_df = rank_values(
        create_literal_df(spark, rows, f"size int, x {data_type}"), ["size"], "x"
    )
    expected = [
        (size, *np.quantile(group, fractions)) for size, group in groups.items()
    ] + [(0, *[None] * 6)]
    assert_same_rows(
        ranked_df.groupBy("size").agg(
            *[percentile("x", fraction) for fraction in fractions]
        ),
        expected,
    )


@pytest.mark.parametrize("edges_per_task", [0, 40, 10_000])
def test_connected_components_of_chain_star_and_self_loop(spark, edges_per_task):
    chain = random.Random(9).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *[(1_000, leaf) for leaf in range(1_001, 1_100)],
        (-1, -1),
        (-2, -3),
        (-3, -2),
    ]
    labels_df = connected_components(
        create_literal_df(spark, edges, "a int, b int"), edges_per_task
    )
    components = as_tuples(
        labels_df.groupBy("component").agg(F.sort_array(F.collect_list("node")))
    )
    assert all(component_id in nodes for component_id, nodes in components)
    assert sorted(nodes for _, nodes in components) == [
        [-3, -2],
        [-1],
        list(range(200)),
        list(range(1_000, 1_100)),
    ]
