"""Build a trie of conversation prefixes to measure the savings from prefix sharing in training or prompt caching.

A conversation may be a branch: the head of a base conversation followed by its own turns. Branches are never expanded.
Their prefix fingerprints are the product of the base head's and the branch suffix's fingerprints, and each prefix
references the stored row of its last turn. Text is only joined back to verify prefixes that share a fingerprint.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagelens.frames import create_literal_df, lookup_join, union_all
from wagelens.llm.corpus import null_to_empty
from wagelens.llm.monoid_hash import MonoidHash
from wagelens.llm.skew import skew_aware_lookup_join
from wagelens.operators.ordered import BLOCK_COLUMN, assign_blocks, with_window_columns
from wagelens.session import run_concurrently, materialize

BRANCHES_SCHEMA = "conv_id long, base_id long, head_turns long"

_BLOCK_BITS = 16
_ATTEMPTS = 4


@dataclass(frozen=True)
class PrefixTrie:
    """A prefix trie whose `nodes` are keyed by the minimum `conv_id` passing through them and their `depth`.

    Each node has `parent_conv_id` (null for the root), a conversation count `n_convs`, `n_children`, and two subtree
    totals: `n_leaves` and `saved_tokens`, the code points saved by storing turns once instead of once per conversation.
    `source_conv_id` and `source_turn` locate its last turn. `ends` maps each conversation's `member_id` to its terminal
    node.
    """

    nodes: DataFrame
    ends: DataFrame


def build_trie(
    turns: DataFrame,
    branches: DataFrame | None = None,
    hashing: MonoidHash = MonoidHash(),
) -> PrefixTrie:
    """Build a trie with one node per distinct conversation prefix, comparing turns by (`role`, `text`).

    `turns` must also have `conv_id` and `turn`. A row in `branches` replaces the first `head_turns` turns of `conv_id`
    with as many stored turns of `base_id`: all of them if the base is shorter, and none if it does not exist. On a
    fingerprint collision the trie is rebuilt with twice as many hash lanes, so the result is exact.

    A null `turn` sorts first. Tied turns and duplicate rows are all kept, ordered deterministically by content. A null
    role or text is treated as empty, and rows with a null `conv_id` are dropped. If a conversation has several branch
    rows, the smallest is used; a null or negative `head_turns` is treated as 0. There is no limit on turn count, turn
    length or conversations per node. Extra columns are ignored, and empty input returns no nodes.
    """
    spark = turns.sparkSession
    branches = (
        create_literal_df(spark, [], BRANCHES_SCHEMA) if branches is None else branches
    )
    key_cols = [F.col(name).cast("long").alias(name) for name in ("conv_id", "turn")]
    content_cols = [null_to_empty(name).alias(name) for name in ("role", "text")]
    source_key = F.struct(
        "conv_id", "turn", F.xxhash64("role", "text").alias("content")
    )
    stored = (
        turns.filter(F.isnotnull("conv_id"))
        .select(*key_cols, *content_cols)
        .withColumn("source", source_key)
    )
    for _ in range(_ATTEMPTS):
        prefixes = _fingerprint_prefixes(stored, hashing)
        splices = _build_splices(prefixes, branches, hashing)
        visits = materialize(_build_node_visits(prefixes, splices, hashing))
        visits_by_node = materialize(_group_visits_by_node(visits))
        shared = materialize(visits_by_node.filter("is_shared"))
        shared_visits, nodes = run_concurrently(
            spark,
            lambda: materialize(
                _with_owner(visits["node", "source", "party"], "node", shared).dropna(
                    subset="owner"
                )
            ),
            lambda: materialize(_with_owner(visits_by_node, "parent", shared)),
        )
        if not _has_collision(shared, shared_visits, stored):
            ends = splices.select(
                F.col("conv_id").alias("member_id"),
                _splice_prefix("whole", hashing).alias("node"),
            )
            node_key_cols = [
                F.coalesce("owner", "member_id").alias("conv_id"),
                F.col("node.length").alias("depth"),
            ]
            node_stats = _compute_node_stats(nodes, shared_visits, splices)
            return PrefixTrie(
                node_stats,
                _with_owner(ends, "node", shared).select("member_id", *node_key_cols),
            )
        hashing = replace(hashing, lanes=2 * hashing.lanes)
    raise RuntimeError(
        f"Different prefixes still share a fingerprint after {_ATTEMPTS} attempts; use a larger prime."
    )


def _fingerprint_prefixes(stored: DataFrame, hashing: MonoidHash) -> DataFrame:
    """Return each turn's `source`, `chars`, and exclusive (`before`) and inclusive (`through`) prefix fingerprints."""
    turn_hash = hashing.item("role", "text").alias("item")
    items = stored.select(
        "conv_id", "source", F.length("text").alias("chars"), turn_hash
    )
    long_convs = materialize(
        stored.groupBy("conv_id").count().filter(F.col("count") > 1 << _BLOCK_BITS)
    )
    turn_window = Window.partitionBy("conv_id").orderBy("source")
    prefix_dfs = [
        hashing.with_products(
            items.join(long_convs, "conv_id", "left_anti"), "item", turn_window
        )
    ]
    if not long_convs.isEmpty():
        prefix_dfs.append(
            _compute_blockwise_prefix_products(
                items.join(long_convs, "conv_id", "left_semi"), hashing
            )
        )
    return materialize(
        union_all(
            df.select("source", "chars", "before", "through") for df in prefix_dfs
        )
    )


def _compute_blockwise_prefix_products(
    items: DataFrame, hashing: MonoidHash
) -> DataFrame:
    """Compute prefix products for conversations too large for a single task.

    Products are computed within each block, then multiplied by the product of all preceding blocks.
    """
    # Add a row id as a tiebreaker so that even duplicate rows can be sorted across tasks.
    indexed = materialize(
        items.withColumn(
            "order", F.struct("source", F.monotonically_increasing_id().alias("row"))
        )
    )
    block_keys = ["conv_id", BLOCK_COLUMN]
    blocks = assign_blocks(indexed, ["conv_id"], "order")
    local_products = materialize(
        hashing.with_products(
            blocks, "item", Window.partitionBy(block_keys).orderBy("order")
        )
    )
    block_products = local_products.groupBy(block_keys).agg(
        F.max("through").alias("whole")
    )
    block_prefixes = (
        hashing.with_products(
            block_products, "whole", Window.partitionBy("conv_id").orderBy(BLOCK_COLUMN)
        )
        .select(
            *block_keys,
            hashing.empty().alias("old_head"),
            F.col("before").alias("new_head"),
        )
        .withColumn("shift", hashing.shift("old_head", "new_head"))
    )
    return local_products.join(block_prefixes, block_keys).withColumns(
        {name: _splice_prefix(name, hashing) for name in ("before", "through")}
    )


def _build_splices(
    prefixes: DataFrame, branches: DataFrame, hashing: MonoidHash
) -> DataFrame:
    """Return one row per `conv_id` with `base_id`, the `whole`, `old_head` and `new_head` fingerprints, and `shift`."""
    conv_id = F.col("source.conv_id").alias("conv_id")
    conv_fingerprints = prefixes.groupBy(conv_id).agg(F.max("through").alias("whole"))
    head_turns = F.greatest(F.col("head_turns").cast("long"), F.lit(0)).alias(
        "head_turns"
    )
    branch_point = F.struct(F.col("base_id").cast("long").alias("conv_id"), head_turns)
    branch_points = branches.groupBy(
        F.col("conv_id").cast("long").alias("conv_id")
    ).agg(F.min(branch_point).alias("cut"))
    conversations = materialize(
        conv_fingerprints.join(branch_points, "conv_id", "left")
    )

    def with_head_fingerprint(rows: DataFrame, output_col: str) -> DataFrame:
        length = F.least(
            *[
                F.coalesce(column, F.lit(0))
                for column in ("cut.head_turns", "whole.length")
            ]
        )
        heads = prefixes.select(
            conv_id,
            F.col("through.length").alias("length"),
            F.col("through").alias(output_col),
        )
        joined = rows.withColumn("length", length).join(
            heads, ["conv_id", "length"], "left"
        )
        return joined.withColumn(
            output_col, F.coalesce(output_col, hashing.empty())
        ).drop("length")

    bases = (
        conversations.select("cut", "cut.conv_id")
        .distinct()
        .join(conversations.drop("cut"), "conv_id")
    )
    with_base_heads = lookup_join(
        conversations,
        materialize(with_head_fingerprint(bases, "new_head")["cut", "new_head"]),
        "cut",
        "left",
    )
    spliced = with_head_fingerprint(with_base_heads, "old_head").withColumn(
        "new_head", F.coalesce("new_head", hashing.empty())
    )
    derived_cols = {
        "base_id": F.col("cut.conv_id"),
        "shift": hashing.shift("old_head", "new_head"),
    }
    return materialize(spliced.withColumns(derived_cols).drop("cut"))


def _build_node_visits(
    prefixes: DataFrame, splices: DataFrame, hashing: MonoidHash
) -> DataFrame:
    """Return each `node` visited by a conversation group (`party`), with its `parent` and its last turn's `source`.

    Branches with the same head traverse it as one group. After the head, each conversation forms its own group, and
    `goes_on` indicates whether it has a next turn.
    """
    conv_id = F.col("source.conv_id").alias("conv_id")
    position = F.col("before.length")
    block_ids = F.explode(
        F.sequence(F.lit(0), F.shiftright("whole.length", _BLOCK_BITS))
    )
    suffix_visits = (
        prefixes.select(
            "*", conv_id, F.shiftright(position, _BLOCK_BITS).alias(BLOCK_COLUMN)
        )
        .join(splices.withColumn(BLOCK_COLUMN, block_ids), ["conv_id", BLOCK_COLUMN])
        .filter(position >= F.col("old_head.length"))
        .withColumns(
            {
                "node": _splice_prefix("through", hashing),
                "parent": _splice_prefix("before", hashing),
            }
        )
        .withColumns(
            {
                "party": _own_group_key(),
                "n_convs": F.lit(1),
                "goes_on": F.col("through") != F.col("whole"),
            }
        )
    )
    block_start = F.col("first")
    head_length = F.col("party.taken")
    block_size = 1 << _BLOCK_BITS
    head_visits = (
        splices.groupBy(_head_group_key().alias("party"))
        .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
        .withColumn(
            "first", F.explode(F.sequence(F.lit(0), head_length, F.lit(block_size)))
        )
        .withColumn(
            "depth",
            F.explode(
                F.sequence(
                    block_start, F.least(block_start + block_size - 1, head_length)
                )
            ),
        )
        .join(
            prefixes,
            F.expr("party.id = source.conv_id AND depth = through.length"),
            "left",
        )
        .withColumns(
            {"node": F.coalesce("through", hashing.empty()), "parent": F.col("before")}
        )
    )
    columns = ["node", "parent", "source", "chars", "party", "conv_id", "n_convs"]
    return union_all(
        [suffix_visits.select(*columns, "goes_on"), head_visits.select(columns)]
    )


def _group_visits_by_node(visits: DataFrame) -> DataFrame:
    """Aggregate visits to one row per node. A node is shared unless it occurs only in one conversation's suffix."""
    return visits.groupBy("node").agg(
        F.sum("n_convs").alias("n_convs"),
        *[
            F.min(name).alias(name)
            for name in ("conv_id", "source", "chars", "parent", "goes_on")
        ],
        (F.min("parent") != F.max("parent")).alias("parents_differ"),
        ((F.count("*") > 1) | F.min("goes_on").isNull()).alias("is_shared"),
    )


def _with_owner(rows: DataFrame, key: str, shared: DataFrame) -> DataFrame:
    """Add `owner`, the minimum `conv_id` of the node in column `key`, or null if that node is not shared."""
    return skew_aware_lookup_join(
        rows, shared.select("node", "conv_id", "n_convs").toDF(key, "owner", "weight")
    )


def _has_collision(
    shared: DataFrame, shared_visits: DataFrame, stored: DataFrame
) -> bool:
    """Return whether distinct prefixes share a fingerprint.

    By induction, there is no collision if every node has a single parent and a single (role, text) pair.
    """
    sources = materialize(shared_visits.select("node", "source").distinct())
    source_turns = (
        stored.select("source", "role", "text")
        .join(sources, "source", "left_semi")
        .distinct()
    )
    last_turn_counts = (
        source_turns.join(sources, "source")
        .select("node", "role", "text")
        .distinct()
        .groupBy("node")
        .count()
    )
    collisions = (
        last_turn_counts.filter("count > 1")
        .select("node")
        .union(shared.filter("parents_differ").select("node"))
    )
    return collisions.count() > 0


def _compute_node_stats(
    nodes: DataFrame, shared_visits: DataFrame, splices: DataFrame
) -> DataFrame:
    """Compute statistics for every node. The subtree of an unshared node is just the rest of its conversation."""
    parent_conv_id = F.when(F.isnotnull("parent"), F.coalesce("owner", "conv_id"))
    nodes = nodes.withColumns(
        {"depth": F.col("node.length"), "parent_conv_id": parent_conv_id}
    )
    unshared = nodes.filter("NOT is_shared").withColumn(
        "n_children", F.col("goes_on").cast("long")
    )
    unshared = unshared.withColumns({"n_leaves": F.lit(1), "saved_tokens": F.lit(0)})
    child_counts = (
        nodes.filter(F.isnotnull("owner"))
        .groupBy("parent")
        .count()
        .toDF("node", "n_children")
    )
    shared = materialize(
        nodes.filter("is_shared")
        .join(child_counts, "node", "left")
        .fillna(0, ["n_children", "chars"])
    )
    return union_all(
        [unshared, _with_subtree_totals(shared, unshared, shared_visits, splices)]
    ).select(
        *[
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
        ],
        F.col("source.conv_id").alias("source_conv_id"),
        F.col("source.turn").alias("source_turn"),
    )


def _with_subtree_totals(
    shared: DataFrame, unshared: DataFrame, shared_visits: DataFrame, splices: DataFrame
) -> DataFrame:
    """Add subtree totals to all shared nodes at once, avoiding a level-by-level traversal.

    Each node is owned by its minimum `conv_id`. A subtree then consists of all nodes owned by the conversations passing
    through its root, minus any of the root's ancestors among them. Those ancestors can only belong to the root's owner.
    """
    is_leaf = F.col("n_children") == 0
    saved_chars = (F.col("n_convs") - 1) * F.col("chars")
    sum_exprs = [F.sum(name).alias(name) for name in ("n_leaves", "saved")]
    contributions = union_all([shared, unshared.filter(is_leaf)]).withColumns(
        {"n_leaves": is_leaf.cast("long"), "saved": saved_chars}
    )
    group_totals = (
        splices.join(contributions.groupBy("conv_id").agg(*sum_exprs), "conv_id")
        .withColumn("party", F.explode(F.array(_own_group_key(), _head_group_key())))
        .groupBy("party")
        .agg(*sum_exprs)
    )
    visit_totals = lookup_join(
        shared_visits.select("node", "party"), materialize(group_totals), "party"
    )
    blocks = shared.withColumn(BLOCK_COLUMN, F.shiftright("depth", _BLOCK_BITS))
    return (
        with_window_columns(
            blocks, ["conv_id"], "depth", sum_before={"saved_above": saved_chars}
        )
        .join(visit_totals.groupBy("node").agg(*sum_exprs), "node")
        .withColumn("saved_tokens", F.col("saved") - F.col("saved_above"))
    )


def _splice_prefix(prefix: str, hashing: MonoidHash) -> Column:
    return hashing.spliced(prefix, "old_head", "new_head", "shift")


def _head_group_key() -> Column:
    return F.struct(
        F.col("base_id").alias("id"), F.col("new_head.length").alias("taken")
    )


def _own_group_key() -> Column:
    return F.struct(F.col("conv_id").alias("id"), F.lit(-1).cast("long").alias("taken"))
