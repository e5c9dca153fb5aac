"""Test the prefix trie against a reference built from fully expanded conversations. The chat turns are synthetic."""

import random
import re
from collections import defaultdict

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, create_df, read_table_rows
from tests.support import as_tuples, assert_same_rows
from wagelens.llm import prefix_trie
from wagelens.llm.corpus import read_corpus
from wagelens.llm.monoid_hash import MonoidHash
from wagelens.llm.prefix_trie import BRANCHES_SCHEMA, build_trie

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def brute_force(turns, branches=()):
    """Return one row per node: its statistics followed by the IDs of the conversations that end there."""
    turns_by_conv = defaultdict(list)
    for conv_id, _, role, text in sorted(
        turns, key=lambda row: (row[1] is not None, row[1] or 0)
    ):
        turns_by_conv[conv_id].append((role or "", text or ""))
    turns_by_conv.pop(None, None)
    expanded = turns_by_conv | {
        branch_id: turns_by_conv.get(base_id, [])[:n] + turns_by_conv[branch_id][n:]
        for branch_id, base_id, n in branches
        if branch_id in turns_by_conv
    }
    node_ids, nodes = {}, []
    for conv_id, messages in sorted(expanded.items()):
        parent = None
        for depth, message in enumerate([("", ""), *messages]):
            if (parent, message) not in node_ids:
                node_ids[parent, message] = len(nodes)
                nodes.append(
                    dict(
                        depth=depth,
                        parent=parent,
                        chars=len(message[1]),
                        members=[],
                        ends=[],
                        below=[],
                    )
                )
            parent = node_ids[parent, message]
            nodes[parent]["members"].append(conv_id)
        nodes[parent]["ends"].append(conv_id)
    rows = []
    for node in reversed(nodes):
        members, child_stats, parent = (
            node["members"],
            node["below"],
            node["depth"] and nodes[node["parent"]],
        )
        n_leaves = sum(n_leaves for n_leaves, _ in child_stats) or 1
        saved_chars = (
            sum(saved_chars for _, saved_chars in child_stats)
            + (len(members) - 1) * node["chars"]
        )
        if parent:
            parent["below"].append((n_leaves, saved_chars))
        parent_conv_id = parent["members"][0] if parent else None
        rows.append(
            (
                members[0],
                node["depth"],
                parent_conv_id,
                len(members),
                len(child_stats),
                n_leaves,
                saved_chars,
                node["ends"],
            )
        )
    return rows


def assert_trie(trie, expected):
    assert_same_rows(
        trie.nodes.drop("source_conv_id", "source_turn"), [row[:-1] for row in expected]
    )
    expected_ends = [(member_id, *row[:2]) for row in expected for member_id in row[-1]]
    assert_same_rows(trie.ends.select("member_id", "conv_id", "depth"), expected_ends)


def generate_conversations(seed, stop_id, texts):
    rng = random.Random(seed)
    conv_ids = range(-3, stop_id)
    turns = [
        (conv_id, 10 * n, rng.choice("ab"), rng.choice(texts))
        for conv_id in conv_ids
        for n in range(rng.randint(1, 6))
    ]
    return turns, [
        (conv_id, rng.choice([0, 0, 1, 2, conv_id, 999]), rng.randrange(8))
        for conv_id in conv_ids
        if conv_id % 4
    ]


def test_single_branch_produces_expected_nodes(spark):
    turns = [
        (1, 0, "user", "Hi 😀"),
        (1, 1, "bot", "Yes?"),
        (2, 5, "user", "Other"),
        (2, 6, "bot", "No"),
    ]
    trie = build_trie(
        create_df(spark, turns, TURNS_SCHEMA),
        create_df(spark, [(2, 1, 1)], BRANCHES_SCHEMA),
    )
    expected = [(1, 0, None, 2, 1, 2, 4, None, None), (1, 1, 1, 2, 2, 2, 4, 1, 0)]
    assert_same_rows(
        trie.nodes,
        [*expected, (1, 2, 1, 1, 0, 1, 0, 1, 1), (2, 2, 1, 1, 0, 1, 0, 2, 6)],
    )


def test_sample_conversations_match_brute_force_without_python_udfs(
    spark, sample_dir, plans
):
    trie = build_trie(read_corpus(spark, sample_dir, "conversations"))
    assert not re.search(
        "Python|Pandas|Arrow|NestedLoop|Cartesian|collect_list", plans(trie.nodes)
    )
    assert_trie(
        trie,
        brute_force(
            read_table_rows(
                sample_dir, "conversations", "conv_id", "turn", "role", "text"
            )
        ),
    )


def test_handles_edge_case_turns_and_converging_branches(spark, like_a_cluster):
    turns, branches = generate_conversations(0, 150, ["x", "yz", "", None])
    turns += [(200, n, None, text) for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (200, None, "first", "of all")
    ]
    turns += [(201, 0, "a", "x")] * 3 + [
        (202, 0, "", "ax"),
        (203, 0, "ax", ""),
        (None, 0, "a", "x"),
    ]
    branches += [(201, 200, 2), (203, None, 1), (777, 0, 1)]
    edge_case_branches = [
        (201, 200, 3),
        (201, 200, 2),
        (202, 0, None),
        (200, 0, -1),
        (None, 0, 1),
    ]
    trie = build_trie(
        create_df(spark, turns, TURNS_SCHEMA),
        create_df(spark, branches + edge_case_branches, BRANCHES_SCHEMA),
    )
    assert_trie(trie, brute_force(turns, branches))


def test_handles_conversations_and_prefixes_exceeding_block_size(spark):
    turns = [(1, n, "a", str(n % 7)) for n in range(70_000)] + [
        (2, n, "b", "own") for n in range(3)
    ]
    turns += [(conv_id, 0, "a", "0") for conv_id in range(3, 3_000)]
    branches = [(2, 1, 66_000), (1, 3, 2)]
    trie = build_trie(
        spark.createDataFrame(turns, TURNS_SCHEMA),
        create_df(spark, branches, BRANCHES_SCHEMA),
    )
    assert_trie(trie, brute_force(turns, branches))


def test_hash_collision_triggers_retry_with_wider_fingerprints(spark, monkeypatch):
    has_collision = prefix_trie._has_collision
    check_results = []
    monkeypatch.setattr(
        prefix_trie,
        "_has_collision",
        lambda *dfs: check_results.append(has_collision(*dfs)) or check_results[-1],
    )
    # First turns all have the same parent, so a collision can only be detected by comparing their texts.
    turns = [(conv_id, 0, "a", f"{conv_id:03d}") for conv_id in range(120)]
    assert_trie(
        build_trie(create_df(spark, turns, TURNS_SCHEMA), hashing=MonoidHash(1, 1_009)),
        brute_force(turns),
    )
    assert check_results == [True, False]


def test_unresolvable_hash_collision_raises(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "_ATTEMPTS", 1)
    # Powers modulo 3 repeat every two positions. The first and third turns are swapped; the last turns are equal.
    turns = [
        (conv_id, n, "a", text)
        for conv_id, messages in enumerate(["xyzw", "zyxw"])
        for n, text in enumerate(messages)
    ]
    with pytest.raises(RuntimeError, match="larger prime"):
        build_trie(create_df(spark, turns, TURNS_SCHEMA), hashing=MonoidHash(2, 3))


def test_tied_turns_sort_deterministically_and_empty_input_has_no_nodes(spark):
    turns = [(1, 0, "a", "x"), (1, 0, "b", "y"), (2, 7, "b", "y"), (2, 7, "a", "x")]
    assert (
        as_tuples(
            build_trie(create_df(spark, turns, TURNS_SCHEMA)).nodes.select("n_convs")
        )
        == [(2,)] * 3
    )
    assert_trie(build_trie(create_df(spark, [], TURNS_SCHEMA)), [])
