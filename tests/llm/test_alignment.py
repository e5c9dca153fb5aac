"""Test token alignments against a byte-by-byte comparison of full-text encodings."""

import json
import random
from collections import Counter
from hashlib import sha256
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_ROWS, create_df, read_table_rows
from tests.support import as_tuples, assert_same_rows
from wagelens.llm import queries, token_intervals
from wagelens.llm.alignment import align_tokens, count_token_pairs, with_link_statistics
from wagelens.llm.corpus import resolve_tokenizer_path
from wagelens.llm.token_intervals import TokenizerPair, coalesce_intervals

# Byte-level vocabularies map these bytes to their own code points. The rest map to U+0100 onward.
PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
CHAR_TO_BYTE = {chr(byte): byte for byte in PRINTABLE_BYTES}
CHAR_TO_BYTE |= {
    chr(256 + index): byte
    for index, byte in enumerate(
        byte for byte in range(256) if byte not in PRINTABLE_BYTES
    )
}
FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\r",
    "\xa0",
    "\u2003",
    "\u3000",
    "\x85",
    "\x1f",
    "'s",
    "'",
    "the",
    "à",
    "7",
]
FRAGMENTS += [
    "😀",
    "漢",
    "…",
    ".",
    "<s>",
    "<0x41>",
    "<|endoftext|>",
    "\u180e",
    "\ufffd",
    "\xad",
]


@pytest.fixture(scope="module")
def paths():
    return resolve_tokenizer_path(queries.BYTE_TOKENIZER), resolve_tokenizer_path(
        queries.PIECE_MODEL
    )


def brute_force(rows, paths):
    """Return the expected ID, counts, link statistics and serialized groups for each row."""
    tokenizer_a = Tokenizer.from_file(paths[0])
    tokenizer_b = SentencePieceProcessor(model_file=paths[1])
    tokenizer_a.encode_special_tokens = True

    def piece_to_bytes(piece):
        return (
            bytes([int(piece[1:5], 16)])
            if tokenizer_b.is_byte(tokenizer_b.piece_to_id(piece))
            else piece.replace("▁", " ").encode()
        )

    def align_text(text):
        ids = tokenizer_a.encode(
            f" {text}", add_special_tokens=False
        ).ids, tokenizer_b.encode(text)
        tokens = map(tokenizer_a.id_to_token, ids[0])
        pieces = tokenizer_b.id_to_piece(ids[1])
        token_bytes = [bytes(map(CHAR_TO_BYTE.get, token)) for token in tokens], list(
            map(piece_to_bytes, pieces)
        )
        if any(b"".join(side) != f" {text}".encode() for side in token_bytes):
            return 0, 0, [], []
        byte_to_token = [
            [index for index, content in enumerate(side) for _ in content]
            for side in token_bytes
        ]
        boundaries = [
            {end: n for n, end in enumerate(accumulate(map(len, side), initial=0))}
            for side in token_bytes
        ]
        groups = [
            "|".join(
                ",".join(map(str, side[token_index[start] : token_index[end]]))
                for side, token_index in zip(ids, boundaries)
            )
            for start, end in pairwise(
                sorted(boundaries[0].keys() & boundaries[1].keys())
            )
        ]
        return (
            *map(len, ids),
            groups,
            [(ids[0][i], ids[1][j]) for i, j in set(zip(*byte_to_token))],
        )

    alignments = [
        (doc_id, *(align_text(text) if text else (0, 0, [], [])))
        for doc_id, text in rows
    ]
    counts = Counter(link for *_, links in alignments for link in links)
    max_counts = {b_id: count for (_, b_id), count in reversed(counts.most_common())}
    return [
        (doc_id, n_a, n_b, len(groups), len(links))
        + (
            sum(counts[link] == max_counts[link[1]] for link in links),
            sum(map(counts.get, links)),
            ";".join(groups),
        )
        for doc_id, n_a, n_b, groups, links in alignments
    ]


def generate_random_docs(count):
    rng = random.Random(0)
    return [
        (100 + i, "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 12))))
        for i in range(count)
    ]


@given(st.sets(st.integers(1, 19)), st.sets(st.integers(1, 19)))
def test_coalesce_intervals_finds_shared_boundaries_and_all_overlaps(
    boundaries_a, boundaries_b
):
    a, b = (
        list(pairwise([0, *sorted(boundaries), 20]))
        for boundaries in (boundaries_a, boundaries_b)
    )
    groups, *links = coalesce_intervals(np.diff(a).ravel(), np.diff(b).ravel())
    assert groups.tolist() == [
        sum(boundary <= start for boundary in boundaries_a & boundaries_b)
        for start, _ in a + b
    ]
    overlaps = [
        (i, j)
        for i, x in enumerate(a)
        for j, y in enumerate(b)
        if x[0] < y[1] and y[0] < x[1]
    ]
    assert list(zip(*links)) == overlaps


def test_sample_documents_match_brute_force(spark, small_dir, paths):
    expected = brute_force(
        read_table_rows(small_dir, "documents", "doc_id", "text"), paths
    )
    expected_hashed = [
        (*stats, groups and sha256(groups.encode()).hexdigest())
        for *stats, groups in expected
    ]
    assert_same_rows(queries.token_alignments(spark, small_dir), expected_hashed)


@pytest.mark.parametrize("broadcast_pairs", [1, 50, 500_000])
def test_edge_cases_and_duplicates_match_brute_force_for_any_broadcast_limit(
    spark, like_a_cluster, paths, broadcast_pairs
):
    rows = (
        EDGE_CASE_ROWS
        + generate_random_docs(1_500)
        + [(None, "no id"), (99, "twice"), (99, "twice"), (99, "sound but for ▁ this")]
    )
    stats_df = with_link_statistics(
        align_tokens(create_df(spark, rows), *paths), broadcast_pairs
    )
    assert_same_rows(
        stats_df.select(*stats_df.drop("groups").columns, "groups"),
        brute_force(rows, paths),
    )


def test_texts_are_not_split_when_tokenizer_can_merge_across_words(
    paths, tmp_path, monkeypatch
):
    config = json.loads(Path(paths[0]).read_text(encoding="utf-8")) | {
        "added_tokens": []
    }
    config["pre_tokenizer"]["use_regex"] = False
    config["model"]["vocab"]["eĠ"] = 50_257
    config["model"]["merges"].insert(
        0, ["e", "Ġ"] if isinstance(config["model"]["merges"][0], list) else "e Ġ"
    )
    (tmp_path / "joining.json").write_text(json.dumps(config))
    custom_paths = (str(tmp_path / "joining.json"), paths[1])
    rows = [(0, "the end of the tale"), *generate_random_docs(50)]
    monkeypatch.setattr(token_intervals, "_CACHE_BYTES", 0)
    pair = TokenizerPair(*custom_paths)
    groups = [pair.align(pa.array([text]))["groups"][0].as_py() for _, text in rows]
    assert (
        groups == [row[-1] for row in brute_force(rows, custom_paths)]
        and "50257" in groups[0]
    )


def test_tied_pairs_all_rank_best_and_extra_columns_are_preserved(spark):
    rows = [(1, [(7, 1, 2), (8, 1, 1), (9, 1, 1)]), (None, [(8, 1, 1)]), (3, [])]
    aligned_df = create_df(
        spark, rows, "doc_id long, pairs array<struct<a_id:int,b_id:int,links:int>>"
    )
    assert_same_rows(
        count_token_pairs(aligned_df),
        [(7, 1, 2, True), (8, 1, 2, True), (9, 1, 1, False)],
    )
    stats_df = with_link_statistics(aligned_df).select(
        "doc_id", "row", "`a.b`", "n_best", "count_sum"
    )
    assert_same_rows(
        stats_df,
        [
            (1, "extra", "extra", 3, 7),
            (None, "extra", "extra", 1, 2),
            (3, "extra", "extra", 0, 0),
        ],
    )


def test_handles_empty_input_and_documents_without_tokens(spark, paths, tmp_path):
    assert with_link_statistics(align_tokens(create_df(spark, []), *paths)).isEmpty()
    create_df(spark, [(1, None), (2, ""), (3, "▁")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert sorted(as_tuples(queries.token_alignments(spark, str(tmp_path)))) == [
        (n, *[0] * 6, "") for n in (1, 2, 3)
    ]
