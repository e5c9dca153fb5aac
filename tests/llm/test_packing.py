"""Test packed sequences against the token IDs from encoding each full text directly."""

import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_ROWS, create_df, prose, read_table_rows
from tests.support import assert_same_rows
from wagelens.llm import queries
from wagelens.llm.batches import WordCache
from wagelens.llm.corpus import resolve_tokenizer_path
from wagelens.llm.packing import (
    assemble_sequences,
    compute_piece_lengths,
    pack_documents,
)


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(queries.PACKING_TOKENIZER)


def validate_sequences(pieces, rows, path, capacity):
    """Assert that pieces are contiguous and cover each token once, then return them grouped by sequence."""
    tokenizer = Tokenizer.from_file(path)
    pieces_by_doc = defaultdict(list)
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        pieces_by_doc[piece.doc_id].append(piece)
        sequences[piece.sequence_id].append(piece)
    assert len(pieces_by_doc) == len(rows)
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        start = 0
        for piece in sorted(pieces_by_doc[doc_id], key=lambda piece: piece.start):
            assert (piece.start, piece.doc_tokens) == (
                start,
                len(ids),
            ) and piece.length > 0
            start += piece.length
            assert piece.ids_crc32 == zlib.crc32(ids[piece.start : start])
        assert start == len(ids)
    for sequence in sequences.values():
        *offsets, end = accumulate((piece.length for piece in sequence), initial=0)
        assert [piece.offset for piece in sequence] == offsets and end <= capacity
    return list(sequences.values())


def test_sample_documents_pack_by_size_class_with_little_padding(
    spark, sample_dir, path
):
    # Sequence IDs must remain unique when one task processes multiple partitions.
    pieces = queries.packed_pieces(spark, sample_dir).coalesce(2).collect()
    sequences = validate_sequences(
        pieces, read_table_rows(sample_dir, "documents", "doc_id", "text"), path, 2048
    )
    assert sum(piece.length for piece in pieces) >= 0.97 * 2048 * len(sequences)
    regular_sequences = [
        sequence for sequence in sequences if sequence[0].size_class not in (None, 32)
    ]
    assert len(regular_sequences) > 0.8 * len(sequences)
    assert all(
        piece.size_class == len(sequence) == 2048 // piece.length
        for sequence in regular_sequences
        for piece in sequence
    )


@pytest.mark.parametrize("vocabulary", [queries.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_packs_edge_case_texts_with_both_tokenizer_types(spark, vocabulary):
    rows = (
        EDGE_CASE_ROWS
        + [(100 + i, prose(i, i % 7)) for i in range(400)]
        + [(99, "a \x01 b\x01")]
    )
    path = resolve_tokenizer_path(vocabulary)
    pieces_df = pack_documents(
        create_df(spark, rows), path, end_id=1, capacity=100, classes=8
    )
    validate_sequences(
        pieces_df.selectExpr("*", "crc32(ids) AS ids_crc32").collect(), rows, path, 100
    )


def test_piece_lengths_respect_max_slack():
    assert list(compute_piece_lengths(5_596, 2048, 32, max_slack=1)) == [
        2048,
        2048,
        1500,
    ]
    assert list(compute_piece_lengths(1_500, 2048, 32, max_slack=0.03)) == [
        1024,
        409,
        67,
    ]
    assert all(
        sum(compute_piece_lengths(n_tokens, 64, 8, max_slack=0)) == n_tokens
        for n_tokens in range(300)
    )


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    pieces = [
        (1, 2, 1, b"\3\0\0\0"),
        (1, 0, 2, b"\1\0\0\0\2\0\0\0"),
        (2, 0, 2, b"\4\0\0\0\5\0\0\0"),
    ]
    pieces_df = create_df(
        spark, pieces, "sequence_id long, offset long, length long, ids binary"
    )
    actual = [
        (np.frombuffer(row.ids, "<u4").tolist(), row.lengths)
        for row in assemble_sequences(pieces_df, 9, 6).collect()
    ]
    assert sorted(actual) == [([1, 2, 3, 9, 9, 9], [2, 1]), ([4, 5], [2])]


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, path):
    pieces_df = pack_documents(
        create_df(spark, [(1, "a"), (1, "a"), (None, None)]), path, end_id=1
    )
    assert_same_rows(pieces_df.select("doc_id", "length"), [(1, 2), (1, 2), (None, 1)])
    assert assemble_sequences(
        pack_documents(create_df(spark, []), path, end_id=1), pad_id=0
    ).isEmpty()


def test_word_cache_eviction_does_not_change_results():
    cache = WordCache(lambda words: pa.record_batch({"word": words}), capacity=20)
    for seed in range(10):
        words = prose(seed, 50).split()
        assert cache.look_up(pa.array(words))["word"].to_pylist() == words
