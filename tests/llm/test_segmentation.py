"""Test n-best segmentations against exhaustive enumeration and SentencePiece's built-in search."""

import math
import random
from collections import Counter
from heapq import nlargest
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.support import EDGE_CASE_ROWS, create_df, prose, read_table_rows
from tests.support import as_tuples, assert_same_rows
from wagelens.llm import queries
from wagelens.llm.corpus import resolve_tokenizer_path
from wagelens.llm.segmentation import decode_ids, encode_n_best, piece_log_probabilities


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def model(path):
    return SentencePieceProcessor(model_file=path)


def enumerate_paths(model, text):
    if not text:
        yield 0.0, ()
    for end in range(1, len(text) + 1):
        piece_id = model.piece_to_id(text[:end])
        if not model.is_unknown(piece_id):
            score, ids = model.get_score(piece_id), (piece_id,)
        elif end == 1:
            score, ids = -1e9 - 10, tuple(
                model.piece_to_id(f"<0x{byte:02X}>") for byte in text[0].encode()
            )
        else:
            continue
        yield from (
            (score + suffix_score, ids + suffix_ids)
            for suffix_score, suffix_ids in enumerate_paths(model, text[end:])
        )


def get_ranked_segmentations(spark, texts, path, n_best):
    segmentations = [[] for _ in texts]
    for doc_id, rank, score, ids, _ in sorted(
        as_tuples(encode_n_best(create_df(spark, enumerate(texts)), path, n_best))
    ):
        segmentations[doc_id].append((score, tuple(ids)))
        assert rank == len(segmentations[doc_id])
    return segmentations


@pytest.mark.parametrize("n_best", [1, 3, 12])
def test_returns_n_best_segmentations_in_score_order(spark, path, model, n_best):
    rng = random.Random(n_best)
    texts = ["", "a", "   ", "to to to to", "hello world"]
    texts += [
        "".join(rng.choices(["th", "e", "in", " ", " ", "a", "é", "\n", "𐍈", "."], k=9))
        for _ in range(150)
    ]
    for text, actual in zip(
        texts, get_ranked_segmentations(spark, texts, path, n_best)
    ):
        all_segmentations = sorted(
            enumerate_paths(model, model.normalize(text)), reverse=True
        )
        assert [score for score, _ in actual] == [
            score for score, _ in all_segmentations[:n_best]
        ], text
        assert len(set(actual)) == len(actual) and set(actual) <= set(all_segmentations)


def test_scores_match_sentencepiece_on_unigram_model(spark, path, tmp_path):
    # Appending this protobuf field sets the model type to unigram while preserving its pieces and scores.
    unigram_path = tmp_path / "unigram.model"
    unigram_path.write_bytes(Path(path).read_bytes() + b"\x12\x02\x18\x01")
    unigram = SentencePieceProcessor(model_file=str(unigram_path))
    texts = [prose(seed, 25).replace("ß", "s") for seed in range(30)]
    for text, actual in zip(
        texts, get_ranked_segmentations(spark, texts, str(unigram_path), 6)
    ):
        expected = [
            sum(map(unigram.get_score, ids))
            for ids in unigram.nbest_encode_as_ids(text, 6)
        ]
        assert [score for score, _ in actual] == expected


def reference_log_probabilities(model, texts):
    counts = Counter(range(model.get_piece_size())) + Counter(
        piece_id for text in texts for piece_id in model.encode(text)
    )
    total = counts.total()
    return [
        math.log(counts[piece_id] / total) for piece_id in range(model.get_piece_size())
    ]


@pytest.fixture(scope="module")
def sample(spark, small_dir):
    documents = dict(read_table_rows(small_dir, "documents", "doc_id", "text"))
    return documents, sorted(as_tuples(queries.best_segmentations(spark, small_dir)))


def test_sample_top_three_scores_match_dynamic_programming_reference(sample, model):
    documents, rows = sample
    scores = reference_log_probabilities(model, documents.values())
    piece_scores = {
        model.id_to_piece(i): score
        for i, score in enumerate(scores)
        if i > 2 and not model.is_byte(i)
    }
    unknown_score = min(piece_scores.values()) - 10
    expected = []
    for _, text in sorted(documents.items()):
        text, top_scores = model.normalize(text), [[0.0]]
        for end in range(1, len(text) + 1):
            edges = [
                (start, piece_scores.get(text[start:end]))
                for start in range(max(end - 16, 0), end - 1)
            ]
            edges.append((end - 1, piece_scores.get(text[end - 1], unknown_score)))
            top_scores.append(
                nlargest(
                    3,
                    [
                        prefix_score + score
                        for start, score in edges
                        if score
                        for prefix_score in top_scores[start]
                    ],
                )
            )
        expected += top_scores[-1]
    assert [row[2] for row in rows] == pytest.approx(expected, rel=1e-6)


def test_best_segmentation_token_count_is_close_to_sentencepiece(sample, model):
    documents, rows = sample
    expected_token_count = sum(len(model.encode(text)) for text in documents.values())
    assert sum(len(ids) for _, rank, _, ids, _ in rows if rank == 1) == pytest.approx(
        expected_token_count, rel=0.02
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS * 2, []], ids=["odd", "empty"])
def test_piece_log_probabilities_match_reference(spark, path, model, rows):
    expected = reference_log_probabilities(model, [text or "" for _, text in rows])
    assert piece_log_probabilities(
        create_df(spark, rows), path
    ).tolist() == pytest.approx(expected, abs=1e-5)


def test_sample_documents_round_trip(sample, model):
    documents, rows = sample
    assert {row[0] for row in rows} == set(documents) and {row[1] for row in rows} == {
        1,
        2,
        3,
    }
    assert all(
        lossless and model.decode(ids) == documents[doc_id]
        for doc_id, _, _, ids, lossless in rows
    )


def test_edge_case_and_duplicate_rows_round_trip(spark, path):
    rows = EDGE_CASE_ROWS + [(None, "no id"), (99, "twice"), (99, "twice")]
    decoded_df = decode_ids(encode_n_best(create_df(spark, rows), path), path)
    expected = [(doc_id, text or "", True) for doc_id, text in rows]
    assert_same_rows(
        decoded_df.filter("rank = 1").select("doc_id", "text", "lossless"), expected
    )
    assert set(as_tuples(decoded_df.select("doc_id", "text", "lossless"))) == set(
        expected
    )


def test_whitespace_marker_is_flagged_lossy_and_empty_input_returns_no_rows(
    spark, path
):
    assert not encode_n_best(create_df(spark, [(1, "a▁b")]), path).first().lossless
    assert decode_ids(encode_n_best(create_df(spark, []), path), path).isEmpty()


def test_decodes_null_special_and_invalid_ids(spark, path, model):
    hello_ids = model.encode("hello")
    unknown_text = model.decode([model.unk_id()])
    cases = [
        (None, ""),
        ([], ""),
        ([model.bos_id(), *hello_ids, model.eos_id()], "hello"),
        ([*hello_ids, None, -1, 10**6], "hello" + unknown_text * 3),
        ([model.piece_to_id("<0xFF>")], "\ufffd"),
    ]
    decoded_df = decode_ids(
        create_df(spark, cases, "ids array<int>, wanted string"), path
    )
    assert_same_rows(
        decoded_df.select("text", "wanted"), [(text, text) for _, text in cases]
    )
