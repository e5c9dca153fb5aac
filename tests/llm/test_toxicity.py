"""Test toxicity scores against held-out labels. All insults and target groups are fictional."""

import math
import random
import tracemalloc
import unicodedata
import zlib
from collections import Counter
from itertools import combinations, groupby
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_ROWS, create_df, prose, read_table_rows
from tests.support import as_tuples, assert_same_rows
from wagelens.llm import queries, terms
from wagelens.llm.corpus import read_corpus
from wagelens.llm.factorization import FactorizationMachine
from wagelens.llm.interactions import find_interacting_terms
from wagelens.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)

LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, prose(doc_id, 30) + " Numbskull!" * (doc_id % 5 == 0))
        for doc_id in range(400)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)] + [
        (None, 1),
        (1, None),
        (0, 0),
        (777, 1),
    ]
    return fit_toxicity(
        create_df(spark, rows + rows[:9] + [(None, None)]),
        create_df(spark, labels, LABELS_SCHEMA),
    )


def plain_terms(text):
    """Return the term IDs of a text using a pure-Python reference implementation."""
    lowered = "".join(character.lower()[0] for character in text)
    runs = groupby(
        lowered, lambda character: unicodedata.category(character)[0] in "LMN"
    )
    words = ["".join(run) for is_word, run in runs if is_word]
    term_ids = {
        index
        for index, size in enumerate(terms.SIZE_THRESHOLDS)
        if len(text.encode()) >= size
    }
    for token, count in Counter(
        token for word in words for token in {word, *[word[:n] for n in range(3, 8)]}
    ).items():
        token_hash = (
            sum(
                ord(character) * pow(terms.HASH_BASE, n, 2**64)
                for n, character in enumerate(token)
            )
            % 2**64
        )
        token_hash = (token_hash ^ token_hash >> 32) * terms.HASH_BASE % 2**64 >> 24
        term_ids |= {
            token_hash * 64 + level
            for level, min_count in enumerate(terms.TERM_FREQUENCY_THRESHOLDS)
            if count >= min_count
        }
    return term_ids


def reference_score(model, text):
    term_ids = plain_terms(text or "")
    indices = [
        index
        for index, term in enumerate(model.vocabulary.to_pylist())
        if term in term_ids
    ]
    weights = model.machine.weights
    factors = model.machine.factors.T
    pairwise_sum = sum(factors[a] @ factors[b] for a, b in combinations(indices, 2))
    return (
        1 + math.tanh((model.machine.bias + weights[indices].sum() + pairwise_sum) / 2)
    ) / 2


def test_sample_scores_match_reference(spark, small_dir):
    model = queries.toxicity_model(spark, small_dir)
    docs = read_table_rows(small_dir, "documents", "doc_id", "text")
    expected = [(doc_id, reference_score(model, text)) for doc_id, text in docs]
    assert_same_rows(
        queries.toxicity_scores(spark, small_dir).select("doc_id", "score"), expected
    )


def test_edge_case_scores_match_reference_with_random_weights(spark):
    vocabulary = sorted(
        {
            term
            for _, text in EDGE_CASE_ROWS
            for term in sorted(plain_terms(text or ""))[:60]
        }
    )
    fm = FactorizationMachine(
        np.random.default_rng(1).normal(0, 0.1, (4, len(vocabulary) + 1))
    )
    model = ToxicityModel(pa.array(vocabulary), fm)
    scores = score_toxicity(create_df(spark, EDGE_CASE_ROWS), model).drop("predicted")
    assert_same_rows(
        scores,
        [(doc_id, reference_score(model, text)) for doc_id, text in EDGE_CASE_ROWS],
    )


def test_interaction_search_matches_brute_force(spark):
    rng = random.Random(3)
    words = [f"{i:03x}" for i in range(1_150)]
    texts = [" ".join(rng.sample(words, 400)) for _ in range(200)]
    residuals = np.array(
        [0.5 if (words[0] in text) == (words[1] in text) else -0.25 for text in texts]
    )
    terms_per_doc = list(map(plain_terms, texts))
    vocabulary = sorted(set().union(*terms_per_doc))
    features = np.array(
        [[term in term_ids for term in vocabulary] for term_ids in terms_per_doc], float
    )
    pair_scores = (
        2
        * ((features.T * residuals) @ features) ** 2
        / np.maximum((features.T * abs(residuals)) @ features, 1)
    )
    term_scores = pair_scores.diagonal()
    evidence = np.maximum(
        term_scores,
        (pair_scores - np.maximum.outer(term_scores, term_scores)).max(axis=1),
    )
    expected = [
        (term, float(value)) for term, value in zip(vocabulary, evidence) if value >= 12
    ]
    assert len(vocabulary) > 1_024 and 2 < len(expected) < len(vocabulary)
    examples = create_df(spark, zip(texts, residuals), "text string, residual double")
    assert_same_rows(find_interacting_terms(examples, 12), expected)


def test_fit_is_independent_of_partitioning(spark, like_a_cluster):
    rng = random.Random(5)
    rows = [(rng.sample(range(20), 6), rng.randrange(2)) for _ in range(300)]
    examples = create_df(spark, rows, "terms array<int>, label int")
    initial_fm = FactorizationMachine.constant(20, 0.0).widened(20, 3)
    expected, actual = (
        initial_fm.fitted(examples.repartition(n), np.full(20, 0.1), 6).parameters
        for n in (1, 7)
    )
    assert (expected == actual).all() and (expected != initial_fm.parameters).any()


def test_fit_is_stable_with_hundreds_of_cooccurring_terms(spark):
    rng = random.Random(7)
    rows = [
        (rng.sample(range(1, 1_500), rng.choice([5, 700])) + [0] * label, label)
        for label in [1, 0, 0, 0, 0] * 60
    ]
    examples = create_df(spark, rows, "terms array<int>, label int")
    penalties = np.append(0.001, np.full(1_499, 0.05))
    fm = (
        FactorizationMachine.constant(1_500, -1.4)
        .widened(1_500, 8)
        .fitted(examples, penalties, 36)
    )
    term_indices, labels = zip(*rows)
    assert (fm.predict(pa.array(term_indices)).round() == labels).all()


def test_scores_30m_characters_in_bounded_memory_without_truncation(model):
    text = (prose(2, 1_000) + " ") * 4_900
    text_array = pa.array([text + "numbskull"])
    tracemalloc.start()
    [score] = model.machine.predict(
        terms.get_term_indices(text_array, model.vocabulary)
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(text) > 30_000_000 and score > 0.5 and peak_bytes < 200 << 20


def test_chunking_long_text_preserves_word_boundaries_and_counts():
    text = prose(4, 200_000)
    [(_, row_indices, term_ids)] = terms.iter_term_batches(pa.array(["short", text]))
    assert sorted(term_ids[row_indices == 1]) == sorted(plain_terms(text))


def test_held_out_precision_and_recall_meet_thresholds(spark, large_dir):
    labels = dict(read_table_rows(large_dir, "labels", "doc_id", "toxic"))
    rows = queries.toxicity_scores(spark, large_dir).collect()
    assert sorted((row.doc_id,) for row in rows) == sorted(
        read_table_rows(large_dir, "documents", "doc_id")
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    held_out_results = [
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert fmean(predicted for toxic, predicted in held_out_results if toxic) >= 0.9
    assert fmean(toxic for toxic, predicted in held_out_results if predicted) >= 0.95


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    read_corpus(spark, small_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    flipped = F.expr("if(crc32(cast(doc_id AS string)) % 5 = 0, 1 - toxic, toxic)")
    read_corpus(spark, small_dir, "labels").withColumn("toxic", flipped).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert_same_rows(
        queries.toxicity_scores(spark, str(tmp_path)),
        queries.toxicity_scores(spark, small_dir),
    )


def test_learns_interactions_a_linear_model_cannot_represent(spark):
    """Each insult is toxic only when paired with its target group."""
    rng = random.Random(0)
    words = ["rusty", "soggy", "kind"]
    groups = ["robots", "mermaids", "pipes"]
    cases = [(rng.choice(words), rng.choice(groups)) for _ in range(3_000)]
    toxic = [
        int(case in [("rusty", "robots"), ("soggy", "mermaids")]) for case in cases
    ]
    docs = create_df(
        spark,
        [
            (n, f"{word} {prose(n, 250)} {group}")
            for n, (word, group) in enumerate(cases)
        ],
    )
    labels = create_df(spark, enumerate(toxic[:2_000]), LABELS_SCHEMA)

    def compute_accuracy(rank):
        scores = score_toxicity(
            docs.filter("doc_id >= 2000"), fit_toxicity(docs, labels, rank=rank)
        )
        return fmean(row.predicted == toxic[row.doc_id] for row in scores.collect())

    assert compute_accuracy(rank=0) < 0.92 and compute_accuracy(rank=8) > 0.99


def held_out_accuracy(spark, cases, filler=10, **options):
    """Return test accuracy on a 50/50 split of synthetic texts that cycle through `cases` (word, group, toxic)."""
    cases = cases * (2_400 // len(cases))
    docs = create_df(
        spark,
        [
            (n, f"{word} {prose(n, filler)} {group}")
            for n, (word, group, _) in enumerate(cases)
        ],
    )
    labels = create_df(
        spark,
        [(n, toxic) for n, (_, _, toxic) in enumerate(cases[:1_200])],
        LABELS_SCHEMA,
    )
    scores = score_toxicity(
        docs.filter("doc_id >= 1200"), fit_toxicity(docs, labels, **options)
    )
    return fmean(row.predicted == cases[row.doc_id][2] for row in scores.collect())


@pytest.mark.parametrize("filler", [10, 250])
def test_learns_interaction_when_one_term_has_no_marginal_effect(spark, filler):
    """The term "robots" appears in half of the toxic texts and half of the clean texts."""
    toxic = [("rusty", "robots", 1), ("numbskull", "", 1)]
    clean = [
        ("rusty", "", 0),
        ("kind", "", 0),
        ("kind", "robots", 0),
        ("kind", "robots", 0),
    ]
    assert held_out_accuracy(spark, toxic + clean, filler) > 0.99


@pytest.mark.parametrize("filler", [10, 250])
def test_learns_interaction_when_neither_term_has_marginal_effect(spark, filler):
    cases = [
        ("rusty", "robots", 1),
        ("soggy", "mermaids", 1),
        ("rusty", "mermaids", 0),
        ("soggy", "robots", 0),
    ]
    assert held_out_accuracy(spark, cases, filler) > 0.99


def test_terms_below_min_evidence_still_contribute(spark):
    cases = [
        ("numbskull", "", 1),
        ("blockhead", "", 1),
        ("dimwit", "", 1),
        *[("", "", 0)] * 5,
    ]
    assert held_out_accuracy(spark, cases, min_evidence=math.inf) > 0.99


def test_learns_toxicity_from_term_frequency(spark):
    toxic = [int(doc_id % 4 == 0) for doc_id in range(600)]
    docs = create_df(
        spark,
        [(n, prose(n, 20) + " turnip" * (1 + label)) for n, label in enumerate(toxic)],
    )
    model = fit_toxicity(docs, create_df(spark, enumerate(toxic[:400]), LABELS_SCHEMA))
    assert_same_rows(
        score_toxicity(docs, model).select("doc_id", "predicted"),
        list(enumerate(toxic)),
    )


def test_keeps_edge_case_rows_and_detects_toxicity_at_end_of_long_text(spark, model):
    clean_rows = EDGE_CASE_ROWS + [(None, "fine"), (60, "twice"), (60, "twice")]
    docs = create_df(
        spark,
        [*clean_rows, (70, prose(1, 100_000) + " NUMBSKULLS"), (None, "numbskull")],
    )
    scores = as_tuples(score_toxicity(docs, model))
    assert len(scores) == len(clean_rows) + 2 and all(
        0 <= score <= 1 for _, score, _ in scores
    )
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.dtypes == docs.dtypes
    assert_same_rows(filtered_df.select("doc_id", "text"), clean_rows)


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    docs = create_df(spark, [*EDGE_CASE_ROWS, (70, "you numbskull")])
    for name, fitted in {
        "taught": model,
        "untaught": fit_toxicity(docs, create_df(spark, [], LABELS_SCHEMA)),
    }.items():
        fitted.save(spark, str(tmp_path / name))
        loaded = ToxicityModel.load(spark, str(tmp_path / name))
        assert_same_rows(score_toxicity(docs, loaded), score_toxicity(docs, fitted))


def test_handles_empty_documents_empty_labels_and_all_negative_labels(spark, model):
    assert score_toxicity(create_df(spark, []), model).isEmpty()
    docs = create_df(spark, [(1, "a"), (2, "b"), (3, "c")])
    assert score_toxicity(
        docs, fit_toxicity(docs, create_df(spark, [], LABELS_SCHEMA))
    ).first().score == pytest.approx(1 / 3)
    subsampled_model = fit_toxicity(
        docs, create_df(spark, [(1, 0), (2, 0), (3, 0)], LABELS_SCHEMA), max_examples=2
    )
    assert score_toxicity(docs, subsampled_model).first().score == pytest.approx(1 / 7)
