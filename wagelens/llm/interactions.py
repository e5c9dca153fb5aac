"""Detect pairwise feature interactions among all terms in the examples, regardless of their distance in a text.

Examples have a `text` and a `residual`: the label minus the prediction of a single-term model. A set of examples is
evidence against that model if its residuals are biased, as measured by 2 * sum(r)^2 / sum(|r|), which is approximately
chi-squared under the null hypothesis. Two terms interact if the examples containing both give more evidence than the
examples of either term individually.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelens.frames import create_literal_df
from wagelens.llm.batches import slice_text_batches
from wagelens.llm.factorization import quantize_for_sum
from wagelens.llm.terms import iter_term_batches, get_term_indices
from wagelens.session import register_pickle_by_value

register_pickle_by_value(__name__)

_AGGREGATION_BUFFER_BYTES = 1 << 22
_TILE_TERMS = 1024
_BLOCK_ROWS = 2048
_TILE_BLOCKS_SCHEMA = "a int, b int, bits_a binary, bits_b binary, residuals binary"
_EVIDENCE_SCHEMA = "term long, evidence double"


def sum_residuals_by_term(examples: DataFrame) -> DataFrame:
    """Return the absolute sums of the positive (`above`) and negative (`below`) residuals for each `term`."""
    partial_sums_df = examples.select("text", "residual").mapInArrow(
        _preaggregate_terms, "term long, above double, below double"
    )
    return partial_sums_df.groupBy("term").agg(
        F.sum("above").alias("above"), F.sum("below").alias("below")
    )


def find_interacting_terms(examples: DataFrame, min_evidence: float) -> DataFrame:
    """Return each `term` whose residual `evidence`, individually or in a pair, is at least `min_evidence`.

    A pair's evidence is at most twice the larger one-sided residual sum of either term, so terms below that bound are
    safely pruned. Almost none remain when single terms explain the labels. The remaining terms are split into tiles,
    and each task multiplies the example-term matrices of two tiles. Term pairs are never materialized as rows.
    """
    # No term's residual sum can exceed the global one, so this check often avoids scanning the texts.
    [max_residual_sum] = (
        examples.groupBy(F.col("residual") > 0)
        .sum("residual")
        .agg(F.max(F.abs("sum(residual)")))
        .first()
    )
    candidates_df = (
        sum_residuals_by_term(examples)
        .filter(2 * F.greatest("above", "below") >= min_evidence)
        .select("term")
    )
    if 2 * (max_residual_sum or 0) < min_evidence or not len(
        terms := candidates_df.toArrow()["term"].combine_chunks().sort()
    ):
        return create_literal_df(examples.sparkSession, [], _EVIDENCE_SCHEMA)
    blocks_df = examples.select("text", "residual").mapInArrow(
        partial(_build_tile_blocks, terms=terms), _TILE_BLOCKS_SCHEMA
    )

    def select_significant_terms(group: pa.Table) -> pa.Table:
        evidence = _compute_pair_evidence(group)
        term_indices = np.add.outer(
            [group[side][0].as_py() * _TILE_TERMS for side in "ab"],
            np.arange(_TILE_TERMS),
        )
        is_significant = evidence >= min_evidence
        return pa.table(
            {
                "term": terms.take(term_indices[is_significant]),
                "evidence": evidence[is_significant],
            }
        )

    evidence_df = blocks_df.groupBy("a", "b").applyInArrow(
        select_significant_terms, _EVIDENCE_SCHEMA
    )
    return evidence_df.groupBy("term").agg(F.max("evidence").alias("evidence"))


def _preaggregate_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute partial residual sums per term for each batch of texts, before the shuffle."""
    for batch in slice_text_batches(batches, _AGGREGATION_BUFFER_BYTES):
        residuals = quantize_for_sum(batch["residual"].to_numpy())
        chunks = [
            (terms, residuals[batch_slice][rows])
            for batch_slice, rows, terms in iter_term_batches(batch["text"])
        ]
        terms, term_residuals = map(np.concatenate, zip(*chunks))
        encoded = pa.array(terms).dictionary_encode()
        sums = [
            np.bincount(
                encoded.indices.to_numpy(), np.maximum(sign * term_residuals, 0)
            ).astype(float)
            for sign in (1, -1)
        ]
        yield pa.record_batch([encoded.dictionary, *sums], ["term", "above", "below"])


def _build_tile_blocks(
    batches: Iterable[pa.RecordBatch], terms: pa.Array
) -> Iterator[pa.RecordBatch]:
    """Yield bit-packed example-term matrices for each block of examples and each pair of tiles of `terms`."""
    num_tiles = -(-len(terms) // _TILE_TERMS)
    for block in (
        batch.slice(offset, _BLOCK_ROWS)
        for batch in batches
        for offset in range(0, len(batch), _BLOCK_ROWS)
    ):
        term_indices = get_term_indices(block["text"], terms)
        rows = np.arange(len(block)).repeat(term_indices.value_lengths().to_numpy())
        tile_ids, columns = np.divmod(term_indices.flatten().to_numpy(), _TILE_TERMS)
        bitmaps = []
        residuals = quantize_for_sum(block["residual"].to_numpy()).tobytes()
        for tile_id in range(num_tiles):
            has_term = np.zeros((len(block), _TILE_TERMS), bool)
            has_term[rows[tile_ids == tile_id], columns[tile_ids == tile_id]] = True
            bitmaps.append(np.packbits(has_term).tobytes())
        for a, b in combinations_with_replacement(range(num_tiles), 2):
            row = {
                "a": np.int32(a),
                "b": np.int32(b),
                "bits_a": bitmaps[a],
                "bits_b": bitmaps[b],
                "residuals": residuals,
            }
            yield pa.RecordBatch.from_pylist([row])


def _compute_pair_evidence(blocks: pa.Table) -> np.ndarray:
    """Return, for each term in a tile pair, the larger of its marginal evidence and its best cross-tile pairwise gain."""
    joint_sums = np.zeros((2, _TILE_TERMS, _TILE_TERMS))
    marginal_sums = np.zeros((2, 2, _TILE_TERMS))
    for block in (blocks.slice(row, 1).to_pylist()[0] for row in range(len(blocks))):
        a, b = (
            np.unpackbits(np.frombuffer(block[f"bits_{side}"], np.uint8)).reshape(
                -1, _TILE_TERMS
            )
            for side in "ab"
        )
        residuals = np.frombuffer(block["residuals"])
        for sign_index, mask in enumerate([residuals > 0, residuals < 0]):
            weights = np.abs(residuals[mask])
            joint_sums[sign_index] += (a[mask].T * weights) @ b[mask].astype(float)
            marginal_sums[sign_index] += [weights @ a[mask], weights @ b[mask]]
    marginal_evidence = _imbalance_score(*marginal_sums)
    gains = _imbalance_score(*joint_sums) - np.maximum.outer(*marginal_evidence)
    return np.maximum(marginal_evidence, [gains.max(axis=1), gains.max(axis=0)])


def _imbalance_score(above: np.ndarray, below: np.ndarray) -> np.ndarray:
    return 2 * (above - below) ** 2 / np.maximum(above + below, 1)
