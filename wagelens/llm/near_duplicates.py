"""Near-duplicate detection using SimHash fingerprints matched on deletion-variant signatures.

Each fingerprint is split into `max_distance // 2 + 1` segments, so two fingerprints within `max_distance` have a segment
that differs by at most one bit (Zhang et al., HmSearch, SSDBM 2013). Those segments match when that bit is a wildcard.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelens.llm import simhash, skew
from wagelens.llm.batches import lengths_to_offsets, split_by_size
from wagelens.llm.corpus import ascii_lower, select_rows_by_key, text_hash, select_texts
from wagelens.operators.components import find_component_roots, connected_components
from wagelens.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

_COMPARISONS_PER_BATCH = 1 << 19


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, tile_size: int = 512
) -> DataFrame:
    """Return each document's `doc_id`, `text_hash`, `fingerprint`, `component_id` and `kept` flag.

    The fingerprint is the unweighted SimHash of the text's shingles after ASCII lowercasing. Fingerprints within Hamming
    distance `max_distance` are connected. `component_id` is the smallest id in the connected component, and that
    document is kept.

    All shingles are used, regardless of text length. Null, empty and blank texts have fingerprint 0 and are matched like
    any other. Rows are deduplicated by id and text. Null ids sort last. Other columns are ignored, and empty input
    returns no rows.
    """
    texts_df = select_texts(docs).withColumn("text_hash", text_hash())
    fingerprints_df = materialize(
        simhash.compute_simhash(
            texts_df,
            ["doc_id", "text_hash"],
            ascii_lower(F.col("text")),
            shingle_words,
            lambda _: F.lit(1),
        )
    )
    sort_key = F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "text_hash")
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    components_df = connected_components(
        find_spanning_edges(distinct_df.select("fingerprint"), max_distance, tile_size)
    )
    members_df = materialize(
        distinct_df.join(components_df.toDF("fingerprint", "component"), "fingerprint")
    )
    canonical_df = skew.salted_lookup_join(
        members_df,
        members_df.groupBy("component").agg(F.min("first").alias("leader")),
        "component",
    )
    canonical_lookup_df = distinct_df.join(
        canonical_df.select("fingerprint", "leader"), "fingerprint", "left"
    ).select("fingerprint", F.coalesce("leader", "first").alias("leader"))
    return skew.salted_lookup_join(
        fingerprints_df, canonical_lookup_df, "fingerprint"
    ).select(
        "doc_id",
        "text_hash",
        "fingerprint",
        F.col("leader.doc_id").alias("component_id"),
        (sort_key == F.col("leader")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Deduplicate documents, keeping one unmodified row per group from `near_duplicate_groups`."""
    return select_rows_by_key(
        docs, near_duplicate_groups(docs, shingle_words, max_distance).filter("kept")
    )


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int = 2, tile_size: int = 512
) -> DataFrame:
    """Return edges (`a`, `b`) over distinct fingerprints with the same components as all pairs within `max_distance`.

    During verification, each connected component is reduced to a star graph, so a dense cluster of near duplicates
    never emits all of its pairs. An edge may therefore represent a transitive match.
    """
    segments = simhash.bit_ranges(max_distance // 2 + 1)
    segment_values = F.array_distinct(
        F.array(
            *[
                F.col("fingerprint").bitwiseAND(simhash.bit_mask(bits))
                for bits in segments
            ]
        )
    )
    postings_df = fingerprints.select(
        F.explode(segment_values).alias("bucket"), F.col("fingerprint").alias("member")
    )
    tiles_df = materialize(skew.split_into_tiles(postings_df, tile_size))
    exact_matches_df = skew.build_self_matches(skew.drop_singleton_buckets(tiles_df))
    variant_matches_df = _match_segment_variants(
        tiles_df.select("bucket", "tiles").distinct(), segments
    )
    candidates_df = skew.build_tile_pairs(
        exact_matches_df.unionByName(variant_matches_df), tiles_df
    )
    return candidates_df.mapInArrow(
        partial(_build_verified_forest, max_distance=max_distance), "a long, b long"
    ).distinct()


def _match_segment_variants(buckets: DataFrame, segments: list[range]) -> DataFrame:
    """Return the pairs of segment values that share a single-wildcard variant.

    The index holds distinct values, so each variant matches at most two (one per state of the wildcard bit),
    regardless of how many fingerprints share a segment.
    """
    bucket = F.col("bucket")
    segment_bits = [
        F.when(bucket.bitwiseAND(simhash.bit_mask(bits)) == bucket, F.lit(list(bits)))
        for bits in segments
    ]
    variants_df = buckets.withColumn(
        "wildcard", F.explode(F.flatten(F.array_compact(F.array(*segment_bits))))
    ).withColumn("variant", F.expr("bucket & ~shiftleft(1L, wildcard)"))
    bit_clear_df = variants_df.filter(bucket == F.col("variant")).toDF(
        "bucket_a", "tiles_a", "wildcard", "variant"
    )
    bit_set_df = variants_df.filter(bucket != F.col("variant")).toDF(
        "bucket_b", "tiles_b", "wildcard", "variant"
    )
    return (
        bit_clear_df.drop("bucket_a")
        .join(bit_set_df.drop("bucket_b").hint("merge"), ["variant", "wildcard"])
        .selectExpr(
            "variant AS bucket_a",
            "tiles_a",
            "variant | shiftleft(1L, wildcard) AS bucket_b",
            "tiles_b",
        )
    )


def _build_verified_forest(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left, right = (column.flatten().to_numpy() for column in batch.columns)
        left_sizes, right_sizes = (
            column.value_lengths().to_numpy().astype(np.int64)
            for column in batch.columns
        )
        left_starts = lengths_to_offsets(left_sizes)
        right_starts = lengths_to_offsets(right_sizes)
        pair_counts = left_sizes * right_sizes
        for start, end in split_by_size(pair_counts, _COMPARISONS_PER_BATCH):
            row = np.repeat(np.arange(start, end), pair_counts[start:end])
            i, j = np.divmod(
                np.arange(len(row))
                - lengths_to_offsets(pair_counts[start:end])[row - start],
                right_sizes[row],
            )
            a = left[left_starts[row] + i]
            b = right[right_starts[row] + j]
            is_match = (a != b) & (
                np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance
            )
            nodes, endpoints = np.unique(
                np.concatenate([a[is_match], b[is_match]]), return_inverse=True
            )
            roots = nodes[find_component_roots(*np.split(endpoints, 2), len(nodes))]
            yield pa.record_batch(
                {"a": roots[roots != nodes], "b": nodes[roots != nodes]}
            )
