"""Weighted SimHash fingerprints and near-duplicate search using permuted block tables (Manku et al., WWW 2007).

Everything here runs in the JVM.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelens.llm import simhash, skew
from wagelens.llm.corpus import null_to_empty, text_hash
from wagelens.session import materialize


def fingerprint_texts(
    docs: DataFrame,
    keys: tuple[str, ...] = ("doc_id",),
    shingle_size: int = 2,
    max_weight: int = 24,
) -> DataFrame:
    """Return the `keys` and a 64-bit `fingerprint` of each full `text`.

    A shingle is a sequence of `shingle_size` lowercased words. Its weight is its frequency in the text times its byte
    length, with the length capped at `max_weight`. Length is a proxy for rarity, which keeps stop words from dominating
    and makes fingerprints comparable across corpora.

    Null, empty or blank text has fingerprint 0, and a tied vote sets its bit to 0. Rows with the same keys and text are
    deduplicated. Null keys are preserved, other columns are ignored, and empty input returns no rows.
    """
    rows = docs.select(*keys, text_hash(), null_to_empty("text").alias("text"))
    fingerprints = simhash.compute_simhash(
        rows,
        [*keys, "text_hash"],
        F.lower("text"),
        shingle_size,
        weight=lambda shingle: F.least(F.octet_length(shingle), F.lit(max_weight)),
    )
    return fingerprints.drop("text_hash")


def find_similar_fingerprints(
    df: DataFrame, radius: int = 3, num_blocks: int = 6, tile_size: int = 512
) -> DataFrame:
    """For each distinct `fingerprint` in `df`, find all others within Hamming distance `radius`.

    Matches are returned in one or more `close` arrays. Each appears exactly once, with its `distance`, smallest
    `doc_id`, `fingerprint` and number of `copies`. Fingerprints with no matches are omitted.

    Fingerprints are split into `num_blocks` blocks. Matches differ in at most `radius` blocks, so there is one table
    for each way of excluding that many, keyed by the remaining blocks. More blocks mean more tables and fewer
    false-positive candidates per table.
    """
    if not 0 <= radius < num_blocks:
        raise ValueError("There must be more blocks than the radius has bits.")
    masks = [
        simhash.bit_mask(*blocks)
        for blocks in combinations(simhash.bit_ranges(num_blocks), num_blocks - radius)
    ]
    keys = F.array(*[F.col("fingerprint").bitwiseAND(mask) for mask in masks])
    entries = (
        materialize(_group_by_fingerprint(df))
        .select("*", F.posexplode(keys).alias("table", "key"))
        .select(
            F.xxhash64("table", "key").alias("bucket"),
            F.struct("fingerprint", "table", "doc_id", "copies").alias("member"),
        )
    )
    tiles = materialize(
        skew.drop_singleton_buckets(skew.split_into_tiles(entries, tile_size))
    )
    fingerprint = F.col("fingerprint")

    def is_first_match(other: Column) -> Column:
        diff = fingerprint.bitwiseXOR(other.fingerprint)
        first_table = F.coalesce(
            *[
                F.when(diff.bitwiseAND(mask) == 0, table)
                for table, mask in enumerate(masks)
            ]
        )
        return (
            F.bit_count(diff).between(1, radius)
            & (other.table == F.col("table"))
            & (first_table == other.table)
        )

    def build_match(other: Column) -> Column:
        fields = [
            other[name].alias(name) for name in ("doc_id", "fingerprint", "copies")
        ]
        return F.struct(
            simhash.hamming_distance(fingerprint, other.fingerprint).alias("distance"),
            *fields
        )

    return (
        skew.build_tile_pairs(skew.build_self_matches(tiles), tiles)
        .select(F.inline("members_a"), "members_b")
        .select(
            "fingerprint",
            F.transform(F.filter("members_b", is_first_match), build_match).alias(
                "close"
            ),
        )
        .filter(F.size("close") > 0)
    )


def with_neighbours(
    df: DataFrame, radius: int = 3, num_blocks: int = 6, tile_size: int = 512
) -> DataFrame:
    """Return each `doc_id` and `fingerprint` of a materialized `df` with its neighbour statistics.

    `neighbours` counts the other rows within Hamming distance `radius`, including identical fingerprints.
    `first_neighbour_id` is the smallest `doc_id` among those rows and the row itself. Both are null for a null
    fingerprint. Other columns are ignored.
    """
    matches = find_similar_fingerprints(df, radius, num_blocks, tile_size).select(
        "fingerprint",
        F.array_min("close.doc_id").alias("doc_id"),
        F.aggregate(
            "close.copies", F.lit(0).cast("long"), lambda total, copies: total + copies
        ).alias("copies"),
    )
    neighbour_stats = (
        matches.unionByName(_group_by_fingerprint(df))
        .groupBy("fingerprint")
        .agg(
            (F.sum("copies") - 1).alias("neighbours"),
            F.min("doc_id").alias("first_neighbour_id"),
        )
    )
    return skew.salted_lookup_join(
        df.select("doc_id", "fingerprint"), neighbour_stats, "fingerprint"
    )


def _group_by_fingerprint(df: DataFrame) -> DataFrame:
    return df.groupBy("fingerprint").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
    )
