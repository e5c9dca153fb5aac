"""SimHash fingerprinting (Charikar, STOC 2002), implemented with Spark's built-in functions."""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelens.llm.corpus import words

BITS = 64


def compute_simhash(
    df: DataFrame,
    keys: list[str],
    text: Column,
    shingle_size: int,
    weight: Callable[[Column], Column],
) -> DataFrame:
    """Compute a 64-bit SimHash `fingerprint` of `text`, grouped by `keys`.

    Terms are space-joined shingles of `shingle_size` words; a shorter text is a single term. Each occurrence of a
    term adds its `weight` to the bits set in its XXH64 hash and subtracts it from the others. A fingerprint bit is
    set if its total is positive, so a text without words has fingerprint 0.

    Terms are aggregated map-side, so only one row per text is shuffled.
    """
    word_cols = [f"_word{i}" for i in range(shingle_size)]
    num_shingles = F.greatest(F.size("_words") - (shingle_size - 1), F.lit(1))
    shingles = F.arrays_zip(
        *[F.slice("_words", i + 1, num_shingles) for i in range(shingle_size)]
    )
    terms_df = (
        df.select(*keys, words(text).alias("_words"))
        .select(*keys, F.inline_outer(shingles).alias(*word_cols))
        .select(*keys, F.concat_ws(" ", *word_cols).alias("_term"))
        .select(
            *keys,
            F.xxhash64("_term").alias("_hash"),
            F.when(F.col("_term") == "", 0)
            .otherwise(weight(F.col("_term")))
            .cast("long")
            .alias("_weight"),
        )
    )
    # Sign-extend each bit to an all-ones or all-zeros mask, which selects the weight without branching.
    masks = [
        f"shiftright(shiftleft(_hash, {BITS - 1 - bit}), {BITS - 1})"
        for bit in range(BITS)
    ]
    bit_weight_sums = [
        F.expr(f"sum({mask} & _weight) AS _ayes{bit}") for bit, mask in enumerate(masks)
    ]
    bit_exprs = [
        f"if(_ayes{bit} * 2 > _votes, shiftleft(1L, {bit}), 0L)" for bit in range(BITS)
    ]
    totals_df = terms_df.groupBy(*keys).agg(
        F.sum("_weight").alias("_votes"), *bit_weight_sums
    )
    return totals_df.select(*keys, F.expr(" | ".join(bit_exprs)).alias("fingerprint"))


def hamming_distance(a: Column, b: Column) -> Column:
    """Return the number of bits that differ between two fingerprints."""
    return F.bit_count(a.bitwiseXOR(b))


def hamming_similarity(a: Column, b: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts and about 0.5 for unrelated ones."""
    return 1 - hamming_distance(a, b) / BITS


def to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), BITS // 4, "0"))


def bit_ranges(num_ranges: int) -> list[range]:
    """Split a fingerprint's bit positions into `num_ranges` ranges of nearly equal size."""
    if not 1 <= num_ranges <= BITS:
        raise ValueError(f"A fingerprint cannot be cut into {num_ranges} parts.")
    return [
        range(*bounds)
        for bounds in pairwise(BITS * i // num_ranges for i in range(num_ranges + 1))
    ]


def bit_mask(*ranges: range) -> Column:
    """Return a 64-bit mask with the bits in `ranges` set."""
    unsigned = sum(1 << bit for bits in ranges for bit in bits)
    return F.lit(int.from_bytes(unsigned.to_bytes(8), signed=True)).cast("long")
