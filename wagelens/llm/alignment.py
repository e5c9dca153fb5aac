"""Token alignment between two tokenizers, A and B, for model distillation or embedding transfer.

A group is the text span between two consecutive token boundaries shared by both tokenizers. A link is an A token and
a B token that overlap by at least one byte.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wagelens.llm.batches import broadcast_with_code, slice_text_batches
from wagelens.llm.corpus import select_texts
from wagelens.llm.token_intervals import ALIGNMENT_SCHEMA, TokenizerPair
from wagelens.session import materialize, register_pickle_by_value, spread

register_pickle_by_value(__name__)

_PAIR_KEYS = ["a_id", "b_id"]
_ALIGNED_SCHEMA = ALIGNMENT_SCHEMA.insert(0, pa.field("doc_id", pa.int64()))


def align_tokens(
    docs: DataFrame, byte_bpe_path: str, sentencepiece_path: str
) -> DataFrame:
    """Align each document, returning `doc_id`, token counts `n_a`, `n_b`, `n_groups`, `n_links`, `groups` and `pairs`.

    A is a byte-level BPE tokenizer. Its input is prefixed with a space to match the SentencePiece model B, which adds
    one itself. Special token strings are treated as plain text. `groups` encodes the full alignment as token ids, e.g.
    `a1,a2|b1;a3|b2,b3`, and `pairs` lists each distinct linked `a_id` and `b_id` pair with its number of `links`.

    Texts are never truncated. A text yields no tokens if it is null or empty, or if either tokenizer fails to
    reproduce it byte for byte. Every row is aligned, including duplicates and rows with a null id. Other columns are
    ignored, empty input returns no rows, and no shuffle is needed.
    """
    tokenizers = broadcast_with_code(
        docs.sparkSession, TokenizerPair(byte_bpe_path, sentencepiece_path)
    )

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, text_bytes=2 << 20):
            yield pa.record_batch(
                [batch["doc_id"], *tokenizers.value.align(batch["text"]).columns],
                _ALIGNED_SCHEMA,
            )

    return spread(select_texts(docs)).mapInArrow(
        align, from_arrow_schema(_ALIGNED_SCHEMA)
    )


def count_token_pairs(aligned: DataFrame) -> DataFrame:
    """Return the link `count` per `a_id` and `b_id`. `is_best` flags each B id's most frequent pairs, including ties.

    The best pairs map B's vocabulary to A's. Window partitions are bounded by A's vocabulary size.
    """
    counts = (
        aligned.select(F.inline("pairs"))
        .groupBy(_PAIR_KEYS)
        .agg(F.sum("links").alias("count"))
    )
    return counts.withColumn(
        "is_best", F.col("count") == F.max("count").over(Window.partitionBy("b_id"))
    )


def with_link_statistics(
    aligned: DataFrame, max_broadcast_pairs: int = 500_000
) -> DataFrame:
    """Replace `pairs` with statistics on the frequency of each row's links across `aligned`. Keep all other columns.

    `n_best` counts the links whose pair is the best for its B id, and `count_sum` sums each link's pair count from
    `count_token_pairs`. Up to `max_broadcast_pairs` frequent pairs use a broadcast join. Only links of rarer pairs are
    shuffled, and none of those pairs accounts for more than 1 / `max_broadcast_pairs` of all links, which bounds skew.
    """
    passthrough_cols = aligned.drop("pairs", "n_best", "count_sum").columns
    payload = F.struct(*[f"`{name.replace('`', '``')}`" for name in passthrough_cols])
    rows = materialize(
        aligned.select(
            F.monotonically_increasing_id().alias("row"), payload.alias("own"), "pairs"
        )
    )
    counts = materialize(count_token_pairs(rows))
    num_pairs, num_links = counts.agg(F.count("*"), F.sum("count")).first()
    threshold = (
        num_links // max_broadcast_pairs if num_pairs > max_broadcast_pairs else 0
    )
    links = rows.select("row", F.inline("pairs"))
    frequent = F.broadcast(counts.where(F.col("count") > threshold))
    joined = links.join(frequent, _PAIR_KEYS)
    if threshold:
        rare = counts.where(F.col("count") <= threshold)
        joined = joined.unionByName(
            links.join(frequent, _PAIR_KEYS, "left_anti").join(rare, _PAIR_KEYS)
        )
    statistics = joined.groupBy("row").agg(
        F.sum(F.when(F.col("is_best"), F.col("links"))).alias("n_best"),
        F.sum(F.col("links") * F.col("count")).alias("count_sum"),
    )
    return (
        rows.drop("pairs")
        .join(statistics, "row", "left")
        .fillna(0)
        .select("own.*", "n_best", "count_sum")
    )
