"""Corpus table access, and the text, word and row key definitions shared by all operators."""

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagelens.sources.tables import table_path

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the `documents`, `labels`, `pages` or `conversations` table without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, table_name))


def resolve_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)


def null_to_empty(column: str) -> Column:
    """Replace nulls in a text column with the empty string."""
    return F.coalesce(F.col(column), F.lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and a non-null `text`, so that other input columns cannot collide with an operator's."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        null_to_empty("text").alias("text"),
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z and leave all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def words(text: Column) -> Column:
    """Split text into non-empty words on ASCII whitespace."""
    return F.array_remove(F.split(text, WHITESPACE_PATTERN), "")


def text_hash() -> Column:
    """Return the `text_hash` column, which distinguishes rows with a duplicate or null `doc_id`."""
    return F.xxhash64(null_to_empty("text")).alias("text_hash")


def select_rows_by_key(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return one row of `docs`, with all its columns, for each `doc_id` and `text_hash` in `selected_keys`.

    Texts are shuffled once, with map-side deduplication before the shuffle.
    """
    non_text_cols = [
        docs[f"`{name.replace('`', '``')}`"] for name in docs.columns if name != "text"
    ]
    # The window and the join share a shuffle only if their key is a single plain, non-nullable column.
    keyed_rows = docs.select(
        F.concat_ws(":", F.col("doc_id").cast("long"), text_hash()).alias("key"),
        F.xxhash64(F.to_json(F.struct(*non_text_cols))).alias("tie_break"),
        F.struct("*").alias("row"),
    )
    return (
        keyed_rows.withColumn(
            "repeat",
            F.row_number().over(Window.partitionBy("key").orderBy("tie_break")),
        )
        .filter(F.col("repeat") == 1)
        .join(
            selected_keys.select(F.concat_ws(":", "doc_id", "text_hash").alias("key")),
            "key",
            "left_semi",
        )
        .select("row.*")
    )
