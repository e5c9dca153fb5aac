"""Build packed training sequences from raw documents: toxicity filtering, exact and near deduplication, then packing.

Each stage consumes the previous stage's output. Results are materialized as Parquet in shared storage, so losing an
executor recomputes at most part of one stage. All stages but the last preserve the input columns, regardless of their
names. Texts are never truncated. Null texts are treated as empty, null ids sort last, duplicate rows are reduced to
one, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from wagelens.llm.corpus import read_corpus, resolve_tokenizer_path
from wagelens.llm.digest_index import DigestIndex, drop_exact_duplicates
from wagelens.llm.near_duplicates import drop_near_duplicates
from wagelens.llm.packing import pack_documents
from wagelens.llm.queries import END_OF_DOCUMENT, PACKING_TOKENIZER, toxicity_model
from wagelens.llm.toxicity import ToxicityModel, drop_toxic
from wagelens.session import materialize


def without_toxic(
    spark: SparkSession, docs: DataFrame, sf_dir: str, model_path: str | None = None
) -> DataFrame:
    """Drop toxic documents, using a saved model or one trained on the labelled documents in `sf_dir`.

    Identical rows get the same classification.
    """
    return drop_toxic(
        docs,
        (
            ToxicityModel.load(spark, model_path)
            if model_path
            else toxicity_model(spark, sf_dir)
        ),
    )


def without_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str, index_path: str | None = None
) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the document with the smallest id.

    If `index_path` is set, also drop texts that previous runs recorded in that index.
    """
    with DigestIndex(spark, index_path) as index:
        return drop_exact_duplicates(docs, index)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the smallest id in each connected component of similar SimHash fingerprints."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into 2,048-token sequences, returning token id segments and their positions."""
    return pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT
    )


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("simhash_near_dedup", without_near_copies),
    ("packing", packed),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    model_path: str | None = None,
    index_path: str | None = None,
) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    To process a corpus incrementally, pass the same saved toxicity model and digest index for every batch.
    """
    stage_options = {
        "toxicity": {"model_path": model_path},
        "exact_dedup": {"index_path": index_path},
    }
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir, **stage_options.get(name, {})))
    return docs
