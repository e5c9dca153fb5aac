"""Queries that run the corpus operators with production settings. Each takes a SparkSession and a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelens.frames import create_literal_df
from wagelens.llm import simhash, warc
from wagelens.llm.alignment import align_tokens, with_link_statistics
from wagelens.llm.chat import rotate_perspectives
from wagelens.llm.corpus import read_corpus, resolve_tokenizer_path
from wagelens.llm.digest_index import DigestIndex, compute_text_digests
from wagelens.llm.licenses import scan_licenses
from wagelens.llm.near_duplicates import near_duplicate_groups
from wagelens.llm.packing import pack_documents
from wagelens.llm.segmentation import encode_n_best, piece_log_probabilities
from wagelens.llm.site_templates import extract_main_text
from wagelens.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from wagelens.llm.url_filter import apply_url_rules
from wagelens.session import new_scratch_path

# URL filter rules for the crawl, as (host, path, verdict).
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
FOLDS = 5


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses in each document, with their positions and any modifications to the license text."""
    return scan_licenses(read_corpus(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL. Pages that match no rule are allowed."""
    rules = create_literal_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return apply_url_rules(read_corpus(spark, data_dir, "pages"), rules).drop("url")


def best_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the piece ids of each document's three most likely segmentations, with a round-trip decoding check."""
    docs = read_corpus(spark, data_dir, "documents")
    model_path = resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    return encode_n_best(
        docs, model_path, scores=piece_log_probabilities(docs, model_path)
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document retained by exact text deduplication.

    Loads the corpus into a new index incrementally: first the lower half of the id range, then the upper half.
    """
    digests = compute_text_digests(read_corpus(spark, data_dir, "documents"))
    min_id, max_id = digests.agg(F.min("doc_id"), F.max("doc_id")).fillna(0).first()
    in_first_batch = F.coalesce(F.col("doc_id") <= (min_id + max_id) // 2, F.lit(False))
    with DigestIndex(spark) as index:
        for batch_filter in (in_first_batch, ~in_first_batch):
            index.add(digests.filter(batch_filter))
        return index.verdicts(digests).drop("text_hash")


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation from every participant's perspective, with loss masks."""
    return rotate_perspectives(read_corpus(spark, data_dir, "conversations"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. `held_out` flags the documents in the holdout set."""
    scores = score_toxicity(
        read_corpus(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return scores.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the labelled documents, holding out one fifth for evaluation."""
    train_labels = read_corpus(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_toxicity(read_corpus(spark, data_dir, "documents"), train_labels)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate group, using a Hamming distance threshold of two."""
    groups = near_duplicate_groups(read_corpus(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        simhash.to_hex(F.col("fingerprint")).alias("fingerprint"),
        "component_id",
        "kept",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return a payload summary for each page."""
    folder = folder or new_scratch_path(spark, "archives")
    warc.write_warc(read_corpus(spark, data_dir, "pages"), folder)
    return warc.summarize_payloads(warc.read_warc(spark, folder))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token id checksum."""
    docs = read_corpus(spark, data_dir, "documents")
    pieces = pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir), END_OF_DOCUMENT
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "size_class",
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text without the site template, with counts of removed characters by reason."""
    extracted = extract_main_text(read_corpus(spark, data_dir, "pages"))
    char_count = F.length("text").cast("long").alias("n_chars")
    return extracted.select(
        "page_id", "url", "text", char_count, "template_chars", "markup_chars"
    )


def token_alignments(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, returning statistics and a digest of any groups."""
    paths = [
        resolve_tokenizer_path(name, tokenizer_dir)
        for name in (BYTE_TOKENIZER, PIECE_MODEL)
    ]
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = align_tokens(
        read_corpus(spark, data_dir, "documents"), *paths
    ).withColumn("groups_sha256", digest)
    link_stats = with_link_statistics(aligned.drop("groups"))
    return link_stats.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0
