"""Exact deduplication against a persistent index of text digests."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelens.llm.corpus import (
    WHITESPACE_PATTERN,
    select_rows_by_key,
    text_hash,
    select_texts,
)
from wagelens.llm.skew import salted_lookup_join
from wagelens.session import materialize, new_scratch_path
from wagelens.sources import filesystem


def compute_text_digests(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, `text_hash` and `digest`, materialized so that the texts are read only once.

    The digest is the SHA-256 of the full text with each run of ASCII whitespace collapsed to one space.
    Null text is treated as empty, and other columns are ignored.
    """
    digest = F.unhex(F.sha2(F.regexp_replace("text", WHITESPACE_PATTERN, " "), 256))
    return materialize(
        select_texts(docs).select("doc_id", text_hash(), digest.alias("digest"))
    )


class DigestIndex:
    """Persistent mapping from the `digest` of every text seen so far to the `keep_id` of its canonical document.

    The index is a Parquet table at `path`, bucketed and sorted by digest, so a batch can be sort-merge joined without
    shuffling the index. Later sessions can reopen it by path. Without a path, a new index is created in the shared
    scratch directory. `buckets` defaults to the session's shuffle partition count and is fixed at creation. Concurrent
    writers are not supported. As a context manager, it drops its catalog entry on exit; its files and results remain.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, buckets: int | None = None
    ):
        self._spark = spark
        self.path = (path or new_scratch_path(spark, "digest-index")).rstrip("/")
        self.buckets = self._settle_buckets(
            buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        self._table = (
            f"digest_index_{hashlib.sha256(self.path.encode()).hexdigest()[:24]}"
        )
        fs, hadoop_path = filesystem.get_fs_and_path(spark, self.path)
        location = (
            fs.makeQualified(hadoop_path)
            .toString()
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table} (digest binary, keep_id bigint) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{location}'"
        )

    def __enter__(self) -> "DigestIndex":
        return self

    def __exit__(self, *_) -> None:
        self._spark.sql(f"DROP TABLE IF EXISTS {self._table}")

    def entries(self) -> DataFrame:
        """Refresh the table and return the current index entries."""
        self._spark.catalog.refreshTable(self._table)
        return self._spark.table(self._table)

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return each digest in a `compute_text_digests` batch that is not yet indexed, with its smallest id."""
        # Materialize first, or the optimizer would push the join below the aggregation, sending all copies to one task.
        incoming = materialize(
            digests.groupBy("digest").agg(F.min("doc_id").alias("keep_id"))
        )
        return incoming.repartition(self.buckets, "digest").join(
            self.entries().hint("merge"), "digest", "left_anti"
        )

    def add(self, digests: DataFrame) -> None:
        """Append a batch's new digests. Idempotent: a retry, even after a partial write, adds only missing entries."""
        self.unseen(digests).write.insertInto(self._table)

    def compacted(self, path: str, buckets: int | None = None) -> "DigestIndex":
        """Return a compacted copy at a new `path`, with one file per bucket instead of one per bucket and batch.

        Increase `buckets` when the corpus has outgrown the current count. This index is unchanged, and calling the
        method again resumes an interrupted copy.
        """
        target = DigestIndex(self._spark, path, buckets or self.buckets)
        target.add(self.entries().withColumnRenamed("keep_id", "doc_id"))
        return target

    def verdicts(self, digests: DataFrame) -> DataFrame:
        """Return the deduplication result for each row of `digests`, which must already be added to the index.

        The columns are `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` and `text_hash`. The canonical document
        has the smallest id in the earliest batch containing the text; a null id is chosen only if there is no other.
        `group_size` counts the rows of `digests` with that text. Identical rows all count and get the same result.
        """
        sizes = digests.groupBy("digest").agg(F.count("*").alias("group_size"))
        groups = sizes.repartition(self.buckets, "digest").join(
            self.entries().hint("merge"), "digest"
        )
        return salted_lookup_join(digests, groups, "digest").select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
            "text_hash",
        )

    def _settle_buckets(self, requested_buckets: int) -> int:
        metadata_path = f"{self.path}/_buckets"
        if not filesystem.exists(self._spark, metadata_path):
            filesystem.create_once(self._spark, metadata_path, str(requested_buckets))
        return int(filesystem.read_last_match(self._spark, metadata_path))


def drop_exact_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Add `docs` to the index and return one unchanged row for each text not seen in an earlier batch.

    Identical rows are deduplicated too. Rerunning a batch returns the same rows, and an empty batch returns none.
    """
    digests = compute_text_digests(docs)
    index.add(digests)
    canonical_groups = (
        index.verdicts(digests).filter("kept").groupBy("text_sha256", "doc_id")
    )
    return select_rows_by_key(
        docs, canonical_groups.agg(F.min("text_hash").alias("text_hash"))
    )
