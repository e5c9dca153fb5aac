"""Test exact deduplication within and across batches."""

import re
from hashlib import sha256
from pathlib import Path

import pyarrow.parquet as pq

from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_df,
    run_duckdb_query,
    read_table_rows,
)
from tests.support import assert_same_rows
from wagelens.llm import queries
from wagelens.llm.digest_index import (
    DigestIndex,
    drop_exact_duplicates,
    compute_text_digests,
)


def deduplicate_rows(spark, rows, index):
    return drop_exact_duplicates(create_df(spark, rows), index).select("doc_id", "text")


def brute_force(rows):
    ids_by_digest = {}
    for doc_id, text in rows:
        ids_by_digest.setdefault(
            sha256(re.sub(rb"\s+", b" ", (text or "").encode())).hexdigest(), []
        ).append(doc_id)
    return [
        (i, min(ids), len(ids), i == min(ids), digest)
        for digest, ids in ids_by_digest.items()
        for i in ids
    ]


def test_sample_documents_match_brute_force_across_batches(spark, sample_dir):
    expected = brute_force(read_table_rows(sample_dir, "documents", "doc_id", "text"))
    midpoint = (min(expected)[0] + max(expected)[0]) // 2
    assert any(keep_id <= midpoint < doc_id for doc_id, keep_id, *_ in expected)
    assert_same_rows(queries.exact_duplicates(spark, sample_dir), expected)


def test_sample_documents_match_duckdb(spark, sample_dir):
    assert_same_rows(
        queries.exact_duplicates(spark, sample_dir),
        run_duckdb_query(queries.exact_duplicates, sample_dir),
    )


def test_handles_edge_case_texts_and_hot_key(spark, like_a_cluster):
    rows = EDGE_CASE_ROWS + [
        (100 + doc_id, text and text.replace(" ", "\n "))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    rows += [(doc_id, "hot") for doc_id in range(200, 2_200)] + [
        (50, EDGE_CASE_ROWS[-1][1] + "!")
    ]
    index = DigestIndex(spark)
    digests_df = compute_text_digests(create_df(spark, rows))
    index.add(digests_df)
    assert_same_rows(index.verdicts(digests_df).drop("text_hash"), brute_force(rows))


def test_reopened_index_retains_earlier_batches_and_reruns_are_idempotent(
    spark, tmp_path
):
    path = str(tmp_path / "the 'index'")
    with DigestIndex(spark, path, 3) as index:
        first_batch_df = deduplicate_rows(spark, [(5, "a"), (6, "a"), (7, "b")], index)
    assert_same_rows(first_batch_df, [(5, "a"), (7, "b")])
    reopened = DigestIndex(spark, path, 5)
    for _ in range(2):
        assert_same_rows(
            deduplicate_rows(spark, [(1, "a"), (9, "c"), (8, "c")], reopened),
            [(8, "c")],
        )
    assert reopened.buckets == 3
    assert_same_rows(reopened.entries().select("keep_id"), [(5,), (7,), (8,)])


def test_index_is_sorted_and_not_shuffled_in_sort_merge_join(spark, tmp_path, plans):
    index = DigestIndex(spark, str(tmp_path / "index"), buckets=4)
    digests_df = compute_text_digests(
        create_df(spark, [(i, str(i)) for i in range(200)])
    )
    index.add(digests_df)
    digests_per_file = [
        pq.read_table(file)["digest"].to_pylist()
        for file in Path(index.path).glob("*.parquet")
    ]
    assert len(digests_per_file) == 4 and all(
        digests == sorted(digests) for digests in digests_per_file
    )
    plan = plans(index.unseen(digests_df))
    assert re.search("SortMergeJoin .* LeftAnti", plan) and "Bucketed: true" in plan
    assert "Exchange" not in plan.rpartition("Sort [")[2]


def test_compaction_writes_one_file_per_bucket_and_preserves_entries(spark, tmp_path):
    index = DigestIndex(spark, buckets=2)
    for start in (0, 50):
        index.add(
            compute_text_digests(
                create_df(spark, [(i, str(i)) for i in range(start, start + 80)])
            )
        )
    for _ in range(2):
        compacted = index.compacted(str(tmp_path / "compact"), buckets=3)
    assert (
        sum(
            pq.read_metadata(file).num_rows > 0
            for file in Path(compacted.path).glob("*.parquet")
        )
        == 3
    )
    assert_same_rows(
        *[
            idx.entries().selectExpr("hex(digest) AS digest", "keep_id")
            for idx in (compacted, index)
        ]
    )
    assert_same_rows(
        deduplicate_rows(spark, [(500, "7"), (501, "new")], compacted), [(501, "new")]
    )


def test_handles_duplicate_rows_null_ids_and_extra_columns(spark):
    docs_df = create_df(
        spark,
        [
            (1, "a"),
            (1, "a"),
            (None, "a"),
            (None, "b  c"),
            (None, "b c"),
            (1, "d"),
            (2, None),
            (3, ""),
        ],
    )
    result_df = drop_exact_duplicates(docs_df, DigestIndex(spark))
    assert result_df.dtypes == docs_df.dtypes
    assert_same_rows(
        result_df.selectExpr("doc_id", "left(text, 1)"),
        [(1, "a"), (None, "b"), (1, "d"), (2, None)],
    )


def test_texts_are_shuffled_once(spark, like_a_cluster, plans):
    plan = plans(
        drop_exact_duplicates(
            create_df(spark, [(1, "a"), (2, "b")]), DigestIndex(spark)
        )
    )
    expected_text_and_id_shuffles = 2
    assert (
        len(re.findall(r"Exchange hashpartitioning\(.*key#", plan))
        == expected_text_and_id_shuffles
    )


def test_empty_batch_returns_no_rows(spark):
    assert deduplicate_rows(spark, [], DigestIndex(spark)).isEmpty()
