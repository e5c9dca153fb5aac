"""Test WARC write/read round trips. All pages, embedded records and corrupt files are synthetic."""

import gzip
import io
import time
from hashlib import sha1

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, create_df, read_table_rows
from tests.support import as_tuples, assert_same_rows
from wagelens.llm import queries
from wagelens.llm.warc import summarize_payloads, read_warc, write_warc
from wagelens.llm.warc_format import scan_plain_offsets

PAGES_SCHEMA = "page_id long, url string, html string"


def record(block):
    return (
        b"WARC/1.0\r\nWARC-Type: resource\r\ncontent-length: %d\r\n\r\n%b\r\n\r\n"
        % (len(block), block)
    )


def stored_member(block):
    return gzip.compress(record(block), compresslevel=0)


def brute_force(pages):
    payloads = {page_id: (html or "").encode() for page_id, _, html in pages}
    latest_ids = {
        payload: page_id
        for page_id, payload in sorted(payloads.items())
        if len(payload) >= 1000
    }
    return [
        (page_id, len(payload), sha1(payload).hexdigest())
        + (
            ("response", None)
            if latest_ids.get(payload, page_id) == page_id
            else ("revisit", latest_ids[payload])
        )
        for page_id, payload in payloads.items()
    ]


def test_sample_pages_round_trip(spark, sample_dir):
    expected = brute_force(
        read_table_rows(sample_dir, "pages", "page_id", "url", "html")
    )
    assert_same_rows(queries.archived_pages(spark, sample_dir), expected)


@pytest.mark.parametrize("compress", [False, True])
def test_edge_case_pages_and_revisits_round_trip_in_small_splits(
    spark, tmp_path, compress
):
    htmls = [
        *EDGE_CASE_TEXTS,
        *["é" * 500] * 40,
        *["y" * 999] * 2,
        record(b"quoted").decode() * 300,
        "\r\n\r\n",
    ]
    urls = ["http://a.test/é", None, "http://a.test/ x\r\nWARC-Type: forged"]
    pages = [(i - 5, urls[i % 3], html) for i, html in enumerate(htmls)]
    output_dir = str(tmp_path / "my archives 100%")
    files = write_warc(
        create_df(spark, pages, PAGES_SCHEMA), output_dir, compress=compress
    )
    assert sum(file.records for file in files.collect()) == len(pages)
    records = read_warc(spark, output_dir, split_bytes=9_000)
    assert_same_rows(summarize_payloads(records), brute_force(pages))
    assert {url for url, in as_tuples(records.select("url"))} == {
        "http://a.test/é",
        "about:blank",
        "http://a.test/%20x%0D%0AWARC-Type:%20forged",
    }


@pytest.mark.parametrize("split_bytes", [37, 1_000, 1 << 20])
def test_ignores_records_embedded_in_payloads(spark, tmp_path, split_bytes):
    expected = []
    for name, wrap in (("plain.warc", record), ("members.warc.gz", stored_member)):
        # The last embedded record ends at the same offset as its enclosing record, so a real record follows it.
        blocks = [
            b"first",
            wrap(b"inner") * 20,
            wrap(wrap(b"nested")),
            b"",
            b"x" + record(b"joins")[:-4],
            b"last",
        ]
        (tmp_path / name).write_bytes(b"".join(map(wrap, blocks)))
        expected += [("resource", block) for block in blocks]
    assert_same_rows(
        read_warc(spark, str(tmp_path), split_bytes).select("record_type", "payload"),
        expected,
    )


@pytest.mark.parametrize(
    "false_header",
    [b"WARC/1.0\r\nWARC-Type: x\r\n", b"WARC/1.0\r\nContent-Length: 7\r\n"],
)
def test_scans_false_headers_in_linear_time(false_header):
    content = record(false_header * 45_000 + b"x")
    start_time = time.process_time()
    assert scan_plain_offsets(io.BytesIO(content), range(1 << 22), len(content)) == {
        0: len(content)
    }
    assert time.process_time() - start_time < 1


@pytest.mark.parametrize("split_bytes", [50, 1 << 20])
def test_reports_corruption_and_skips_only_rest_of_affected_file(
    spark, tmp_path, split_bytes
):
    valid = record(b"good")
    member = stored_member(b"good")
    files = {
        "a.warc": valid + b"junk" + valid,
        "b.warc.gz": member + member[:-3],
        "c.warc": b"junk",
        "d.warc": b"",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    expected = [
        ("resource", 0, len(valid)),
        ("unreadable", len(valid), len(valid) + 4),
        ("unreadable", 0, 4),
    ]
    expected += [
        ("resource", 0, len(member)),
        ("unreadable", len(member), len(member) - 3),
    ]
    assert_same_rows(
        read_warc(spark, str(tmp_path), split_bytes).select(
            "record_type", "offset", "length"
        ),
        expected,
    )


def test_handles_duplicate_rows_and_null_ids(spark, like_a_cluster, tmp_path):
    pages = [(page_id, "u", "z" * 1000) for page_id in (1, 1, 2, 2, None)]
    write_warc(create_df(spark, pages, PAGES_SCHEMA), str(tmp_path / "new"))
    summary = summarize_payloads(read_warc(spark, str(tmp_path / "new"))).select(
        "page_id", "record_type", "refers_to"
    )
    assert_same_rows(
        summary,
        [(1, "revisit", 2), (2, "response", None)] * 2 + [(None, "response", None)],
    )


def test_empty_input_writes_no_records_and_existing_output_dir_raises(spark, tmp_path):
    output_dir = str(tmp_path / "new")
    assert write_warc(create_df(spark, [], PAGES_SCHEMA), output_dir).isEmpty()
    assert summarize_payloads(read_warc(spark, output_dir)).isEmpty()
    with pytest.raises(FileExistsError):
        write_warc(create_df(spark, [], PAGES_SCHEMA), output_dir)
