"""Write pages as WARC archives, and read archives of any size in parallel splits.

Within a split, a real record is indistinguishable from one embedded in a payload. Each task therefore emits every
candidate record offset along with the next offset, and only records reachable from the start of the file are read.
"""

import io
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wagelens.llm.corpus import null_to_empty
from wagelens.llm.skew import salted_lookup_join
from wagelens.llm.warc_format import (
    decode_record,
    encode_record,
    scan_gzip_offsets,
    scan_plain_offsets,
)
from wagelens.session import materialize, register_pickle_by_value
from wagelens.sources import filesystem

register_pickle_by_value(__name__)

UNREADABLE = "unreadable"

_FILE_SCHEMA = pa.schema(
    {"path": pa.string(), "records": pa.int64(), "bytes": pa.int64()}
)
_CANDIDATE_SCHEMA = pa.schema(
    {"path": pa.string()}
    | dict.fromkeys(["size", "offset", "successor", "exit"], pa.int64())
)
_RECORD_SCHEMA = pa.schema(
    {"path": pa.string(), "offset": pa.int64(), "length": pa.int64()}
    | dict.fromkeys(
        ["record_type", "record_id", "refers_to_record", "page_id", "url", "date"],
        pa.string(),
    )
    | {"payload": pa.binary()}
)


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    compress: bool = True,
    date: datetime | None = None,
) -> DataFrame:
    """Write a record for each `page_id`, `url` and `html` row to a new `folder`, with one archive per task.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id is written as a response
    and the others as revisit records. Returns each archive's `path`, `records` and `bytes`. Each archive is written
    to a temporary file and renamed on completion, and a retried task overwrites its own output.

    Null html becomes an empty payload and a null URL becomes `about:blank`; whitespace in URLs is percent-encoded.
    Duplicate rows are all written, a page with a null id is always a response, and a page is one record regardless of
    size. Other columns are ignored, and empty input produces an empty folder.
    """
    spark = pages.sparkSession
    if filesystem.exists(spark, folder):
        raise FileExistsError(folder)
    payload = null_to_empty("html").cast("binary")
    hashed_pages = pages.select(
        "page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest")
    )
    large_pages = materialize(
        hashed_pages.where(F.length("payload") >= min_revisit_bytes).select(
            "page_id", "digest"
        )
    )
    id_ranges = large_pages.groupBy("digest").agg(
        F.max("page_id").alias("refers_to"), F.min("page_id").alias("earliest")
    )
    responses = id_ranges.where(F.col("earliest") < F.col("refers_to")).drop("earliest")
    revisits = (
        salted_lookup_join(large_pages, responses, "digest")
        .where(F.col("page_id") != F.col("refers_to"))
        .distinct()
    )
    write_partition = partial(
        _write_archive,
        folder=filesystem.ensure_dir(spark, folder),
        date=f"{(date or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        compress=compress,
    )
    records = hashed_pages.join(materialize(revisits), ["page_id", "digest"], "left")
    return materialize(
        records.mapInArrow(write_partition, from_arrow_schema(_FILE_SCHEMA))
    )


def read_warc(
    spark: SparkSession, folder: str, split_bytes: int = 4 << 20
) -> DataFrame:
    """Read the records of all `.warc` and `.warc.gz` files under `folder`, in splits of `split_bytes`.

    Returns `path`, `offset`, `length`, `record_type`, `record_id`, `refers_to_record`, `page_id`, `url`, `date` and
    `payload`; missing fields are null. If corruption breaks a file's record chain, the rest of that file is
    reported as one row of type `unreadable`. An empty file or folder returns no rows.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    files = (
        reader.load(folder)
        .where(F.col("length") > 0)
        .select("path", F.col("length").alias("size"))
    )
    total_bytes, max_file_bytes = (
        files.agg(F.sum("size"), F.max("size")).fillna(0).first()
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, total_bytes // (128 << 20)
    )
    splits = files.withColumn(
        "start", F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(split_bytes)))
    )
    scan = partial(_find_candidate_records, split_bytes=split_bytes)
    candidates = materialize(
        splits.repartition(num_partitions).mapInArrow(
            scan, from_arrow_schema(_CANDIDATE_SCHEMA)
        )
    )

    split_start = (F.col("offset") - F.col("offset") % split_bytes).alias("start")
    start_offsets = _find_split_start_offsets(
        files, candidates, hops=max_file_bytes // split_bytes
    ).select("*", split_start)
    links = candidates.groupBy("path", split_start).agg(
        F.collect_list(F.array("offset", "successor")).alias("links")
    )
    chains = start_offsets.join(links, ["path", "start"], "left").repartition(
        num_partitions
    )
    records = chains.mapInArrow(
        partial(_read_split_records, split_bytes=split_bytes),
        from_arrow_schema(_RECORD_SCHEMA),
    )
    return records.withColumn("page_id", F.col("page_id").try_cast("long"))


def summarize_payloads(records: DataFrame) -> DataFrame:
    """Return each record's `page_id`, `payload_bytes`, `payload_digest` (SHA-1), `record_type` and `refers_to`.

    A revisit reports the payload and `page_id` of the referenced response, or nulls if that response is missing.
    """
    payload_stats = [
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
    ]
    summaries = materialize(
        records.select(
            "page_id", *payload_stats, "record_type", "record_id", "refers_to_record"
        )
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    originals = summaries.where(~is_revisit).drop("refers_to_record")
    targets = (
        originals.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    revisits = summaries.where(is_revisit).select(
        "page_id", "record_type", F.col("refers_to_record").alias("record_id")
    )
    resolved = salted_lookup_join(revisits, targets, "record_id")
    return originals.unionByName(resolved, allowMissingColumns=True).drop("record_id")


def _find_split_start_offsets(
    files: DataFrame, candidates: DataFrame, hops: int
) -> DataFrame:
    """Return each split's `path`, file `size` and first `offset` reachable from the start of the file.

    A candidate's `exit` is the offset at which its record chain leaves the split. Each round of pointer jumping
    doubles the number of splits a pointer spans, and therefore the resolved length of the chain.
    """
    file_starts = files.select("path", "size", F.lit(0).cast("long").alias("offset"))
    entry_offsets = candidates.select(
        "path", "size", F.col("exit").alias("offset")
    ).union(file_starts)
    pointers = (
        entry_offsets.where(F.col("offset") < F.col("size"))
        .distinct()
        .join(candidates.select("path", "offset", "exit"), ["path", "offset"], "left")
        .withColumn("reached", F.col("offset") == 0)
    )
    for _ in range(hops.bit_length()):
        pointers = materialize(pointers)
        next_pointers = pointers.select(
            "path", F.col("offset").alias("exit"), F.col("exit").alias("beyond")
        )
        reachable = pointers.where("reached").select(
            "path", F.col("exit").alias("offset"), F.lit(True).alias("arrived")
        )
        pointers = (
            pointers.join(next_pointers, ["path", "exit"], "left")
            .join(reachable, ["path", "offset"], "left")
            .selectExpr(
                "path",
                "size",
                "offset",
                "beyond AS exit",
                "coalesce(arrived, reached) AS reached",
            )
        )
    return pointers.where("reached").select("path", "size", "offset")


def _write_archive(
    batches: Iterable[pa.RecordBatch], folder: str, date: str, compress: bool
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in batches
        for i in range(0, len(batch), 256)
        for page in batch.slice(i, 256).to_pylist()
    )
    if (first_page := next(pages, None)) is None:
        return
    task = TaskContext.get()
    arrow_fs, root = fs.FileSystem.from_uri(folder)
    filename = f"pages-{task.partitionId():06d}.warc{'.gz' if compress else ''}"
    temp_path = f"{root}/.{filename}.{task.taskAttemptId()}.draft"
    record_count = 0
    with arrow_fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as archive:
        for page in chain([first_page], pages):
            archive.write(encode_record(page, date, compress))
            record_count += 1
        size = archive.tell()
    arrow_fs.move(temp_path, f"{root}/{filename}")
    yield pa.record_batch(
        [[f"{folder}/{filename}"], [record_count], [size]], _FILE_SCHEMA
    )


def _open(path: str) -> io.BufferedReader:
    arrow_fs, fs_path = fs.FileSystem.from_uri(
        quote(path, safe=":/@").replace("s3a://", "s3://", 1)
    )
    return io.BufferedReader(arrow_fs.open_input_file(fs_path), 1 << 20)


def _find_candidate_records(
    batches: Iterable[pa.RecordBatch], split_bytes: int
) -> Iterator[pa.RecordBatch]:
    for path, size, start in (
        row.values() for batch in batches for row in batch.to_pylist()
    ):
        split, exit_offsets = range(start, start + split_bytes), {}
        with _open(path) as file:
            successors = (
                scan_gzip_offsets(file, split)
                if path.endswith(".gz")
                else scan_plain_offsets(file, split, size)
            )
        for offset, next_offset in reversed(successors.items()):
            exit_offsets[offset] = exit_offsets.get(next_offset, next_offset)
        if successors:
            rows = [
                (path, size, offset, next_offset, exit_offsets[offset])
                for offset, next_offset in successors.items()
            ]
            yield pa.record_batch(list(zip(*rows)), _CANDIDATE_SCHEMA)


def _read_split_records(
    batches: Iterable[pa.RecordBatch], split_bytes: int
) -> Iterator[pa.RecordBatch]:
    for split in (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    ):
        successors = dict(split["links"] or [])
        offset = split["offset"]
        records = []
        with _open(split["path"]) as file:
            file.seek(offset)
            while offset < min(split["start"] + split_bytes, split["size"]):
                length = successors.get(offset, split["size"]) - offset
                fields = (
                    decode_record(file.read(length))
                    if offset in successors
                    else {"record_type": UNREADABLE}
                )
                records.append(
                    {"path": split["path"], "offset": offset, "length": length} | fields
                )
                offset += length
        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
