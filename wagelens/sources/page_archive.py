"""Archive of listing pages: one HTML file per fetch, with its metadata encoded in the path.

    <root>/<fetch month>/source=<portal>/region_slug=<slug>/run_id=<run>,page=<number>,page_id=<id>.html

Portal and slug are URL-encoded. Pages without a slug are stored in the `no_region` directory.
"""

import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelens.frames import create_literal_df
from wagelens.functions.periods import day_of, month_label
from wagelens.sources import filesystem

_PAGE_PATH_PATTERN = r"/source=([^/]*)/(no_region|region_slug=([^/]*))/run_id=(-?\d+),page=(-?\d+),page_id=(-?\d+)\.html\z"
_FILES_PER_BATCH = 256


def write_archive(pages: DataFrame, root: str) -> None:
    """Write every page with non-empty HTML under `root`.

    Spark's text writer appends a newline to every row, so tasks write the files directly. Each file is written to
    a temporary path and renamed once complete. Task retries are idempotent.
    """
    uri = filesystem.ensure_dir(pages.sparkSession, root)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = pyarrow.fs.FileSystem.from_uri(uri)
        for batch in batches:
            for folder in batch["folder"].unique().to_pylist():
                fs.create_dir(f"{base_path}/{folder}")
            for folder, name, html in zip(*batch.to_pydict().values()):
                temp_path = f"{base_path}/{folder}/.{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(html)
                fs.move(temp_path, f"{base_path}/{folder}/{name}")
            yield pa.record_batch({"files": [batch.num_rows]})

    month = month_label(day_of("fetched_at"))
    region_dir = F.coalesce(
        F.concat(F.lit("region_slug="), F.url_encode("region_slug")), F.lit("no_region")
    )
    files_df = pages.filter(F.col("html") != "").select(
        F.format_string(
            "%s/source=%s/%s", month, F.url_encode("source"), region_dir
        ).alias("folder"),
        F.format_string(
            "run_id=%d,page=%d,page_id=%d.html", "run_id", "page", "page_id"
        ).alias("name"),
        F.col("html").cast("binary"),
    )
    files_df.mapInArrow(write_files, "files bigint").write.format("noop").mode(
        "append"
    ).save()


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """Read the archived pages under `root`, which may also be a month or portal subdirectory.

    The driver lists only directories. Tasks list the files, which are then repartitioned to balance the reads.
    """
    uri = filesystem.to_uri(spark, root)

    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, _ = pyarrow.fs.FileSystem.from_uri(uri)
        for folder in (
            folder for batch in batches for folder in batch["folder"].to_pylist()
        ):
            paths = [
                file.path for file in fs.get_file_info(pyarrow.fs.FileSelector(folder))
            ]
            yield pa.record_batch({"path": pa.array(paths, pa.string())})

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, _ = pyarrow.fs.FileSystem.from_uri(uri)

        def read_bytes(path: str) -> bytes:
            with fs.open_input_stream(path) as stream:
                return stream.read()

        for batch in batches:
            for start in range(0, len(batch), _FILES_PER_BATCH):
                paths = batch["path"].slice(start, _FILES_PER_BATCH)
                yield pa.record_batch(
                    {
                        "path": paths,
                        "content": [read_bytes(path) for path in paths.to_pylist()],
                    }
                )

    page_dirs = [
        (folder,) for folder in _find_page_dirs(*pyarrow.fs.FileSystem.from_uri(uri))
    ]
    files_df = (
        create_literal_df(spark, page_dirs, "folder string")
        .mapInArrow(list_files, "path string")
        .filter(F.col("path").rlike(_PAGE_PATH_PATTERN))
        .repartition(2 * spark.sparkContext.defaultParallelism, "path")
        .mapInArrow(read_files, "path string, content binary")
    )

    def extract_path_group(group: int) -> Column:
        return F.regexp_extract("path", _PAGE_PATH_PATTERN, group)

    return files_df.select(
        extract_path_group(6).cast("bigint").alias("page_id"),
        extract_path_group(4).cast("bigint").alias("run_id"),
        F.url_decode(extract_path_group(1)).alias("source"),
        F.when(
            extract_path_group(2) != "no_region", F.url_decode(extract_path_group(3))
        ).alias("region_slug"),
        extract_path_group(5).cast("int").alias("page"),
        F.col("content").cast("string").alias("html"),
    )


def _find_page_dirs(fs: pyarrow.fs.FileSystem, folder: str) -> Iterator[str]:
    """Recursively yield the leaf directories that contain pages, without listing their contents."""
    if folder.rpartition("/")[2].startswith(("region_slug=", "no_region")):
        yield folder
        return
    for child in fs.get_file_info(pyarrow.fs.FileSelector(folder)):
        if not child.is_file:
            yield from _find_page_dirs(fs, child.path)
