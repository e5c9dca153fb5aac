"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

import uuid

from pyspark.sql import SparkSession


def get_fs_and_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop FileSystem and Path objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def to_uri(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URI that tasks can open with `pyarrow.fs`."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return (
        fs.makeQualified(hadoop_path)
        .toUri()
        .toASCIIString()
        .replace("s3a://", "s3://", 1)
    )


def ensure_dir(spark: SparkSession, path: str) -> str:
    """Create a directory if it does not exist, and return its URI (see `to_uri`)."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    return to_uri(spark, path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` exists and is not a directory."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the files and directories directly under `folder`."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory. The destination must not exist."""
    (fs, src), (_, dst) = get_fs_and_path(spark, path), get_fs_and_path(spark, new_path)
    if fs.exists(dst) or not fs.rename(src, dst):
        raise OSError(f"{path} could not be renamed to {new_path}")


def delete_path(spark: SparkSession, path: str) -> bool:
    """Recursively delete a path created by this process, and return whether it existed."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.delete(hadoop_path, True)


def read_last_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the contents of the last file in sort order that matches a glob, or None if nothing matches."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    if not matches:
        return None
    stream = fs.open(matches[-1].getPath())
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_once(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically. Raises FileExistsError instead of overwriting an existing file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)
