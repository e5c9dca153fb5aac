"""Versioned output tables and exports with atomic commits.

Overwriting a directory in place leaves partial output if a job fails. Instead, each write goes to a new directory
and is then committed with a numbered version file listing the table's directories. Readers use the highest
version, so they see either the old snapshot or the new one. Each table supports one writer at a time.
Exports are published at the stable path `exports/<name>/current` for readers unaware of this versioning.

Keyed tables are partitioned, and an upsert rewrites only the affected partitions.

A process deletes its own superseded directories and version files, so they do not accumulate in long-running
jobs. It never deletes those of an earlier run; `unused_folders` lists them for a retention job.
"""

import json
import logging
import math
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import asdict, dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wagelens.frames import union_all, anti_join
from wagelens.session import new_scratch_path
from wagelens.sources import filesystem
from wagelens.sources.csv_files import read_csv, write_csv

log = logging.getLogger(__name__)

# Session settings for version retention and for the partitioning chosen on a table's first upsert.
RETAINED_VERSIONS_SETTING = "spark.wagelens.store.keptVersions"
KEY_BUCKETS_SETTING = "spark.wagelens.store.keyBuckets"
RUNS_PER_PARTITION_SETTING = "spark.wagelens.store.runsPerPartition"
_DEFAULTS = {
    RETAINED_VERSIONS_SETTING: 2,
    KEY_BUCKETS_SETTING: 8,
    RUNS_PER_PARTITION_SETTING: 64,
}

# Constant partition expression for tables that stay small.
UNPARTITIONED = "0"

# Name prefix for every directory that this process writes.
_PROCESS = uuid.uuid4().hex
_PARTITION_COLUMN = "_partition"
_CURRENT = "current"
_LOGGED_REPORT_ROWS = 20
_MAX_ID = 2**63 - 1


class MissingTableError(LookupError):
    """Raised when a table does not exist in the store."""


@dataclass
class _TableVersion:
    """Metadata for a table snapshot. A directory ending in `_partition=<number>` holds only that partition's rows."""

    number: int
    schema: dict
    folders: list[str] = field(default_factory=list)
    partitioning: str | None = None
    properties: dict = field(default_factory=dict)
    process: str = ""


class TableStore:
    """Named Parquet tables, CSV or JSON exports and reports under one root directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        """Open the store at `root`, or create a new one in the shared scratch directory.

        Restores the stable path of any export that an interrupted job left without one.
        """
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_scratch_path(spark, "store")
        self._id_gaps: dict[str, int] = {}
        if filesystem.exists(spark, self.path("exports")):
            for name in filesystem.list_dir(spark, self.path("exports")):
                self._move_into_place(f"exports/{name}")

    def path(self, name: str) -> str:
        """Return the path of `name` under the store root."""
        return f"{self.root}/{name}"

    def section(self, name: str) -> "TableStore":
        """Return a nested store with its own table namespace."""
        return TableStore(self.spark, self.path(name))

    def exists(self, name: str) -> bool:
        """Return whether the table exists, even if it is empty."""
        return self._latest(name) is not None

    def read(self, name: str) -> DataFrame:
        """Read the latest snapshot. Later writes do not affect the result as long as its version is retained."""
        version = self._require(name)
        return self._scan(name, version.folders, StructType.fromJson(version.schema))

    def read_beside(self, name: str, rows: DataFrame) -> DataFrame:
        """Like `read`, but prune to the partitions that `rows` map to. Other partitions are not even listed."""
        version = self._require(name)
        partition_ids = (
            _collect_partition_ids(rows, version.partitioning)
            if version.partitioning
            else set()
        )
        return self._scan(
            name,
            _dirs_for_partitions(partition_ids, version),
            StructType.fromJson(version.schema),
        )

    def partitioning(self, name: str) -> str | None:
        """Return the partition expression, or None if the table is missing or had no upsert since it was replaced."""
        return version.partitioning if (version := self._latest(name)) else None

    def by_runs(self, name: str, runs: DataFrame, column: str = "run_id") -> str:
        """Return the table's partition expression, defaulting to run ID ranges so new runs skip older partitions.

        IDs may be sparse (timestamps, for example), so their typical gap is estimated from `runs`, which should be
        cheap to read. With fewer than two distinct IDs, a gap of one is assumed. The gap affects only the number of
        partitions, never the table's contents.
        """
        if existing_partitioning := self.partitioning(name):
            return existing_partitioning
        gap = self._id_gaps[column] = self._id_gaps.get(column) or _estimate_id_gap(
            runs, column
        )
        return f"{column} div {min(max(gap, 1) * self._setting(RUNS_PER_PARTITION_SETTING), _MAX_ID)}"

    def create(self, name: str, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists(name):
            self._commit(name, _TableVersion(1, schema.jsonValue()))

    def properties(self, name: str) -> dict:
        """Return the table properties recorded when it was last replaced."""
        return self._require(name).properties

    def replace(
        self, name: str, rows: DataFrame, properties: dict | None = None
    ) -> DataFrame:
        """Overwrite the table with `rows` and return the new snapshot."""
        version = _TableVersion(
            self._next_number(name),
            rows.schema.jsonValue(),
            properties=properties or {},
        )
        version.folders.append(self._write(name, rows))
        self._commit(name, version)
        return self._scan(name, version.folders, rows.schema)

    def replace_unless_empty(self, name: str, rows: DataFrame) -> DataFrame | None:
        """Like `replace`, but leave the table unchanged and return None if `rows` is empty. Evaluates `rows` once."""
        version = _TableVersion(
            self._next_number(name), rows.schema.jsonValue(), [self._write(name, rows)]
        )
        written_df = self._scan(name, version.folders, rows.schema)
        if written_df.isEmpty():
            return None
        self._commit(name, version)
        return written_df

    def append(self, name: str, rows: DataFrame) -> None:
        """Atomically append `rows` to the table."""
        version = self._successor(name, rows)
        version.folders.append(self._write(name, rows))
        self._commit(name, version)

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        key: list[str],
        cleared: DataFrame | None = None,
        partitioning: str | None = None,
    ) -> DataFrame:
        """Upsert `rows`, replacing all existing rows with matching keys, and return the upserted rows as stored.

        Existing rows for the keys in `cleared` are deleted in the same commit, even if `rows` has no replacements.
        Key matching is null-safe, and keys need not be unique. With nothing to upsert or delete, the data is unchanged.

        `partitioning` is an integer-valued SQL expression over the key columns, by default a hash bucket.
        It is fixed by the first upsert. Only the partitions of the given keys are read and rewritten.
        """
        version = self._successor(name, rows)
        had_partitioning = version.partitioning is not None
        bucket_expr = (
            f"pmod(xxhash64({', '.join(key)}), {self._setting(KEY_BUCKETS_SETTING)})"
        )
        version.partitioning = version.partitioning or partitioning or bucket_expr
        # Fail if the partitioning uses non-key columns, since an existing row could then be in another partition.
        key_types = (
            rows.select(key)
            .withColumn(_PARTITION_COLUMN, F.expr(version.partitioning))
            .dtypes[:-1]
        )
        new_dirs = self._write_partitions(name, rows, key, version.partitioning)
        written_df = self._scan(name, new_dirs, rows.schema)
        affected_partitions = set(map(_parse_partition_id, new_dirs))
        delete_key_dfs = [written_df.select(key)]
        if cleared is not None and version.folders:
            delete_key_dfs.append(
                cleared.select(
                    *[F.col(column).cast(dtype) for column, dtype in key_types]
                )
            )
            affected_partitions |= _collect_partition_ids(
                delete_key_dfs[-1], version.partitioning
            )
        if had_partitioning and not affected_partitions:
            return written_df
        if stale_dirs := _dirs_for_partitions(affected_partitions, version):
            unchanged_df = anti_join(
                self._scan(name, stale_dirs, rows.schema),
                union_all(delete_key_dfs),
                key,
            )
            new_dirs += self._write_partitions(
                name, unchanged_df, key, version.partitioning
            )
        version.folders = sorted({*version.folders, *new_dirs} - {*stale_dirs})
        self._commit(name, version)
        return written_df

    def export(
        self, name: str, rows: DataFrame, write_fn: Callable[[DataFrame, str], None]
    ) -> str:
        """Replace the export with the files that `write_fn` writes to a new directory, and return its stable path.

        The old files stay at that path until the new ones are complete; then two renames swap them.
        """
        name, folder = f"exports/{name}", _new_dir_name()
        root = self.path(name)
        self._move_into_place(name)
        version = _TableVersion(
            self._next_number(name), rows.schema.jsonValue(), [folder]
        )
        write_fn(rows, f"{root}/{folder}")
        filesystem.create_once(self.spark, f"{root}/{folder}/_folder", folder)
        self._commit(name, version)
        if previous_dir := filesystem.read_last_match(
            self.spark, f"{root}/{_CURRENT}/_folder"
        ):
            filesystem.rename(
                self.spark, f"{root}/{_CURRENT}", f"{root}/{previous_dir}"
            )
        self._move_into_place(name)
        self._retire(name, version, kept_versions=1)
        return f"{root}/{_CURRENT}"

    def export_csv(self, name: str, rows: DataFrame) -> str:
        """Replace the export with `rows` as CSV, and return its path."""
        return self.export(name, rows, write_csv)

    def export_lines(self, name: str, lines_df: DataFrame) -> str:
        """Replace the export with one text line per row, and return its path."""
        return self.export(name, lines_df, lambda rows, path: rows.write.text(path))

    def export_path(self, name: str) -> str:
        """Return the latest export's directory: the stable path, unless an interrupted job left older files there."""
        name = f"exports/{name}"
        self._move_into_place(name)
        staging_path = f"{self.path(name)}/{self._require(name).folders[0]}"
        return (
            staging_path
            if filesystem.exists(self.spark, staging_path)
            else f"{self.path(name)}/{_CURRENT}"
        )

    def read_csv_export(self, name: str) -> DataFrame:
        """Read a CSV export with the schema it was written with."""
        schema = StructType.fromJson(self._require(f"exports/{name}").schema)
        return read_csv(self.spark, self.export_path(name), schema)

    def report(self, name: str, report_df: DataFrame) -> DataFrame:
        """Save a human-readable report in the `reports` section and log its first rows."""
        written_df = self.section("reports").replace(name, report_df)
        if log.isEnabledFor(logging.INFO):
            for row in written_df.take(_LOGGED_REPORT_ROWS):
                log.info("%s: %s", name, row.asDict())
        return written_df

    def unused_folders(self, name: str) -> list[str]:
        """List orphaned directories of a table or `exports/<name>`, left by old versions and incomplete writes."""
        root = self.path(name)
        active_dirs = self._require(name).folders
        parent_dirs = {folder.partition("/")[0] for folder in active_dirs}
        existing_dirs = filesystem.list_dir(self.spark, root)
        existing_dirs += [
            partition
            for parent in parent_dirs - {*active_dirs}
            for partition in self._partition_folders(name, parent)
        ]
        return [
            f"{root}/{folder}"
            for folder in sorted(
                {*existing_dirs} - {"_versions", _CURRENT, *parent_dirs, *active_dirs}
            )
        ]

    def _move_into_place(self, name: str) -> None:
        """Move the latest export to its stable path if that path is missing. Tolerates a race with another process."""
        current_path = f"{self.path(name)}/{_CURRENT}"
        if not filesystem.exists(self.spark, current_path) and (
            version := self._latest(name)
        ):
            try:
                filesystem.rename(
                    self.spark, f"{self.path(name)}/{version.folders[0]}", current_path
                )
            except (OSError, Py4JJavaError):
                if not filesystem.exists(self.spark, current_path):
                    raise

    def _setting(self, key: str) -> int:
        return max(int(self.spark.conf.get(key, None) or _DEFAULTS[key]), 1)

    def _write(self, name: str, rows: DataFrame) -> str:
        folder = _new_dir_name()
        rows.write.parquet(f"{self.path(name)}/{folder}")
        return folder

    def _write_partitions(
        self, name: str, rows: DataFrame, key: list[str], partitioning: str
    ) -> list[str]:
        """Write one directory per partition. Spark writes a small partition as one file and splits a large one."""
        folder = _new_dir_name()
        partitioned_df = rows.withColumn(
            _PARTITION_COLUMN, _partition_id_expr(partitioning)
        )
        with (
            nullcontext(partitioned_df)
            if partitioning == UNPARTITIONED
            else self._gathered(name, partitioned_df, key)
        ) as output_df:
            output_df.write.partitionBy(_PARTITION_COLUMN).parquet(
                f"{self.path(name)}/{folder}"
            )
        if not (written_dirs := self._partition_folders(name, folder)):
            filesystem.delete_path(self.spark, f"{self.path(name)}/{folder}")
        return written_dirs

    @contextmanager
    def _gathered(
        self, name: str, df: DataFrame, key: list[str]
    ) -> Iterator[DataFrame]:
        """Shuffle rows by partition ID. Otherwise every task would write a file to every partition.

        Spark ignores the rebalance hint without adaptive query execution, which stateful streams disable for their
        micro-batches. In that case, the rows are staged to storage and then shuffled in the store's own session.
        """
        if _is_aqe_enabled(df.sparkSession):
            yield df.hint("rebalance", _PARTITION_COLUMN)
            return
        folder = self._write(name, df)
        try:
            staged_df = self._scan(name, [folder], df.schema)
            if _is_aqe_enabled(self.spark):
                yield staged_df.hint("rebalance", _PARTITION_COLUMN)
            else:
                yield staged_df.repartitionByRange(_PARTITION_COLUMN, *key)
        finally:
            filesystem.delete_path(self.spark, f"{self.path(name)}/{folder}")

    def _partition_folders(self, name: str, folder: str) -> list[str]:
        children = filesystem.list_dir(self.spark, f"{self.path(name)}/{folder}")
        return [
            f"{folder}/{child}"
            for child in children
            if child.startswith(f"{_PARTITION_COLUMN}=")
        ]

    def _scan(self, name: str, folders: list[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *[f"{self.path(name)}/{folder}" for folder in folders]
        )

    def _latest(self, name: str) -> _TableVersion | None:
        return self._load(f"{self.path(name)}/_versions/*.json")

    def _load(self, pattern: str) -> _TableVersion | None:
        text = filesystem.read_last_match(self.spark, pattern)
        return _TableVersion(**json.loads(text)) if text else None

    def _require(self, name: str) -> _TableVersion:
        version = self._latest(name)
        if version is None:
            raise MissingTableError(self.path(name))
        return version

    def _next_number(self, name: str) -> int:
        version = self._latest(name)
        return version.number + 1 if version else 1

    def _successor(self, name: str, rows: DataFrame) -> _TableVersion:
        version = self._latest(name) or _TableVersion(0, rows.schema.jsonValue())
        table_dtypes = {
            column.name: column.dataType.simpleString()
            for column in StructType.fromJson(version.schema)
        }
        if table_dtypes != dict(rows.dtypes):
            raise ValueError(
                f"{name} has the columns {table_dtypes}, not {dict(rows.dtypes)}"
            )
        version.number += 1
        return version

    def _version_file(self, name: str, number: int) -> str:
        return f"{self.path(name)}/_versions/{number:012d}.json"

    def _commit(self, name: str, version: _TableVersion) -> None:
        version.process = _PROCESS
        filesystem.create_once(
            self.spark,
            self._version_file(name, version.number),
            json.dumps(asdict(version)),
        )
        self._retire(name, version, self._setting(RETAINED_VERSIONS_SETTING))

    def _retire(
        self, name: str, latest_version: _TableVersion, kept_versions: int
    ) -> None:
        """Delete the table's expired version files and unreferenced directories written by this process."""
        root = self.path(name)
        number = latest_version.number - 1
        referenced_dirs = set(latest_version.folders)
        candidate_dirs = set(filesystem.list_dir(self.spark, root))
        while version := self._load(self._version_file(name, number)):
            if latest_version.number - number < kept_versions:
                referenced_dirs.update(version.folders)
            elif version.process == _PROCESS:
                candidate_dirs.update(version.folders)
                filesystem.delete_path(self.spark, self._version_file(name, number))
            else:
                break
            number -= 1
        for folder in (
            candidate_dirs
            - referenced_dirs
            - {folder.partition("/")[0] for folder in referenced_dirs}
        ):
            if folder.startswith(_PROCESS):
                filesystem.delete_path(self.spark, f"{root}/{folder}")


def _new_dir_name() -> str:
    return f"{_PROCESS}-{uuid.uuid4().hex[:16]}"


def _is_aqe_enabled(spark: SparkSession) -> bool:
    return spark.conf.get("spark.sql.adaptive.enabled").lower() == "true"


def _estimate_id_gap(rows: DataFrame, column: str) -> int:
    """Return the mean gap between distinct IDs in the interquartile range, to ignore outliers, or 0 if undefined."""
    ids_df = rows.select(column).distinct()
    count, quartiles = ids_df.agg(
        F.count(column), F.percentile_approx(column, [0.25, 0.75])
    ).first()
    num_gaps = math.ceil(0.75 * count) - math.ceil(0.25 * count)
    return (quartiles[1] - quartiles[0]) // num_gaps if num_gaps else 0


def _partition_id_expr(partitioning: str) -> Column:
    return F.coalesce(F.expr(partitioning).cast("bigint"), F.lit(0))


def _collect_partition_ids(rows: DataFrame, partitioning: str) -> set[int]:
    return {
        partition_id
        for [partition_id] in rows.select(_partition_id_expr(partitioning))
        .distinct()
        .collect()
    }


def _parse_partition_id(folder: str) -> int | None:
    return int(folder.rpartition("=")[2]) if "=" in folder else None


def _dirs_for_partitions(partition_ids: set[int], version: _TableVersion) -> list[str]:
    """Return the directories that may contain rows of these partitions, including all unpartitioned directories."""
    target_ids = {*partition_ids, None}
    return [
        folder
        for folder in version.folders
        if _parse_partition_id(folder) in target_ids
    ]
