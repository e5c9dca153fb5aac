"""Serving tables in a relational database."""

import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelens.frames import create_literal_df
from wagelens.session import materialize
from wagelens.sources.serving import BATCH_KEY, ServingTable

_LOAD_ATTEMPTS = 3

# Many databases ignore case or trailing spaces in string comparisons, so keys are matched on a hash in this column.
_KEY_DIGEST = "key_digest"

# The partition column for parallel JDBC reads, and the number of shards that rows are assigned to.
_SHARD, _SHARDS = "shard", 1024


class JdbcServingStore:
    """Serving store backed by a database that supports standard SQL, such as PostgreSQL.

    Spark commits JDBC writes per partition, so a retried task can insert duplicates. Executors therefore write to
    a staging table, which is copied to the target in one transaction that commits only if the row count matches.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections: int = 8,
    ):
        """`properties` holds the user, password and driver class. `connections` limits the number of parallel tasks."""
        self._spark = spark
        self._url = url
        self._properties = dict(properties or {})
        self._connections = connections

    def create(self, table: ServingTable) -> None:
        self._write(
            table,
            table.name,
            create_literal_df(self._spark, [], table.schema.toDDL()),
            "ignore",
        )
        if not table.key:
            return
        with self._connect() as connection:
            unique_indexes = connection.getMetaData().getIndexInfo(
                None, connection.getSchema(), table.name, True, True
            )
            has_unique_index = unique_indexes.next()
            unique_indexes.close()
            if not has_unique_index:
                _execute(
                    connection,
                    f'CREATE UNIQUE INDEX "{table.name}_key" ON "{table.name}" ("{_KEY_DIGEST}")',
                )
                connection.commit()

    def read(self, table: ServingTable) -> DataFrame:
        # Disable predicate pushdown: a database compares text using its own collation, or cannot compare it at all.
        options = {
            "fetchsize": "10000",
            "pushDownPredicate": "false",
            **self._properties,
        }
        df = self._spark.read.jdbc(
            self._url,
            f'"{table.name}"',
            _SHARD,
            0,
            _SHARDS,
            self._connections,
            None,
            options,
        )
        return df.select(
            *[F.col(name).cast(data_type) for name, data_type in table.columns.items()]
        )

    def replace_batches(
        self, table: ServingTable, batches_df: DataFrame, df: DataFrame
    ) -> None:
        with self._staged(table, batches_df.select(BATCH_KEY)) as staged_batches:
            self._load(table, df, superseded=_staged_key_predicate(staged_batches))

    def upsert(
        self, table: ServingTable, df: DataFrame, deleted: DataFrame | None = None
    ) -> None:
        if deleted is None:
            self._load(table, df, superseded=_staged_key_predicate("{staging}"))
            return
        with self._staged(
            table, deleted.select(*table.key).union(df.select(*table.key))
        ) as staged_keys:
            self._load(table, df, superseded=_staged_key_predicate(staged_keys))

    def replace(self, table: ServingTable, df: DataFrame) -> None:
        self._load(table, df, superseded="1 = 1")

    def _load(self, table: ServingTable, df: DataFrame, superseded: str) -> None:
        """Delete the rows matching the SQL predicate `superseded` and insert `df` in one transaction."""
        df = materialize(df)
        expected_count = df.count()
        columns = _quote_columns([*table.columns, _KEY_DIGEST, _SHARD])
        for _ in range(_LOAD_ATTEMPTS):
            with self._staged(
                table, df
            ) as staging_table, self._connect() as connection:
                _execute(
                    connection,
                    f'DELETE FROM "{table.name}" WHERE {superseded.format(staging=staging_table)}',
                )
                insert_sql = f'INSERT INTO "{table.name}" ({columns}) SELECT {columns} FROM "{staging_table}"'
                if _execute(connection, insert_sql) == expected_count:
                    connection.commit()
                    return
        raise RuntimeError(
            f"Repeated tasks doubled rows in each of {_LOAD_ATTEMPTS} attempts to load {table.name}."
        )

    @contextmanager
    def _staged(self, table: ServingTable, df: DataFrame) -> Iterator[str]:
        staging_table = f"staging_{uuid.uuid4().hex}"
        self._write(table, staging_table, df.limit(0), "errorifexists")
        try:
            self._write(table, staging_table, df, "append")
            yield staging_table
        finally:
            with self._connect() as connection:
                _execute(connection, f'DROP TABLE "{staging_table}"')
                connection.commit()

    def _write(self, table: ServingTable, name: str, df: DataFrame, mode: str) -> None:
        # Write timestamp_ntz columns as strings because some databases shift them by the session time zone.
        ntz_casts = {
            column: F.col(column).cast("string")
            for column, dtype in df.dtypes
            if dtype == "timestamp_ntz"
        }
        metadata_cols = {
            _KEY_DIGEST: F.sha2(F.to_json(F.struct(*(table.key or BATCH_KEY))), 256),
            _SHARD: F.pmod(F.hash(F.monotonically_increasing_id()), F.lit(_SHARDS)),
        }
        options = {
            "numPartitions": self._connections,
            "createTableColumnTypes": f"{_KEY_DIGEST} VARCHAR(64)",
        }
        df.withColumns(ntz_casts | metadata_cols).write.options(**options).jdbc(
            self._url, f'"{name}"', mode, self._properties
        )

    @contextmanager
    def _connect(self) -> Iterator:
        """Yield a JDBC connection. Uncommitted changes are rolled back on exit."""
        java = self._spark._jvm.java
        properties = java.util.Properties()
        for name, value in self._properties.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self._url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
        finally:
            connection.rollback()
            connection.close()


def _staged_key_predicate(staging_table: str) -> str:
    return f'"{_KEY_DIGEST}" IN (SELECT "{_KEY_DIGEST}" FROM "{staging_table}")'


def _execute(connection, sql: str) -> int:
    return connection.createStatement().executeLargeUpdate(sql)


def _quote_columns(columns: Iterable[str]) -> str:
    return ", ".join(f'"{column}"' for column in columns)
