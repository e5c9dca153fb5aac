"""Definitions and storage backends for the serving tables read by downstream systems."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from wagelens.functions.numbers import MONEY_TYPE
from wagelens.sources.store import UNPARTITIONED, TableStore


@dataclass(frozen=True)
class ServingTable:
    """A serving table definition: column names and types, non-nullable columns and unique key."""

    name: str
    columns: Mapping[str, str]
    required: tuple[str, ...] = ()
    key: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        """The columns as a Spark schema."""
        return StructType.fromDDL(
            ", ".join(f"{name} {data_type}" for name, data_type in self.columns.items())
        )


# Identifies a published row's source batch: a batch of hand-off files, or the run that a refresh loaded it from.
BATCH_KEY = ["origin", "batch_id"]
HANDOFF = "handoff"
REFRESH = "refresh"
UPLOAD = "upload"

_PUBLISH_METADATA_COLUMNS = {
    "origin": "string",
    "batch_id": "bigint",
    "created_at": "timestamp",
}
_LAST_UPLOAD_COLUMNS = {
    "upload_id": "bigint",
    "sent_at": "timestamp_ntz",
    "upload_action": "string",
}

WAGES = ServingTable(
    "csu_wages",
    {
        "region": "string",
        "avg_wage": MONEY_TYPE,
        **_LAST_UPLOAD_COLUMNS,
        **_PUBLISH_METADATA_COLUMNS,
    },
    required=("region",),
    key=("region",),
)
WAGES_BY_SECTOR = ServingTable(
    "csu_wages_by_sector",
    {
        "region": "string",
        "sector": "string",
        "avg_wage": MONEY_TYPE,
        "employees": "int",
        **_PUBLISH_METADATA_COLUMNS,
    },
)
WAGES_TIMESERIES = ServingTable(
    "csu_wages_timeseries",
    {
        "region": "string",
        "year": "int",
        "quarter": "int",
        "avg_wage": MONEY_TYPE,
        **_PUBLISH_METADATA_COLUMNS,
    },
)
WAGE_STRUCTURE = ServingTable(
    "csu_wage_structure",
    {
        "region": "string",
        "category": "string",
        "value": MONEY_TYPE,
        **_PUBLISH_METADATA_COLUMNS,
    },
)
JOB_LISTINGS = ServingTable(
    "job_listings",
    {
        "region": "string",
        "salary_offer": "int",
        "source": "string",
        "job_title": "string",
        **_PUBLISH_METADATA_COLUMNS,
    },
    required=("region", "salary_offer"),
)
WAGES_BY_SOURCE = ServingTable(
    "wages_by_source",
    {
        "region": "string",
        "source": "string",
        "avg_offer": MONEY_TYPE,
        "offers": "bigint",
        "created_at": "timestamp",
    },
    required=("region", "source"),
    key=("region", "source"),
)
WAGES_COMPARISON = ServingTable(
    "wages_comparison",
    {
        "region": "string",
        "avg_wage": MONEY_TYPE,
        "avg_offer": MONEY_TYPE,
        "median_offer": MONEY_TYPE,
        "min_offer": "int",
        "max_offer": "int",
        "offers": "int",
        "pay_gap": MONEY_TYPE,
        "pay_gap_pct": "decimal(5,2)",
        "created_at": "timestamp",
        "updated_at": "timestamp",
    },
    required=("region",),
    key=("region",),
)
SERVING_TABLES = (
    WAGES,
    WAGES_BY_SECTOR,
    WAGES_TIMESERIES,
    WAGE_STRUCTURE,
    JOB_LISTINGS,
    WAGES_BY_SOURCE,
    WAGES_COMPARISON,
)

# Content digest per table and batch, so publishing can skip reading the tables. A null digest means unknown.
BATCH_LEDGER = ServingTable(
    "published_batches",
    {
        "table_name": "string",
        "origin": "string",
        "batch_id": "bigint",
        "digest": "string",
    },
    key=("table_name", *BATCH_KEY),
)


class ServingStore(Protocol):
    """Storage backend for the serving tables. Every write is atomic."""

    def create(self, table: ServingTable) -> None:
        """Create the table if it does not exist."""

    def read(self, table: ServingTable) -> DataFrame:
        """Read the table as a DataFrame."""

    def replace_batches(
        self, table: ServingTable, batches_df: DataFrame, df: DataFrame
    ) -> None:
        """Overwrite the batches in `batches_df` with `df`. A batch with no rows in `df` is deleted."""

    def upsert(
        self, table: ServingTable, df: DataFrame, deleted: DataFrame | None = None
    ) -> None:
        """Upsert `df` on the table's key, and delete the rows whose keys are in `deleted`."""

    def replace(self, table: ServingTable, df: DataFrame) -> None:
        """Overwrite the entire table with `df`."""


class ParquetServingStore:
    """Serving store backed by Parquet tables in the `serving` section of a `TableStore`."""

    def __init__(self, store: TableStore):
        self._tables = store.section("serving")

    def create(self, table: ServingTable) -> None:
        self._tables.create(table.name, table.schema)

    def read(self, table: ServingTable) -> DataFrame:
        return self._tables.read(table.name)

    def replace_batches(
        self, table: ServingTable, batches_df: DataFrame, df: DataFrame
    ) -> None:
        self._tables.upsert(
            table.name, df, BATCH_KEY, batches_df, self._partitioning(table, batches_df)
        )

    def upsert(
        self, table: ServingTable, df: DataFrame, deleted: DataFrame | None = None
    ) -> None:
        self._tables.upsert(
            table.name, df, list(table.key), deleted, self._partitioning(table, df)
        )

    def replace(self, table: ServingTable, df: DataFrame) -> None:
        self._tables.replace(table.name, df)

    def _partitioning(self, table: ServingTable, keys_df: DataFrame) -> str | None:
        if "batch_id" in (table.key or BATCH_KEY):
            return self._tables.by_runs(table.name, keys_df, "batch_id")
        return UNPARTITIONED if table in (WAGES_BY_SOURCE, WAGES_COMPARISON) else None
