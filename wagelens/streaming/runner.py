"""Run checkpointed streaming queries that can be stopped at any time and resumed."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from wagelens.session import is_local_mode
from wagelens.sources.store import TableStore

# These streams never drop late rows, so their state is unbounded. RocksDB keeps it on disk instead of the heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def for_each_batch(
    store: TableStore,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    poll_interval: str | None = None,
) -> None:
    """Call `process_batch` with each micro-batch's new or updated rows. A restart may replay the last batch."""
    _run_query(
        stream_df.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, _: process_batch(batch_df)
        ),
        store,
        name,
        poll_interval,
    )


def upsert_stream(
    store: TableStore,
    name: str,
    stream_df: DataFrame,
    key: list[str],
    poll_interval: str | None = None,
    then: Callable[[DataFrame], None] | None = None,
    partitioning: str | None = None,
) -> DataFrame:
    """Upsert each micro-batch's changed rows into a table, and return the table when the query terminates.

    The `then` callback receives the changed rows after they are committed and updates derived tables. The rows hold
    running totals, not deltas, so replaying a batch is idempotent.
    """

    def upsert_batch(batch_df: DataFrame) -> None:
        written_df = store.upsert(name, batch_df, key, partitioning=partitioning)
        if then:
            then(written_df)

    store.create(name, stream_df.schema)
    for_each_batch(store, name, stream_df, upsert_batch, poll_interval)
    table_df = store.read(name)
    if then and not table_df.inputFiles():
        # Create the derived tables even though no data has arrived yet.
        then(table_df)
    return table_df


def append_stream(
    store: TableStore, name: str, stream_df: DataFrame, poll_interval: str | None = None
) -> DataFrame:
    """Append to a Parquet directory in the store and return its contents. Spark's file sink is exactly-once."""
    writer = stream_df.writeStream.format("parquet").option("path", store.path(name))
    _run_query(writer, store, name, poll_interval)
    return store.spark.read.schema(stream_df.schema).parquet(store.path(name))


def _run_query(
    writer: DataStreamWriter, store: TableStore, name: str, poll_interval: str | None
) -> None:
    """Start the query and await termination. Stop the query if the wait is interrupted."""
    trigger = (
        {"processingTime": poll_interval} if poll_interval else {"availableNow": True}
    )
    with _use_state_store_defaults(store.spark):
        query = (
            writer.option("checkpointLocation", store.path(f"streams/{name}"))
            .trigger(**trigger)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings, which a query copies from the session at startup."""
    defaults = dict(_STATE_DEFAULTS)
    if is_local_mode(spark):
        # State partitions are never coalesced, so each of the default 200 would open its own RocksDB instance.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
