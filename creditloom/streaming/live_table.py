"""Streaming table sinks with exactly-once semantics.

Each stream's checkpoint is stored inside its table's directory, so the two always stay together.
"""

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from creditloom.sources.incremental import BatchLog, UpsertTable

BatchHandler = Callable[[DataFrame, int], None]

# Use RocksDB: with one entry per loan or member, state is too large for the executor heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_conf_lock = threading.Lock()


@contextmanager
def _use_default_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of the settings that the session has not already configured."""
    with _conf_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, settings[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


@dataclass(frozen=True)
class LiveTable:
    """A configured stream writer and a ``read`` function that returns its output so far."""

    spark: SparkSession
    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval like '1 minute', or ``availableNow`` if unset."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        # A streaming query copies the session configuration when it starts.
        with _use_default_conf(self.spark, _ROCKSDB_STATE_STORE_CONF):
            return self.writer.trigger(**trigger).start()

    def run(self, every: str | None = None) -> DataFrame:
        """Start the query, wait for it to terminate, and return the output table."""
        query = self.start(every)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.read()


def _create_stream_writer(stream_df: DataFrame, path: str) -> DataStreamWriter:
    return stream_df.writeStream.option("checkpointLocation", f"{path}/_checkpoint")


def create_log_sink(
    stream_df: DataFrame, log: BatchLog, handler: BatchHandler
) -> LiveTable:
    """Create a log sink. ``handler`` must write under the batch ID so replays are idempotent."""
    return LiveTable(
        stream_df.sparkSession,
        _create_stream_writer(stream_df, log.path).foreachBatch(handler),
        log.read,
    )


def create_upsert_sink(
    stream_df: DataFrame, table: UpsertTable, handler: BatchHandler
) -> LiveTable:
    """Create an upsert sink. ``handler`` must upsert into the table exactly once per batch."""

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id >= table.next_number():
            handler(batch_df, batch_id)
        else:
            # This replayed batch is already upserted, but must still run to update the state store.
            batch_df.write.format("noop").mode("append").save()

    writer = (
        _create_stream_writer(stream_df, table.path)
        .outputMode("update")
        .foreachBatch(process_batch_once)
    )
    return LiveTable(stream_df.sparkSession, writer, table.read)


def create_aggregate_sink(aggregate_df: DataFrame, path: str, *keys: str) -> LiveTable:
    """Create a sink for a streaming aggregation that upserts the groups changed by each batch."""
    table = UpsertTable(aggregate_df.sparkSession, path, aggregate_df.schema, keys)
    return create_upsert_sink(
        aggregate_df, table, lambda batch_df, _: table.upsert(batch_df)
    )
