"""Run a streaming query into a sink.

There is no watermark, because bookings are accepted however late they arrive. A sink that needs to
look up earlier rows by key aggregates the stream by that key: Spark keeps the aggregates on disk in
RocksDB and emits only those updated by each micro-batch. Results are written to stored tables, and
each batch reads and rewrites only the weekly partitions it affects.
"""

import logging
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from regulars.sources import scratch

log = logging.getLogger(__name__)

ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics costs a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_query_start_lock = threading.Lock()


class Sink(Protocol):
    """Interface for incrementally updating stored tables from a stream."""

    def narrow(self, stream_df: DataFrame) -> DataFrame:
        """Filter and project the stream to what the sink needs, or aggregate it by key."""

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch. Must be idempotent, as a restart can replay the last batch.

        An aggregated batch must be evaluated exactly once and in full, which commits Spark's state.
        """

    def read(self) -> DataFrame:
        """Return the result of all batches processed so far."""


def drain(stream_df: DataFrame, sink: Sink, checkpoint_dir: str) -> DataFrame:
    """Write all data that arrived since the last run to `sink` and return the sink's result."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        log.info("%s: batch %d", type(sink).__name__, batch_id)
        with scratch.scope():
            sink.add(batch_df, batch_id)

    writer = (
        sink.narrow(stream_df)
        .writeStream.outputMode("update")
        .foreachBatch(process_batch)
    )
    with _use_rocksdb_state_store(stream_df.sparkSession):
        query = writer.trigger(availableNow=True).start(
            checkpointLocation=checkpoint_dir
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return sink.read()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the RocksDB state store config, without overriding user settings.

    A query copies the session config on start, so it only needs to be set until then.
    """
    with _query_start_lock:
        unset_keys = [
            key for key in ROCKSDB_STATE_STORE_CONF if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, ROCKSDB_STATE_STORE_CONF[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
