"""Streaming job that commits each micro-batch to a store exactly once."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillback.sources.scratch import workspace
from tillback.sources.store import Transaction, Store, StoreConflictError

# Defaults for a job's query, applied unless the session sets them. RocksDB keeps state on disk
# rather than on the heap, and row count tracking is off because it costs an extra read per write.
# Session windows are merged before the shuffle so that a high-volume cart shuffles few rows.
STATE_STORE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

logger = logging.getLogger(__name__)
_query_start_lock = Lock()


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the function that writes each micro-batch to a transaction.

    The checkpoint is kept in the store, and the batch ID is committed atomically with the writes,
    so a job can be stopped at any point and restarted. With ``waits_for_watermark``, the job also
    receives no-data micro-batches, in which it can emit windows that the watermark has closed.
    ``state_partitions`` applies if the session does not set its shuffle partitions.
    """

    name: str
    rows: DataFrame
    store: Store
    apply: Callable[[DataFrame, Transaction], None]
    output_mode: str = "append"
    waits_for_watermark: bool = False
    state_partitions: int | None = None

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query. ``trigger`` takes the arguments of ``DataStreamWriter.trigger``."""
        writer = (
            self.rows.writeStream.outputMode(self.output_mode)
            .option(
                "checkpointLocation", self.store.folder.path(f"_streams/{self.name}")
            )
            .foreachBatch(self.process)
        )
        with _temporary_conf_defaults(self.rows.sparkSession, self._options()):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> None:
        """Resume from the checkpoint, process all available data, and stop."""
        query = self.start(availableNow=True)
        query.awaitTermination()
        state_operators = [
            op for progress in query.recentProgress for op in progress.stateOperators
        ]
        if late_row_count := sum(
            op.numRowsDroppedByWatermark for op in state_operators
        ):
            logger.warning(
                "%s dropped at least %d late rows", self.name, late_row_count
            )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process and commit one micro-batch, unless an earlier attempt already committed it."""
        txn = self.store.draft()
        if txn.base.finished(self.name, batch_id + 1):
            # Spark replays only the last batch. Skipping older batch IDs would silently lose rows.
            raise StoreConflictError(
                f"the store is past batch {batch_id}; was the checkpoint reset?"
            )
        if txn.base.finished(self.name, batch_id):
            # Stateful operators save their state only when the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            return
        with workspace(self.store.spark):
            self.apply(batch_df, txn)
        txn.commit(self.name, batch_id)

    def _options(self) -> dict[str, str | bool | int]:
        options = {
            "spark.sql.streaming.noDataMicroBatches.enabled": self.waits_for_watermark
        }
        if self.state_partitions is not None:
            options["spark.sql.shuffle.partitions"] = self.state_partitions
        return STATE_STORE_OPTIONS | options


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, options: dict[str, str | bool | int]
) -> Iterator[None]:
    """Apply unset options only while a query starts, which is when it copies the session config."""
    with _query_start_lock:
        unset_keys = [key for key in options if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, options[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
