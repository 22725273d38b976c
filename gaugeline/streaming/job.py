"""Shared infrastructure for streaming jobs: storage layout, triggers and idempotent micro-batch writes."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gaugeline.sources.stored import StoredTable

BatchHandler = Callable[[DataFrame, int], None]

# State grows with the station network, so use RocksDB to keep it on disk rather than on the executor heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would add a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_SETTINGS_LOCK = threading.Lock()


@contextmanager
def _state_settings(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Temporarily set the session config a query copies at startup. Existing state store settings take precedence."""
    with _SETTINGS_LOCK:
        settings = {
            key: spark.conf.get(key, default)
            for key, default in _STATE_DEFAULTS.items()
        }
        if partitions is not None:
            settings["spark.sql.shuffle.partitions"] = str(partitions)
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


@dataclass(frozen=True)
class StreamJob:
    """A streaming job's trigger settings and the shared ``folder`` that holds its checkpoints and tables.

    With an ``interval`` such as ``"5 minutes"``, the job runs until stopped. Without one, it
    processes all available data and terminates, which suits scheduled runs.

    For a stateful job, ``state_partitions`` is fixed on the first run, and every partition is
    committed in every micro-batch. It defaults to the session's shuffle partition count.
    """

    spark: SparkSession
    folder: str
    interval: str | None = None
    state_partitions: int | None = None

    def table(self, name: str) -> StoredTable:
        """Return the named table in the job's folder."""
        return StoredTable(self.spark, f"{self.folder}/{name}")

    @property
    def result(self) -> StoredTable:
        """The job's main output table."""
        return self.table("result")

    def start(
        self,
        stream: DataFrame,
        batch_handler: BatchHandler,
        output_mode: str = "append",
        progress: str = "progress",
    ) -> StreamingQuery:
        """Start a query that calls ``batch_handler`` with each micro-batch and its batch ID.

        Spark reprocesses an uncommitted batch on restart, so ``batch_handler`` must pass the batch ID
        as the version of every table write. Each query in a job needs its own checkpoint folder,
        named by ``progress``.
        """
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(output_mode)
            .trigger(**trigger)
            .foreachBatch(batch_handler)
        )
        return writer.start(checkpointLocation=f"{self.folder}/{progress}")

    def start_stateful(
        self,
        stream: DataFrame,
        write_batch: BatchHandler,
        output_mode: str,
        table_name: str = "result",
    ) -> StreamingQuery:
        """Start a stateful query via :meth:`start`, where ``write_batch`` writes each batch to ``table_name``."""

        def process_batch(df: DataFrame, batch_id: int) -> None:
            if self.table(table_name).has_version(batch_id):
                # The batch is already written, but Spark only updates its state if the batch is evaluated.
                df.write.format("noop").mode("append").save()
            write_batch(df, batch_id)

        with _state_settings(self.spark, self.state_partitions):
            return self.start(stream, process_batch, output_mode)


class QueryPair(NamedTuple):
    """A job's main query and side-output query, awaited and stopped together."""

    main: StreamingQuery
    side: StreamingQuery

    def awaitTermination(self) -> None:
        """Wait for both queries to terminate. If either fails, stop the other and propagate the error."""
        try:
            while not all([query.awaitTermination(1) for query in self]):
                pass
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop both queries."""
        for query in self:
            query.stop()
