"""Run streaming queries once or continuously, and write their output to stored tables."""

import json
import signal
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from lexitally.session import machine_settings, session_defaults
from lexitally.sources.filesystem import FileStore, escape_glob
from lexitally.sources.stored_tables import CountTable, StoredTable
from lexitally.sources.text import file_stream_options

POLL_INTERVAL = "2 seconds"
_STOP_SIGNALS = (signal.SIGINT, signal.SIGTERM)
# Prevents jobs that start concurrently from resetting each other's session settings.
_START_LOCK = threading.Lock()

# For vocabulary-sized state: store it off-heap in RocksDB and checkpoint only each batch's changelog.
_LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# On a local filesystem, Spark's default checkpoint file manager spawns several processes per rename and is no safer.
_LOCAL_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming query with its sink and checkpoint. Every run resumes from the checkpoint.

    ``result`` reads the output that the job has written so far.
    """

    spark: SparkSession
    writer: DataStreamWriter
    checkpoint: str
    result: Callable[[], DataFrame]
    large_state: bool = False

    def run_once(self) -> StreamingQuery:
        """Process all currently available files, then stop."""
        query = self._start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return query

    @contextmanager
    def running(self, interval: str = POLL_INTERVAL) -> Iterator[StreamingQuery]:
        """Run the query for the duration of the ``with`` block, polling for new files every ``interval``."""
        query = self._start(processingTime=interval)
        try:
            yield query
        finally:
            query.stop()

    def run_until_signalled(self, interval: str = POLL_INTERVAL) -> None:
        """Run until the process receives SIGINT or SIGTERM. An interrupted batch is reprocessed on restart."""
        received = []
        handlers = {
            sig: signal.signal(sig, lambda signum, _frame: received.append(signum))
            for sig in _STOP_SIGNALS
        }
        try:
            with self.running(interval) as query:
                while not received and not query.awaitTermination(1):
                    pass
        finally:
            for sig, handler in handlers.items():
                signal.signal(sig, handler)

    def _start(self, **trigger: bool | str) -> StreamingQuery:
        """Start the query. It copies the session settings at startup, so they are only needed during this call."""
        settings = machine_settings(self.spark)
        if self.large_state:
            settings |= _LARGE_STATE_SETTINGS
        if FileStore(self.spark).is_local(self.checkpoint):
            settings |= _LOCAL_CHECKPOINT_SETTINGS
        with _START_LOCK, session_defaults(self.spark, settings):
            return (
                self.writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )


def watch_table_folder(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive in a folder, using an explicit schema."""
    FileStore(spark).ensure_folder(folder)
    return (
        spark.readStream.schema(schema)
        .options(**file_stream_options(files_per_batch))
        .parquet(escape_glob(folder))
    )


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """Return the query ID that Spark assigned on the first run. It is stable for the lifetime of the checkpoint."""
    return json.loads(FileStore(spark).read_small_file(f"{checkpoint}/metadata"))["id"]


def upsert_into(
    table: CountTable, stream_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> StreamJob:
    """Apply ``transform`` to each batch and upsert the result into a table. Replaying a batch is idempotent.

    The table is the only state, so memory use does not grow with the vocabulary and no state has to be evicted.
    A new checkpoint rebuilds the table from scratch.
    """

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert_batch(
            transform(batch_df),
            batch_id,
            stream_id(stream_df.sparkSession, table.checkpoint),
        )

    return StreamJob(
        stream_df.sparkSession,
        stream_df.writeStream.foreachBatch(upsert),
        table.checkpoint,
        table.read,
    )


def snapshot_into(
    table: StoredTable,
    agg_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    *,
    large_state: bool = False,
) -> StreamJob:
    """After each batch, apply ``transform`` to a streaming aggregation and overwrite the table with the result."""

    def write_snapshot(snapshot_df: DataFrame, _batch_id: int) -> None:
        table.replace(transform(snapshot_df))

    writer = agg_df.writeStream.outputMode("complete").foreachBatch(write_snapshot)
    return StreamJob(
        agg_df.sparkSession, writer, table.checkpoint, table.read, large_state
    )
