"""Backfill a streaming job by replaying a stored table as a sequence of deliveries."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lexitally.sources.filesystem import FileStore
from lexitally.streaming.jobs import StreamJob, watch_table_folder
from lexitally.workspace import shared_folder, create_work_folder

_DELIVERY_COLUMN = "delivery"
_POLL_SECONDS = 0.05


@dataclass(frozen=True)
class Split:
    """A partitioning scheme that assigns each row a partition ``number`` in the range ``[0, parts)``."""

    number: Column
    parts: int

    @classmethod
    def by_key(cls, keys: Sequence[str], parts: int = 3) -> "Split":
        """Hash-partition by ``keys``, so rows with the same key go to the same delivery."""
        return cls(F.pmod(F.xxhash64(*keys), F.lit(parts)), parts)

    @classmethod
    def by_time(cls, rows: DataFrame, timestamp_col: str, parts: int = 3) -> "Split":
        """Range-partition by a non-null timestamp column into equal-length intervals, oldest first."""
        micros = F.unix_micros(timestamp_col)
        min_micros, max_micros = rows.agg(
            F.zeroifnull(F.min(micros)), F.zeroifnull(F.max(micros))
        ).first()
        boundaries = [
            min_micros + (max_micros + 1 - min_micros) * i // parts
            for i in range(1, parts)
        ]
        return cls(
            sum(
                ((micros >= boundary).cast("int") for boundary in boundaries), F.lit(0)
            ),
            parts,
        )


@dataclass(frozen=True)
class Delivery:
    """A set of staged files, ready to be moved into a stream's input folder."""

    store: FileStore
    folder: str
    prefix: str

    def drop_into(self, input_dir: str) -> None:
        """Move the files into ``input_dir``. Each appears atomically, under a name that is unique across deliveries."""
        self.store.move_parts(self.folder, input_dir, self.prefix)


@contextmanager
def prepare_deliveries(
    rows: DataFrame, split: Split, *, text: str | None = None
) -> Iterator[list[Delivery]]:
    """Stage all deliveries of a table in one pass, as Parquet or as text files of the column named by ``text``.

    An empty delivery still gets a file, so it triggers a micro-batch like any other.
    """
    store = FileStore(rows.sparkSession)
    file_format = "parquet" if text is None else "text"
    data_cols = rows.columns if text is None else [F.coalesce(text, F.lit(""))]
    deliveries_df = rows.select(*data_cols, split.number.alias(_DELIVERY_COLUMN))
    with store.scratch_folder(
        shared_folder(rows.sparkSession), "deliveries"
    ) as staging_dir:
        deliveries_df.write.partitionBy(_DELIVERY_COLUMN).save(
            staging_dir, file_format, "append"
        )
        deliveries = []
        for delivery_id in range(split.parts):
            folder = f"{staging_dir}/{_DELIVERY_COLUMN}={delivery_id}"
            if not store.exists(folder):
                deliveries_df.drop(_DELIVERY_COLUMN).filter(F.lit(False)).write.save(
                    folder, file_format
                )
            deliveries.append(
                Delivery(store, folder, f"{_DELIVERY_COLUMN}-{delivery_id}-")
            )
        yield deliveries


def feed_running_query(
    query: StreamingQuery, deliveries: Sequence[Delivery], input_dir: str
) -> None:
    """Feed a newly started query one delivery after each batch, then block until all have been processed."""
    for batch_id, delivery in enumerate(deliveries):
        while query.lastProgress is None or query.lastProgress.batchId < batch_id:
            if query.awaitTermination(_POLL_SECONDS):
                raise RuntimeError("the query was stopped before it had all deliveries")
        delivery.drop_into(input_dir)
    query.processAllAvailable()


def replay(
    rows: DataFrame, split: Split, job_factory: Callable[[DataFrame, str], StreamJob]
) -> DataFrame:
    """Move each delivery into a watched folder and run the job on it, simulating scheduled runs.

    ``job_factory`` receives the input stream and an output table path. The job stops after each delivery and
    resumes from its checkpoint for the next. Returns the job's final result.
    """
    spark = rows.sparkSession
    with (
        prepare_deliveries(rows, split) as deliveries,
        FileStore(spark).scratch_folder(shared_folder(spark), "arrivals") as input_dir,
    ):
        job = job_factory(
            watch_table_folder(spark, input_dir, rows.schema),
            create_work_folder(spark, "replayed"),
        )
        for delivery in deliveries:
            delivery.drop_into(input_dir)
            job.run_once()
    return job.result()
