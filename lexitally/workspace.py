"""Store intermediate results on shared storage that all executors can access and that survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import islice
from pathlib import Path

from pyspark.sql import DataFrame, Row, SparkSession

from lexitally.session import is_single_machine
from lexitally.sources.filesystem import FileStore
from lexitally.sources.tables import write_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or _local_temp_folder(
            spark
        )
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def create_work_folder(spark: SparkSession, label: str) -> str:
    """Create a shared folder for files that back a lazily evaluated result. It is kept until the application exits."""
    return FileStore(spark).session_folder(shared_folder(spark), label)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage with a reliable checkpoint that survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def store(rows: DataFrame) -> DataFrame:
    """Like ``materialize``, but write a Parquet table, which allows column pruning and has accurate size statistics.

    A checkpoint inherits its plan's size estimate, whose digit count multiplies with each join in an iterative job.
    """
    return write_table(rows, f"{create_work_folder(rows.sparkSession, 'stored')}/rows")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse across actions in a ``with`` block. Lost partitions are recomputed from lineage."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def iter_row_batches(rows: DataFrame, batch_size: int) -> Iterator[list[Row]]:
    """Yield batches of rows, such as reports to rename, without collecting them all to the driver at once."""
    row_iter = rows.toLocalIterator()
    while batch := list(islice(row_iter, batch_size)):
        yield batch


def _local_temp_folder(spark: SparkSession) -> str:
    if not is_single_machine(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return FileStore(spark).session_folder(
        f"file:{Path(tempfile.gettempdir()).as_posix()}", "lexitally"
    )
