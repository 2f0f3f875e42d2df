"""Run this package's functions in Spark tasks on the executors."""

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

import lexitally
from lexitally.sources.filesystem import FileStore
from lexitally.workspace import create_work_folder

Batches = Iterator[pa.RecordBatch]

_ARCHIVE_NAME = "lexitally-tasks.zip"


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship this package to the executors and apply ``func`` with ``mapInArrow``."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so it does not have to be installed on them."""
    if not any(path.endswith(_ARCHIVE_NAME) for path in spark.sparkContext.listFiles):
        path = f"{create_work_folder(spark, 'code')}/{_ARCHIVE_NAME}"
        FileStore(spark).write_small_file(path, _package_archive())
        spark.sparkContext.addPyFile(path)


@cache
def _package_archive() -> bytes:
    package_dir = Path(lexitally.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source_file in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )
    return buffer.getvalue()
