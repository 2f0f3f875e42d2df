"""Land named text datasets in input folders. A later upload supersedes an earlier one with the same name.

Executors write all text, using the layout described in ``lexitally.sources.landed``. Each landing is then committed
with a single rename per input folder, so it is safe while a stream is running. A folder supports one writer at a time.
"""

import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.names import to_safe_folder_name, is_visible
from lexitally.operators.ordering import SERIAL
from lexitally.operators.skew import lookup_join
from lexitally.operators.uploads import FILE_KEY, latest_uploads, join_upload_lines
from lexitally.sources import landed
from lexitally.sources.filesystem import FileStore, escape_glob
from lexitally.sources.text import with_file_position
from lexitally.workspace import materialize

_UNCATALOGUED_ID = -1


def land_dataset(
    source: DataFrame,
    input_dir: str,
    name: str,
    *,
    text: str = "value",
    order: Sequence[str] = ("line_no",),
) -> None:
    """Write a DataFrame's lines, sorted by ``order``, as dataset ``name``, creating the input folder if needed."""
    if ".." in name.split("/") or not name.strip("/."):
        raise ValueError(f"{name!r} does not name a file inside the input folder")
    spark = source.sparkSession
    file_id = F.lit(_UNCATALOGUED_ID).cast("long").alias("file_id")
    catalog = landed.read_catalog(spark, escape_glob(input_dir))
    is_revision = not catalog.filter(F.col("file_name") == name).isEmpty()
    metadata = {
        "input_dir": input_dir.rstrip("/").rpartition("/")[2],
        "file_name": name,
        "replaces": is_revision,
    }
    upload = spark.range(1).select(
        file_id, *[F.lit(value).alias(column) for column, value in metadata.items()]
    )
    lines = source.select(
        file_id, F.struct(*order).alias("line_no"), F.col(text).alias("value")
    )
    _stage_and_commit(upload, lines, catalog, input_dir, lambda _: input_dir)


def land_text(spark: SparkSession, source_path: str, input_dir: str, name: str) -> None:
    """Land text files with ``land_dataset``. Multiple files are concatenated in name order."""
    lines = with_file_position(spark.read.text(source_path))
    land_dataset(lines, input_dir, name, order=["file", "split", SERIAL])


def land_uploads(files: DataFrame, lines: DataFrame, zone: str) -> DataFrame:
    """Land the latest upload of each file in a catalog and return those uploads."""
    uploads = materialize(latest_uploads(files))
    land_versions(uploads, lines, zone)
    return uploads


def land_versions(uploads: DataFrame, lines: DataFrame, zone: str) -> None:
    """Land one ``file_id`` per ``input_dir`` and ``file_name``, each in its input folder under ``zone``.

    Folder names come from ``to_safe_folder_name``. Uploads that are already current are skipped, and other
    datasets are unaffected.
    """
    catalog = landed.read_catalog(uploads.sparkSession, _zone_folders_glob(zone))
    existing = landed.current_versions(catalog).select(
        "folder", "file_name", F.col("file_id").alias("present_id")
    )
    pending = (
        uploads.withColumn("folder", to_safe_folder_name(F.col("input_dir")))
        .join(existing, ["folder", "file_name"], "left")
        .filter(~F.col("file_id").eqNullSafe(F.col("present_id")))
        .withColumn("replaces", F.col("present_id").isNotNull())
    )
    _stage_and_commit(
        materialize(pending),
        lines.select("file_id", "line_no", "value"),
        catalog,
        zone,
        lambda name: f"{zone}/{name}",
    )


def read_landed(
    spark: SparkSession, zone: str, *, visible_only: bool = False
) -> DataFrame:
    """Read the lines of all current datasets in a landing zone, with ``input_dir`` and ``file_name``.

    ``visible_only`` skips hidden files, in-progress copies and subfolders without reading them.
    """
    kinds = [landed.NEW, landed.REVISED] + ([] if visible_only else [landed.SKIPPED])
    lines = landed.read_parts(
        spark.read,
        landed.glob_if_exists(
            spark, landed.parts_glob(_zone_folders_glob(zone), *kinds)
        ),
    )
    versions = materialize(
        landed.current_versions(landed.read_catalog(spark, _zone_folders_glob(zone)))
    )
    return lookup_join(lines, versions, landed.VERSION).select(*FILE_KEY, "value")


def describe_landed(uploads: DataFrame, zone: str) -> DataFrame:
    """Add each upload's size in the landing zone as ``n_lines`` and ``n_bytes``, including line terminators."""
    size_aggs = F.count("*").alias("n_lines"), F.sum(F.octet_length("value") + 1).alias(
        "n_bytes"
    )
    file_sizes = (
        read_landed(uploads.sparkSession, zone).groupBy(*FILE_KEY).agg(*size_aggs)
    )
    return uploads.join(file_sizes, list(FILE_KEY), "left").fillna(
        {"n_lines": 0, "n_bytes": 0}
    )


def _stage_and_commit(
    uploads: DataFrame,
    lines: DataFrame,
    catalog: DataFrame,
    base_dir: str,
    get_target_dir: Callable[[str], str],
) -> None:
    """Stage the output under ``base_dir``, then move each partition into its folder from ``get_target_dir``."""
    store = FileStore(lines.sparkSession)
    landing_id = max(
        time.time_ns() // 1_000,
        catalog.agg(F.zeroifnull(F.max("landing"))).first()[0] + 1,
    )
    kind = F.when(~is_visible(F.col("file_name")), landed.SKIPPED).when(
        F.col("replaces"), landed.REVISED
    )
    targets = uploads.withColumns(
        {
            "folder": to_safe_folder_name(F.col("input_dir")),
            "kind": kind.otherwise(landed.NEW),
        }
    )
    # Rows with equal sort keys go to one task. Break ties between duplicate lines by source partition to avoid skew.
    sorted_lines = join_upload_lines(
        lines, targets.select("file_id", "folder", "kind")
    ).orderBy("folder", "kind", "file_id", "line_no", F.spark_partition_id())
    text_rows = sorted_lines.select(
        "folder", "kind", landed.format_line(F.col("file_id"), F.col("value"))
    )
    entries = targets.select(
        "folder",
        F.lit(landed.CATALOG).alias("kind"),
        F.to_json(F.struct(*FILE_KEY, "file_id")),
    )
    with store.scratch_folder(base_dir) as staging_dir:
        for df in (text_rows, entries):
            df.write.mode("append").partitionBy("folder", "kind").text(staging_dir)
        for partition_dir in store.folder_names(staging_dir, "folder=*"):
            target_dir = get_target_dir(partition_dir.removeprefix("folder="))
            store.move_folder(
                f"{staging_dir}/{partition_dir}",
                f"{target_dir}/{landed.LANDED}/{landing_id}",
            )


def _zone_folders_glob(zone: str) -> str:
    return f"{escape_glob(zone)}/*"
