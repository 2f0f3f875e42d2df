"""Read and write folders of text files as DataFrames with a single string column, ``value``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.names import from_partition_value, percent_decode
from lexitally.functions.text import DEFAULT_TOKENIZER, ColumnOrName, Tokenizer
from lexitally.operators.ordering import SERIAL, with_running_sums
from lexitally.operators.skew import broadcast_if_small
from lexitally.session import session_defaults
from lexitally.sources import landed
from lexitally.sources.filesystem import FileStore, escape_glob
from lexitally.workspace import materialize

_VISIBLE_GLOB = "[!_.]*"
# Spark treats matching subfolders as partitions and reads them instead of the top-level files.
_PARTITION_DIR_GLOB = "[!.]*=*"
# By default Spark runs one listing task per partition folder, and the task overhead exceeds the cost of listing.
_LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def read_text_folder(
    spark: SparkSession, folder: str, *, missing_ok: bool = False
) -> DataFrame:
    """Read the lines of a folder's top-level files, with any line endings or compression, and its landed datasets.

    Names that start with ``_`` or ``.``, incomplete ``._COPYING_`` files and subfolders are skipped.
    A missing folder raises ``FileNotFoundError``, or yields an empty DataFrame if ``missing_ok`` is set.
    """
    if not missing_ok and not FileStore(spark).exists(folder):
        raise FileNotFoundError(f"input folder {folder} does not exist")
    return read_files(spark, folder, landed.latest_landing(spark, folder)).select(
        "value"
    )


def read_files(spark: SparkSession, folder: str, landing: int) -> DataFrame:
    """Read a folder's lines with their source ``file``. Landed datasets are read as of ``landing``."""
    store = FileStore(spark)
    if store.folder_names(folder, _PARTITION_DIR_GLOB):
        paths = [f"{folder}/{name}" for name in store.file_names(folder)]
    else:
        paths = [folder] if store.exists(folder) else []
    plain = _with_file_name(
        spark.read.text(
            [escape_glob(path) for path in paths], pathGlobFilter=_VISIBLE_GLOB
        )
    )
    if not landing:
        return plain
    parts = landed.read_parts(
        spark.read, landed.glob_if_exists(spark, _visible_parts_glob(folder))
    )
    return _exclude_superseded(
        plain, parts.filter(F.col("landing") <= landing), folder, landing
    )


def read_partitioned_text(
    spark: SparkSession, folder: str, partition_by: Sequence[str], *extra: Column
) -> DataFrame:
    """Read a partitioned text folder whose partition values were encoded with ``to_partition_value``.

    Use ``extra`` to select file metadata columns. Returns an empty DataFrame if the folder has no partitions.
    """
    if partition_by and not FileStore(spark).count_entries(
        folder, f"{partition_by[0]}=*"
    ):
        return spark.read.text([]).select(
            *[F.lit("").alias(c) for c in partition_by], "value", *extra
        )
    with session_defaults(
        spark, {_LISTING_TASKS_SETTING: str(spark.sparkContext.defaultParallelism)}
    ):
        df = spark.read.schema(
            ", ".join(f"{c} STRING" for c in ("value", *partition_by))
        ).text(escape_glob(folder))
    return df.select(
        *[from_partition_value(F.col(c)).alias(c) for c in partition_by],
        "value",
        *extra,
    )


def watch_text_folder(
    spark: SparkSession, folder: str, *, files_per_batch: int | None = 1
) -> DataFrame:
    """Stream the lines of a text folder. Each file name is processed once, oldest first, regardless of age.

    ``files_per_batch`` limits both the plain files and the landed dataset part files per micro-batch; None means
    no limit. Only the first version of a landed dataset is read.
    """
    return watch_files(spark, folder, 0, files_per_batch).select("value")


def watch_files(
    spark: SparkSession, folder: str, as_of: int, files_per_batch: int | None
) -> DataFrame:
    """Stream lines with their source ``file``. Datasets are read as of landing ``as_of``, or else as first landed."""
    store = FileStore(spark)
    store.ensure_folder(folder)
    if store.folder_names(folder, _PARTITION_DIR_GLOB):
        raise ValueError(
            f"cannot watch {folder}: it has subfolders named like partitions"
        )
    options = file_stream_options(files_per_batch)
    plain = _with_file_name(
        spark.readStream.options(**options).text(
            escape_glob(folder), pathGlobFilter=_VISIBLE_GLOB
        )
    )
    parts = landed.read_parts(
        spark.readStream.options(**options).schema("value STRING"),
        _visible_parts_glob(folder),
    )
    return _exclude_superseded(
        plain,
        parts.filter(F.col("is_new") | (F.col("landing") <= as_of)),
        folder,
        as_of,
    )


def file_stream_options(files_per_batch: int | None) -> dict[str, str]:
    """Return file source options. The default ``maxFileAge`` would skip files over a week older than the newest."""
    options = {"maxFileAge": "36500d"}
    if files_per_batch is not None:
        options["maxFilesPerTrigger"] = str(files_per_batch)
    return options


def write_text_folder(
    df: DataFrame, folder: str, *, text: ColumnOrName = "value", mode: str = "overwrite"
) -> None:
    """Write one line per row to part files in parallel. Nulls are written as empty lines."""
    df.select(F.coalesce(text, F.lit(""))).write.mode(mode).text(folder)


def write_normalized(
    lines: DataFrame, folder: str, tokenizer: Tokenizer = DEFAULT_TOKENIZER
) -> None:
    """Overwrite a folder with a line-for-line copy of the input, replacing disallowed characters with spaces."""
    write_text_folder(lines, folder, text=tokenizer.normalize("value"))


def write_text_file(
    df: DataFrame,
    path: str,
    line_col: Column,
    order_by: Sequence[ColumnOrName],
    *,
    header: str | None = None,
) -> None:
    """Overwrite a single file with an optional header followed by the sorted lines.

    The lines are sorted and written in parallel to hidden temporary part files next to the target, which are
    then concatenated and renamed into place. If the write fails, the existing file is left intact.
    """
    store = FileStore(df.sparkSession)
    with store.scratch_folder(store.parent(path)) as staging_dir:
        write_text_folder(
            df.orderBy(*order_by),
            f"{staging_dir}/parts",
            text=line_col,
            mode="errorifexists",
        )
        store.join_parts(
            f"{staging_dir}/parts", path, start="" if header is None else f"{header}\n"
        )


def with_file_position(
    df: DataFrame, file_field: ColumnOrName = "file_path"
) -> DataFrame:
    """Add each row's ``file``, ``split`` byte offset and ``serial`` number within the split to a file scan.

    ``file_field`` is the metadata field that identifies a file, given as a field name or a column expression.
    """
    file_col = (
        F.col("_metadata")[file_field] if isinstance(file_field, str) else file_field
    )
    return df.select(
        "*",
        file_col.alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias(SERIAL),
    )


def number_lines(df: DataFrame, file_field: ColumnOrName = "file_path") -> DataFrame:
    """Return ``file``, 1-based ``line_no`` and ``line`` for a text scan. Files are read in splits and not shuffled.

    Split boundaries depend on the current executor count, so the scan is materialized to read the files only once.
    """
    positioned_df = materialize(with_file_position(df, file_field))
    numbered_df = with_running_sums(
        positioned_df, ["file"], ["split"], line_no=F.lit(1)
    )
    return numbered_df.select("file", "line_no", F.col("value").alias("line"))


def _with_file_name(df: DataFrame) -> DataFrame:
    return df.select(
        percent_decode(F.col("_metadata.file_name")).alias("file"), "value"
    )


def _visible_parts_glob(folder: str) -> str:
    return landed.parts_glob(escape_glob(folder), landed.NEW, landed.REVISED)


def _exclude_superseded(
    plain: DataFrame, parts: DataFrame, folder: str, landing: int
) -> DataFrame:
    """Union plain and landed lines, excluding files and dataset versions superseded as of ``landing``.

    The catalog is read only if something could be superseded. A landing holds one version per name, so superseding
    a version requires a second landing. A batch read can rule out plain files, but a stream may receive them later.
    """
    spark = plain.sparkSession
    if landing:
        has_multiple_landings = (
            sum(
                landing_id <= landing
                for landing_id in landed.list_landings(spark, folder)
            )
            > 1
        )
        may_have_plain_files = (
            plain.isStreaming
            or FileStore(spark).count_entries(folder, _VISIBLE_GLOB) > 0
        )
        if has_multiple_landings or may_have_plain_files:
            catalog = landed.read_catalog(spark, escape_glob(folder)).filter(
                F.col("landing") <= landing
            )
            current = materialize(landed.current_versions(catalog))
            if may_have_plain_files:
                plain = plain.join(
                    broadcast_if_small(
                        current.select(F.col("file_name").alias("file"))
                    ),
                    "file",
                    "anti",
                )
            if has_multiple_landings:
                superseded = materialize(
                    catalog.join(current, landed.VERSION, "anti").select(landed.VERSION)
                )
                parts = parts.join(
                    broadcast_if_small(superseded), landed.VERSION, "anti"
                )
    return plain.union(parts.select("file", "value"))
