"""Storage layout of the datasets landed in an input folder.

Each landing adds one immutable folder, ``_landed/<landing>``, with a monotonically increasing ID::

    kind=catalog/part-*   one JSON line per dataset: its input_dir, file_name and file_id
    kind=new/part-*       text of datasets with new names
    kind=revised/part-*   text of datasets that replace an earlier version
    kind=skipped/part-*   text of datasets whose names mark them as hidden, in progress or nested

Each line is stored as ``<file_id><TAB><line>``. Reading the part files in name order preserves each dataset's line
order. Small datasets thus share part files, large ones span many, and dataset names never appear in paths.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from lexitally.sources.filesystem import FileStore

LANDED = "_landed"
CATALOG = "catalog"
NEW = "new"
REVISED = "revised"
SKIPPED = "skipped"
VERSION = ["landing", "file_id"]

_CATALOG_SCHEMA = "input_dir STRING, file_name STRING, file_id BIGINT"


def parts_glob(folders: str, *kinds: str) -> str:
    """Build a glob for the given ``kind`` partitions in all input folders that match the glob ``folders``."""
    return f"{folders}/{LANDED}/*/kind={{{','.join(kinds)}}}"


def list_landings(spark: SparkSession, folder: str) -> list[int]:
    """List the landing IDs of an input folder."""
    return [
        int(name)
        for name in FileStore(spark).folder_names(f"{folder}/{LANDED}", "[0-9]*")
    ]


def latest_landing(spark: SparkSession, folder: str) -> int:
    """Return the latest landing ID of an input folder, or 0 if there is none."""
    return max(list_landings(spark, folder), default=0)


def read_catalog(spark: SparkSession, folders: str) -> DataFrame:
    """Read all landed versions as ``folder``, ``input_dir``, ``file_name``, ``file_id`` and ``landing``."""
    entries = spark.read.text(glob_if_exists(spark, parts_glob(folders, CATALOG)))
    upload = F.from_json("value", _CATALOG_SCHEMA).alias("upload")
    return entries.select(
        _path_segment(5).alias("folder"), upload, _landing_column()
    ).select("folder", "upload.*", "landing")


def current_versions(catalog: DataFrame) -> DataFrame:
    """Return the latest catalog entry for each ``folder`` and ``file_name``."""
    latest = F.max(F.struct(*VERSION, "input_dir")).alias("latest")
    return (
        catalog.groupBy("folder", "file_name")
        .agg(latest)
        .select("folder", "file_name", "latest.*")
    )


def read_parts(
    reader: DataFrameReader | DataStreamReader, paths: str | list[str]
) -> DataFrame:
    """Read stored lines as ``landing``, ``file_id``, ``is_new``, source ``file`` and ``value``."""
    file_id = F.substring_index("value", "\t", 1)
    return reader.text(paths).select(
        _landing_column(),
        file_id.cast("long").alias("file_id"),
        (_path_segment(2) == f"kind={NEW}").alias("is_new"),
        F.substring_index("_metadata.file_path", "/", -3).alias("file"),
        F.substr("value", F.length(file_id) + 2).alias("value"),
    )


def format_line(file_id: Column, text: Column) -> Column:
    """Prefix each line with ``file_id`` and a tab. Null becomes an empty line; embedded line breaks start new lines."""
    prefix = F.concat(file_id.cast("string"), F.lit("\t"))
    text = F.coalesce(text, F.lit(""))
    multiline_text = F.regexp_replace(
        text, F.lit(r"\r\n?|\n"), F.concat(F.lit("\n"), prefix)
    )
    return F.concat(
        prefix,
        F.when(text.contains("\n") | text.contains("\r"), multiline_text).otherwise(
            text
        ),
    )


def glob_if_exists(spark: SparkSession, pattern: str) -> list[str]:
    """Return ``[pattern]`` as the paths for a reader, or an empty list if nothing matches."""
    return [pattern] if FileStore(spark).matches_anything(pattern) else []


def _landing_column() -> Column:
    return _path_segment(3).cast("long").alias("landing")


def _path_segment(position_from_end: int) -> Column:
    return F.substring_index(
        F.substring_index("_metadata.file_path", "/", -position_from_end), "/", 1
    )
