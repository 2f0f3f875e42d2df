"""Count tables stored as folders of TSV or CSV part files, for vocabularies too large for one report."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.count_lines import CSV_OPTIONS, format_row, parse_total
from lexitally.functions.names import to_partition_value
from lexitally.operators.counting import parse_count_lines, sort_counts, total_words
from lexitally.operators.ordering import with_running_sums
from lexitally.operators.skew import lookup_join
from lexitally.sources.filesystem import PART_FILE_PATTERN, escape_glob
from lexitally.sources.text import read_partitioned_text, with_file_position
from lexitally.workspace import cached, materialize


def write_counts_tsv(
    counts: DataFrame, folder: str, partition_cols: Sequence[str] = ()
) -> None:
    """Overwrite a folder with unordered ``word<TAB>count`` lines, partitioned by the given string columns."""
    _write_lines(
        counts, format_row(F.col("word"), F.col("count"), "tsv"), folder, partition_cols
    )


def read_counts_tsv(
    spark: SparkSession, folder: str, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Read the count files in a folder, skipping malformed lines. Words are not deduplicated."""
    return parse_count_lines(
        read_partitioned_text(spark, folder, partition_cols), partition_cols
    )


def export_counts(
    counts: DataFrame, folder: str, partition_cols: Sequence[str]
) -> None:
    """Overwrite the ``counts`` subfolder with partitioned TSV counts, and ``totals`` with one total per partition."""
    with cached(counts):
        write_counts_tsv(counts, f"{folder}/counts", partition_cols)
        _write_lines(
            total_words(counts, partition_cols),
            F.col("total_words").cast("string"),
            f"{folder}/totals",
            partition_cols,
        )


def read_export(
    spark: SparkSession, folder: str, partition_cols: Sequence[str]
) -> DataFrame:
    """Read the counts written by ``export_counts``, joined to each partition's stored ``total_words``."""
    total = parse_total(F.col("value")).alias("total_words")
    totals = read_partitioned_text(spark, f"{folder}/totals", partition_cols).select(
        *partition_cols, total
    )
    return lookup_join(
        read_counts_tsv(spark, f"{folder}/counts", partition_cols),
        totals,
        partition_cols,
    )


def write_counts_csv(counts: DataFrame, folder: str) -> None:
    """Overwrite a folder with ``word,count`` CSV part files, globally sorted in report order."""
    _write_lines(
        sort_counts(counts),
        format_row(F.col("word"), F.col("count"), "csv"),
        folder,
        [],
    )


def read_counts_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of ``write_counts_csv`` as ``position`` (across all part files), ``word`` and ``count``."""
    counts = (
        spark.read.schema("word STRING, count BIGINT")
        .options(**CSV_OPTIONS)
        .csv(escape_glob(folder))
    )
    task_id, file_index = (
        F.regexp_extract("file", PART_FILE_PATTERN, group).cast("int")
        for group in (1, 2)
    )
    positioned = materialize(with_file_position(counts, "file_name"))
    numbered = with_running_sums(
        positioned,
        [],
        ["file", "split"],
        [task_id, file_index, "split"],
        position=F.lit(1),
    )
    return numbered.select("position", "word", "count")


def _write_lines(
    df: DataFrame, line_expr: Column, folder: str, partition_cols: Sequence[str]
) -> None:
    lines = df.select(
        *[to_partition_value(F.col(name)).alias(name) for name in partition_cols],
        line_expr.alias("value"),
    )
    lines.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy(*partition_cols).text(folder)
