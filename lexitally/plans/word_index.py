"""Inverted index mapping each word to the files that contain it, with its count and first line number in each."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.text import DEFAULT_TOKENIZER, Tokenizer
from lexitally.operators.counting import tokenize
from lexitally.operators.keywords import with_file_frequency
from lexitally.operators.skew import lookup_join
from lexitally.session import session_defaults, shuffle_partitions
from lexitally.sources.filesystem import escape_glob
from lexitally.sources.tables import write_table
from lexitally.workspace import materialize

# During aggregation and sorting, the postings of small files are about ten times the size of their source text.
TEXT_BYTES_PER_TASK = 4 << 20
_INITIAL_TASKS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def build_word_index(
    lines: DataFrame, path: str, tokenizer: Tokenizer = DEFAULT_TOKENIZER
) -> DataFrame:
    """Overwrite the index at ``path`` and return it.

    Rows are sorted by word and file, so Parquet statistics prune a lookup to a few row groups,
    while the rows of a word that occurs in every file are still spread across many tasks.

    The partition count scales with the text size. Small files are repartitioned by file before aggregation,
    because map-side aggregation would hold a row for every word of every file in a split. Files larger than the
    average partition are aggregated map-side, where their words repeat enough for partial aggregation to help.
    """
    spark = lines.sparkSession
    lines = lines.filter(F.col("value") != "").select("file_id", "line_no", "value")
    file_sizes = materialize(
        lines.groupBy("file_id").agg(F.sum(F.octet_length("value")).alias("bytes"))
    )
    text_bytes = file_sizes.agg(F.sum("bytes")).first()[0] or 0
    num_partitions = max(
        shuffle_partitions(spark), math.ceil(text_bytes / TEXT_BYTES_PER_TASK)
    )

    large_files = file_sizes.filter(
        F.col("bytes") > text_bytes / num_partitions
    ).select("file_id")
    small_file_lines = lookup_join(lines, large_files, ["file_id"], "anti").repartition(
        num_partitions, "file_id"
    )
    large_file_lines = lookup_join(lines, large_files, ["file_id"], "semi")
    # Implicit shuffles need the same partition count, especially the join to a vocabulary too large to broadcast.
    with session_defaults(spark, {_INITIAL_TASKS_SETTING: str(num_partitions)}):
        postings = materialize(
            _postings(small_file_lines, tokenizer).union(
                _postings(large_file_lines, tokenizer)
            )
        )
        partitioned = with_file_frequency(postings).repartitionByRange(
            num_partitions, "word", "file_id"
        )
        return write_table(partitioned.sortWithinPartitions("word", "file_id"), path)


def lookup_words(spark: SparkSession, path: str, words: Sequence[str]) -> DataFrame:
    """Return the index rows for the given words."""
    return spark.read.parquet(escape_glob(path)).filter(F.col("word").isin(*words))


def _postings(lines: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    return (
        tokenize(lines, ["file_id", "line_no"], tokenizer=tokenizer)
        .groupBy("word", "file_id")
        .agg(F.count("*").alias("count"), F.min("line_no").alias("first_line_no"))
    )
