"""Approximate queries that avoid computing a full count table."""

from pyspark.sql import DataFrame, SparkSession

from lexitally.functions.dates import utc_day
from lexitally.operators import sketches
from lexitally.operators.counting import select_word_list
from lexitally.queries import sql_parts as sql
from lexitally.sources.tables import read_corpus, read_table, write_table
from lexitally.workspace import create_work_folder


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each folder's exact total and approximate distinct word count."""
    return sketches.estimate_vocabulary(
        sketches.vocabulary_sketches(read_corpus(spark, data_dir), "input_dir")
    )


def approx_rolling_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each day's rolling seven-day and cumulative vocabulary sizes from stored daily sketches."""
    lines = read_corpus(spark, data_dir).withColumn("landed_day", utc_day("landed_at"))
    daily_sketches = write_table(
        sketches.vocabulary_sketches(lines, "landed_day"),
        create_work_folder(spark, "daily-vocabulary"),
    )
    return sketches.rolling_vocabulary(daily_sketches, "landed_day")


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each folder's 20 most frequent words, with memory use independent of vocabulary size."""
    return sketches.estimate_top_words(read_corpus(spark, data_dir), "input_dir")


def approx_word_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate an upper bound on each listed word's count from a stored, fixed-size count-min sketch."""
    sketch = write_table(
        sketches.count_min_summary(read_corpus(spark, data_dir)),
        create_work_folder(spark, "frequencies"),
    )
    return sketches.estimate_word_counts(
        sketch, select_word_list(read_table(spark, data_dir, "word_lists"))
    )


def approx_line_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each folder's median and upper percentiles of words per line to detect unwrapped or corrupt files."""
    return sketches.line_length_quantiles(read_corpus(spark, data_dir), "input_dir")


APPROX_LINE_LENGTH_QUANTILES_SQL = f"""
SELECT input_dir, percentile, len(lengths) AS n_lines, lengths[-1] AS max_words,
       lengths[(len(lengths) * percentile + 99) // 100] AS n_words
FROM (SELECT input_dir, list_sort(list(len({sql.WORDS}))) AS lengths, unnest([50, 90, 99]) AS percentile
      FROM corpus_lines GROUP BY input_dir)"""


def sampled_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate corpus word counts from a 10% random sample of lines."""
    return sketches.sample_word_counts(read_table(spark, data_dir, "corpus_lines"))
