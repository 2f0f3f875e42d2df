"""Build word count tables from text and perform basic operations on them.

A count table has the columns ``word`` and ``count``, after any grouping columns. All aggregations here
use map-side partial aggregation, so even a very frequent word shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.functions.count_lines import (
    SEPARATORS,
    parse_line_count,
    parse_line_word,
)
from lexitally.functions.numbers import checked_sum
from lexitally.functions.text import DEFAULT_TOKENIZER, Tokenizer
from lexitally.operators.ordering import top_rows


def tokenize(
    lines: DataFrame,
    keep_cols: Sequence[str] = (),
    *,
    text: str = "value",
    tokenizer: Tokenizer = DEFAULT_TOKENIZER
) -> DataFrame:
    """Explode lines into one row per word occurrence: ``keep_cols``, 1-based ``position`` in the line, and ``word``."""
    words = lines.select(
        *keep_cols, F.posexplode(tokenizer.words(text)).alias("position", "word")
    )
    return words.withColumn("position", F.col("position") + 1)


def drop_empty_words(words: DataFrame) -> DataFrame:
    """Filter out empty words produced by splitting or stripping."""
    return words.filter(F.col("word") != "")


def count_words(
    lines: DataFrame,
    by: Sequence[str] = (),
    *,
    text: str = "value",
    tokenizer: Tokenizer = DEFAULT_TOKENIZER
) -> DataFrame:
    """Compute exact word counts, per group if ``by`` is given. Supports streaming DataFrames."""
    return (
        tokenize(lines, by, text=text, tokenizer=tokenizer).groupBy(*by, "word").count()
    )


def count_words_and_lines(
    lines: DataFrame,
    by: Sequence[str],
    *,
    text: str = "value",
    tokenizer: Tokenizer = DEFAULT_TOKENIZER
) -> DataFrame:
    """Compute word and line counts in a single scan.

    ``n_lines`` is the number of lines that start with the word. Lines without words are counted
    under a null word whose ``count`` is 0.
    """
    words = lines.select(
        *by, F.posexplode_outer(tokenizer.words(text)).alias("offset", "word")
    )
    starts_line = F.coalesce(F.col("offset"), F.lit(0)) == 0
    return words.groupBy(*by, "word").agg(
        F.count("word").alias("count"), F.count_if(starts_line).alias("n_lines")
    )


def count_weighted_words(
    weighted_rows: DataFrame, words: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Count the words in an array column, weighting each occurrence by the row's ``count``."""
    occurrences = weighted_rows.select(*by, F.explode(words).alias("word"), "count")
    return occurrences.groupBy(*by, "word").agg(F.sum("count").alias("count"))


def parse_count_lines(
    lines: DataFrame, keep_cols: Sequence[str] = (), separator: Column | None = None
) -> DataFrame:
    """Parse count file lines in ``value`` into typed columns, dropping malformed ones. Tab-separated by default."""
    line = F.col("value")
    separator = F.lit(SEPARATORS["tsv"]) if separator is None else separator
    parsed = lines.select(
        *keep_cols,
        parse_line_word(line, separator).alias("word"),
        parse_line_count(line, separator).alias("count")
    )
    return parsed.filter(F.col("count").isNotNull())


def clean_words(
    counts: DataFrame, tokenizer: Tokenizer = DEFAULT_TOKENIZER
) -> DataFrame:
    """Strip disallowed characters from the words in a count table and drop those that become empty."""
    return drop_empty_words(counts.withColumn("word", tokenizer.strip("word")))


def merge_counts(
    counts: DataFrame, tokenizer: Tokenizer = DEFAULT_TOKENIZER
) -> DataFrame:
    """Merge rows from multiple count tables by cleaning the words and summing the counts per word."""
    return (
        clean_words(counts, tokenizer)
        .groupBy("word")
        .agg(checked_sum(F.col("count")).alias("count"))
    )


def total_words(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum a count table. Without grouping columns, always return one row, with 0 for empty input."""
    return counts.groupBy(*by).agg(
        F.coalesce(checked_sum(F.col("count")), F.lit(0)).alias("total_words")
    )


def text_totals(
    lines: DataFrame,
    by: Sequence[str] = (),
    *,
    text: str = "value",
    tokenizer: Tokenizer = DEFAULT_TOKENIZER
) -> DataFrame:
    """Compute ``total_words`` directly from text, without building a count table."""
    return lines.groupBy(*by).agg(
        F.coalesce(F.sum(tokenizer.word_total(text)), F.lit(0)).alias("total_words")
    )


def grand_total(counts: DataFrame) -> Column:
    """Return the sum of all counts as a scalar subquery, usable in any row without a join."""
    return counts.agg(F.sum("count")).scalar()


def report_order(count_col: str = "count") -> list[Column]:
    """Return the report sort keys: count descending, then word by code point, so ``10`` sorts before ``9``."""
    return [F.desc(count_col), F.asc("word")]


def top_word() -> Column:
    """Return an aggregate expression for each group's most frequent word, breaking ties by code point."""
    return F.min(F.struct((-F.col("count")).alias("rarity"), F.col("word")))["word"]


def sort_counts(counts: DataFrame) -> DataFrame:
    """Globally sort a count table in report order, using a range-partitioning shuffle."""
    return counts.orderBy(*report_order())


def limit_counts(counts: DataFrame, top_n: int | None) -> DataFrame:
    """Return the first ``top_n`` words in report order, or all words if ``top_n`` is None or not positive."""
    if top_n is None or top_n <= 0:
        return counts
    return top_rows(counts, report_order(), top_n).drop("position")


def select_word_list(word_lists: DataFrame, list_name: str | None = None) -> DataFrame:
    """Return the distinct lowercased, space-trimmed words of one curated list, or of all lists by default."""
    if list_name is not None:
        word_lists = word_lists.filter(F.col("list_name") == list_name)
    return drop_empty_words(
        word_lists.select(F.trim(F.lower("word")).alias("word"))
    ).distinct()
