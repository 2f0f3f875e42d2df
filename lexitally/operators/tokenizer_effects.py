"""Measure how tokenizer settings affect a corpus, to help configure a report."""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.functions.text import DEFAULT_TOKENIZER, RAW_TOKENIZER, Tokenizer
from lexitally.operators.counting import count_words, top_word, count_weighted_words
from lexitally.operators.skew import with_group_sums
from lexitally.workspace import materialize


def compare_tokenizers(
    lines: DataFrame, tokenizers: Mapping[str, Tokenizer], *, text: str = "value"
) -> DataFrame:
    """Return the total word count, vocabulary size and top word for each named tokenizer ``setting``.

    The text is scanned once to count raw tokens; each tokenizer then runs only on the distinct tokens.
    """
    token_counts = count_words(lines, text=text, tokenizer=RAW_TOKENIZER)
    tokenizations = [
        F.struct(F.lit(name).alias("setting"), tokenizer.words("word").alias("words"))
        for name, tokenizer in tokenizers.items()
    ]
    summaries = (
        count_weighted_words(
            token_counts.select(F.inline(F.array(*tokenizations)), "count"),
            F.col("words"),
            ["setting"],
        )
        .groupBy("setting")
        .agg(
            F.sum("count").alias("total_words"),
            F.count("*").alias("distinct_words"),
            top_word().alias("top_word"),
        )
    )
    settings = lines.sparkSession.createDataFrame(
        pa.table({"setting": list(tokenizers)})
    )
    return settings.join(summaries, "setting", "left").fillna(0)


def compare_stripping(
    lines: DataFrame, tokenizer: Tokenizer = DEFAULT_TOKENIZER, *, text: str = "value"
) -> DataFrame:
    """Compare each word's count when disallowed characters are stripped versus treated as delimiters."""
    token_counts = count_words(lines, text=text, tokenizer=RAW_TOKENIZER)
    stripped_and_split = F.concat(
        F.array(tokenizer.strip("word")), tokenizer.words("word")
    )
    is_stripped = F.col("offset") == 0
    return (
        token_counts.select(
            F.posexplode(stripped_and_split).alias("offset", "word"), "count"
        )
        .filter(F.col("word") != "")
        .groupBy("word")
        .agg(
            F.sum(F.when(is_stripped, F.col("count")).otherwise(0)).alias(
                "stripped_count"
            ),
            F.sum(F.when(is_stripped, 0).otherwise(F.col("count"))).alias(
                "split_count"
            ),
        )
    )


def with_folded_counts(counts: DataFrame) -> DataFrame:
    """Add ``folded_count``, the total count across all case variants of each word."""
    spellings = materialize(counts).withColumn("folded", F.lower("word"))
    with_totals = with_group_sums(spellings, ["folded"], folded_count=F.col("count"))
    return with_totals.select("word", "count", "folded_count")


def discarded_characters(
    lines: DataFrame, tokenizer: Tokenizer = DEFAULT_TOKENIZER, *, text: str = "value"
) -> DataFrame:
    """Count each discarded code point's ``occurrences`` and how many fall between two allowed characters."""
    allowed = tokenizer.allowed_class
    disallowed = tokenizer.disallowed_class
    # A match inside a word also includes the next character, so a single pass distinguishes both cases.
    pattern = f"(?={disallowed})(?:(?<={allowed}){disallowed}{allowed}|{disallowed})"
    matches = lines.select(
        F.explode(
            F.regexp_extract_all(tokenizer.fold_case(text), F.lit(pattern), 0)
        ).alias("match")
    )
    return matches.groupBy(F.ascii("match").alias("code_point")).agg(
        F.count("*").alias("occurrences"),
        F.count_if(F.length("match") > 1).alias("inside_word"),
    )
