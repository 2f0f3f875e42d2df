"""Vocabulary statistics: ranks, totals, growth, and fits of Zipf's and Heaps' laws.

A text of n words has fewer than sqrt(2n) distinct counts. A table with one row per count, such as the
frequency spectrum, therefore stays small enough for a window function regardless of vocabulary size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexitally.functions.dates import utc_day
from lexitally.operators.counting import (
    count_words_and_lines,
    top_word,
    grand_total,
    report_order,
)
from lexitally.operators.ordering import with_running_sums, sort_into_partitions
from lexitally.session import shuffle_partitions
from lexitally.workspace import materialize

RANKS_PER_BLOCK = 1 << 14


def rank_vocabulary(counts: DataFrame) -> DataFrame:
    """Return each word's rank (``position``) and the cumulative share of the text up to it (``coverage``)."""
    sorted_counts = sort_into_partitions(counts, report_order())
    increments = {"position": F.lit(1), "cumulative_count": F.col("count")}
    ranked = with_running_sums(
        sorted_counts, [], ["task", "count"], ["task", F.desc("count")], **increments
    )
    coverage = F.col("cumulative_count") / grand_total(sorted_counts)
    return ranked.select(
        "position", "word", "count", "cumulative_count", coverage.alias("coverage")
    )


def frequency_spectrum(counts: DataFrame) -> DataFrame:
    """Return the number of words with each count, and their share of the vocabulary and of the text."""
    spectrum = counts.groupBy("count").agg(F.count("*").alias("n_words"))
    occurrences = F.col("count") * F.col("n_words")
    totals = spectrum.agg(
        F.struct(F.sum("n_words").alias("words"), F.sum(occurrences).alias("text"))
    ).scalar()
    return spectrum.withColumns(
        {
            "vocabulary_share": F.col("n_words") / totals["words"],
            "text_share": occurrences / totals["text"],
        }
    )


def totals_rollup(lines: DataFrame) -> DataFrame:
    """Roll up line, word and exact distinct word counts per folder and day, per folder, and overall.

    The base table has one row per folder, day and word, so the daily distinct count is just a row count.
    The folder and overall levels first aggregate to one row per folder and word, and per word, respectively.
    """
    folder, day = "input_dir", "landed_day"
    measures = ["n_lines", "total_words", "distinct_words"]
    base_counts = count_words_and_lines(
        lines.withColumn(day, utc_day("landed_at")), [folder, day]
    )
    level = (
        F.when(F.grouping(day) == 0, "day")
        .when(F.grouping(folder) == 0, "folder")
        .otherwise("all")
    )
    word_rows = F.count_if(F.col("count") > 0)
    subtotals = base_counts.groupingSets(
        [[folder, day], [folder, "word"], ["word"]], folder, day, "word"
    ).agg(
        level.alias("level"),
        F.sum("n_lines").alias("n_lines"),
        F.sum("count").alias("total_words"),
        F.when(F.grouping(day) == 0, word_rows)
        .otherwise(F.least(word_rows, F.lit(1)))
        .alias("distinct_words"),
    )
    # Grouping sets return no rows for empty input, so add a zero row to guarantee a grand total.
    zero_row = lines.sparkSession.range(1, numPartitions=1).select(
        F.lit("all").alias("level"), *[F.lit(0).alias(name) for name in measures]
    )
    return (
        subtotals.unionByName(zero_row, allowMissingColumns=True)
        .groupBy("level", folder, day)
        .agg(*[F.sum(name).alias(name) for name in measures])
    )


def vocabulary_growth(lines: DataFrame) -> DataFrame:
    """Count total and first-seen words per UTC landing day, with running totals of both."""
    daily = count_words_and_lines(
        lines.withColumn("landed_day", utc_day("landed_at")), ["landed_day"]
    )
    # Both windows stay small: each word's partition and the unpartitioned window hold at most one row per day.
    is_new = F.col("word").isNotNull() & (
        F.col("landed_day") == F.min("landed_day").over(Window.partitionBy("word"))
    )
    running_window = Window.orderBy("landed_day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        daily.withColumn("is_new", is_new)
        .groupBy("landed_day")
        .agg(
            F.sum("count").alias("total_words"), F.count_if("is_new").alias("new_words")
        )
        .withColumn("cumulative_words", F.sum("total_words").over(running_window))
        .withColumn("vocabulary", F.sum("new_words").over(running_window))
    )


def profile_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each file's counts of lines, words, distinct words and words used once, and its most frequent word."""
    profiles = (
        count_words_and_lines(lines, ["file_id"])
        .groupBy("file_id")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.sum("count").alias("total_words"),
            F.count("word").alias("distinct_words"),
            F.count_if(F.col("count") == 1).alias("once_words"),
            top_word().alias("top_word"),
        )
    )
    return files.select("file_id").join(profiles, "file_id", "left").fillna(0)


def fit_rank_frequency(counts: DataFrame, group_col: str) -> DataFrame:
    """Fit Zipf's law per group by least-squares regression of ln(count) on ln(rank).

    The fit is null if all words in a group are equally frequent, as there is no decay to measure.
    """
    log_count = F.log("count")
    log_rank = F.log("rank")
    counts_vary = F.min("count") < F.max("count")
    return (
        _ranked_counts(counts, group_col)
        .groupBy(group_col)
        .agg(
            F.count("*").alias("distinct_words"),
            F.when(counts_vary, -F.regr_slope(log_count, log_rank)).alias("exponent"),
            F.when(counts_vary, F.exp(F.regr_intercept(log_count, log_rank))).alias(
                "top_estimate"
            ),
            F.when(counts_vary, F.regr_r2(log_count, log_rank)).alias("r_squared"),
        )
    )


def fit_vocabulary_size(counts: DataFrame, group_col: str) -> DataFrame:
    """Fit Heaps' law across groups and add each group's ``richness``, the ratio of actual to predicted vocabulary size.

    The fit is null if all groups have the same total word count.
    """
    sizes = materialize(
        counts.groupBy(group_col).agg(
            F.sum("count").alias("total_words"), F.count("*").alias("distinct_words")
        )
    )
    log_vocabulary = F.log("distinct_words")
    log_length = F.log("total_words")
    regression = F.struct(
        F.regr_slope(log_vocabulary, log_length).alias("slope"),
        F.regr_intercept(log_vocabulary, log_length).alias("intercept"),
    )
    coefficients = sizes.agg(
        F.when(F.min("total_words") < F.max("total_words"), regression)
    ).scalar()
    return (
        sizes.withColumn("exponent", coefficients["slope"])
        .withColumn(
            "expected_words",
            F.exp(coefficients["intercept"] + coefficients["slope"] * log_length),
        )
        .withColumn("richness", F.col("distinct_words") / F.col("expected_words"))
    )


def _ranked_counts(counts: DataFrame, group_col: str) -> DataFrame:
    """Return the ``count`` at each ``rank`` per group, exploding the frequency spectrum to avoid sorting words."""
    spectrum = counts.groupBy(group_col, "count").agg(F.count("*").alias("n_words"))
    last, start = F.col("last_rank"), F.col("start")
    return (
        spectrum.withColumn(
            "last_rank",
            F.sum("n_words").over(
                Window.partitionBy(group_col).orderBy(F.desc("count"))
            ),
        )
        .withColumn(
            "start",
            F.explode(
                F.sequence(last - F.col("n_words") + 1, last, F.lit(RANKS_PER_BLOCK))
            ),
        )
        .repartition(shuffle_partitions(counts.sparkSession), group_col, "start")
        .select(
            group_col,
            "count",
            F.explode(
                F.sequence(start, F.least(start + RANKS_PER_BLOCK - 1, last))
            ).alias("rank"),
        )
    )
