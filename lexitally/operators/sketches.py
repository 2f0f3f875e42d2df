"""Approximate aggregations using sketches whose size does not grow with the vocabulary."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from lexitally.functions.text import DEFAULT_TOKENIZER, ColumnOrName, Tokenizer
from lexitally.operators.counting import count_words, report_order, tokenize
from lexitally.operators.ordering import top_rows_per_group

# Theta sketches keep the 2**14 smallest hashes: exact up to that many distinct words, 0.8% standard error beyond.
THETA_LOG_SIZE = 14
# Frequent-item sketches of this size have a maximum error of 3.5 / 16384 of the total word count.
TRACKED_WORDS = 10_000
# At this size, a count-min sketch overestimates by more than 0.01% of all words with probability 1 in 1,800.
COUNT_MIN_ROWS = 4
COUNT_MIN_WIDTH = 1 << 16

_MERGE_BRANCHES = 256
_TOP_WORDS_TYPE = "ARRAY<STRUCT<word: STRING, estimate: BIGINT>>"


def group_by_merge_branch(
    rows: DataFrame, by: Sequence[str] = (), branches: int = _MERGE_BRANCHES
) -> GroupedData:
    """Group rows for tree aggregation, so that no single reducer has to merge the sketches from every task."""
    return rows.withColumn("branch", F.spark_partition_id() % branches).groupBy(
        *by, "branch"
    )


def vocabulary_sketches(
    lines: DataFrame, by: str, tokenizer: Tokenizer = DEFAULT_TOKENIZER
) -> DataFrame:
    """Return each group's exact ``total_words`` and a mergeable ``sketch`` of its distinct words.

    Unlike HyperLogLog, a theta sketch depends only on the set of words, not on order or partitioning.
    """
    words = lines.select(by, F.explode_outer(tokenizer.words("value")).alias("word"))
    return (
        group_by_merge_branch(words, [by])
        .agg(
            F.count("word").alias("total_words"),
            F.theta_sketch_agg("word", THETA_LOG_SIZE).alias("sketch"),
        )
        .groupBy(by)
        .agg(
            F.sum("total_words").alias("total_words"),
            F.theta_union_agg("sketch", THETA_LOG_SIZE).alias("sketch"),
        )
    )


def estimate_vocabulary(sketches: DataFrame) -> DataFrame:
    """Replace each vocabulary sketch with its ``distinct_estimate``."""
    return sketches.withColumn(
        "distinct_estimate", F.theta_sketch_estimate("sketch")
    ).drop("sketch")


def rolling_vocabulary(sketches: DataFrame, date_col: str) -> DataFrame:
    """Estimate the rolling seven-day and cumulative distinct word counts from one sketch per day."""
    date_window = Window.orderBy(F.unix_date(date_col))

    def estimate(frame_start: int) -> Column:
        return F.theta_sketch_estimate(
            F.theta_union_agg("sketch", THETA_LOG_SIZE).over(
                date_window.rangeBetween(frame_start, Window.currentRow)
            )
        )

    return sketches.select(
        date_col,
        estimate(-6).alias("week_estimate"),
        estimate(Window.unboundedPreceding).alias("to_date_estimate"),
    )


def frequent_word_sketches(
    words: DataFrame,
    by: Sequence[str] = (),
    branches: int = _MERGE_BRANCHES,
    beside: Sequence[Column] = (),
) -> DataFrame:
    """Build up to ``branches`` frequent-item sketches per group, each with its exact total. Supports streaming.

    ``beside`` lists additional aggregates to compute in the same pass.
    """
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("word"), F.lit(TRACKED_WORDS)
    )
    return group_by_merge_branch(words, by, branches).agg(
        sketch.alias("sketch"), F.count("*").alias("total_words"), *beside
    )


def leading_words(
    sketches: DataFrame, by: Sequence[str], limit: int, beside: Sequence[Column] = ()
) -> DataFrame:
    """Merge each group's sketches into ``total_words`` and ``leaders``, an array of top words and their estimates."""
    merged = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(TRACKED_WORDS)
    )
    top_words = F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(limit))
    # The constant key forces a grouped aggregate; a global aggregate fails in tasks that have no sketch.
    return (
        sketches.groupBy(*by, F.lit(True).alias("constant"))
        .agg(merged.alias("sketch"), F.sum("total_words").alias("total_words"), *beside)
        .withColumn("leaders", top_words.cast(_TOP_WORDS_TYPE))
        .drop("constant", "sketch")
    )


def estimate_top_words(
    lines: DataFrame, by: str, limit: int = 20, tokenizer: Tokenizer = DEFAULT_TOKENIZER
) -> DataFrame:
    """Estimate each group's most frequent words from a sketch, with ``position``, ``estimate`` and ``total_words``.

    A sketch reports only words above its error bound, so it can return too few for a near-uniform group of over
    10,000 distinct words. The same pass therefore keeps one fallback word from each of ``limit`` hash buckets.
    A fallback word that the sketch omits is rare enough for an estimate of 1 to be within the error bound.
    """
    fallback_cols = [f"spare_{bucket}" for bucket in range(limit)]
    words = tokenize(lines, [by], tokenizer=tokenizer).withColumn(
        "bucket", F.pmod(F.xxhash64("word"), F.lit(limit))
    )
    aggs = [
        F.min(F.when(F.col("bucket") == i, F.col("word"))).alias(name)
        for i, name in enumerate(fallback_cols)
    ]
    fallback_words = F.array_compact(F.array(*map(F.min, fallback_cols))).alias(
        "spares"
    )
    groups = leading_words(
        frequent_word_sketches(words, [by], beside=aggs),
        [by],
        limit,
        beside=[fallback_words],
    )
    padding = F.transform(
        F.array_except("spares", "leaders.word"), lambda word: F.struct(word, F.lit(1))
    )
    estimates = groups.select(
        by, "total_words", F.inline(F.concat("leaders", padding.cast(_TOP_WORDS_TYPE)))
    )
    top_words = top_rows_per_group(estimates, [by], report_order("estimate"), limit)
    return top_words.select(by, "position", "word", "estimate", "total_words")


def count_min_summary(
    lines: DataFrame, tokenizer: Tokenizer = DEFAULT_TOKENIZER
) -> DataFrame:
    """Build a count-min sketch as a table of ``cell`` and ``count``. Sketches merge by summing counts per cell."""
    cells = tokenize(lines, tokenizer=tokenizer).select(
        F.explode(_count_min_cells("word")).alias("cell")
    )
    return cells.groupBy("cell").count()


def estimate_word_counts(sketch: DataFrame, words: DataFrame) -> DataFrame:
    """Return each distinct word's ``estimate``, an upper bound on its count, and the sketch's exact ``total_words``."""
    first_row = sketch.filter(F.col("cell") < COUNT_MIN_WIDTH)
    total = first_row.agg(F.coalesce(F.sum("count"), F.lit(0))).scalar()
    return (
        words.select("word", F.explode(_count_min_cells("word")).alias("cell"))
        .join(F.broadcast(sketch), "cell", "left")
        .groupBy("word")
        .agg(F.min(F.zeroifnull("count")).alias("estimate"))
        .withColumn("total_words", total)
    )


def line_length_quantiles(
    lines: DataFrame,
    by: str,
    percentiles: Sequence[int] = (50, 90, 99),
    tokenizer: Tokenizer = DEFAULT_TOKENIZER,
) -> DataFrame:
    """Compute percentiles of words per line for each group from a histogram.

    A text of n words has fewer than sqrt(2n) + 1 distinct line lengths, so the histogram stays as
    small as a quantile sketch while giving exact nearest-rank percentiles.
    """
    histogram = lines.groupBy(
        by, tokenizer.word_total("value").alias("n_words")
    ).count()
    group_window = Window.partitionBy(by)
    reaches_percentile = F.col("no_longer") * 100 >= F.col("percentile") * F.col(
        "n_lines"
    )
    return (
        histogram.withColumn(
            "no_longer", F.sum("count").over(group_window.orderBy("n_words"))
        )
        .withColumn("n_lines", F.sum("count").over(group_window))
        .withColumn("percentile", F.explode(F.lit(list(percentiles))))
        .filter(reaches_percentile)
        .groupBy(by, "percentile", "n_lines")
        .agg(F.max("n_words").alias("max_words"), F.min("n_words").alias("n_words"))
    )


def sample_word_counts(
    lines: DataFrame,
    *,
    one_in: int = 10,
    seed: int = 0,
    tokenizer: Tokenizer = DEFAULT_TOKENIZER,
) -> DataFrame:
    """Count words in a random sample of lines and scale each count up to an ``estimate``.

    Sampling uses a seeded hash of ``file_id`` and ``line_no``, so it is deterministic regardless of partitioning.
    """
    hash_fraction = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "file_id", "line_no"), 1
    ) / float(1 << 63)
    counts = count_words(lines.filter(hash_fraction * one_in <= 1), tokenizer=tokenizer)
    return counts.select(
        "word",
        F.col("count").alias("sample_count"),
        (F.col("count") * one_in).alias("estimate"),
    )


def _count_min_cells(word: ColumnOrName) -> Column:
    """Return the word's cell index in each sketch row, using a separate 16-bit slice of one hash for each row."""
    bits = COUNT_MIN_WIDTH.bit_length() - 1
    word_hash = F.xxhash64(word)
    return F.array(
        *[
            F.shiftrightunsigned(word_hash, row * bits).bitwiseAND(COUNT_MIN_WIDTH - 1)
            + row * COUNT_MIN_WIDTH
            for row in range(COUNT_MIN_ROWS)
        ]
    )
