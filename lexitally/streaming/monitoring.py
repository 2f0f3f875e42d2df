"""Monitor a stream for watchlist words and heavy hitters while keeping state small."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.functions.dates import utc_day
from lexitally.functions.text import DEFAULT_TOKENIZER, Tokenizer
from lexitally.operators.counting import count_words, tokenize
from lexitally.operators.sketches import frequent_word_sketches, leading_words
from lexitally.operators.skew import broadcast_if_small
from lexitally.sources.stored_tables import CountTable, StoredTable, combine_by
from lexitally.streaming.jobs import StreamJob, snapshot_into, upsert_into

# Midpoint between the frequency that must be reported (1/1000) and the frequency that must not be (1/2000).
# The sketch's error bound is smaller than the margin on either side.
_MIN_REPORTED_SHARE = 0.00075
_MAX_REPORTED_WORDS = 2_000
_STATE_SKETCHES = 32


def watched_word_stream(
    lines: DataFrame,
    watchlist: DataFrame,
    path: str,
    *,
    days: int = 7,
    tokenizer: Tokenizer = DEFAULT_TOKENIZER,
) -> StreamJob:
    """Maintain counts of the ``watchlist`` words in sliding windows of ``days`` days, starting at each UTC midnight.

    Words are pre-aggregated by day, so only those few rows are exploded into their windows.
    """
    merge_fn = combine_by(["window_start", "word"], count=F.sum)
    table = CountTable(
        lines.sparkSession,
        path,
        "window_start DATE, word STRING, count BIGINT",
        merge_fn,
    )

    def compute_updates(batch_df: DataFrame) -> DataFrame:
        # Spark pushes a broadcast semi join below the aggregation, so other words are never shuffled.
        daily = count_words(batch_df, ["day"], tokenizer=tokenizer).join(
            broadcast_if_small(watchlist), "word", "semi"
        )
        window_starts = F.array(*[F.date_sub("day", offset) for offset in range(days)])
        return daily.withColumn("window_start", F.explode(window_starts))

    return upsert_into(
        table, lines.select("value", utc_day("landed_at").alias("day")), compute_updates
    )


def heavy_hitter_stream(
    lines: DataFrame, path: str, tokenizer: Tokenizer = DEFAULT_TOKENIZER
) -> StreamJob:
    """Maintain a table of the words that account for more than 1/1000 of all words processed.

    Streaming state is at most 32 fixed-size sketches, regardless of vocabulary size. Every word
    above 1/1000 of ``total_words`` is included, words below 1/2000 are excluded, and the error of each
    ``estimate`` is at most 1/2000 of the total.
    """
    table = StoredTable(
        lines.sparkSession, path, "word STRING, estimate BIGINT, total_words BIGINT"
    )

    def extract_heavy_hitters(sketches: DataFrame) -> DataFrame:
        top_words = leading_words(sketches, [], _MAX_REPORTED_WORDS).select(
            F.inline("leaders"), "total_words"
        )
        return top_words.filter(
            F.col("estimate") > _MIN_REPORTED_SHARE * F.col("total_words")
        )

    sketch_stream = frequent_word_sketches(
        tokenize(lines, tokenizer=tokenizer), branches=_STATE_SKETCHES
    )
    return snapshot_into(table, sketch_stream, extract_heavy_hitters)
