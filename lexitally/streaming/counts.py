"""Streaming jobs that maintain stored word count tables.

None of these jobs sets a watermark, so late data is never dropped.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.functions.dates import utc_day
from lexitally.functions.names import is_visible
from lexitally.functions.numbers import WIDE_INTEGER, narrow_to_bigint
from lexitally.functions.text import DEFAULT_TOKENIZER, Tokenizer
from lexitally.operators.counting import (
    clean_words,
    count_words,
    parse_count_lines,
    tokenize,
)
from lexitally.operators.uploads import first_uploads, join_upload_lines
from lexitally.sources.stored_tables import (
    WORD_COUNT_SCHEMA,
    CountTable,
    StoredTable,
    combine_by,
    open_word_counts,
)
from lexitally.streaming.jobs import StreamJob, snapshot_into, upsert_into
from lexitally.workspace import materialize


def word_count_stream(
    lines: DataFrame,
    path: str,
    tokenizer: Tokenizer = DEFAULT_TOKENIZER,
    *,
    text: str = "value",
) -> StreamJob:
    """Keep running counts as stream state and store the whole table after every batch."""
    table = StoredTable(lines.sparkSession, path, WORD_COUNT_SCHEMA)
    counts = count_words(lines, text=text, tokenizer=tokenizer)
    return snapshot_into(table, counts, lambda df: df, large_state=True)


def dated_count_stream(
    lines: DataFrame, path: str, tokenizer: Tokenizer = DEFAULT_TOKENIZER
) -> StreamJob:
    """Maintain each word's ``count`` and the ``first_day`` and ``last_day`` on which it landed."""
    merge_fn = combine_by(["word"], count=F.sum, first_day=F.min, last_day=F.max)
    table = CountTable(
        lines.sparkSession,
        path,
        f"{WORD_COUNT_SCHEMA}, first_day DATE, last_day DATE",
        merge_fn,
    )
    dated_df = lines.select(
        "value",
        utc_day("landed_at").alias("first_day"),
        utc_day("landed_at").alias("last_day"),
    )
    return upsert_into(
        table,
        dated_df,
        lambda batch_df: _occurrences(batch_df, ["first_day", "last_day"], tokenizer),
    )


def daily_count_stream(
    lines: DataFrame, path: str, tokenizer: Tokenizer = DEFAULT_TOKENIZER
) -> StreamJob:
    """Maintain word counts per ``written_day``, the UTC date of ``modified_at``, falling back to ``landed_at``.

    A late-arriving file is added to its own day's counts without rewriting the other days.
    """
    merge_fn = combine_by(["written_day", "word"], count=F.sum)
    table = CountTable(
        lines.sparkSession, path, f"written_day DATE, {WORD_COUNT_SCHEMA}", merge_fn
    )
    dated_df = lines.select(
        "value", utc_day(F.coalesce("modified_at", "landed_at")).alias("written_day")
    )
    return upsert_into(
        table,
        dated_df,
        lambda batch_df: _occurrences(batch_df, ["written_day"], tokenizer),
    )


def first_version_stream(
    lines: DataFrame,
    read_catalog: Callable[[], DataFrame],
    path: str,
    tokenizer: Tokenizer = DEFAULT_TOKENIZER,
) -> StreamJob:
    """Maintain word counts for the first upload of each non-hidden file name in a catalog; other lines are skipped.

    The catalog is reloaded for every batch, so an upload is counted if it is listed by the time its lines arrive.
    """

    def compute_updates(batch_df: DataFrame) -> DataFrame:
        first_upload_ids = first_uploads(
            read_catalog().filter(is_visible(F.col("file_name")))
        ).select("file_id")
        return _occurrences(
            join_upload_lines(batch_df, materialize(first_upload_ids)), [], tokenizer
        )

    return upsert_into(
        open_word_counts(lines.sparkSession, path),
        lines.select("file_id", "value"),
        compute_updates,
    )


def merged_count_stream(
    count_lines: DataFrame, path: str, tokenizer: Tokenizer = DEFAULT_TOKENIZER
) -> StreamJob:
    """Merge incoming count lines into each cleaned word's ``count`` and ``n_lines``; malformed lines are skipped.

    Sums are stored in a type wider than 64 bits, so only an overflow in the final sum raises an error.
    """
    merge_fn = combine_by(["word"], count=F.sum, n_lines=F.sum)
    table = CountTable(
        count_lines.sparkSession,
        path,
        f"word STRING, count {WIDE_INTEGER}, n_lines BIGINT",
        merge_fn,
    )

    def compute_updates(batch_df: DataFrame) -> DataFrame:
        cleaned_df = clean_words(parse_count_lines(batch_df), tokenizer)
        return cleaned_df.withColumns(
            {"count": F.col("count").cast(WIDE_INTEGER), "n_lines": F.lit(1)}
        )

    job = upsert_into(table, count_lines.select("value"), compute_updates)
    return replace(
        job,
        result=lambda: table.read().withColumn(
            "count", narrow_to_bigint(F.col("count"))
        ),
    )


def _occurrences(
    lines: DataFrame, keep_cols: list[str], tokenizer: Tokenizer
) -> DataFrame:
    return tokenize(lines, keep_cols, tokenizer=tokenizer).withColumn("count", F.lit(1))
