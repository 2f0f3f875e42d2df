"""Incrementally update a stored count table as text is added or replaced, without a full recount."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.functions.dates import utc_midnight
from lexitally.functions.text import DEFAULT_TOKENIZER, Tokenizer
from lexitally.operators.counting import count_words, count_weighted_words
from lexitally.operators.uploads import first_uploads, join_upload_lines, replacements
from lexitally.sources.stored_tables import CountTable


def backfill_counts(
    table: CountTable,
    lines: DataFrame,
    day: date,
    tokenizer: Tokenizer = DEFAULT_TOKENIZER,
) -> None:
    """Backfill the table with word counts from all lines that landed before the given UTC day."""
    historical_lines = lines.filter(F.col("landed_at") < utc_midnight(day))
    table.upsert(count_words(historical_lines, tokenizer=tokenizer), "earlier-days")


def merge_day(
    table: CountTable,
    lines: DataFrame,
    day: date,
    tokenizer: Tokenizer = DEFAULT_TOKENIZER,
) -> bool:
    """Upsert the counts for one completed UTC day, reading only that day. Return False if it was already merged."""
    landed_at = F.col("landed_at")
    increment = lines.filter(
        (landed_at >= utc_midnight(day))
        & (landed_at < utc_midnight(day + timedelta(days=1)))
    )
    return table.upsert(count_words(increment, tokenizer=tokenizer), f"day-{day}")


def describe_increment(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each word's ``count`` after a merge, the amount ``added``, and the resulting merge ``action``."""
    delta = F.col("delta")
    action = (
        F.when(delta == 0, "unchanged")
        .when(F.col("count_before") == 0, "inserted")
        .otherwise("updated")
    )
    diff = compare_counts(before, after)
    return diff.select(
        "word",
        F.col("count_after").alias("count"),
        delta.alias("added"),
        action.alias("action"),
    )


def store_first_versions(
    table: CountTable,
    files: DataFrame,
    lines: DataFrame,
    tokenizer: Tokenizer = DEFAULT_TOKENIZER,
) -> None:
    """Load the table with word counts from the first upload of each file."""
    first_version_lines = join_upload_lines(
        lines, first_uploads(files).select("file_id")
    )
    table.upsert(
        count_words(first_version_lines, tokenizer=tokenizer), "first-versions"
    )


def correct_replaced_files(
    table: CountTable,
    files: DataFrame,
    lines: DataFrame,
    change_id: str,
    tokenizer: Tokenizer = DEFAULT_TOKENIZER,
) -> None:
    """For each replaced file in ``files``, subtract the counts of its first upload and add those of its latest.

    Only those uploads are tokenized. The correction is idempotent per ``change_id``.
    """
    table.upsert(
        count_weighted_words(
            join_upload_lines(lines, replacements(files)), tokenizer.words("value")
        ),
        change_id,
    )


def compare_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return ``count_before``, ``count_after`` and their ``delta`` for every word in either count table."""
    return (
        before.withColumnRenamed("count", "count_before")
        .join(after.withColumnRenamed("count", "count_after"), "word", "full")
        .fillna(0)
        .withColumn("delta", F.col("count_after") - F.col("count_before"))
    )
