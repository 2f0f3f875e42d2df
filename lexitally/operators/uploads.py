"""Operators for the upload catalog. Uploads with the same folder and name are versions of one file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.functions.names import skip_reason
from lexitally.functions.text import DEFAULT_TOKENIZER, Tokenizer
from lexitally.operators.counting import text_totals
from lexitally.operators.skew import lookup_join

FILE_KEY = ("input_dir", "file_name")


def file_versions(files: DataFrame) -> DataFrame:
    """Return each file's ``first_id`` and ``last_id``, ordering uploads by ``landed_at``, then ``file_id``."""
    sort_key = F.struct("landed_at", "file_id")
    return files.groupBy(*FILE_KEY).agg(
        F.min(sort_key)["file_id"].alias("first_id"),
        F.max(sort_key)["file_id"].alias("last_id"),
    )


def first_uploads(files: DataFrame) -> DataFrame:
    """Return each file's earliest ``file_id``. A stream reads each name once, so it sees only this version."""
    return file_versions(files).select(*FILE_KEY, F.col("first_id").alias("file_id"))


def latest_uploads(files: DataFrame) -> DataFrame:
    """Return the ``file_id`` of each file's latest version."""
    return file_versions(files).select(*FILE_KEY, F.col("last_id").alias("file_id"))


def replacements(files: DataFrame) -> DataFrame:
    """Return each re-uploaded file's first version with ``count`` -1 and its latest version with +1."""
    sign_by_id = F.create_map("first_id", F.lit(-1), "last_id", F.lit(1))
    replaced = file_versions(files).filter(F.col("first_id") != F.col("last_id"))
    return replaced.select(F.explode(sign_by_id).alias("file_id", "count"))


def join_upload_lines(lines: DataFrame, uploads: DataFrame) -> DataFrame:
    """Join lines to the given uploads on ``file_id``, tolerating skew from very large files."""
    return lookup_join(lines, uploads, ["file_id"])


def classify_uploads(
    files: DataFrame, lines: DataFrame, tokenizer: Tokenizer = DEFAULT_TOKENIZER
) -> DataFrame:
    """Return each upload's ``total_words`` and its ``in_batch`` and ``in_stream`` status: ``counted`` or a skip reason.

    Both jobs skip the same file names. Their reports differ because the batch job misses overwritten
    uploads (``replaced``), while the stream ignores names that it has already processed (``seen``).
    """

    def status_expr(version_col: str, fallback: str) -> Column:
        version_status = F.when(
            F.col("file_id") == F.col(version_col), "counted"
        ).otherwise(fallback)
        return F.coalesce(skip_reason(F.col("file_name")), version_status)

    statuses = lookup_join(files, file_versions(files), FILE_KEY).select(
        "file_id",
        *FILE_KEY,
        status_expr("last_id", "replaced").alias("in_batch"),
        status_expr("first_id", "seen").alias("in_stream")
    )
    return statuses.join(
        text_totals(lines, ["file_id"], tokenizer=tokenizer), "file_id", "left"
    ).fillna(0)


def audit_lines(
    lines: DataFrame, tokenizer: Tokenizer = DEFAULT_TOKENIZER
) -> DataFrame:
    """Count each file's distinct lines (``n_lines``), duplicates (``n_resent``) and missing line numbers (``n_lost``).

    ``total_words`` includes duplicates, as the jobs do; ``resent_words`` is the part contributed by duplicates.
    """
    n_copies, n_words = F.col("count"), F.col("words")
    return (
        lines.groupBy(
            "file_id", "line_no", tokenizer.word_total("value").alias("words")
        )
        .count()
        .groupBy("file_id")
        .agg(
            F.count("*").alias("n_lines"),
            F.sum(n_copies - 1).alias("n_resent"),
            (F.max("line_no") - F.count("*")).alias("n_lost"),
            F.sum(n_copies * n_words).alias("total_words"),
            F.sum((n_copies - 1) * n_words).alias("resent_words"),
        )
    )
