"""Streaming jobs backfilled from the source tables. Each query returns its job's final stored output."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.operators.counting import select_word_list
from lexitally.queries import sql_parts as sql
from lexitally.sources.tables import read_corpus, read_documents, read_table
from lexitally.sources.text import watch_text_folder
from lexitally.streaming import backlog, counts, ingest, monitoring
from lexitally.streaming.jobs import StreamJob
from lexitally.streaming.replay import Split, prepare_deliveries, replay
from lexitally.workspace import create_work_folder


def stream_text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream document lines from text files in a watched folder and append them to a table."""
    folder = create_work_folder(spark, "watched")
    job = ingest.append_stream(
        watch_text_folder(spark, f"{folder}/arrivals", files_per_batch=None),
        f"{folder}/table",
    )
    with prepare_deliveries(
        read_documents(spark, data_dir), Split.by_key(["doc_id"], 2), text="text"
    ) as deliveries:
        for delivery in deliveries:
            delivery.drop_into(f"{folder}/arrivals")
            job.run_once()
    return job.result()


STREAM_TEXT_SCAN_SQL = r"""
SELECT unnest(regexp_extract_all(coalesce(text, '') || chr(10), '([^\r\n]*)(?:\r\n|\r|\n)', 1)) AS value
FROM documents"""


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count document words with a stateful aggregation, writing the complete result after each micro-batch."""
    documents = read_documents(spark, data_dir).select(
        "doc_id", F.col("text").alias("value")
    )
    return replay(documents, Split.by_key(["doc_id"]), counts.word_count_stream)


STREAM_WORD_COUNT_SQL = f"SELECT * FROM {sql.DOCUMENT_COUNTS}"


def stream_line_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the lines of each incoming file to the stored corpus exactly once."""
    lines = read_table(spark, data_dir, "corpus_lines")
    return replay(lines, Split.by_time(lines, "landed_at"), ingest.corpus_stream)


STREAM_LINE_INGEST_SQL = (
    f"SELECT file_id, line_no, {sql.LANDED_DAY} AS landed_day, value FROM corpus_lines"
)


def stream_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process a backlog one week per micro-batch, recording the running total, vocabulary size and top word."""
    folder = create_work_folder(spark, "backlog")
    backlog.enqueue_weekly_deliveries(read_corpus(spark, data_dir), f"{folder}/queue")
    job = backlog.running_totals_stream(spark, f"{folder}/queue", f"{folder}/totals")
    job.run_once()
    return job.result()


STREAM_RUNNING_TOTALS_SQL = f"""
WITH counts AS (SELECT {sql.LANDED_WEEK} AS week, word, count(*) AS count FROM {sql.OCCURRENCES} GROUP BY ALL),
so_far AS (
  SELECT week_start, word, sum(count) AS count, sum(count) FILTER (week = week_start) AS added
  FROM (SELECT DISTINCT {sql.LANDED_WEEK} AS week_start FROM corpus_lines) LEFT JOIN counts ON week <= week_start
  GROUP BY week_start, word)
SELECT week_start, coalesce(sum(added), 0)::BIGINT AS batch_words, coalesce(sum(count), 0)::BIGINT AS total_words,
       count(word) AS distinct_words, first(word {sql.REPORT_ORDER}) AS top_word
FROM so_far GROUP BY week_start"""


def stream_count_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each micro-batch into a count table that tracks each word's first and last seen dates."""
    return _replay_corpus(spark, data_dir, counts.dated_count_stream)


STREAM_COUNT_UPSERT_SQL = f"""
SELECT word, count(*) AS count, min({sql.LANDED_DAY}) AS first_day, max({sql.LANDED_DAY}) AS last_day
FROM {sql.OCCURRENCES} GROUP BY word"""


def stream_first_version_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in the first version of each visible file in an upload stream, ignoring overwrites."""
    read_files = partial(read_table, spark, data_dir, "corpus_files")
    return _replay_corpus(
        spark,
        data_dir,
        lambda lines, path: counts.first_version_stream(lines, read_files, path),
    )


STREAM_FIRST_VERSION_COUNTS_SQL = f"""
SELECT word, count(*) AS count FROM {sql.OCCURRENCES} JOIN {sql.select_uploads("ASC")} USING (file_id)
WHERE {sql.VISIBLE} GROUP BY word"""


def stream_daily_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words by file modification date, from a stream in which files can arrive days or weeks late."""
    return _replay_corpus(spark, data_dir, counts.daily_count_stream)


STREAM_DAILY_WORD_COUNTS_SQL = f"""
SELECT (coalesce(modified_at, landed_at) AT TIME ZONE 'UTC')::DATE AS written_day, word, count(*) AS count
FROM {sql.OCCURRENCES} GROUP BY ALL"""


def stream_watch_word_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count watchlist words in sliding seven-day windows."""
    watchlist = select_word_list(read_table(spark, data_dir, "word_lists"), "watch")
    return _replay_corpus(
        spark,
        data_dir,
        lambda lines, path: monitoring.watched_word_stream(lines, watchlist, path),
    )


STREAM_WATCH_WORD_WINDOWS_SQL = f"""
SELECT window_start, word, count(*) AS count
FROM (SELECT {sql.LANDED_DAY} - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start, word FROM {sql.OCCURRENCES}
      WHERE word IN (SELECT trim(lower(word), ' ') FROM word_lists WHERE list_name = 'watch'))
GROUP BY ALL"""


def stream_merge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge count files produced by other runs into running totals."""
    lines = read_table(spark, data_dir, "count_lines")
    return replay(
        lines, Split.by_key(["run_id", "shard_no"]), counts.merged_count_stream
    )


STREAM_MERGE_COUNTS_SQL = f"""
SELECT word, sum(count)::BIGINT AS count, count(*) AS n_lines
FROM (SELECT {sql.CLEAN_WORD} AS word, count FROM {sql.COUNT_ROWS}) WHERE word <> '' GROUP BY word"""


def stream_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track words that make up more than 0.1% of a stream, using fixed-size state."""
    return _replay_corpus(spark, data_dir, monitoring.heavy_hitter_stream)


def _replay_corpus(
    spark: SparkSession, data_dir: str, make_job: Callable[[DataFrame, str], StreamJob]
) -> DataFrame:
    """Replay the corpus through a streaming job in arrival order."""
    split = Split.by_time(read_table(spark, data_dir, "corpus_lines"), "landed_at")
    return replay(read_corpus(spark, data_dir), split, make_job)
