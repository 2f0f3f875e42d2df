"""Queries that run the streaming report job on the corpus as text files. Each returns the final report."""

from contextlib import AbstractContextManager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.dates import utc_week
from lexitally.functions.text import Tokenizer
from lexitally.operators.uploads import file_versions
from lexitally.queries import sql_parts as sql
from lexitally.queries.reports import job_folders
from lexitally.settings import DEFAULT_INPUT_DIR, ReportSettings
from lexitally.sources.filesystem import FileStore
from lexitally.sources.landing import land_versions
from lexitally.sources.tables import read_corpus, read_table
from lexitally.sources.text import write_text_folder
from lexitally.streaming.replay import (
    Delivery,
    Split,
    feed_running_query,
    prepare_deliveries,
)
from lexitally.streaming.report import CHECKPOINT_NAME, published_report, report_stream
from lexitally.streaming.stored_report import (
    backfill,
    compare_with_report,
    stored_report_stream,
)
from lexitally.workspace import materialize, create_work_folder

# Every micro-batch rewrites the whole report, so process several pending files per batch.
BACKLOG_FILES_PER_BATCH = 8


def stream_word_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in a folder's pending files, republishing the report after each micro-batch, then stop."""
    with job_folders(spark) as settings, _prepare_corpus_deliveries(
        spark, data_dir, 3
    ) as deliveries:
        for delivery in deliveries:
            delivery.drop_into(settings.input_dir)
        report_stream(
            spark, settings, files_per_batch=BACKLOG_FILES_PER_BATCH
        ).run_once()
        return published_report(spark, settings).lines()


STREAM_WORD_COUNT_REPORT_SQL = sql.report_lines(sql.CORPUS_COUNTS, "','")


def stream_continuous_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep one streaming query running while new deliveries arrive, and stop it once all are processed."""
    with job_folders(spark) as settings, _prepare_corpus_deliveries(
        spark, data_dir, 3
    ) as (initial, *remaining):
        initial.drop_into(settings.input_dir)
        job = report_stream(spark, settings, files_per_batch=None)
        with job.running() as query:
            feed_running_query(query, remaining, settings.input_dir)
        return job.result()


STREAM_CONTINUOUS_REPORT_SQL = sql.report_rows(sql.CORPUS_COUNTS)


def stream_restart_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job for each of two deliveries, then again with no new input. Counts persist across restarts."""
    with job_folders(spark) as settings, _prepare_corpus_deliveries(
        spark, data_dir, 2
    ) as deliveries:
        for delivery in deliveries:
            delivery.drop_into(settings.input_dir)
            report_stream(spark, settings, files_per_batch=None).run_once()
        report_stream(spark, settings).run_once()
        return published_report(spark, settings).rows()


STREAM_RESTART_RESUME_SQL = sql.report_rows(sql.CORPUS_COUNTS)


def stream_reprocess_from_scratch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish with the default settings, then reprocess the same folder with digits as separators."""
    with job_folders(spark) as settings:
        write_text_folder(read_corpus(spark, data_dir), settings.input_dir)
        report_stream(spark, settings, files_per_batch=None).run_once()
        letters_only = replace(settings, tokenizer=Tokenizer(charset="a-z"))
        report_stream(
            spark, letters_only, files_per_batch=None, from_scratch=True
        ).run_once()
        return published_report(spark, settings).rows()


STREAM_REPROCESS_FROM_SCRATCH_SQL = sql.report_rows(
    """(
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_extract_all(lower(value), '[a-z]+')) AS word FROM corpus_lines) GROUP BY ALL)"""
)


def stream_clear_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process each file's first version, clear the checkpoint, then land the latest versions and rerun the job.

    All files share one folder and are named by their first upload's ID. The result compares the stored counts
    with the report for each ``run``.
    """
    landing_dir = create_work_folder(spark, "landed")
    output_dir = create_work_folder(spark, "output")
    store = FileStore(spark)
    settings = ReportSettings(f"{landing_dir}/{DEFAULT_INPUT_DIR}", output_dir)
    path_cols = {
        "input_dir": F.lit(DEFAULT_INPUT_DIR),
        "file_name": F.col("first_id").cast("string"),
    }
    versions = materialize(
        file_versions(read_table(spark, data_dir, "corpus_files")).withColumns(
            path_cols
        )
    )

    def run_job(run_number: int, file_id_col: str) -> DataFrame:
        land_versions(
            versions.withColumn("file_id", F.col(file_id_col)),
            read_corpus(spark, data_dir),
            landing_dir,
        )
        checkpoint = store.create_folder(f"{output_dir}/{CHECKPOINT_NAME}")
        stored_report_stream(spark, settings, files_per_batch=None).run_once()
        store.discard(checkpoint)
        return materialize(
            compare_with_report(spark, settings).select(
                F.lit(run_number).alias("run"), "*"
            )
        )

    return run_job(1, "first_id").union(run_job(2, "last_id"))


STREAM_CLEAR_CHECKPOINT_SQL = f"""
SELECT run, word, count(*) AS stored_count, count(*) AS report_count,
       (sum(count(*)) OVER (PARTITION BY run))::BIGINT AS total_words
FROM (SELECT 1 AS run, file_id FROM {sql.select_uploads("ASC")} UNION ALL SELECT 2, file_id FROM {sql.select_uploads("DESC")})
JOIN {sql.OCCURRENCES} USING (file_id) GROUP BY run, word"""


def backfill_then_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all but the latest week in one batch run, then stream that week with a restart partway through."""
    lines = read_corpus(spark, data_dir)
    week = utc_week("landed_at")
    in_backlog = week < F.lit(lines.agg(F.max(week)).first()[0]).cast("date")
    split = Split(
        F.when(in_backlog, 0).otherwise(1 + Split.by_key(["file_id"], 2).number), 3
    )
    with job_folders(spark) as settings, prepare_deliveries(
        lines, split, text="value"
    ) as (backlog, *remaining):
        backlog.drop_into(settings.input_dir)
        backlog_counts = backfill(spark, settings).withColumnRenamed(
            "count", "backlog_count"
        )
        for delivery in remaining:
            delivery.drop_into(settings.input_dir)
            stored_report_stream(spark, settings, files_per_batch=None).run_once()
        rows = (
            published_report(spark, settings)
            .rows()
            .join(backlog_counts, "word", "left")
        )
        return rows.select(
            "position", "word", "count", "backlog_count", "total_words"
        ).fillna({"backlog_count": 0})


BACKFILL_THEN_STREAM_SQL = f"""
SELECT position, word, count, backlog_count, total_words
FROM ({sql.report_rows(sql.CORPUS_COUNTS)})
JOIN (SELECT word,
             count(*) FILTER ({sql.LANDED_WEEK} < (SELECT max({sql.LANDED_WEEK}) FROM corpus_lines)) AS backlog_count
      FROM {sql.OCCURRENCES} GROUP BY word) USING (word)"""


def _prepare_corpus_deliveries(
    spark: SparkSession, data_dir: str, num_deliveries: int
) -> AbstractContextManager[list[Delivery]]:
    return prepare_deliveries(
        read_corpus(spark, data_dir),
        Split.by_key(["file_id"], num_deliveries),
        text="value",
    )
