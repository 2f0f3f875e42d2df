"""Batch report jobs over the source tables. Each query reads back and returns its published output."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lexitally.functions.text import Tokenizer
from lexitally.operators.counting import count_words
from lexitally.plans.batch_report import run_batch_report, run_staged_report
from lexitally.plans.configured_reports import (
    read_configured_reports,
    run_configured_reports,
)
from lexitally.plans.folder_reports import (
    publish_folder_reports,
    read_folder_reports,
    run_batch_and_stream_reports,
)
from lexitally.queries import sql_parts as sql
from lexitally.settings import DEFAULT_FILENAME, ReportSettings
from lexitally.sources.filesystem import FileStore
from lexitally.sources.keys import KEY_FILE_NAME, ReportKey
from lexitally.sources.landing import land_uploads
from lexitally.sources.reports import Report
from lexitally.sources.tables import read_corpus, read_documents, read_table
from lexitally.sources.text import write_text_folder
from lexitally.workspace import shared_folder, create_work_folder


@contextmanager
def job_folders(spark: SparkSession, **options) -> Iterator[ReportSettings]:
    """Yield settings with new input and output folders. The input folder is corpus-sized, so it is deleted on exit."""
    with FileStore(spark).scratch_folder(shared_folder(spark), "input") as input_dir:
        yield ReportSettings(input_dir, create_work_folder(spark, "output"), **options)


def batch_word_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count corpus words from a folder of text files and return the lines of the encrypted report."""
    with job_folders(spark) as settings:
        write_text_folder(read_corpus(spark, data_dir), settings.input_dir)
        return run_batch_report(spark, settings).lines()


BATCH_WORD_COUNT_REPORT_SQL = sql.report_lines(sql.CORPUS_COUNTS, "chr(9)")


def top_n_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report lines for the top 100 words. The unencrypted total still includes all words."""
    with job_folders(spark, top_n=100, encrypt=False) as settings:
        write_text_folder(read_corpus(spark, data_dir), settings.input_dir)
        return run_batch_report(spark, settings).lines()


TOP_N_REPORT_SQL = f"SELECT * FROM ({BATCH_WORD_COUNT_REPORT_SQL}) WHERE line_no <= 101"


def staged_word_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the corpus report by staging normalized text and count files, and return its rows."""
    with job_folders(spark) as settings:
        write_text_folder(read_corpus(spark, data_dir), settings.input_dir)
        return run_staged_report(spark, settings).rows()


STAGED_WORD_COUNT_REPORT_SQL = sql.report_rows(sql.CORPUS_COUNTS)


def report_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an unencrypted report from the documents table without staging text files, and return its lines."""
    report = Report(
        spark, f"{create_work_folder(spark, 'output')}/{DEFAULT_FILENAME}", key=None
    )
    report.publish(count_words(read_documents(spark, data_dir), text="text"))
    return report.lines()


REPORT_SINK_SQL = sql.report_lines(sql.DOCUMENT_COUNTS, "chr(9)")


def report_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a CSV report of the documents with an ephemeral key, and parse it back into rows with the total."""
    report = Report(
        spark,
        f"{create_work_folder(spark, 'output')}/{DEFAULT_FILENAME}",
        ReportKey.generate(),
        "csv",
    )
    report.publish(count_words(read_documents(spark, data_dir), text="text"))
    return report.rows()


REPORT_SCAN_SQL = sql.report_rows(sql.DOCUMENT_COUNTS)


def land_count_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the uploads, count words in the latest version of each visible file, and publish a report per folder."""
    files = read_table(spark, data_dir, "corpus_files")
    lines = read_table(spark, data_dir, "corpus_lines")
    with job_folders(spark) as settings:
        uploads = land_uploads(files, lines, settings.input_dir)
        publish_folder_reports(uploads, settings)
        return read_folder_reports(uploads, settings)


LAND_COUNT_PUBLISH_SQL = f"""
WITH counts AS (
  SELECT latest.input_dir, word, count(*) AS count
  FROM {sql.select_uploads("DESC")} latest JOIN {sql.OCCURRENCES} USING (file_id) WHERE {sql.VISIBLE} GROUP BY ALL)
SELECT input_dir, 1::BIGINT AS line_no, 'total_words:' || coalesce(sum(count), 0) AS line
FROM (SELECT DISTINCT input_dir FROM corpus_files) LEFT JOIN counts USING (input_dir) GROUP BY input_dir
UNION ALL
SELECT input_dir, 1 + row_number() OVER (PARTITION BY input_dir {sql.REPORT_ORDER}), word || chr(9) || count
FROM counts"""


def land_batch_and_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the uploads once, and count each folder's printable-ASCII words in both batch and streaming mode."""
    files = read_table(spark, data_dir, "corpus_files")
    lines = read_table(spark, data_dir, "corpus_lines")
    with job_folders(spark, tokenizer=Tokenizer(charset="!-~")) as settings:
        return run_batch_and_stream_reports(
            land_uploads(files, lines, settings.input_dir), settings
        )


LAND_BATCH_AND_STREAM_SQL = f"""
WITH counts AS (
  SELECT input_dir, word, count(*) AS count
  FROM {sql.select_uploads("DESC")}
  JOIN (SELECT file_id, unnest(regexp_extract_all(lower(value), '[!-~]+')) AS word FROM corpus_lines) USING (file_id)
  WHERE {sql.VISIBLE} GROUP BY ALL)
SELECT input_dir, unnest(['batch', 'stream']) AS mode,
       row_number() OVER (PARTITION BY input_dir {sql.REPORT_ORDER}) AS position, word, count,
       (sum(count) OVER (PARTITION BY input_dir))::BIGINT AS total_words
FROM counts"""


def configured_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report lines for every stored job config, each with its own folder, tokenizer and options."""
    configs = read_table(spark, data_dir, "job_configs")
    base_dir = create_work_folder(spark, "configured")
    key = ReportKey.load_or_create(spark, f"{base_dir}/{KEY_FILE_NAME}")
    run_configured_reports(configs, read_corpus(spark, data_dir), base_dir, key)
    return read_configured_reports(configs, base_dir, key)


CONFIGURED_REPORTS_SQL = f"""
WITH configs AS MATERIALIZED (
  SELECT config_id, trim(coalesce(input_dir, 'input_dir'), '/') AS input_dir, coalesce(lowercase, true) AS lowercase,
         '[^ ' || coalesce(allowed_charset, 'a-z0-9') || ']+' AS disallowed, top_n,
         coalesce(encrypt_total_words, true) AS encrypted
  FROM job_configs WHERE try(regexp_matches('', disallowed)) IS NOT NULL),
counts AS (
  SELECT config_id, word, count(*) AS count
  FROM (SELECT config_id, unnest(regexp_extract_all(
                 regexp_replace(if(lowercase, lower(value), value), disallowed, ' ', 'g'), '{sql.RAW_TOKEN}')) AS word
        FROM configs JOIN corpus_lines USING (input_dir))
  GROUP BY ALL)
SELECT config_id, 1::BIGINT AS line_no, 'total_words:' || coalesce(sum(count), 0) AS line, encrypted
FROM configs LEFT JOIN counts USING (config_id) GROUP BY config_id, encrypted
UNION ALL
SELECT config_id, 1 + row_number() OVER (PARTITION BY config_id {sql.REPORT_ORDER}) AS line_no,
       word || chr(9) || count, encrypted
FROM configs JOIN counts USING (config_id) QUALIFY coalesce(top_n, 0) <= 0 OR line_no - 1 <= top_n"""
