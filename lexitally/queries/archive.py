"""Queries that read, audit, compare and merge archived reports."""

from pyspark.sql import DataFrame, SparkSession

from lexitally.operators import report_archive
from lexitally.queries import sql_parts as sql
from lexitally.settings import DEFAULT_FILENAME
from lexitally.sources.keys import KEY_FILE_NAME, ReportKey
from lexitally.sources.reports import Report
from lexitally.sources.tables import read_table
from lexitally.workspace import create_work_folder

_BODY_LINES = """(
SELECT * FROM report_lines JOIN report_files USING (report_id)
QUALIFY line_no > min(line_no) OVER (PARTITION BY report_id) OR NOT starts_with(value, 'total_words:'))"""
_ROWS = sql.parse_count_lines(_BODY_LINES, "if(row_format = 'csv', ',', chr(9))")
_FIRST_ROWS = f"(SELECT report_id, word, arg_min(count, line_no) AS count FROM {_ROWS} GROUP BY ALL)"
_PUBLICATIONS = """(
SELECT report_id, output_path, count(*) OVER (PARTITION BY output_path) AS n,
       row_number() OVER (PARTITION BY output_path ORDER BY published_at DESC, report_id DESC) AS recency
FROM report_files)"""


def read_published_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's total, decrypted if needed, or the reason it cannot be read."""
    totals = report_archive.read_totals(
        *_read_archive(spark, data_dir), read_table(spark, data_dir, "report_keys")
    )
    return totals.select("report_id", "status", "total_words", "n_body_lines")


def report_rows_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the rows of all TSV and CSV reports into one typed table."""
    rows = report_archive.number_rows(
        report_archive.read_rows(*_read_archive(spark, data_dir))
    )
    return rows.select("report_id", "line_no", "position", "word", "count")


REPORT_ROWS_SCAN_SQL = f"""
SELECT report_id, line_no, row_number() OVER (PARTITION BY report_id ORDER BY line_no) AS position, word, count
FROM {_ROWS}"""


def report_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each report's rows are well formed, sorted, unique and consistent with its total."""
    return report_archive.audit_reports(
        *_read_archive(spark, data_dir), read_table(spark, data_dir, "report_keys")
    )


def report_total_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each report's total across publications and flag where a stream must have lost counts."""
    return report_archive.total_history(
        *_read_archive(spark, data_dir), read_table(spark, data_dir, "report_keys")
    )


def report_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word counts added, removed or changed between the last two publications of each report."""
    return report_archive.report_changes(*_read_archive(spark, data_dir))


REPORT_CHANGES_SQL = f"""
WITH recent AS (SELECT * FROM {_FIRST_ROWS} JOIN {_PUBLICATIONS} USING (report_id) WHERE n > 1)
SELECT output_path, word, old_count, new_count,
       CASE WHEN old_count IS NULL THEN 'added' WHEN new_count IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM (SELECT output_path, word, count AS old_count FROM recent WHERE recency = 2)
FULL JOIN (SELECT output_path, word, count AS new_count FROM recent WHERE recency = 1) USING (output_path, word)
WHERE old_count IS DISTINCT FROM new_count"""


def merge_latest_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest reports of all corpora into one encrypted report, without reading the source text."""
    output_dir = create_work_folder(spark, "combined")
    key = ReportKey.load_or_create(spark, f"{output_dir}/{KEY_FILE_NAME}")
    report = Report(spark, f"{output_dir}/{DEFAULT_FILENAME}", key)
    report.publish(
        report_archive.merge_current_reports(*_read_archive(spark, data_dir))
    )
    return report.rows()


MERGE_LATEST_REPORTS_SQL = sql.report_rows(f"""(
SELECT word, sum(count)::BIGINT AS count
FROM (SELECT {sql.CLEAN_WORD} AS word, count
      FROM {_FIRST_ROWS} JOIN {_PUBLICATIONS} USING (report_id) WHERE recency = 1)
WHERE word <> '' GROUP BY word)""")


def _read_archive(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "report_files"), read_table(
        spark, data_dir, "report_lines"
    )
