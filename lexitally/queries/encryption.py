"""Queries that encrypt, decrypt and sum totals, and rotate their keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.count_lines import format_header, header_value, parse_total
from lexitally.operators import sealing
from lexitally.operators.counting import text_totals
from lexitally.operators.key_usage import summarize_key_usage
from lexitally.plans.key_rotation import reencrypt_archive, reencrypt_totals
from lexitally.queries import sql_parts as sql
from lexitally.sources.tables import read_documents, read_repartitioned, read_table
from lexitally.workspace import create_work_folder


def encrypt_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encrypt each run's total as an authenticated token using that run's key."""
    return sealing.encrypt_totals(
        read_repartitioned(spark, data_dir, "run_totals"), _read_keys(spark, data_dir)
    )


def decrypt_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify and decrypt each received total, or report why it failed validation."""
    return sealing.decrypt_totals(
        _read_encrypted_totals(spark, data_dir), _read_keys(spark, data_dir)
    )


def sealed_total_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the encrypted totals received each day and count the unreadable ones."""
    return sealing.sum_totals_per_day(
        _read_encrypted_totals(spark, data_dir), _read_keys(spark, data_dir)
    )


def rotate_total_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-encrypt every valid received total with the newest key and return the stored rows."""
    return reencrypt_totals(
        _read_encrypted_totals(spark, data_dir),
        _read_keys(spark, data_dir),
        create_work_folder(spark, "rotated"),
    )


def rotate_report_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-encrypt every decryptable header in the archive with the newest key and return the stored reports."""
    reports = read_table(spark, data_dir, "report_files")
    lines = read_table(spark, data_dir, "report_lines")
    return reencrypt_archive(
        reports,
        lines,
        _read_keys(spark, data_dir),
        create_work_folder(spark, "rotated"),
    )


def key_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each key is usable and how many reports and totals still depend on it."""
    reports = read_table(spark, data_dir, "report_files")
    pending_totals = read_table(spark, data_dir, "run_totals")
    return summarize_key_usage(
        _read_keys(spark, data_dir),
        reports,
        _read_encrypted_totals(spark, data_dir),
        pending_totals,
    )


KEY_USAGE_SQL = f"""
WITH uses AS (
  SELECT key_id, published_at AS used_at, report_id FROM report_files WHERE encrypted
  UNION ALL BY NAME SELECT key_id, received_at AS used_at, seal_id FROM sealed_totals
  UNION ALL BY NAME SELECT key_id, finished_at AS used_at, total_id FROM run_totals)
SELECT key_id,
       CASE WHEN regexp_full_match(key_text, '{sql.WHITESPACE}*[A-Za-z0-9_-]{{43}}={sql.WHITESPACE}*') THEN 'usable'
            WHEN key_path IS NULL THEN 'unknown' ELSE 'unusable' END AS status,
       count(report_id) AS n_reports, count(DISTINCT seal_id) AS n_sealed, count(total_id) AS n_waiting,
       max(used_at AT TIME ZONE 'UTC')::DATE AS last_used_day
FROM report_keys FULL JOIN uses USING (key_id) GROUP BY ALL"""


def encrypted_source_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plaintext header, encrypted header and decrypted total for each document source."""
    _, key = sealing.select_key(_read_keys(spark, data_dir), newest=False)
    headers = sealing.with_headers(
        text_totals(read_documents(spark, data_dir), ["source"], text="text"), key
    )
    return sealing.decrypt_rows(headers, header_value(F.col("header")), key).select(
        "source",
        format_header(F.col("total_words")).alias("plain_header"),
        "header",
        parse_total(F.col("content")).alias("total_words"),
    )


def _read_encrypted_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sealed_totals")


def _read_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "report_keys")
