"""Queries that maintain stored counts: daily upserts, re-upload corrections and quarantine of malformed lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.dates import utc_day
from lexitally.plans import count_maintenance
from lexitally.plans.quarantine import load_count_lines
from lexitally.queries import sql_parts as sql
from lexitally.sources.stored_tables import open_word_counts
from lexitally.sources.tables import read_corpus, read_table
from lexitally.workspace import create_work_folder


def incremental_count_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest day into the stored counts of all earlier days and return each word's count and change.

    The latest day is submitted twice to simulate a retry; the merge is idempotent.
    """
    lines = read_corpus(spark, data_dir)
    latest_day = (
        read_table(spark, data_dir, "corpus_lines")
        .agg(utc_day(F.max("landed_at")))
        .first()[0]
    )
    table = open_word_counts(
        spark, create_work_folder(spark, "word-counts"), max_deltas=0
    )
    counts_before = table.read()
    if latest_day is not None:
        count_maintenance.backfill_counts(table, lines, latest_day)
        counts_before = table.read()
        count_maintenance.merge_day(table, lines, latest_day)
        count_maintenance.merge_day(table, lines, latest_day)
    return count_maintenance.describe_increment(counts_before, table.read())


INCREMENTAL_COUNT_UPSERT_SQL = f"""
SELECT *, CASE added WHEN 0 THEN 'unchanged' WHEN count THEN 'inserted' ELSE 'updated' END AS action
FROM (SELECT word, count(*) AS count,
             count(*) FILTER ({sql.LANDED_DAY} = (SELECT max({sql.LANDED_DAY}) FROM corpus_lines)) AS added
      FROM {sql.OCCURRENCES} GROUP BY word)"""


def replaced_file_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the stored counts of all first versions change when corrected for the files uploaded again."""
    files = read_table(spark, data_dir, "corpus_files")
    lines = read_corpus(spark, data_dir)
    table = open_word_counts(
        spark, create_work_folder(spark, "word-counts"), max_deltas=0
    )
    count_maintenance.store_first_versions(table, files, lines)
    counts_before = table.read()
    count_maintenance.correct_replaced_files(table, files, lines, "replacements")
    return count_maintenance.compare_counts(counts_before, table.read())


REPLACED_FILE_CORRECTION_SQL = f"""
SELECT *, count_after - count_before AS delta
FROM (SELECT word, count(*) FILTER (file_id IN (SELECT file_id FROM {sql.select_uploads("ASC")})) AS count_before,
             count(*) FILTER (file_id IN (SELECT file_id FROM {sql.select_uploads("DESC")})) AS count_after
      FROM {sql.OCCURRENCES} GROUP BY word)
WHERE count_before + count_after > 0"""


def quarantine_count_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid lines from the count files, quarantine invalid ones with a reason, and count both per run."""
    output_dir = create_work_folder(spark, "count-lines")
    return load_count_lines(
        read_table(spark, data_dir, "count_lines"),
        f"{output_dir}/loaded",
        f"{output_dir}/quarantine",
    )


QUARANTINE_COUNT_LINES_SQL = f"""
SELECT run_id,
       CASE WHEN coalesce(value, '') = '' THEN 'empty' WHEN cut = 0 THEN 'no_tab' WHEN digits = '' THEN 'not_integer'
            WHEN try_cast(digits AS BIGINT) IS NULL THEN 'out_of_range' ELSE 'ok' END AS verdict,
       count(*) AS n_lines
FROM (SELECT *, strpos(value, chr(9)) AS cut, regexp_extract(substr(value, cut + 1), '^{sql.INTEGER}$', 1) AS digits
      FROM count_lines)
GROUP BY ALL"""
