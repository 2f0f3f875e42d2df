"""Ingestion checks for which uploads are processed and whether their lines are missing or duplicated."""

from pyspark.sql import DataFrame, SparkSession

from lexitally.operators import uploads
from lexitally.queries import sql_parts as sql
from lexitally.sources.tables import read_corpus, read_table


def upload_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload's word total and its status in the batch and streaming jobs, including any skip reason."""
    return uploads.classify_uploads(
        read_table(spark, data_dir, "corpus_files"), read_corpus(spark, data_dir)
    )


UPLOAD_STATUS_SQL = f"""
SELECT file_id, input_dir, file_name,
       coalesce(skipped, if(file_id IN (SELECT file_id FROM {sql.select_uploads("DESC")}), 'counted', 'replaced')) AS in_batch,
       coalesce(skipped, if(file_id IN (SELECT file_id FROM {sql.select_uploads("ASC")}), 'counted', 'seen')) AS in_stream,
       coalesce(words, 0)::BIGINT AS total_words
FROM (SELECT *, CASE WHEN file_name[1] IN ('_', '.') THEN 'hidden'
                     WHEN ends_with(file_name, '._COPYING_') THEN 'unfinished'
                     WHEN contains(file_name, '/') THEN 'in_subfolder' END AS skipped
      FROM corpus_files)
LEFT JOIN (SELECT file_id, sum(len({sql.WORDS})) AS words FROM corpus_lines GROUP BY ALL) USING (file_id)"""


def line_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's duplicate and missing lines, and the extra words added by the duplicates."""
    return uploads.audit_lines(read_corpus(spark, data_dir))


LINE_DELIVERY_AUDIT_SQL = f"""
SELECT file_id, count(DISTINCT line_no) AS n_lines, count(*) - n_lines AS n_resent, max(line_no) - n_lines AS n_lost,
       sum(words)::BIGINT AS total_words, coalesce(sum(words) FILTER (copy > 1), 0)::BIGINT AS resent_words
FROM (SELECT *, len({sql.WORDS}) AS words, row_number() OVER (PARTITION BY file_id, line_no) AS copy FROM corpus_lines)
GROUP BY file_id"""
