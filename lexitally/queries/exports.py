"""Queries that export the corpus and its counts to files. Each reads its output back and returns it."""

from pyspark.sql import DataFrame, SparkSession

from lexitally.functions.text import RAW_TOKENIZER
from lexitally.operators.counting import count_words
from lexitally.plans.word_index import build_word_index
from lexitally.queries import sql_parts as sql
from lexitally.sources import count_files, landing, text
from lexitally.sources.tables import read_corpus, read_table
from lexitally.workspace import create_work_folder


def land_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest upload of each file to a landing zone as text and return its line and byte counts."""
    landing_dir = create_work_folder(spark, "landed")
    files = read_table(spark, data_dir, "corpus_files")
    lines = read_table(spark, data_dir, "corpus_lines")
    return landing.describe_landed(
        landing.land_uploads(files, lines, landing_dir), landing_dir
    )


LAND_CORPUS_SQL = f"""
SELECT latest.input_dir, file_name, file_id, count(line_no) AS n_lines,
       (count(line_no) + coalesce(sum(strlen(value)), 0))::BIGINT AS n_bytes
FROM {sql.select_uploads("DESC")} latest LEFT JOIN corpus_lines USING (file_id) GROUP BY ALL"""


def normalized_corpus_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every corpus line in lowercase, with disallowed characters replaced by spaces."""
    output_dir = create_work_folder(spark, "normalized")
    text.write_normalized(read_corpus(spark, data_dir), output_dir)
    return text.read_text_folder(spark, output_dir)


NORMALIZED_CORPUS_EXPORT_SQL = """
SELECT regexp_replace(lower(coalesce(value, '')), '[^ a-z0-9]+', ' ', 'g') AS value FROM corpus_lines"""


def counts_tsv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each folder's counts as unsorted TSV files, with its total stored separately."""
    output_dir = create_work_folder(spark, "tsv")
    group_cols = ["input_dir"]
    count_files.export_counts(
        count_words(read_corpus(spark, data_dir), group_cols), output_dir, group_cols
    )
    return count_files.read_export(spark, output_dir, group_cols)


COUNTS_TSV_EXPORT_SQL = f"""
SELECT *, (sum(count) OVER (PARTITION BY input_dir))::BIGINT AS total_words FROM {sql.FOLDER_COUNTS}"""


def raw_token_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export raw token counts as sorted CSV, preserving commas, quotes and backslashes in tokens."""
    output_dir = create_work_folder(spark, "csv")
    count_files.write_counts_csv(
        count_words(read_corpus(spark, data_dir), tokenizer=RAW_TOKENIZER), output_dir
    )
    return count_files.read_counts_csv(spark, output_dir)


RAW_TOKEN_CSV_EXPORT_SQL = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, word) AS position, word, count(*) AS count
FROM (SELECT unnest(regexp_extract_all(value, '{sql.RAW_TOKEN}')) AS word FROM corpus_lines) GROUP BY word"""


def word_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an inverted index with the count and first line number of each word in each file."""
    return build_word_index(
        read_corpus(spark, data_dir), create_work_folder(spark, "index")
    )


WORD_FILE_INDEX_SQL = f"""
SELECT word, file_id, count(*) AS count, min(line_no) AS first_line_no, count(*) OVER (PARTITION BY word) AS n_files
FROM {sql.OCCURRENCES} GROUP BY word, file_id"""
