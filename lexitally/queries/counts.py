"""Queries that count words, sort the counts and merge count files from earlier runs."""

from pyspark.sql import DataFrame, SparkSession

from lexitally.operators import counting, ordering, sealing, tokenizer_effects
from lexitally.queries import sql_parts as sql
from lexitally.queries.text import TOKENIZER_SETTINGS
from lexitally.sources.tables import read_corpus, read_documents, read_table


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each word occurs in the documents, under the default settings."""
    return counting.count_words(read_documents(spark, data_dir), text="text")


WORD_COUNT_SQL = f"SELECT * FROM {sql.DOCUMENT_COUNTS}"


def top_n_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent words in the documents, breaking ties by code point."""
    return ordering.top_rows(
        word_count(spark, data_dir), counting.report_order(), 100
    ).select("position", "word", "count")


TOP_N_WORDS_SQL = f"""
SELECT (row_number() OVER ({sql.REPORT_ORDER}))::INT AS position, word, count
FROM {sql.DOCUMENT_COUNTS} QUALIFY position <= 100"""


def sort_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all words in the documents in report order."""
    ranked = ordering.with_positions(
        word_count(spark, data_dir), [], counting.report_order()
    )
    return ranked.select("position", "word", "count")


SORT_COUNTS_SQL = f"SELECT row_number() OVER ({sql.REPORT_ORDER}) AS position, word, count FROM {sql.DOCUMENT_COUNTS}"


def total_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total number of word occurrences in the documents as a single row."""
    return counting.text_totals(read_documents(spark, data_dir), text="text")


TOTAL_WORDS_SQL = (
    f"SELECT coalesce(sum(count), 0)::BIGINT AS total_words FROM {sql.DOCUMENT_COUNTS}"
)


def total_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total word count and its plaintext report header for each document language."""
    return sealing.with_headers(
        counting.text_totals(read_documents(spark, data_dir), ["lang"], text="text"),
        None,
    )


TOTAL_HEADER_SQL = f"""
SELECT lang, sum(len({sql.DOCUMENT_WORDS}))::BIGINT AS total_words, 'total_words:' || total_words AS header
FROM documents GROUP BY lang"""


def unicode_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count corpus words using all Unicode letters and numbers, so accented and non-Latin words stay intact."""
    return counting.count_words(
        read_corpus(spark, data_dir), tokenizer=TOKENIZER_SETTINGS["unicode"]
    )


UNICODE_WORD_COUNT_SQL = r"""
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_extract_all(lower(value), '[\p{L}\p{N}]+')) AS word FROM corpus_lines) GROUP BY ALL"""


def case_sensitive_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the case-sensitive and case-insensitive counts of each word in the documents."""
    counts = counting.count_words(
        read_documents(spark, data_dir),
        text="text",
        tokenizer=TOKENIZER_SETTINGS["cased"],
    )
    return tokenizer_effects.with_folded_counts(counts)


CASE_SENSITIVE_WORD_COUNT_SQL = """
SELECT word, count(*) AS count, (sum(count(*)) OVER (PARTITION BY lower(word)))::BIGINT AS folded_count
FROM (SELECT unnest(regexp_extract_all(text, '[A-Za-z0-9]+')) AS word FROM documents) GROUP BY word"""


def counts_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stored count files into typed rows, skipping malformed lines."""
    return counting.parse_count_lines(
        read_table(spark, data_dir, "count_lines"), ["run_id", "shard_no", "line_no"]
    )


COUNTS_SCAN_SQL = f"SELECT run_id, shard_no, line_no, word, count FROM {sql.COUNT_ROWS}"


def merge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the count files of all runs into one table, summing counts by normalized word."""
    return counting.merge_counts(counts_scan(spark, data_dir))


MERGE_COUNTS_SQL = f"""
SELECT word, sum(count)::BIGINT AS count
FROM (SELECT {sql.CLEAN_WORD} AS word, count FROM {sql.COUNT_ROWS}) WHERE word <> '' GROUP BY word"""
