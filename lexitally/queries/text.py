"""Queries for text normalization, tokenization and comparing tokenizer settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions import text
from lexitally.functions.text import DEFAULT_TOKENIZER, UNICODE_CHARSET, Tokenizer
from lexitally.operators import counting, tokenizer_effects
from lexitally.queries import sql_parts as sql
from lexitally.sources.tables import read_corpus, read_documents

TOKENIZER_SETTINGS = {
    "default": DEFAULT_TOKENIZER,
    "letters": Tokenizer(charset="a-z"),
    "unicode": Tokenizer(charset=UNICODE_CHARSET),
    "cased": Tokenizer(lowercase=False, charset="A-Za-z0-9"),
    "unlowered": Tokenizer(lowercase=False),
}


def lowercase_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each document, the first step of normalization."""
    return read_documents(spark, data_dir).select(
        "doc_id", DEFAULT_TOKENIZER.fold_case("text").alias("text")
    )


LOWERCASE_TEXT_SQL = "SELECT doc_id, lower(text) AS text FROM documents"


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each document and replace each run of disallowed characters with a space."""
    return read_documents(spark, data_dir).select(
        "doc_id", DEFAULT_TOKENIZER.normalize("text").alias("text")
    )


NORMALIZE_TEXT_SQL = "SELECT doc_id, regexp_replace(lower(text), '[^ a-z0-9]+', ' ', 'g') AS text FROM documents"


def strip_disallowed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each document and remove disallowed characters."""
    return read_documents(spark, data_dir).select(
        "doc_id", DEFAULT_TOKENIZER.strip("text").alias("text")
    )


STRIP_DISALLOWED_SQL = "SELECT doc_id, regexp_replace(lower(text), '[^ a-z0-9]+', '', 'g') AS text FROM documents"


def split_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each normalized document on whitespace, keeping leading and trailing empty tokens."""
    tokens = text.split_whitespace("text")
    return normalize_text(spark, data_dir).select(
        "doc_id", F.explode(tokens).alias("word")
    )


SPLIT_WHITESPACE_SQL = f"SELECT doc_id, unnest(regexp_split_to_array(text, ' +')) AS word FROM ({NORMALIZE_TEXT_SQL})"


def drop_empty_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document in separate steps: normalize, split and drop empty tokens."""
    return counting.drop_empty_words(split_whitespace(spark, data_dir))


DROP_EMPTY_TOKENS_SQL = (
    f"SELECT doc_id, unnest({sql.DOCUMENT_WORDS}) AS word FROM documents"
)


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per corpus token, with its file ID, line number and position in the line."""
    return counting.tokenize(read_corpus(spark, data_dir), ["file_id", "line_no"])


TOKENIZE_LINES_SQL = f"""
SELECT file_id, line_no, generate_subscripts(words, 1)::INT AS position, unnest(words) AS word
FROM (SELECT file_id, line_no, {sql.WORDS} AS words FROM corpus_lines)"""


def stripped_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare word counts when ``don't`` is stripped to ``dont`` versus split into ``don`` and ``t``."""
    return tokenizer_effects.compare_stripping(read_corpus(spark, data_dir))


STRIPPED_WORD_COUNT_SQL = f"""
WITH stripped AS (
  SELECT regexp_replace(token, '[^a-z0-9]', '', 'g') AS word, count(*) AS count
  FROM (SELECT unnest(regexp_extract_all(lower(value), '{sql.RAW_TOKEN}')) AS token FROM corpus_lines) GROUP BY ALL)
SELECT word, coalesce(stripped.count, 0) AS stripped_count, coalesce(split.count, 0) AS split_count
FROM stripped FULL JOIN {sql.CORPUS_COUNTS} split USING (word) WHERE word <> ''"""


def tokenizer_settings_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents' total word count, vocabulary size and top word for each of ``TOKENIZER_SETTINGS``."""
    return tokenizer_effects.compare_tokenizers(
        read_documents(spark, data_dir), TOKENIZER_SETTINGS, text="text"
    )


TOKENIZER_SETTINGS_COMPARISON_SQL = r"""
WITH words AS (
  SELECT 'default' AS setting, unnest(regexp_extract_all(lower(text), '[a-z0-9]+')) AS word FROM documents
  UNION ALL SELECT 'letters', unnest(regexp_extract_all(lower(text), '[a-z]+')) FROM documents
  UNION ALL SELECT 'unicode', unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}]+')) FROM documents
  UNION ALL SELECT 'cased', unnest(regexp_extract_all(text, '[A-Za-z0-9]+')) FROM documents
  UNION ALL SELECT 'unlowered', unnest(regexp_extract_all(text, '[a-z0-9]+')) FROM documents),
counts AS (SELECT setting, word, count(*) AS count FROM words GROUP BY ALL)
SELECT setting, coalesce(sum(count), 0)::BIGINT AS total_words, count(word) AS distinct_words,
       first(word ORDER BY count DESC, word) AS top_word
FROM (SELECT unnest(['default', 'letters', 'unicode', 'cased', 'unlowered']) AS setting)
LEFT JOIN counts USING (setting) GROUP BY setting"""


def discarded_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the characters the default tokenizer treats as separators, and how often each splits a word."""
    return tokenizer_effects.discarded_characters(read_corpus(spark, data_dir))


DISCARDED_CHARACTERS_SQL = """
WITH lines AS (
  SELECT row_number() OVER () AS line, regexp_extract_all(lower(value), '(?s).') AS letters FROM corpus_lines),
letters AS (SELECT line, generate_subscripts(letters, 1) AS place, unnest(letters) AS letter FROM lines),
judged AS (
  SELECT letter, regexp_full_match(lag(letter) OVER along || lead(letter) OVER along, '[a-z0-9]{2}') AS inside
  FROM letters WINDOW along AS (PARTITION BY line ORDER BY place))
SELECT unicode(letter) AS code_point, count(*) AS occurrences, count(*) FILTER (inside) AS inside_word
FROM judged WHERE NOT regexp_full_match(letter, '[ a-z0-9]') GROUP BY ALL"""
