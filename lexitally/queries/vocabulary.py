"""Queries for corpus vocabulary size, ranking and growth."""

from pyspark.sql import DataFrame, SparkSession

from lexitally.operators import vocabulary
from lexitally.operators.counting import count_words
from lexitally.queries import sql_parts as sql
from lexitally.sources.tables import read_corpus, read_table


def ranked_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's rank and cumulative text coverage, which helps when choosing ``top_n``."""
    return vocabulary.rank_vocabulary(count_words(read_corpus(spark, data_dir)))


RANKED_VOCABULARY_SQL = f"""
SELECT row_number() OVER ranks AS position, word, count, (sum(count) OVER ranks)::BIGINT AS cumulative_count,
       sum(count) OVER ranks / sum(count) OVER () AS coverage
FROM {sql.CORPUS_COUNTS} WINDOW ranks AS ({sql.REPORT_ORDER})"""


def frequency_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of distinct words at each frequency, with their share of the vocabulary and the text."""
    return vocabulary.frequency_spectrum(count_words(read_corpus(spark, data_dir)))


FREQUENCY_SPECTRUM_SQL = f"""
SELECT count, n_words, n_words / sum(n_words) OVER () AS vocabulary_share,
       count * n_words / sum(count * n_words) OVER () AS text_share
FROM (SELECT count, count(*) AS n_words FROM {sql.CORPUS_COUNTS} GROUP BY count)"""


def word_totals_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up line, word and distinct word counts by input folder and UTC day, by folder, and overall."""
    return vocabulary.totals_rollup(read_corpus(spark, data_dir))


WORD_TOTALS_ROLLUP_SQL = f"""
SELECT ['day', 'folder', NULL, 'all'][grouping(input_dir, landed_day) + 1] AS level, input_dir, landed_day,
       count(*) FILTER (word IS NULL) AS n_lines, count(word) AS total_words, count(DISTINCT word) AS distinct_words
FROM (SELECT input_dir, {sql.LANDED_DAY} AS landed_day, unnest(list_append({sql.WORDS}, NULL)) AS word
      FROM corpus_lines)
GROUP BY ROLLUP (input_dir, landed_day)"""


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily corpus and vocabulary growth, which also shows how fast a running count table grows."""
    return vocabulary.vocabulary_growth(read_corpus(spark, data_dir))


VOCABULARY_GROWTH_SQL = f"""
WITH days AS (
  SELECT {sql.LANDED_DAY} AS landed_day, sum(len({sql.WORDS}))::BIGINT AS total_words FROM corpus_lines GROUP BY ALL),
firsts AS (
  SELECT landed_day, count(*) AS n
  FROM (SELECT min({sql.LANDED_DAY}) AS landed_day FROM {sql.OCCURRENCES} GROUP BY word) GROUP BY ALL)
SELECT landed_day, total_words, coalesce(n, 0) AS new_words, (sum(total_words) OVER so_far)::BIGINT AS cumulative_words,
       (sum(coalesce(n, 0)) OVER so_far)::BIGINT AS vocabulary
FROM days LEFT JOIN firsts USING (landed_day) WINDOW so_far AS (ORDER BY landed_day)"""


def file_word_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each upload: line count, word count, vocabulary size, number of words used once and top word."""
    return vocabulary.profile_files(
        read_table(spark, data_dir, "corpus_files"), read_corpus(spark, data_dir)
    )


FILE_WORD_STATS_SQL = f"""
SELECT file_id, coalesce(any_value(n), 0) AS n_lines, coalesce(sum(count), 0)::BIGINT AS total_words,
       count(word) AS distinct_words, count(*) FILTER (count = 1) AS once_words,
       first(word {sql.REPORT_ORDER}) AS top_word
FROM corpus_files
LEFT JOIN (SELECT file_id, count(*) AS n FROM corpus_lines GROUP BY ALL) USING (file_id)
LEFT JOIN {sql.FILE_COUNTS} USING (file_id)
GROUP BY file_id"""


def rank_frequency_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Zipf's law to each folder's word counts to compare how steeply frequency falls with rank."""
    return vocabulary.fit_rank_frequency(
        count_words(read_corpus(spark, data_dir), ["input_dir"]), "input_dir"
    )


RANK_FREQUENCY_FIT_SQL = f"""
SELECT input_dir, count(*) AS distinct_words, if(min(y) < max(y), -regr_slope(y, x), NULL) AS exponent,
       if(min(y) < max(y), exp(regr_intercept(y, x)), NULL) AS top_estimate,
       if(min(y) < max(y), regr_r2(y, x), NULL) AS r_squared
FROM (SELECT input_dir, ln(count) AS y, ln(row_number() OVER (PARTITION BY input_dir {sql.REPORT_ORDER})) AS x
      FROM {sql.FOLDER_COUNTS})
GROUP BY input_dir"""


def vocabulary_size_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit vocabulary size to text length (Heaps' law) and compare each file's actual and predicted vocabulary."""
    return vocabulary.fit_vocabulary_size(
        count_words(read_corpus(spark, data_dir), ["file_id"]), "file_id"
    )


VOCABULARY_SIZE_FIT_SQL = f"""
WITH sizes AS (
  SELECT file_id, sum(count)::BIGINT AS total_words, count(*) AS distinct_words FROM {sql.FILE_COUNTS} GROUP BY ALL),
fit AS (
  SELECT regr_slope(ln(distinct_words), ln(total_words)) AS exponent,
         regr_intercept(ln(distinct_words), ln(total_words)) AS intercept
  FROM sizes HAVING min(total_words) < max(total_words))
SELECT sizes.*, exponent, exp(intercept + exponent * ln(total_words)) AS expected_words,
       distinct_words / expected_words AS richness
FROM sizes LEFT JOIN fit ON true"""
