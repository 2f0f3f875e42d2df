"""Queries that extract keywords by folder, file and week, and measure folder similarity."""

from pyspark.sql import DataFrame, SparkSession

from lexitally.functions.dates import utc_week
from lexitally.operators import keywords
from lexitally.operators.counting import count_words, select_word_list
from lexitally.operators.similarity import compare_groups
from lexitally.queries import sql_parts as sql
from lexitally.sources.tables import read_corpus, read_table


def top_content_words_per_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each folder's 20 most frequent words, excluding stop words."""
    stop_words = select_word_list(read_table(spark, data_dir, "word_lists"), "stop")
    return keywords.top_content_words(
        _folder_counts(spark, data_dir), "input_dir", stop_words
    )


TOP_CONTENT_WORDS_PER_FOLDER_SQL = f"""
SELECT input_dir, (row_number() OVER (PARTITION BY input_dir {sql.REPORT_ORDER}))::INT AS position, word, count, share
FROM (SELECT *, count / sum(count) OVER (PARTITION BY input_dir) AS share FROM {sql.FOLDER_COUNTS})
ANTI JOIN (SELECT trim(lower(word), ' ') AS word FROM word_lists WHERE list_name = 'stop') USING (word)
QUALIFY position <= 20"""


def folder_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each folder's 20 most overrepresented words relative to the rest of the corpus, by log-likelihood."""
    return keywords.overrepresented_words(_folder_counts(spark, data_dir), "input_dir")


FOLDER_KEYWORDS_SQL = f"""
WITH sized AS (
  SELECT *, (sum(count) OVER (PARTITION BY word) - count)::BIGINT AS other_count,
         sum(count) OVER (PARTITION BY input_dir) AS here, sum(count) OVER () - here AS elsewhere
  FROM {sql.FOLDER_COUNTS}),
scored AS (
  SELECT *, (count + other_count) / (here + elsewhere) AS p,
         2 * (count * ln(count / (here * p))
              + CASE WHEN other_count > 0 THEN other_count * ln(other_count / (elsewhere * p)) ELSE 0 END) AS score
  FROM sized WHERE count * elsewhere > other_count * here)
SELECT input_dir, (row_number() OVER (PARTITION BY input_dir ORDER BY score DESC, word))::INT AS position,
       word, count, other_count, score
FROM scored QUALIFY position <= 20"""


def file_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's top five words by TF-IDF."""
    return keywords.characteristic_words(
        count_words(read_corpus(spark, data_dir), ["file_id"])
    )


FILE_KEYWORDS_SQL = f"""
SELECT file_id, (row_number() OVER (PARTITION BY file_id ORDER BY round(score, 9) DESC, word))::INT AS position,
       word, count, n_files, score
FROM (SELECT *, count(*) OVER (PARTITION BY word) AS n_files,
             count * ln(count(DISTINCT file_id) OVER () / n_files) AS score
      FROM {sql.FILE_COUNTS})
QUALIFY position <= 5"""


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top 20 words by week-over-week frequency growth."""
    lines = read_corpus(spark, data_dir).withColumn("week_start", utc_week("landed_at"))
    return keywords.trending_words(count_words(lines, ["week_start"]))


TRENDING_WORDS_SQL = f"""
WITH counts AS (SELECT {sql.LANDED_WEEK} AS week_start, word, count(*) AS count FROM {sql.OCCURRENCES} GROUP BY ALL),
weeks AS (SELECT week_start, sum(count) AS size FROM counts GROUP BY ALL),
compared AS (
  SELECT week_start, word, count, coalesce(before, 0) AS previous_count,
         (count + 1) / (previous_count + 1) AS ratio, ratio * previous_size / size AS growth
  FROM counts JOIN weeks USING (week_start)
  JOIN (SELECT week_start + 7 AS week_start, size AS previous_size FROM weeks) USING (week_start)
  LEFT JOIN (SELECT week_start + 7 AS week_start, word, count AS before FROM counts) USING (week_start, word))
SELECT week_start, (row_number() OVER (PARTITION BY week_start ORDER BY ratio DESC, count DESC, word))::INT AS position,
       word, count, previous_count, growth
FROM compared QUALIFY position <= 20"""


def folder_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of input folders by vocabulary overlap and cosine similarity of word counts."""
    similarities = compare_groups(_folder_counts(spark, data_dir), "input_dir")
    return similarities.withColumnsRenamed({"group_a": "dir_a", "group_b": "dir_b"})


FOLDER_SIMILARITY_SQL = f"""
WITH counts AS {sql.FOLDER_COUNTS},
folders AS (SELECT input_dir, count(*) AS n, sqrt(sum(count * count)) AS norm FROM counts GROUP BY ALL),
shared AS (
  SELECT a.input_dir AS first_dir, b.input_dir AS second_dir, count(*) AS n, sum(a.count * b.count) AS dot
  FROM counts a JOIN counts b USING (word) GROUP BY ALL)
SELECT a.input_dir AS dir_a, b.input_dir AS dir_b, coalesce(shared.n, 0) AS shared_words,
       a.n - shared_words AS only_a, b.n - shared_words AS only_b, coalesce(dot, 0) / (a.norm * b.norm) AS cosine
FROM folders a JOIN folders b ON a.input_dir < b.input_dir
LEFT JOIN shared ON first_dir = a.input_dir AND second_dir = b.input_dir"""


def _folder_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_words(read_corpus(spark, data_dir), ["input_dir"])
