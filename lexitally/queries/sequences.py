"""Word relationship queries: co-occurrence, n-grams and spelling variants."""

from pyspark.sql import DataFrame, SparkSession

from lexitally.operators import sequences, spelling, word_graph
from lexitally.operators.counting import count_words
from lexitally.queries import sql_parts as sql
from lexitally.sources.tables import read_corpus


def word_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bigrams, including those that span line breaks, and compute their lift."""
    return sequences.with_lift(sequences.count_word_pairs(read_corpus(spark, data_dir)))


WORD_PAIR_COUNTS_SQL = f"""
WITH words AS (
  SELECT file_id, line_no, generate_subscripts(words, 1) AS place, unnest(words) AS word
  FROM (SELECT DISTINCT file_id, line_no, {sql.WORDS} AS words FROM corpus_lines)),
pairs AS (
  SELECT first_word, second_word, count(*) AS count
  FROM (SELECT word AS first_word, lead(word) OVER (PARTITION BY file_id ORDER BY line_no, place) AS second_word
        FROM words)
  WHERE second_word IS NOT NULL GROUP BY ALL)
SELECT *, count * sum(count) OVER ()
          / (sum(count) OVER (PARTITION BY first_word) * sum(count) OVER (PARTITION BY second_word)) AS lift
FROM pairs"""


def frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return n-grams of two to eight words that occur at least five times and at least once per 100,000 words."""
    return sequences.frequent_phrases(read_corpus(spark, data_dir))


FREQUENT_PHRASES_SQL = f"""
WITH words AS (
  SELECT line, generate_subscripts(words, 1) AS place, unnest(words) AS word
  FROM (SELECT row_number() OVER () AS line, {sql.WORDS} AS words FROM corpus_lines)),
runs AS (
  SELECT list(word) OVER (PARTITION BY line ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS run FROM words),
frequent AS (
  SELECT array_to_string(run[:n_words], ' ') AS phrase, n_words::INT AS n_words, count(*) AS count
  FROM (SELECT run, unnest(range(2, len(run) + 1)) AS n_words FROM runs)
  GROUP BY ALL HAVING count(*) >= greatest(5, ceil((SELECT count(*) FROM words) / 100000))),
extended AS (
  SELECT unnest([regexp_replace(phrase, ' [^ ]+$', ''), regexp_replace(phrase, '^[^ ]+ ', '')]) FROM frequent)
SELECT *, phrase NOT IN (FROM extended) AS maximal FROM frequent"""


def fold_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word to a frequent root word reachable by single-character edits, with the group's total count."""
    return spelling.group_spelling_variants(count_words(read_corpus(spark, data_dir)))


def word_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score words by centrality in the co-occurrence graph, as an alternative to ranking by count."""
    return word_graph.rank_words(
        word_graph.build_cooccurrence_edges(read_corpus(spark, data_dir))
    )
