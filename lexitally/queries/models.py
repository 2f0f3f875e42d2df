"""Queries that train models on per-file word counts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.dates import utc_day
from lexitally.operators.clustering import cluster_files
from lexitally.operators.counting import count_words, tokenize
from lexitally.operators.genres import GenreModel
from lexitally.operators.topics import extract_file_topics, count_passage_words
from lexitally.sources.tables import read_corpus, read_table
from lexitally.workspace import materialize

TRAINING_END_DATE = date(2024, 1, 26)


def cluster_files_by_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the files into six clusters, using the corpus's 500 most frequent words as features."""
    return cluster_files(
        tokenize(read_corpus(spark, data_dir), ["file_id"]).withColumn(
            "count", F.lit(1)
        )
    )


def corpus_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's topic distribution, one row per file and topic, with the topic's top words."""
    return extract_file_topics(count_passage_words(read_corpus(spark, data_dir)))


def genre_from_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on labelled files that landed before ``TRAINING_END_DATE`` and predict the genre of the rest."""
    files = read_table(spark, data_dir, "corpus_files")
    is_training = F.col("genre").isNotNull() & (
        utc_day("landed_at") < TRAINING_END_DATE
    )
    counts = materialize(count_words(read_corpus(spark, data_dir), ["file_id"]))
    predictions = GenreModel.fit(counts, files.filter(is_training)).predict(
        counts, files.filter(~is_training)
    )
    file_totals = counts.groupBy("file_id").agg(F.sum("count").alias("size"))
    return predictions.join(file_totals, "file_id", "left").select(
        "file_id", F.zeroifnull("size").alias("total_words"), "genre", "predicted_genre"
    )
