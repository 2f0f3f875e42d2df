"""Extract topics from word counts using latent Dirichlet allocation (LDA).

All word occurrences are used. Feature hashing keeps the model size from growing with the vocabulary, and files are
split into passages so that no task has to hold an entire large file.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.functions.text import DEFAULT_TOKENIZER, Tokenizer
from lexitally.functions.vectors import sparse_vector
from lexitally.operators.counting import count_words
from lexitally.operators.ordering import top_rows, top_rows_per_group
from lexitally.operators.skew import lookup_join
from lexitally.operators.topic_model import fit_topics, infer_best_topic_mixtures
from lexitally.session import shuffle_partitions
from lexitally.workspace import materialize, store

TOPIC_SCHEMA = "file_id BIGINT, topic INT, weight DOUBLE, leading_words STRING"
PASSAGE_KEY = ["file_id", "passage"]


def count_passage_words(
    lines: DataFrame, passage_lines: int = 100, tokenizer: Tokenizer = DEFAULT_TOKENIZER
) -> DataFrame:
    """Count words per ``file_id`` and ``passage``, a range of ``passage_lines`` consecutive line numbers.

    Few words repeat within a passage, so its lines are cheaper to shuffle than its counts.
    """
    with_passage = lines.withColumn(
        "passage", F.floor((F.col("line_no") - 1) / passage_lines)
    )
    partitioned = with_passage.repartition(
        shuffle_partitions(lines.sparkSession), *PASSAGE_KEY
    )
    return count_words(partitioned, PASSAGE_KEY, tokenizer=tokenizer)


def extract_file_topics(
    counts: DataFrame,
    *,
    n_topics: int = 8,
    n_features: int = 1 << 15,
    n_leading_words: int = 10,
    iterations: int = 10,
    n_starts: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return ``weight`` and ``leading_words`` per file and topic, given the output of ``count_passage_words``.

    A file's weights are the length-weighted average over its passages and sum to 1. A poor random initialization can
    permanently merge two topics, so ``n_starts`` models are trained and the best-fitting one is used.
    """
    counts = store(counts)
    if counts.isEmpty():
        return counts.sparkSession.createDataFrame([], TOPIC_SCHEMA)
    passages = store(build_hashed_features(counts, n_features))
    mixtures = infer_best_topic_mixtures(
        passages,
        fit_topics(passages, n_topics, iterations, range(seed, seed + n_starts)),
    )
    file_totals = mixtures.groupBy("file_id").agg(
        _sum_counts_by_topic("n_words", n_topics), F.sum("n_words").alias("n_words")
    )
    labels = _label_topics(
        lookup_join(counts, mixtures, PASSAGE_KEY), n_topics, n_leading_words
    )
    return file_totals.select(
        "file_id", "n_words", F.posexplode("by_topic").alias("topic", "words")
    ).select(
        "file_id",
        "topic",
        F.expr("words / n_words AS weight"),
        F.lit(labels)[F.col("topic")].alias("leading_words"),
    )


def build_hashed_features(counts: DataFrame, n_features: int) -> DataFrame:
    """Return each passage's hashed term-frequency vector, ``features``, and its sum, ``n_words``.

    Only non-empty hash buckets become features, because the prior on empty ones would favour the largest topic.
    """
    hashed = counts.withColumn("hash", F.pmod(F.xxhash64("word"), F.lit(n_features)))
    feature_index = materialize(
        top_rows(hashed.select("hash").distinct(), ["hash"], n_features)
    )
    entries = F.sort_array(
        F.collect_list(F.struct((F.col("position") - 1).alias("index"), "count"))
    )
    return (
        hashed.join(F.broadcast(feature_index), "hash")
        .repartition(shuffle_partitions(counts.sparkSession), *PASSAGE_KEY)
        .groupBy(*PASSAGE_KEY, "position")
        .agg(F.sum("count").alias("count"))
        .groupBy(*PASSAGE_KEY)
        .agg(F.sum("count").alias("n_words"), entries.alias("bag"))
        .withColumn(
            "features",
            sparse_vector(
                feature_index.count(), F.col("bag.index"), F.col("bag.count")
            ),
        )
        .drop("bag")
    )


def _sum_counts_by_topic(count_col: str, n_topics: int) -> Column:
    """Build an aggregate that sums ``count_col`` per topic, weighted by each row's ``mix``."""
    return F.array(
        *[F.sum(F.col(count_col) * F.col("mix")[topic]) for topic in range(n_topics)]
    ).alias("by_topic")


def _label_topics(
    counts_with_mixtures: DataFrame, n_topics: int, n_words: int
) -> list[str]:
    """Label each topic with its most overrepresented words, ranked by signed Poisson deviance."""
    aggregates = _sum_counts_by_topic("count", n_topics), F.sum("count").alias("all")
    word_totals = materialize(counts_with_mixtures.groupBy("word").agg(*aggregates))
    topic_counts = word_totals.select(
        "word", "all", F.posexplode("by_topic").alias("topic", "own")
    )
    topic_shares = topic_counts.groupBy("topic").agg(
        (F.sum("own") / F.sum("all")).alias("share")
    )
    observed = F.col("own")
    expected = F.col("all") * F.col("share")
    deviance = F.signum(observed - expected) * (
        observed * F.log(observed / expected) - observed + expected
    )
    scored = topic_counts.join(F.broadcast(topic_shares), "topic").withColumn(
        "distinction", F.round(deviance, 6)
    )
    top_words = top_rows_per_group(
        scored, ["topic"], [F.desc("distinction"), "word"], n_words
    )
    ranked = sorted(top_words.select("topic", "position", "word").collect())
    return [
        " ".join(row.word for row in ranked if row.topic == topic)
        for topic in range(n_topics)
    ]
