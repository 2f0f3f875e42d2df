"""Tests for clustering, genre classification and topic modeling."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import Vectors

from lexitally.operators import topic_model
from lexitally.operators.clustering import cluster_files, refine_clusters
from lexitally.operators.genres import GenreModel
from lexitally.operators.topics import (
    build_hashed_features,
    extract_file_topics,
    count_passage_words,
)
from lexitally.queries import models
from lexitally.sources.tables import read_table
from tests.helpers import (
    assert_rows,
    corpus_counts,
    counts_by,
    rank_counts,
    session_settings,
    table,
)

COUNTS_SCHEMA = "file_id BIGINT, word STRING, count BIGINT"


def count_words_by_file(data_dir):
    return defaultdict(Counter, counts_by(data_dir, lambda line: line["file_id"]))


def test_cluster_files_by_words(spark, data_dir):
    features = [word for word, _ in rank_counts(corpus_counts(data_dir))[:500]]
    vectors = {
        file_id: np.array([counts[word] for word in features])
        for file_id, counts in count_words_by_file(data_dir).items()
    }
    points = {
        file_id: np.sqrt(counts / counts.sum())
        for file_id, counts in vectors.items()
        if counts.sum()
    }
    result = models.cluster_files_by_words(spark, data_dir).collect()
    n_clusters = min(6, len({tuple(point) for point in points.values()}))
    assert sorted(row.file_id for row in result) == sorted(points)
    assert {row.cluster for row in result} == set(range(n_clusters))
    centroids = [
        np.mean([points[row.file_id] for row in result if row.cluster == n], axis=0)
        for n in range(n_clusters)
    ]
    n_assigned_to_nearest = 0
    for file_id, feature_words, cluster, distance in result:
        distances = np.linalg.norm(centroids - points[file_id], axis=1)
        assert (feature_words, distance) == (
            vectors[file_id].sum(),
            pytest.approx(distances[cluster], abs=1e-9),
        )
        n_assigned_to_nearest += distance <= distances.min() + 1e-6
    assert n_assigned_to_nearest >= 0.99 * len(result)


@pytest.mark.parametrize("n_kinds", [1, 3])
def test_duplicate_points_share_cluster_when_few_are_distinct(spark, n_kinds):
    counts_df = spark.createDataFrame(
        [(file_id, f"w{file_id % n_kinds}", 1 + file_id) for file_id in range(12)],
        COUNTS_SCHEMA,
    )
    result = cluster_files(counts_df).collect()
    assert len({(row.file_id % n_kinds, row.cluster) for row in result}) == n_kinds
    assert {row.cluster for row in result} == set(range(n_kinds))
    assert {row.distance for row in result} == {0.0}


def test_returns_six_clusters_when_most_files_are_duplicates(spark):
    duplicate_rows = [(file_id, "a", 1) for file_id in range(300)]
    distinct_rows = [
        (-power, word, count)
        for power in range(1, 7)
        for word, count in (("a", 30**power), ("b", 1))
    ]
    result_df = cluster_files(
        spark.createDataFrame(duplicate_rows + distinct_rows, COUNTS_SCHEMA)
    )
    assert_rows(
        result_df.select("cluster").distinct(), [(cluster,) for cluster in range(6)]
    )


def test_refine_clusters_seeds_missing_clusters_and_converges(spark):
    coordinates = [0.0, 0.1, 5.0, 5.1, 20.0, 20.1]
    single_cluster_df = spark.createDataFrame(
        [(x, Vectors.dense([x, 1.0]), 4) for x in coordinates],
        ["place", "features", "cluster"],
    )
    clusters = [
        row.cluster
        for row in refine_clusters(single_cluster_df, 3).orderBy("place").collect()
    ]
    assert clusters[::2] == clusters[1::2] and set(clusters) == {0, 1, 2}


def test_genre_predictions_match_reference_naive_bayes(spark, data_dir):
    counts = count_words_by_file(data_dir)
    files = table(data_dir, "corpus_files")
    training = [
        file
        for file in files
        if file["genre"] is not None
        and file["landed_at"].date() < models.TRAINING_END_DATE
    ]
    priors = Counter(file["genre"] for file in training)
    counts_by_genre = defaultdict(Counter)
    for file in training:
        counts_by_genre[file["genre"]].update(counts[file["file_id"]])
    vocabulary = set().union(*counts_by_genre.values())
    smoothed_totals = {
        genre: genre_counts.total() + len(vocabulary)
        for genre, genre_counts in counts_by_genre.items()
    }

    def predict(word_counts):
        def score(genre):
            known_words = vocabulary.intersection(word_counts)
            log_likelihood = sum(
                word_counts[word]
                * math.log((counts_by_genre[genre][word] + 1) / smoothed_totals[genre])
                for word in known_words
            )
            return math.log(priors[genre]) + log_likelihood

        return max(sorted(priors), key=score, default=None)

    held_out = [
        (file["file_id"], file["genre"]) for file in files if file not in training
    ]
    expected = [
        (file_id, counts[file_id].total(), genre, predict(counts[file_id]))
        for file_id, genre in held_out
    ]
    assert_rows(models.genre_from_word_counts(spark, data_dir), expected)


def test_held_out_genre_accuracy_beats_majority_class_baseline(spark, sample_dir):
    result = (
        models.genre_from_word_counts(spark, sample_dir.replace("sf0.001", "sf0.01"))
        .dropna()
        .collect()
    )
    majority_count = Counter(row.genre for row in result).most_common(1)[0][1]
    assert (
        sum(row.genre == row.predicted_genre for row in result) > 1.5 * majority_count
    )


def test_genre_model_falls_back_to_priors_without_training_words(spark):
    counts_df = spark.createDataFrame([(9, "word", 1)], COUNTS_SCHEMA)
    labels_df = spark.createDataFrame(
        [(1, "b"), (2, "a"), (3, "c"), (4, "c"), (5, "b")],
        "file_id BIGINT, genre STRING",
    )
    assert_rows(
        GenreModel.fit(counts_df, labels_df).predict(
            counts_df, counts_df.select("file_id")
        ),
        [(9, "b")],
    )


def test_genre_model_supports_over_1000_classes(spark):
    labels_df = spark.range(1_001).selectExpr("id AS file_id", "string(id) AS genre")
    counts_df = spark.range(2_002).selectExpr(
        "id AS file_id", "concat('w', id % 1001) AS word", "3L AS count"
    )
    predictions_df = GenreModel.fit(counts_df, labels_df).predict(
        counts_df, spark.range(1_001, 2_002).toDF("file_id")
    )
    assert_rows(predictions_df, [(1_001 + label, str(label)) for label in range(1_001)])


def test_genre_prior_can_outweigh_word_likelihood(spark):
    counts_df = spark.createDataFrame(
        [(0, "rare", 1), (1, "usual", 1), (99, "rare", 1)], COUNTS_SCHEMA
    )
    labels_df = spark.range(10).selectExpr(
        "id AS file_id", "if(id = 0, 'a', 'b') AS genre"
    )
    assert_rows(
        GenreModel.fit(counts_df, labels_df).predict(
            counts_df, spark.range(99, 100).toDF("file_id")
        ),
        [(99, "b")],
    )


def test_every_file_with_words_has_topic_mixture(spark, data_dir):
    vocabulary = corpus_counts(data_dir)
    mixtures = defaultdict(list)
    result = models.corpus_topics(spark, data_dir).collect()
    for row in result:
        mixtures[row.file_id].append(row.weight)
        assert set(row.leading_words.split()) <= vocabulary.keys()
    n_topics = len({(row.topic, row.leading_words) for row in result})
    assert mixtures.keys() == {
        file_id for file_id, counts in count_words_by_file(data_dir).items() if counts
    }
    assert all(
        len(weights) == n_topics
        and min(weights) >= 0
        and sum(weights) == pytest.approx(1)
        for weights in mixtures.values()
    )


@pytest.mark.parametrize("seed", range(3))
def test_recovers_synthetic_topics(spark, seed):
    rng = random.Random(2)
    prefixes = ["sea", "farm", "city"]
    rows = [
        (n, f"{prefixes[n % 3]}{word}", rng.randint(1, 9))
        for n in range(90)
        for word in rng.sample(range(20), 12)
    ]
    counts_df = spark.createDataFrame(
        rows + [(n, "the", 30) for n in range(90)], COUNTS_SCHEMA
    )
    mixtures_df = extract_file_topics(
        counts_df.selectExpr("*", "0 AS passage"), n_topics=3, seed=seed
    )
    dominant_topics = mixtures_df.filter("weight > 0.8").collect()
    assert len(dominant_topics) == 90
    for row in dominant_topics:
        assert all(
            word.startswith(prefixes[row.file_id % 3])
            for word in row.leading_words.split()
        ), row


def test_hashed_features_preserve_total_word_count(spark, sample_dir):
    passages = build_hashed_features(
        count_passage_words(read_table(spark, sample_dir, "corpus_lines")),
        n_features=64,
    ).collect()
    assert (
        sum(row.features.values.sum() for row in passages)
        == corpus_counts(sample_dir).total()
    )
    assert len(passages) > len({row.file_id for row in passages})


def test_file_topics_weight_passages_by_length_and_include_rare_words(spark):
    prefixes = ["sea", "farm"]
    rows = [
        (n, 0, f"{prefixes[n % 2]}{word}", 1 + (n + word) % 5)
        for n in range(200)
        for word in range(20)
    ]
    rows += [(n, 0, f"rare{n}x{word}", 1) for n in range(200) for word in range(25)]
    long_file = [
        (-1, passage, f"{prefixes[passage]}{word}", 15 - 10 * passage)
        for passage in (0, 1)
        for word in range(20)
    ]
    rare_words_file = [(-2, 0, f"rare{n}x0", 1) for n in range(0, 200, 2)]
    counts_df = spark.createDataFrame(
        rows + long_file + rare_words_file, ["file_id", "passage", "word", "count"]
    )
    weights = {
        (row.file_id, row.topic): row.weight
        for row in extract_file_topics(counts_df, n_topics=2).collect()
    }
    sea_topic = max((0, 1), key=lambda topic: weights[0, topic])
    assert weights[-1, sea_topic] == pytest.approx(0.75, abs=0.05)
    assert weights[-2, sea_topic] > 0.8


@pytest.fixture
def bags(spark):
    """Return 40-feature bag-of-words vectors for passages ranging from one word to millions."""
    rng = np.random.default_rng(1)
    counts = [
        rng.multinomial(size, rng.dirichlet([0.3] * 40))
        for size in [1, 2, 5_000_000, *range(10, 400, 13)]
    ]
    vectors = [Vectors.sparse(40, row.nonzero()[0], row[row > 0]) for row in counts]
    return spark.createDataFrame(list(enumerate(vectors)), ["passage", "features"])


def test_expected_topic_counts_preserve_totals_and_restarts_add_no_jobs(spark, bags):
    totals = sum(row.features.toArray() for row in bags.collect())
    sc = spark.sparkContext
    n_jobs = []
    for n_starts in (1, 3):
        sc.setLocalProperty("spark.jobGroup.id", job_group := f"{n_starts} starts")
        try:
            counts = topic_model.expected_topic_counts(
                bags, np.random.default_rng(0).gamma(2, size=(n_starts, 4, 40))
            )
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        assert counts.sum(axis=1) == pytest.approx(
            np.tile(totals, (n_starts, 1)), rel=1e-5
        )
        n_jobs.append(len(sc.statusTracker().getJobIdsForGroup(job_group)))
    assert n_jobs[0] == n_jobs[1] > 0


def test_topic_mixtures_and_log_likelihood_match_mllib(bags):
    model = LDA(
        k=4,
        maxIter=2,
        subsamplingRate=1.0,
        docConcentration=[1.0],
        optimizeDocConcentration=False,
        seed=0,
    )
    model = model.fit(bags)
    topics = model.topicsMatrix().toArray().T
    inferred = sorted(topic_model.infer_topic_mixtures(bags, topics[None]).collect())
    expected = [
        row.topicDistribution.toArray() for row in model.transform(bags).collect()
    ]
    assert np.array([row.mix for row in inferred]) == pytest.approx(
        np.array(expected), abs=2e-3
    )
    elbo = (
        sum(row.bound for row in inferred)
        - topic_model._dirichlet_kl_divergence(topics, 1 / 4).sum()
    )
    assert elbo == pytest.approx(model.logLikelihood(bags), rel=1e-6)


def test_topics_are_independent_of_partitioning(spark):
    rows = [
        (n, 0, f"w{n % 2}x{word}", 1 + (n + word) % 4)
        for n in range(30)
        for word in range(n % 5, 9)
    ]
    counts_df = spark.createDataFrame(rows, ["file_id", "passage", "word", "count"])
    results = []
    for n_partitions in ("1", "3"):
        with session_settings(spark, {"spark.sql.shuffle.partitions": n_partitions}):
            results.append(
                [
                    row.weight
                    for row in sorted(
                        extract_file_topics(
                            counts_df, n_topics=2, iterations=2
                        ).collect()
                    )
                ]
            )
    assert results[0] == pytest.approx(results[1], abs=1e-4)
