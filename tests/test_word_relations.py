"""Tests for spelling variants, word PageRank and frequent phrases against brute-force references."""

import string
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from lexitally.operators import sequences as operators
from lexitally.operators.word_graph import rank_words
from lexitally.queries import sequences
from lexitally.sources.tables import read_table
from tests.helpers import (
    assert_rows,
    corpus_counts,
    rank_counts,
    session_settings,
    table,
    words,
)


def generate_single_edit_variants(word):
    splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    letters = ["", *string.ascii_lowercase]
    return {
        left + letter + right[skip:]
        for left, right in splits
        for letter in letters
        for skip in (0, 1)
    } - {word}


def test_fold_spelling_variants(spark, data_dir):
    counts = corpus_counts(data_dir)
    eligible = {word for word in counts if 5 <= len(word) <= 30 and word.isalpha()}
    paths = {}
    for word, count in rank_counts(counts):
        variants = (
            generate_single_edit_variants(word) & eligible if word in eligible else ()
        )
        neighbours = rank_counts({variant: counts[variant] for variant in variants})
        has_parent = neighbours and neighbours[0][1] >= 2 * count
        paths[word] = [*paths[neighbours[0][0]], word] if has_parent else [word]
    root_counts = Counter()
    for word, path in paths.items():
        root_counts[path[0]] += counts[word]
    expected = [
        (word, counts[word], path[0], len(path) - 1, root_counts[path[0]])
        for word, path in paths.items()
    ]
    assert_rows(sequences.fold_spelling_variants(spark, data_dir), expected)


def test_spelling_variants_resolve_transitively_to_root(spark, awkward_dir):
    result = {
        row.word: (row.root, row.hops)
        for row in sequences.fold_spelling_variants(spark, awkward_dir).collect()
    }
    assert result["sstatom"] == ("station", 3)
    assert result["stations"] == ("stations", 0)
    assert result["stat1on"] == ("stat1on", 0)


def test_word_graph_rank(spark, data_dir):
    graph = defaultdict(Counter)
    for line in table(data_dir, "corpus_lines"):
        for left, right in pairwise(words(line["value"])):
            if left != right:
                graph[left][right] += 1
                graph[right][left] += 1
    weighted_degrees = {word: neighbours.total() for word, neighbours in graph.items()}
    scores = {word: 1 / len(graph) for word in graph}
    for _ in range(20):
        contribs = {
            word: score / weighted_degrees[word] for word, score in scores.items()
        }
        scores = {
            word: 0.15 / len(graph)
            + 0.85
            * sum(contribs[source] * weight for source, weight in neighbours.items())
            for word, neighbours in graph.items()
        }
    expected = [
        (word, len(graph[word]), weighted_degrees[word], score)
        for word, score in scores.items()
    ]
    assert_rows(sequences.word_graph_rank(spark, data_dir), expected)


@pytest.mark.parametrize("max_words", [2, 3, 4, 10])
def test_phrase_threshold_scales_with_corpus_size(
    spark, awkward_dir, monkeypatch, max_words
):
    monkeypatch.setattr(operators, "PHRASE_RARITY", 120)
    threshold = -(-corpus_counts(awkward_dir).total() // 120)
    tokenized_lines = [
        words(line["value"]) for line in table(awkward_dir, "corpus_lines")
    ]
    counts = Counter(
        " ".join(tokens[start : start + length])
        for tokens in tokenized_lines
        for length in range(2, max_words + 1)
        for start in range(len(tokens) - length + 1)
    )
    result = operators.frequent_phrases(
        read_table(spark, awkward_dir, "corpus_lines"), max_words=max_words
    )
    assert threshold > 5
    assert_rows(
        result.select("phrase", "count"),
        [item for item in counts.items() if item[1] >= threshold],
    )


def test_shuffled_partial_sums_per_word_are_bounded_regardless_of_degree(
    spark, as_if_large, monkeypatch
):
    vertices = [f"w{i}" for i in range(40)]
    df_class = type(spark.range(0))
    partial_sum_counts = []
    original_group_by = df_class.groupBy

    def record_and_group_by(df, *keys):
        if "target" in df.columns:
            partial_sum_counts.append(
                len(set(df.select("target", F.spark_partition_id()).collect()))
            )
        return original_group_by(df, *keys)

    monkeypatch.setattr(df_class, "groupBy", record_and_group_by)
    edges = spark.createDataFrame(
        [(a, b, 2) for a, b in combinations(vertices, 2)], ["a", "b", "weight"]
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        assert_rows(
            rank_words(edges, iterations=1),
            [(vertex, 39, 78, 1 / 40) for vertex in vertices],
        )
    assert partial_sum_counts == [2 * len(vertices)]
