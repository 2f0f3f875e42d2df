"""Test the forward algorithm against brute-force segmentation and check accuracy on held-out documents."""

import math

import numpy as np
import pyarrow as pa
import pytest

from lexitally.llm import queries
from lexitally.llm.language_id import fit_language_model
from lexitally.llm.language_id.lattice import Lattice, PieceTrie
from lexitally.llm.tables import read_input, read_ranks
from tests.helpers import assert_rows
from tests.llm.inputs import collect_by_id, documents

SCHEMA = "doc_id long, text string, lang string"
TRAINING_ROWS = [
    (1, "the weather is nice and the children are playing with their friends", "en"),
    (2, "das Wetter ist schön und die Kinder spielen mit ihren Freunden", "de"),
    (3, "ceci n'a pas d'étiquette", None),
    (4, None, "fr"),
    (None, "1234", "es"),
]


def generate_segmentations(data, pieces):
    if not data:
        yield []
    for piece_id, piece in enumerate(pieces):
        if data.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in generate_segmentations(data[len(piece) :], pieces)
            )


def test_lattice_sums_over_all_segmentations():
    trie = PieceTrie([b" a", b"ab", b"aba", b"ba", b" abab", "é".encode()])
    probabilities = np.random.default_rng(1).dirichlet(np.ones(len(trie.pieces))) ** 0.1
    words = ["b", "ababab", "aéba", "abab"]
    word_counts = np.array([1, 2, 3, 4])
    likelihoods = []
    expected_counts = np.zeros(len(trie.pieces))
    for word, count in zip(words, word_counts):
        paths = list(generate_segmentations(f" {word}".encode(), trie.pieces))
        weights = [math.prod(probabilities[path]) for path in paths]
        likelihoods.append(sum(weights))
        for path, weight in zip(paths, weights):
            np.add.at(expected_counts, path, count * weight / sum(weights))
    lattice = Lattice(trie, pa.array(words))
    assert lattice.log_likelihoods(np.log(probabilities)) == pytest.approx(
        np.log(likelihoods)
    )
    assert lattice.expected_counts(np.log(probabilities), word_counts) == pytest.approx(
        expected_counts
    )


def test_held_out_accuracy_meets_threshold(spark, sample_dir):
    labels = collect_by_id(
        read_input(spark, sample_dir, "documents").select("doc_id", "lang")
    )
    predictions = collect_by_id(queries.language_predictions(spark, sample_dir))
    is_correct = [
        row.lang_pred == labels[doc_id].lang
        for doc_id, row in predictions.items()
        if row.held_out
    ]
    assert predictions.keys() == labels.keys() and all(
        0 <= row.score <= 1 for row in predictions.values()
    )
    assert len(is_correct) > 40 and np.mean(is_correct) >= 0.95


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    # IDs 2 and 4 are held out because their checksums leave a remainder of 1.
    rows = [
        (1, "one", "en"),
        (2, "deux", "fr"),
        (4, "quatre", "fr"),
        (7, "seven", "en"),
    ]
    spark.createDataFrame(rows, SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [
        (1, False, "en", 1.0),
        (2, True, "en", 1.0),
        (4, True, "en", 1.0),
        (7, False, "en", 1.0),
    ]
    assert_rows(queries.language_predictions(spark, str(tmp_path)), expected)


def test_handles_edge_cases_and_does_not_truncate_long_text(spark, rank_file):
    model = fit_language_model(
        documents(spark, TRAINING_ROWS, SCHEMA), read_ranks(rank_file)
    )
    assert model.languages == ["de", "en"]
    cases = [
        (1, None, "und"),
        (2, "", "und"),
        (3, "12 + ́!", "und"),
        (4, "THE CHILDREN", "en"),
        (4, "THE CHILDREN", "en"),
        (None, "schön", "de"),
        (5, "the weather " * 20_000 + "die Kinder spielen " * 60_000, "de"),
        (6, "weather" * 30_000, "en"),
    ]
    docs_df = documents(spark, [case[:2] for case in cases])
    assert_rows(
        model.predict(docs_df).drop("score"),
        [(doc_id, lang) for doc_id, _, lang in cases],
    )
    identified_df = model.drop_unidentified(docs_df)
    assert identified_df.dtypes == docs_df.dtypes
    assert_rows(
        identified_df.select("doc_id"),
        [(doc_id,) for doc_id, _, lang in cases if lang != "und"],
    )


def test_language_ties_are_broken_alphabetically(spark):
    model = fit_language_model(
        documents(spark, [(1, "same", "b"), (2, "same", "a")], SCHEMA), [b"sa"]
    )
    assert_rows(model.predict(documents(spark, [(1, "same")])), [(1, "a", 0.5)])


def test_predicts_undetermined_without_training_data(spark):
    model = fit_language_model(documents(spark, [], SCHEMA), [])
    assert_rows(model.predict(documents(spark, [(1, "words")])), [(1, "und", 0.0)])
    assert model.predict(documents(spark, [])).count() == 0
