"""Test near-duplicate detection against a brute-force pairwise comparison."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from lexitally.llm import queries
from lexitally.llm.near_duplicates import (
    Similarity,
    drop_near_duplicates,
    find_near_duplicates,
    linking,
)
from lexitally.llm.near_duplicates.components import connected_components
from lexitally.llm.near_duplicates.hamming_index import HammingIndex
from tests.helpers import assert_rows
from tests.llm.inputs import documents, generate_text


def get_shingles(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )
    return (
        {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}
        if words
        else set()
    )


def cluster_by_brute_force(texts, threshold_pct):
    shingles = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    component_ids = {doc_id: doc_id for doc_id in texts}
    for left_id, right_id in combinations(texts, 2):
        n_shared = len(shingles[left_id] & shingles[right_id])
        if n_shared and 100 * n_shared >= threshold_pct * (
            len(shingles[left_id]) + len(shingles[right_id]) - n_shared
        ):
            min_label, max_label = sorted(
                [component_ids[left_id], component_ids[right_id]]
            )
            component_ids = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in component_ids.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), label, doc_id == label)
        for doc_id, label in component_ids.items()
    ]


def replace_random_words(words, seed, n_edits):
    edit_positions = set(random.Random(seed).sample(range(len(words)), n_edits))
    return " ".join(
        f"e{seed}x{position}" if position in edit_positions else word
        for position, word in enumerate(words)
    )


def test_sample_matches_brute_force(spark, sample_dir, sample_texts):
    expected = cluster_by_brute_force(sample_texts, 85)
    assert not all(is_representative for *_, is_representative in expected)
    assert_rows(queries.near_duplicate_groups(spark, sample_dir), expected)


def test_applies_exact_threshold_and_handles_edge_cases(spark):
    words = generate_text(1, 104)
    long_text_words = generate_text(2, 60_000)
    texts = {
        1: " ".join(words),
        2: "\t".join(words[:89]).upper(),
        3: " ".join(words[16:]),
        4: None,
        5: "",
        6: " \n",
        7: "Two words",
        8: "two\x0bWORDS",
        9: "two words",
        10: "É",
        11: "é",
        12: " ".join(long_text_words),
        -13: replace_random_words(long_text_words, 3, 50),
    }
    expected = cluster_by_brute_force(texts, 85)
    assert [row[2] for row in expected] == [1, 1, 3, 4, 5, 6, 7, 7, 9, 10, 11, -13, -13]
    assert_rows(
        find_near_duplicates(documents(spark, texts.items()), Similarity(85)), expected
    )


def test_large_cluster_stays_connected_across_tiles(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(linking, "TILE_SHINGLES", 3_000)
    base_words = generate_text(4, 150)
    chain_words = generate_text(5, 400)
    cluster_texts = [
        replace_random_words(base_words, seed, 1 + seed % 4) for seed in range(120)
    ]
    chain_texts = [
        " ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)
    ]
    texts = dict(
        zip(random.Random(6).sample(range(10_000), 150), cluster_texts + chain_texts)
    )
    expected = cluster_by_brute_force(texts, 80)
    assert sorted(Counter(row[2] for row in expected).values())[-2] == len(chain_texts)
    assert_rows(find_near_duplicates(documents(spark, texts.items())), expected)


def test_deduplication_preserves_schema_and_rows_with_null_ids(spark):
    text = " ".join(generate_text(7, 50))
    docs_df = documents(
        spark,
        [(2, text), (1, text), (1, text), (None, text), (3, None), (4, f"{text} more")],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert_rows(deduped_df.select("doc_id"), [(1,), (1,), (None,), (3,)])


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0


@pytest.mark.parametrize("index", [HammingIndex(4, 6, 1), HammingIndex(3, 7, 2)])
def test_signatures_within_hamming_radius_share_a_neighbourhood(spark, index):
    rng, rows = random.Random(8), []
    for pair_id in range(60):
        signature = [rng.randrange(1 << 14) for _ in range(index.n_symbols)]
        edit_positions = set(rng.sample(range(index.n_symbols), index.radius))
        rows += [
            (2 * pair_id, signature),
            (
                2 * pair_id + 1,
                [s + (i in edit_positions) for i, s in enumerate(signature)],
            ),
        ]
    pivots = defaultdict(set)
    for row in index.neighbourhoods(
        spark.createDataFrame(rows, "doc_id long, signature array<short>")
    ).collect():
        pivots[row.doc_id].add(row["pivot"])
    assert all(pivots[2 * pair_id] & pivots[2 * pair_id + 1] for pair_id in range(60))


def test_long_path_with_random_node_ids_forms_one_component(spark):
    nodes = random.Random(9).sample(range(1, 1_000), 200)
    edges_df = spark.createDataFrame(
        [*zip(nodes, nodes[1:]), (5_000, 5_001), (7_000, 7_000)], "one long, other long"
    )
    expected = [(node, min(nodes)) for node in nodes if node != min(nodes)] + [
        (5_001, 5_000)
    ]
    assert_rows(connected_components(edges_df), expected)
