"""Test winnowing-based contamination detection against a brute-force n-gram lookup."""

import hashlib
import random
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from lexitally.llm import queries
from lexitally.llm.contamination import drop_contaminated, find_contamination
from tests.helpers import assert_rows
from tests.llm.inputs import collect_by_id, documents, generate_text

ITEMS_SCHEMA = "item_id long, text string"


def reference_tokenize(text):
    lowercased = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def brute_force_contamination(texts, items):
    """Return the word count, matched word positions and matched benchmark item IDs for each document."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        if words := reference_tokenize(text):
            for start in range(max(1, len(words) - 9)):
                ngram_index[words[start : start + 10]].add(item_id)
    lengths = {len(ngram) for ngram in ngram_index}
    results = {}
    for doc_id, text in texts.items():
        words = reference_tokenize(text)
        hit_positions = set()
        item_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in ngram_index:
                    hit_positions.update(range(start, start + length))
                    item_ids |= ngram_index[words[start : start + length]]
        results[doc_id] = len(words), hit_positions, item_ids - {None}
    return results


def assert_matches_brute_force(spark, texts, items):
    rows_by_id = collect_by_id(
        find_contamination(
            documents(spark, texts.items()), documents(spark, items, ITEMS_SCHEMA)
        )
    )
    assert rows_by_id.keys() == texts.keys()
    for doc_id, (n_words, hit_positions, item_ids) in brute_force_contamination(
        texts, items
    ).items():
        row = rows_by_id[doc_id]
        assert (row.n_words, row.n_hit, row.contaminated) == (
            n_words,
            len(hit_positions),
            bool(hit_positions),
        )
        assert row.item_ids == sorted(item_ids)
        assert [
            position for start, end in row.passages for position in range(start, end)
        ] == sorted(hit_positions)


def test_sample_matches_brute_force(spark, sample_dir, sample_texts):
    items = [
        (row["item_id"], row["text"])
        for row in pq.read_table(f"{sample_dir}/benchmark.parquet").to_pylist()
    ]
    expected = []
    for doc_id, (n_words, hit_positions, item_ids) in brute_force_contamination(
        sample_texts, items
    ).items():
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                n_words,
                len(hit_positions),
                len(item_ids),
                digest,
                bool(hit_positions),
            )
        )
    assert any(row[-1] for row in expected)
    assert_rows(queries.benchmark_contamination(spark, sample_dir), expected)


@pytest.mark.parametrize("large", [False, True])
def test_handles_hash_ties_and_varied_item_lengths(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    rng = random.Random(1)
    texts = {
        doc_id: " ".join(rng.choices(["a", "B", "é"], k=3 * doc_id))
        for doc_id in range(80)
    }
    items = [
        (item_id, "-".join(rng.choices(["A", "b", "é"], k=4 + item_id % 20)))
        for item_id in range(60)
    ]
    assert_matches_brute_force(spark, texts, items)


def test_handles_nulls_short_items_and_match_at_end_of_long_text(spark):
    passage = generate_text(2, 14)
    items = [
        (1, " ".join(passage)),
        (1, " ".join(passage)),
        (2, "Lone"),
        (None, "no id"),
        (3, None),
        (4, "?!"),
    ]
    texts = {
        1: None,
        2: "",
        3: " ".join(generate_text(3, 50_000) + passage[2:12]),
        4: " ".join(passage[:9]),
        5: "lone",
        6: "It has NO_ID, alone.",
    }
    assert_matches_brute_force(spark, texts, items)


def test_drop_contaminated_filters_by_row_text_not_doc_id(spark):
    docs_df = documents(
        spark,
        [
            (1, "a leak"),
            (1, "clean"),
            (1, "clean"),
            (None, "LEAK"),
            (None, "fine"),
            (2, None),
        ],
    )
    clean_df = drop_contaminated(docs_df, documents(spark, [(1, "leak")], ITEMS_SCHEMA))
    assert clean_df.dtypes == docs_df.dtypes
    assert_rows(
        clean_df.select("doc_id", "text"),
        [(1, "clean"), (1, "clean"), (None, "fine"), (2, None)],
    )


def test_handles_empty_inputs(spark):
    assert_matches_brute_force(spark, {1: "some words"}, [])
    assert_matches_brute_force(spark, {}, [(1, "some words")])
