"""Test exact deduplication against reference SQL and manually computed results."""

import duckdb
from pyspark.sql import functions as F

from lexitally.llm import exact_duplicates, queries
from lexitally.llm.exact_duplicates import drop_exact_duplicates, find_exact_duplicates
from tests.helpers import assert_rows
from tests.llm.inputs import documents

LONG_TEXT = "Long text é " * 100_000
INPUT_ROWS = [
    (1, "Same É"),
    (7, "sAME É"),
    (7, "sAME É"),
    (None, "same É"),
    (2, "same é"),
    (3, None),
    (4, ""),
    (5, LONG_TEXT),
    (6, LONG_TEXT.replace("L", "l")),
    (8, LONG_TEXT + "."),
    (None, "no id"),
]
EXPECTED_GROUPS = [
    (1, 7, 4, False),
    (7, 7, 4, True),
    (7, 7, 4, False),
    (None, 7, 4, False),
    (2, 2, 1, True),
    (3, 4, 2, False),
    (4, 4, 2, True),
    (5, 6, 2, False),
    (6, 6, 2, True),
    (8, 8, 1, True),
    (None, None, 1, True),
]


def test_sample_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
        expected = conn.execute(queries.EXACT_DUPLICATE_GROUPS_SQL).fetchall()
    assert_rows(queries.exact_duplicate_groups(spark, sample_dir), expected)


def test_handles_nulls_duplicates_and_long_texts(spark):
    assert_rows(
        find_exact_duplicates(documents(spark, INPUT_ROWS)).drop("text_sha256"),
        EXPECTED_GROUPS,
    )


def test_hash_collisions_do_not_merge_groups(spark, monkeypatch):
    monkeypatch.setattr(
        exact_duplicates, "content_digest", lambda content: F.lit("same")
    )
    docs_df = documents(spark, INPUT_ROWS)
    assert_rows(find_exact_duplicates(docs_df).drop("text_sha256"), EXPECTED_GROUPS)
    assert_rows(
        drop_exact_duplicates(docs_df).select("doc_id"),
        [(row[0],) for row in EXPECTED_GROUPS if row[3]],
    )


def test_hot_key_keeps_one_row_across_salts(spark):
    rows = [
        (doc_id, "hot" if doc_id % 2 else f"text {doc_id}") for doc_id in range(600)
    ]
    expected = [
        (n, 599, 300, n == 599) if n % 2 else (n, n, 1, True) for n in range(600)
    ]
    assert_rows(
        find_exact_duplicates(documents(spark, rows)).drop("text_sha256"), expected
    )


def test_deduplication_leaves_retained_rows_unchanged(spark):
    docs_df = documents(spark, INPUT_ROWS)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert_rows(
        deduped_df.select("doc_id", "text"),
        [row for row, group in zip(INPUT_ROWS, EXPECTED_GROUPS) if group[3]],
    )


def test_empty_input_returns_no_groups(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0
