"""Tests for idempotent upserts and failure recovery in stored tables."""

from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lexitally.plans.count_maintenance import merge_day
from lexitally.sources.stored_tables import WORD_COUNT_SCHEMA, open_word_counts
from lexitally.sources.tables import read_table
from tests.helpers import assert_rows, counts_by

parametrize_max_deltas = pytest.mark.parametrize("max_deltas", [0, 2])


def counts(spark, **word_counts):
    return spark.createDataFrame(word_counts.items(), WORD_COUNT_SCHEMA)


@parametrize_max_deltas
def test_upsert_inserts_updates_and_deletes_words(spark, tmp_path, max_deltas):
    table = open_word_counts(spark, str(tmp_path), max_deltas=max_deltas)
    assert table.read().isEmpty()
    table.upsert(counts(spark, same=1, more=2, gone=3), "first")
    table.upsert(counts(spark, more=5, gone=-3, new=4), "second")
    assert_rows(table.read(), [("same", 1), ("more", 7), ("new", 4)])


@parametrize_max_deltas
def test_upsert_is_idempotent_across_restarts(spark, tmp_path, max_deltas):
    change_ids = ["day/1", "day 2", "..", "", "5"]
    applied = [
        open_word_counts(spark, str(tmp_path), max_deltas=max_deltas).upsert(
            counts(spark, a=1), change_id
        )
        for change_id in change_ids + change_ids[::-1]
    ]
    assert applied == [True] * 5 + [False] * 5
    assert_rows(open_word_counts(spark, str(tmp_path)).read(), [("a", 5)])


@parametrize_max_deltas
def test_interleaved_batch_and_named_upserts_are_idempotent_without_marker_files(
    spark, tmp_path, max_deltas
):
    table = open_word_counts(spark, str(tmp_path), max_deltas=max_deltas)
    for batch_id in (0, 0, 1, 1, 2):
        table.upsert_batch(counts(spark, a=1), batch_id, "stream")
        table.upsert(counts(spark, b=1), "correction")
    assert_rows(table.read(), [("a", 3), ("b", 1)])
    assert not (tmp_path / "_applied").exists()


def test_new_stream_rebuilds_table_and_stale_stream_is_rejected(spark, tmp_path):
    table = open_word_counts(spark, str(tmp_path))
    table.upsert_batch(counts(spark, old=1), 0, "first stream")
    for change_id in ("correction", "another"):
        table.upsert(counts(spark, fix=1), change_id)
    table.upsert_batch(counts(spark, new=1), 0, "second stream")
    assert table.upsert(counts(spark, fix=1), "correction")
    for batch_id, stream_id in [(1, "first stream"), (2, "second stream")]:
        with pytest.raises(ValueError, match="clear its checkpoint"):
            table.upsert_batch(counts(spark, lost=1), batch_id, stream_id)
    assert_rows(table.read(), [("new", 1), ("fix", 1)])


@parametrize_max_deltas
def test_failed_upsert_leaves_table_unchanged_and_can_be_retried(
    spark, tmp_path, max_deltas
):
    table = open_word_counts(spark, str(tmp_path), max_deltas=max_deltas)
    table.upsert(counts(spark, a=1), "first")
    with pytest.raises((Py4JJavaError, PySparkException)):
        table.upsert(
            counts(spark, a=1).filter(F.raise_error("lost").isNull()), "second"
        )
    assert_rows(table.read(), [("a", 1)])
    assert table.upsert(counts(spark, a=2), "second")
    assert_rows(table.read(), [("a", 3)])


def test_merge_day_is_order_independent_and_idempotent(spark, awkward_dir, tmp_path):
    lines = read_table(spark, awkward_dir, "corpus_lines")
    table = open_word_counts(spark, str(tmp_path))
    daily_counts = counts_by(awkward_dir, lambda line: line["landed_at"].date())
    sunday = date(2024, 1, 7)
    monday = date(2024, 1, 8)
    assert [merge_day(table, lines, day) for day in (monday, sunday, monday)] == [
        True,
        True,
        False,
    ]
    assert_rows(table.read(), (daily_counts[sunday] + daily_counts[monday]).items())


def test_data_without_manifest_is_ignored(spark, tmp_path):
    table = open_word_counts(spark, str(tmp_path))
    table.upsert(counts(spark, a=1), "first")
    counts(spark, stray=9).write.parquet(str(tmp_path / "v000000000002-ffff"))
    table.upsert(counts(spark, b=1), "second")
    assert_rows(table.read(), [("a", 1), ("b", 1)])


def test_upsert_writes_only_changed_words(spark, tmp_path):
    table = open_word_counts(spark, str(tmp_path))
    table.upsert(counts(spark, a=1, b=1), "first")
    table.upsert(counts(spark, b=2), "second")
    assert_rows(spark.read.parquet(str(max(tmp_path.glob("v*")))), [("b", 2)])


def test_cleanup_retains_previous_version_and_versions_from_earlier_runs(
    spark, tmp_path
):
    open_word_counts(spark, str(tmp_path)).upsert(
        counts(spark, a=1), "of an earlier run"
    )
    table = open_word_counts(spark, str(tmp_path), max_deltas=0)
    for change_index in range(4):
        previous_df = table.read()
        table.upsert(counts(spark, a=1), str(change_index))
        assert_rows(previous_df, [("a", change_index + 1)])
    assert sorted(int(path.name[1:13]) for path in tmp_path.glob("v*")) == [1, 4, 5]
    assert table.obsolete_folders() == [
        str(path) for path in sorted(tmp_path.glob("v*"))[:2]
    ]
