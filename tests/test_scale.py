"""Scalability tests for physical plans and data skew handling."""

import re
from collections import Counter
from itertools import accumulate
from types import SimpleNamespace
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from lexitally import workspace
from lexitally.operators import ordering, sequences, skew
from lexitally.operators.counting import count_words
from lexitally.operators.sketches import estimate_top_words
from lexitally.operators.uploads import join_upload_lines
from lexitally.queries.catalog import all_queries
from lexitally.sources import tables
from tests import awkward_tables
from tests.helpers import assert_rows, executed_plan, collect_rows, session_settings

ONE_SCAN_QUERIES = {
    "word_count": {"text"},
    "top_n_words": {"text"},
    "total_words": {"text"},
    "case_sensitive_word_count": {"text"},
    "tokenizer_settings_comparison": {"text"},
    "stripped_word_count": {"value"},
    "discarded_characters": {"value"},
    "frequency_spectrum": {"value"},
    "word_totals_rollup": {"input_dir", "landed_at", "value"},
    "vocabulary_growth": {"landed_at", "value"},
    "file_word_stats": {"file_id", "value"},
    "top_content_words_per_folder": {"input_dir", "value"},
    "folder_keywords": {"input_dir", "value"},
    "trending_words": {"landed_at", "value"},
    "approx_vocabulary_size": {"input_dir", "value"},
    "approx_line_length_quantiles": {"input_dir", "value"},
    "approx_top_words": {"input_dir", "value"},
    "sort_counts": {"text"},
    "ranked_vocabulary": {"value"},
    "rank_frequency_fit": {"input_dir", "value"},
    "vocabulary_size_fit": {"file_id", "value"},
    "file_keywords": {"file_id", "value"},
    "folder_similarity": {"input_dir", "value"},
    "fold_spelling_variants": {"value"},
    "genre_from_word_counts": {"file_id", "value"},
}
# These queries repartition a small aggregated table across all tasks before its rows fan out.
POST_AGGREGATION_SHUFFLE_KEYS = {
    "rank_frequency_fit": ["input_dir"],
    "fold_spelling_variants": ["word"],
}


@pytest.fixture
def materialized_plans(spark, monkeypatch):
    """Capture the plans of checkpointed DataFrames, which are truncated from the query's final plan."""
    plans, dataframe_cls = [], type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def record_plan_and_checkpoint(df):
        plans.append(executed_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", record_plan_and_checkpoint)
    return plans


@pytest.fixture
def large_tables(spark):
    """Disable automatic broadcast joins to simulate query planning for large tables."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which key 0 has half of the rows and line numbers have gaps."""
    return spark.range(600).select(
        F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 20).alias("key"),
        (F.col("id") * 3 / 2).cast("long").alias("line_no"),
        (F.col("id") % 11).alias("amount"),
    )


@pytest.mark.parametrize(
    ("name", "columns"), ONE_SCAN_QUERIES.items(), ids=ONE_SCAN_QUERIES
)
def test_query_scans_text_once_with_column_pruning_and_no_python_udfs(
    spark, sample_dir, large_tables, materialized_plans, name, columns
):
    plan = "\n".join(
        [executed_plan(all_queries()[name](spark, sample_dir)), *materialized_plans]
    )
    scans = [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]
    assert [scan for scan in scans if scan & {"text", "value"}] == [columns]
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)
    repartition_keys = re.findall(r"Exchange \w+\((\w+).*REPARTITION", plan)
    assert repartition_keys == POST_AGGREGATION_SHUFFLE_KEYS.get(
        name, []
    ) and plan.count("REPARTITION") == len(repartition_keys)


def test_count_words_shuffles_once_with_partial_aggregation_and_filter_pushdown(
    spark, sample_dir, large_tables
):
    plan = executed_plan(
        count_words(
            tables.read_corpus(spark, sample_dir).where("input_dir = 'library'")
        )
    )
    assert plan.count("Exchange") == 1 and plan.index("Exchange") < plan.index(
        "partial_count"
    )
    assert plan.count("regexp_extract_all") == 1
    assert "EqualTo(input_dir,library)" in plan


def test_word_pairs_do_not_shuffle_raw_text(
    spark, sample_dir, large_tables, materialized_plans
):
    plan = "\n".join(
        [
            executed_plan(all_queries()["word_pair_counts"](spark, sample_dir)),
            *materialized_plans,
        ]
    )
    assert not re.search(r"(Exchange|keys=\[).*value#|SortMergeJoin", plan)


def test_word_pairs_from_unique_lines_are_shuffled_once(spark, large_tables):
    text_expr = "array_join(transform(sequence(0, 50), place -> concat(id, 'w', place)), ' ') AS value"
    lines_df = spark.range(100).selectExpr("0L AS file_id", "id AS line_no", text_expr)
    records_written, _ = count_shuffle_records(
        spark, lambda: sequences.count_word_pairs(lines_df).collect()
    )
    assert 5_099 <= records_written < 6_000


def test_word_pairs_handle_duplicate_wordless_and_unnumbered_lines(spark, as_if_large):
    line_counts = {
        (1, 1, "a b"): 3,
        (1, 2, None): 2,
        (1, 3, "?"): 1,
        (1, 4, "a"): 2,
        (1, 5, "b a b"): 1,
        (1, 64, "c"): 4,
    }
    line_counts |= {
        (1, 99, "a"): 1,
        (None, None, "a b"): 2,
        (None, 1, "x"): 1,
        (2, 1, ""): 1,
    }
    lines_df = spark.createDataFrame(
        Counter(line_counts).elements(), "file_id LONG, line_no LONG, value STRING"
    )
    expected = [
        ("a", "b", 4),
        ("b", "a", 2),
        ("b", "c", 1),
        ("c", "a", 1),
        ("b", "x", 1),
    ]
    assert_rows(sequences.count_word_pairs(lines_df), expected)


def test_with_lift_shuffles_only_pairs_with_rare_words(
    spark, large_tables, monkeypatch
):
    counts = [
        (f"a{first}", f"b{second}", 100) for first in range(60) for second in range(60)
    ]
    counts += [
        pair
        for n in range(50)
        for pair in ((f"r{n}", "b1", 1), ("a1", f"r{n}", 2), (f"r{n}", f"r{n}", 3))
    ]
    pairs_df = spark.createDataFrame(
        [*counts, (None, "b1", 1), ("a1", None, 9_000)], [*sequences.PAIR, "count"]
    )
    expected = sequences.with_lift(pairs_df).collect()
    actual = []
    monkeypatch.setattr(sequences, "COMMON_WORD_RARITY", 1_000, raising=False)
    with session_settings(spark, {skew.BROADCAST_LIMIT_SETTING: "4000"}):
        records_written, _ = count_shuffle_records(
            spark, lambda: actual.extend(sequences.with_lift(pairs_df).collect())
        )
    assert Counter(actual) == Counter(expected) and records_written < len(counts) / 2


def count_shuffle_records(spark, action):
    """Run an action and return its shuffle write and read record counts, summed over all stages."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = [
        sc._jsc.sc().statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
    ]
    return sum(stage.shuffleWriteRecords() for stage in stages), sum(
        stage.shuffleReadRecords() for stage in stages
    )


def test_folder_reports_are_read_in_one_scan_per_mode(
    spark, tmp_path, materialized_plans
):
    landed_at = awkward_tables.at(0)
    uploads = {
        1: ("in", "a.txt"),
        2: ("other/é", "a.txt"),
        3: ("wordless", "a.txt"),
        4: ("hidden", "_a.txt"),
    }
    lines = [
        (1, 1, 'a,"b'),
        (1, 1, 'a,"b'),
        (1, 2, None),
        (1, 3, "c"),
        (2, 1, "d"),
        (3, 1, ""),
        (4, 1, "no"),
    ]
    data = {
        "corpus_files": [
            (file_id, *path_parts, None, landed_at, None)
            for file_id, path_parts in uploads.items()
        ],
        "corpus_lines": [
            (file_id, line_no, uploads[file_id][0], landed_at, None, text)
            for file_id, line_no, text in lines
        ],
    }
    result_df = all_queries()["land_batch_and_stream"](
        spark, awkward_tables.write(tmp_path, data)
    )
    expected = [
        ("in", 1, 'a,"b', 2, 3),
        ("in", 2, "c", 1, 3),
        ("other/é", 1, "d", 1, 1),
    ]
    assert_rows(
        result_df,
        [
            (folder, mode, *row)
            for folder, *row in expected
            for mode in ("batch", "stream")
        ],
    )
    assert sum("file_block_start" in plan for plan in materialized_plans) == 2
    assert "FileScan" not in executed_plan(result_df)


def test_estimate_top_words_handles_uniform_tail_without_grouping_by_word(spark):
    lines_df = spark.range(30_000).selectExpr(
        "'logs' AS folder", "concat('get ok id', id) AS value"
    )
    top_words_df = estimate_top_words(lines_df, "folder")
    plan = executed_plan(top_words_df)
    rows = sorted(collect_rows(top_words_df))
    assert plan.count("Range (") == 1 and not re.search(r"keys=\[[^]]*word#", plan)
    assert [row[2] for row in rows[:2]] == ["get", "ok"] and len(
        {row[2] for row in rows}
    ) == 20
    assert all(
        abs(estimate - (30_000 if position <= 2 else 1)) <= 90
        for _, position, _, estimate, _ in rows
    )


def test_repartitioning_is_opt_in_and_distributes_duplicate_rows(spark, tmp_path):
    duplicate_data = {
        "corpus_lines": [(1, 1, "in", awkward_tables.at(0), None, "again")] * 6_000
    }
    assert "Exchange" not in executed_plan(
        tables.read_corpus(spark, awkward_tables.write(tmp_path, duplicate_data))
    )
    with session_settings(spark, {tables.REPARTITION_SETTING: "3"}):
        lines_df = tables.read_corpus(spark, str(tmp_path))
    partition_sizes = Counter(collect_rows(lines_df.select(F.spark_partition_id())))
    assert partition_sizes.total() == 6_000 and max(partition_sizes.values()) < 3_000


def test_top_words_avoid_global_sort(spark, sample_dir, large_tables):
    plan = executed_plan(all_queries()["top_n_words"](spark, sample_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_top_rows_per_group_applies_limit_before_shuffle(skewed):
    plan = executed_plan(
        ordering.top_rows_per_group(skewed, ["key"], ["amount", "line_no"], 3)
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize("stretch", [1, 3, 10**15])
def test_with_previous_spans_chunks_with_sparse_line_numbers(
    as_if_large, skewed, stretch
):
    df = skewed.withColumn("line_no", F.col("line_no") * stretch)
    expected = []
    for key in {row[0] for row in collect_rows(df)}:
        group = sorted(row for row in collect_rows(df) if row[0] == key)
        expected += [
            (*row, prev_amount)
            for row, prev_amount in zip(
                group, [None, *[amount for *_, amount in group]]
            )
        ]
    assert_rows(
        ordering.with_previous(df, ["key"], "line_no", F.col("amount"), "before"),
        expected,
    )


def test_large_top_n_avoids_single_partition(as_if_large, skewed):
    top_df = ordering.top_rows(skewed, ["line_no"], 500)
    expected = sorted(collect_rows(skewed), key=lambda row: row[1])[:500]
    assert_rows(top_df, [(*row, position) for position, row in enumerate(expected, 1)])
    assert_hot_key_is_distributed(top_df)
    assert top_df.dtypes == ordering.top_rows(skewed, ["line_no"], 1).dtypes


def test_positions_and_running_sums_span_range_partitions(as_if_large, skewed):
    expected = []
    for key in {row[0] for row in collect_rows(skewed)}:
        group = sorted(
            (row for row in collect_rows(skewed) if row[0] == key),
            key=lambda row: (row[2], row[1]),
        )
        sums = accumulate(amount for *_, amount in group)
        expected += [
            (*row, position, running_sum)
            for position, (row, running_sum) in enumerate(zip(group, sums), 1)
        ]
    sorted_df = ordering.sort_into_partitions(skewed, ["key", "amount", "line_no"])
    result_df = ordering.with_running_sums(
        sorted_df,
        ["key"],
        ["task", "amount"],
        position=F.lit(1),
        so_far=F.col("amount"),
    )
    assert_rows(result_df.select(*skewed.columns, "position", "so_far"), expected)
    assert_rows(
        ordering.with_positions(skewed, ["key"], ["amount", "line_no"]),
        [row[:-1] for row in expected],
    )
    assert_hot_key_is_distributed(sorted_df)


def test_group_sums_are_correct_when_hot_key_spans_partitions(as_if_large, skewed):
    df = skewed.withColumn("key", F.nullif("key", F.lit(1)))
    totals = Counter()
    for key, _, amount in collect_rows(df):
        totals[key] += amount
    result_df = skew.with_group_sums(df, ["key"], total=F.col("amount"))
    assert_rows(result_df, [(*row, totals[row[0]]) for row in collect_rows(df)])
    assert_hot_key_is_distributed(result_df)


@pytest.mark.parametrize("first_listed_key", [0, 1])
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_large_lookup_join_matches_standard_join(
    spark, as_if_large, skewed, how, first_listed_key
):
    lookup_df = spark.range(first_listed_key, 8).select(
        F.col("id").alias("key"), (-F.col("id")).alias("label")
    )
    assert not skew.fits_broadcast(lookup_df)
    joined_df = skew.lookup_join(skewed, lookup_df, ["key"], how)
    assert_rows(joined_df, collect_rows(skewed.join(lookup_df, "key", how)))
    assert "SortMergeJoin" in executed_plan(joined_df)
    if not joined_df.where("key = 0").isEmpty():
        assert_hot_key_is_distributed(joined_df)


def test_only_keys_larger_than_half_a_partition_are_salted(skewed):
    salted_df = skew.with_salt(skewed, ["key"], skew.find_hot_keys(skewed, ["key"]))
    assert_rows(
        salted_df.where(F.col(skew.SALT) > 0).select("key", skew.SALT).distinct(),
        [(0, 1), (0, 2), (0, 3)],
    )


def test_join_with_large_uploads_table_scans_text_once(
    spark, sample_dir, as_if_large, materialized_plans
):
    lines_df, files_df = (
        tables.read_table(spark, sample_dir, name)
        for name in ("corpus_lines", "corpus_files")
    )
    joined_df = join_upload_lines(
        lines_df.select("file_id", "value"), files_df.select("file_id", "file_name")
    )
    plan = "\n".join([executed_plan(joined_df), *materialized_plans])
    assert (
        "SortMergeJoin" in plan
        and len(re.findall(r"ReadSchema: struct<.*value", plan)) == 1
    )


def assert_hot_key_is_distributed(df):
    partition_sizes = Counter(
        partition
        for key, partition in collect_rows(df.select("key", F.spark_partition_id()))
        if key == 0
    )
    assert len(partition_sizes) > 1


def test_broadcast_limit_is_measured_in_bytes_not_rows(spark):
    with session_settings(spark, {skew.BROADCAST_LIMIT_SETTING: "10000"}):
        assert skew.fits_broadcast(spark.range(100))
        assert not skew.fits_broadcast(spark.range(1_000))
        assert not skew.fits_broadcast(
            spark.range(2).select(F.struct(F.repeat(F.lit("x"), 9_000)).alias("wide"))
        )
        assert not skew.fits_broadcast(
            spark.range(2).select(F.array_repeat("id", 900).alias("long"))
        )


def test_work_folder_is_created_under_session_checkpoint_dir(spark):
    assert workspace.create_work_folder(spark, "probe").startswith(
        f"file:{spark.conf.get('spark.checkpoint.dir')}/"
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    fake_sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(sparkContext=fake_sc, conf={}))
