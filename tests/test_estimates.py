"""Test that approximate queries stay within their error bounds, even when cardinality exceeds sketch capacity."""

import math
import random
from collections import Counter, defaultdict

import pytest

from lexitally.operators import sketches
from lexitally.queries import estimates, streams
from lexitally.sources.tables import read_table
from tests import awkward_tables
from tests.helpers import (
    assert_rows,
    corpus_counts,
    counts_by,
    collect_rows,
    table,
    words,
)


@pytest.fixture(scope="module")
def wide_dir(tmp_path_factory):
    """Write a synthetic corpus: one input directory with a long tail of rare words, and one with only unique words."""
    rng = random.Random(1)
    lines = []
    for line_no in range(3_000):
        landed_at = awkward_tables.at(line_no % 12)
        skewed = " ".join(f"w{int(math.exp(rng.uniform(0, 14)))}" for _ in range(100))
        uniform = " ".join(f"u{line_no}x{index}" for index in range(20))
        lines.append((1, line_no, "skewed", landed_at, None, f"whale {skewed}"))
        lines.append((2, line_no, "flat", landed_at, None, uniform))
    return awkward_tables.write(
        tmp_path_factory.mktemp("wide"),
        {**awkward_tables.build_tables(), "corpus_lines": lines},
    )


@pytest.fixture(params=["sample_dir", "awkward_dir", "wide_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def approx_cardinality(exact_count):
    return pytest.approx(exact_count, rel=0.05, abs=2 if exact_count else 0)


def count_words_by_dir(data_dir):
    return counts_by(data_dir, lambda line: line["input_dir"])


def test_approx_vocabulary_size(spark, data_dir):
    result = {
        row[0]: row[1:]
        for row in collect_rows(estimates.approx_vocabulary_size(spark, data_dir))
    }
    assert result == {
        input_dir: (counts.total(), approx_cardinality(len(counts)))
        for input_dir, counts in count_words_by_dir(data_dir).items()
    }


def test_vocabulary_estimate_is_unaffected_by_duplicates_and_repartitioning(
    spark, wide_dir
):
    def estimate_cardinality(df):
        return sketches.estimate_vocabulary(
            sketches.vocabulary_sketches(df, "input_dir")
        ).drop("total_words")

    lines_df = read_table(spark, wide_dir, "corpus_lines")
    assert_rows(
        estimate_cardinality(lines_df.union(lines_df).repartition(5)),
        collect_rows(estimate_cardinality(lines_df)),
    )


def test_approx_rolling_vocabulary(spark, data_dir):
    counts_by_day = counts_by(data_dir, lambda line: line["landed_at"].date())

    def get_expected_size(last_day, window_days):
        return approx_cardinality(
            len(
                set().union(
                    *[
                        counts
                        for day, counts in counts_by_day.items()
                        if 0 <= (last_day - day).days < window_days
                    ]
                )
            )
        )

    result = {
        row[0]: row[1:]
        for row in collect_rows(estimates.approx_rolling_vocabulary(spark, data_dir))
    }
    assert result == {
        day: (get_expected_size(day, 7), get_expected_size(day, math.inf))
        for day in counts_by_day
    }


def test_approx_top_words(spark, data_dir):
    result = sorted(estimates.approx_top_words(spark, data_dir).collect())
    for input_dir, counts in count_words_by_dir(data_dir).items():
        rows, total = [
            row for row in result if row.input_dir == input_dir
        ], counts.total()
        top_words = {row.word for row in rows}
        assert len(top_words) == min(20, len(counts)) and top_words <= counts.keys()
        assert [row.position for row in rows] == list(range(1, len(top_words) + 1))
        assert rows == sorted(rows, key=lambda row: (-row.estimate, row.word))
        max_omitted_count = max(
            (count for word, count in counts.items() if word not in top_words),
            default=0,
        )
        for row in rows:
            assert row.total_words == total
            assert abs(row.estimate - counts[row.word]) <= total / 1000
            assert max_omitted_count - counts[row.word] <= total / 500


def test_approx_word_lookup(spark, data_dir):
    counts = corpus_counts(data_dir)
    query_words = {
        (row["word"] or "").lower().strip(" ") for row in table(data_dir, "word_lists")
    } - {""}
    result = estimates.approx_word_lookup(spark, data_dir).collect()
    assert sorted(row.word for row in result) == sorted(query_words)
    assert_count_min_bounds(result, counts)


def test_count_min_sketch_stays_within_bounds_for_full_vocabulary(spark, wide_dir):
    counts = corpus_counts(wide_dir)
    sketch_df = sketches.count_min_summary(read_table(spark, wide_dir, "corpus_lines"))
    query_words_df = spark.createDataFrame([(word,) for word in counts], "word STRING")
    assert sketch_df.count() <= sketches.COUNT_MIN_ROWS * sketches.COUNT_MIN_WIDTH
    assert_count_min_bounds(
        sketches.estimate_word_counts(sketch_df, query_words_df).collect(), counts
    )


def assert_count_min_bounds(result, counts):
    total = counts.total()
    errors = [row.estimate - counts[row.word] for row in result]
    assert {row.total_words for row in result} == {total}
    assert 0 <= min(errors) and max(errors) <= math.ceil(total / 1000)
    assert sum(error <= math.ceil(total / 10_000) for error in errors) >= 0.95 * len(
        errors
    )


def test_stream_heavy_hitters(spark, data_dir):
    counts = corpus_counts(data_dir)
    total = counts.total()
    result = streams.stream_heavy_hitters(spark, data_dir).collect()
    assert {row.word for row in result} >= {
        word for word, count in counts.items() if count > total / 1000
    }
    assert len({row.word for row in result}) == len(result)
    for word, estimate, total_words in result:
        assert total_words == total
        assert counts[word] >= total / 2000 >= abs(estimate - counts[word])


def test_sampled_word_count(spark, data_dir):
    counts = corpus_counts(data_dir)
    result = {
        row.word: row for row in estimates.sampled_word_count(spark, data_dir).collect()
    }
    for word, sample_count, estimate in result.values():
        assert 1 <= sample_count <= counts[word] and estimate == 10 * sample_count
    line_counts_by_word = defaultdict(list)
    for line_counts in counts_by(
        data_dir, lambda line: (line["file_id"], line["line_no"])
    ).values():
        for word, count in line_counts.items():
            line_counts_by_word[word].append(count)
    within_tolerance = Counter(
        abs((result[word].estimate if word in result else 0) - counts[word])
        <= 15 * math.hypot(*occurrences)
        for word, occurrences in line_counts_by_word.items()
        if len(occurrences) >= 100
    )
    assert within_tolerance[False] <= 0.01 * within_tolerance.total()


def test_sampling_depends_on_seed_but_not_partitioning(spark, wide_dir):
    lines_df = read_table(spark, wide_dir, "corpus_lines")
    sample = collect_rows(sketches.sample_word_counts(lines_df, seed=3))
    assert_rows(sketches.sample_word_counts(lines_df.repartition(7), seed=3), sample)
    assert set(collect_rows(sketches.sample_word_counts(lines_df, seed=4))) != set(
        sample
    )
    total_words = sum(
        len(words(line["value"])) for line in table(wide_dir, "corpus_lines")
    )
    assert sum(estimate for *_, estimate in sample) == pytest.approx(
        total_words, rel=0.2
    )
