"""Test the batch jobs by checking their output files."""

import gzip
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from lexitally import ReportKey, ReportSettings, Tokenizer
from lexitally.plans import word_index
from lexitally.plans.batch_report import run_batch_report, run_staged_report
from lexitally.plans.configured_reports import (
    read_configured_reports,
    run_configured_reports,
)
from lexitally.plans.quarantine import load_count_lines
from lexitally.plans.word_index import build_word_index, lookup_words
from lexitally.sources import count_files
from lexitally.sources.filesystem import FileStore
from lexitally.sources.reports import Report, publish_reports
from lexitally.sources.tables import SCHEMAS, read_table
from lexitally.sources.text import read_text_folder, write_normalized
from tests.helpers import (
    assert_rows,
    executed_plan,
    list_dir_names,
    rank_counts,
    collect_rows,
    session_settings,
    write_files,
)
from tests.plain_fernet import make_test_key, unseal

INPUT_FILES = {"1.txt": "The cat, the dog.\n\nTHE end", "2.txt": "dog 10 9\r\n"}
EXPECTED_REPORT_ROWS = "the\t3\ndog\t2\n10\t1\n9\t1\ncat\t1\nend\t1\n"

parametrize_report_jobs = pytest.mark.parametrize(
    "run", [run_batch_report, run_staged_report]
)


@pytest.fixture
def settings(tmp_path):
    """Write the input files and return settings whose directory names contain glob and URI special characters."""
    write_files(tmp_path / "in [1]*", INPUT_FILES)
    return ReportSettings(str(tmp_path / "in [1]*"), str(tmp_path / "out {é} 5%+"))


def read_report(settings):
    return Path(settings.report_path).read_bytes().decode()


@parametrize_report_jobs
def test_unencrypted_run_outputs_only_the_report(spark, settings, run):
    run(spark, replace(settings, encrypt=False))
    assert read_report(settings) == f"total_words:9\n{EXPECTED_REPORT_ROWS}"
    assert list_dir_names(settings.output_dir) == ["output.txt"]


@parametrize_report_jobs
def test_total_is_encrypted_by_default_with_persisted_key(spark, settings, run):
    run(spark, settings)
    key_text = Path(settings.stored_key_path).read_text()
    first_output = read_report(settings)
    report = run(spark, settings)
    header, _, rows = read_report(settings).partition("\n")
    assert (unseal(key_text, header.removeprefix("total_words:")), rows) == (
        b"9",
        EXPECTED_REPORT_ROWS,
    )
    assert read_report(settings) != first_output
    assert list_dir_names(settings.output_dir) == ["_fernet.key", "output.txt"]
    assert_rows(
        report.lines(),
        enumerate(f"total_words:9\n{EXPECTED_REPORT_ROWS}".splitlines(), 1),
    )


def test_explicit_key_is_used_and_not_persisted(spark, settings):
    report = run_batch_report(
        spark, replace(settings, key=ReportKey(make_test_key(1)), filename="words.tsv")
    )
    assert list_dir_names(settings.output_dir) == ["words.tsv"]
    assert (
        unseal(
            make_test_key(1),
            Path(report.path).read_text().split()[0].removeprefix("total_words:"),
        )
        == b"9"
    )


@pytest.mark.parametrize(
    ("top_n", "n_rows"), [(1, 1), (3, 3), (99, 6), (0, 6), (-1, 6)]
)
def test_top_n_limits_rows_without_changing_total(spark, settings, top_n, n_rows):
    run_batch_report(spark, replace(settings, top_n=top_n, encrypt=False))
    assert read_report(settings).splitlines() == [
        "total_words:9",
        *EXPECTED_REPORT_ROWS.splitlines()[:n_rows],
    ]


@pytest.mark.parametrize("top_n", [True, 2.0, "2"])
def test_top_n_must_be_an_integer(settings, top_n):
    with pytest.raises(TypeError):
        replace(settings, top_n=top_n)


@parametrize_report_jobs
def test_uses_configured_tokenizer(spark, settings, run):
    run(spark, replace(settings, tokenizer=Tokenizer(False, "A-Z"), encrypt=False))
    assert read_report(settings) == "total_words:2\nT\t1\nTHE\t1\n"


@parametrize_report_jobs
@pytest.mark.parametrize("folder", ["missing", "bare"])
def test_missing_or_empty_input_writes_zero_total_header(
    spark, settings, tmp_path, run, folder
):
    (tmp_path / "bare").mkdir()
    report = run(
        spark, replace(settings, input_dir=str(tmp_path / folder), encrypt=False)
    )
    assert read_report(settings) == "total_words:0\n"
    assert report.rows().isEmpty()


@parametrize_report_jobs
def test_failed_job_preserves_previous_report_and_leaves_no_temp_files(
    spark, settings, run
):
    write_files(settings.output_dir, {"output.txt": "earlier"})
    # Synthetic input, deliberately corrupted to make the job fail.
    write_files(settings.input_dir, {"broken.txt.gz": "this is not gzip"})
    with pytest.raises((Py4JJavaError, PySparkException)):
        run(spark, replace(settings, encrypt=False))
    assert read_report(settings) == "earlier"
    assert list_dir_names(settings.output_dir) == ["output.txt"]


@pytest.mark.parametrize("can_concat", [True, False])
@pytest.mark.parametrize("row_format", ["tsv", "csv"])
def test_report_preserves_order_across_part_files_and_splits(
    spark, as_if_large, tmp_path, monkeypatch, can_concat, row_format
):
    monkeypatch.setattr(
        FileStore, "_can_concat", staticmethod(lambda fs, part: can_concat)
    )
    edge_case_counts = {"a,b": 3, '"': 2, 'x\\"': 1, "total_words:": 5}
    counts = Counter(
        {f"w{index}": index % 7 for index in range(900)} | edge_case_counts
    )
    report = Report(
        spark, str(tmp_path / "report.txt"), ReportKey(make_test_key(1)), row_format
    )
    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": "70"}):
        report.publish(spark.createDataFrame(counts.items(), ["word", "count"]))
    assert_rows(
        report.rows(),
        [
            (index, *row, counts.total())
            for index, row in enumerate(rank_counts(counts), 1)
        ],
    )


def test_headerless_report_reads_all_lines_as_rows(spark, tmp_path):
    write_files(tmp_path, {"report.txt": "a\t2\nb\t1\n"})
    assert_rows(
        Report(spark, str(tmp_path / "report.txt"), None).rows(),
        [(1, "a", 2, None), (2, "b", 1, None)],
    )


@pytest.mark.parametrize(("written_with", "read_with"), [(1, 2), (1, None), (None, 1)])
def test_read_fails_on_key_mismatch(spark, tmp_path, written_with, read_with):
    def make_report(seed):
        return Report(
            spark, str(tmp_path / "report.txt"), seed and ReportKey(make_test_key(seed))
        )

    make_report(written_with).publish(
        spark.createDataFrame([("a", 1)], ["word", "count"])
    )
    with pytest.raises(PySparkException, match="needs another key"):
        make_report(read_with).lines().collect()


def test_reads_report_with_hidden_filename(spark, tmp_path):
    write_files(tmp_path, {"_report.txt": "total_words:2\na\t2\n"})
    assert_rows(
        Report(spark, str(tmp_path / "_report.txt"), None).rows(), [(1, "a", 2, 2)]
    )


def test_multi_report_read_preserves_per_report_positions_and_totals(
    spark, as_if_large, tmp_path
):
    texts = {
        "a b+é%20[*]/r.txt": "total_words:900\n"
        + "".join(f"w{index}\t1\n" for index in range(900)),
        "day=1/deep/r.txt": "no\t2\nheader\n",
        "wordless/r.txt": "total_words:0\n",
        "empty/r.txt": "",
        "_hidden.txt": "total_words:2\na\t2\n",
    }
    write_files(tmp_path, texts)
    reports = {name: Report(spark, str(tmp_path / name), None) for name in texts}
    expected = [
        (name, *row)
        for name, report in reports.items()
        for row in report.rows().collect()
    ]
    assert len(expected) == 903
    assert_rows(Report.rows(*reports.values(), name=list(reports)), expected)
    report = reports["empty/r.txt"]
    for other in (report, replace(reports["wordless/r.txt"], row_format="csv")):
        with pytest.raises(ValueError):
            report.rows(other)


def test_previously_read_rows_are_unchanged_after_republishing(spark, tmp_path):
    report = Report(spark, str(tmp_path / "report.txt"), None)
    report.publish(spark.createDataFrame([("old", 1)], ["word", "count"]))
    snapshot_df = report.rows()
    report.publish(spark.createDataFrame([("newer", 22)], ["word", "count"]))
    assert_rows(snapshot_df, [(1, "old", 1, 1)])
    assert report.total() == 22


def test_report_does_not_overwrite_directory(spark, settings):
    write_files(settings.report_path, {"precious.txt": "kept"})
    with pytest.raises(IsADirectoryError):
        run_batch_report(spark, settings)
    assert list_dir_names(settings.report_path) == ["precious.txt"]


def test_publish_reports_requires_key_for_encryption(spark, tmp_path):
    reports_df = spark.createDataFrame(
        [(1, "a.txt", 0, True)], ["id", "path", "top_n", "encrypt"]
    )
    counts_df = spark.createDataFrame([(1, "a", 1)], ["id", "word", "count"])
    with pytest.raises(ValueError, match="need a key"):
        publish_reports(counts_df, reports_df, "id", str(tmp_path), None)


def test_writes_one_report_per_config_and_returns_rejected_configs(
    spark, awkward_dir, tmp_path
):
    path_traversal_df = spark.createDataFrame(
        [(8, None, "../1/output_dir", *[None] * 5)], SCHEMAS["job_configs"]
    )
    configs_df = read_table(spark, awkward_dir, "job_configs").union(path_traversal_df)
    rejected = run_configured_reports(
        configs_df, read_table(spark, awkward_dir, "corpus_lines"), str(tmp_path)
    )
    files = {
        str(path.relative_to(tmp_path))
        for path in tmp_path.rglob("*")
        if path.is_file()
    }
    assert rejected.keys() == {7, 8}
    assert files == {
        "_fernet.key",
        "2/deep/er/top 3.txt",
        *[f"{n}/output_dir/output.txt" for n in (1, 3, 4, 5, -6)],
    }


def test_reports_with_hidden_or_misleading_names_round_trip(spark, tmp_path):
    paths = [
        (None, None),
        ("_out", None),
        (None, ".r.txt"),
        (None, "r.gz"),
        ("a=1", "r._COPYING_"),
        ("[é] +%", "a:b"),
    ]
    rows = [
        (config_id, None, *path_parts, None, None, None, False)
        for config_id, path_parts in enumerate(paths)
    ]
    configs_df = spark.createDataFrame(rows, SCHEMAS["job_configs"])
    lines_df = spark.createDataFrame([("input_dir", "a a")], ["input_dir", "value"])
    assert run_configured_reports(configs_df, lines_df, str(tmp_path)) == {}
    expected = [
        (row[0], *line, False)
        for row in rows
        for line in [(1, "total_words:2"), (2, "a\t2")]
    ]
    assert_rows(read_configured_reports(configs_df, str(tmp_path), None), expected)


def test_csv_round_trip_preserves_token_with_leading_bom(spark, tmp_path):
    count_files.write_counts_csv(
        spark.createDataFrame([("\ufeffThe", 2), ("#", 1)], ["word", "count"]),
        str(tmp_path),
    )
    assert_rows(
        count_files.read_counts_csv(spark, str(tmp_path)),
        [(1, "\ufeffThe", 2), (2, "#", 1)],
    )


@pytest.mark.parametrize("subfolder", ["old", "year=2024"])
def test_read_text_folder_skips_hidden_incomplete_and_nested_files(
    spark, tmp_path, subfolder
):
    skipped = ["_x", "_x=1", "_metadata", ".x", "x._COPYING_", f"{subfolder}/x.txt"]
    write_files(tmp_path, {"a[1].txt": "one\r\n\r\ntwo", "b": " three \n", "empty": ""})
    write_files(tmp_path, dict.fromkeys(skipped, "no\n"))
    (tmp_path / "c.txt.gz").write_bytes(gzip.compress("fünf\n".encode()))
    assert_rows(
        read_text_folder(spark, str(tmp_path)),
        [("one",), ("",), ("two",), (" three ",), ("fünf",)],
    )


def test_missing_directory_raises_unless_missing_ok(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_text_folder(spark, str(tmp_path / "missing"))
    assert read_text_folder(spark, str(tmp_path / "missing"), missing_ok=True).isEmpty()


def test_exports_overwrite_existing_output(spark, tmp_path):
    text_dir, tsv_dir, csv_dir = (
        str(tmp_path / name) for name in ("text", "tsv", "csv")
    )
    for folder, word in [("old", "Stale"), ("new", "A,  b!?")]:
        counts_df = spark.createDataFrame(
            [(folder, word, 2)], ["folder", "word", "count"]
        )
        write_normalized(counts_df.withColumnRenamed("word", "value"), text_dir)
        count_files.write_counts_tsv(counts_df, tsv_dir, ["folder"])
        count_files.write_counts_csv(counts_df, csv_dir)
    assert_rows(read_text_folder(spark, text_dir), [("a   b ",)])
    assert_rows(
        count_files.read_counts_tsv(spark, tsv_dir, ["folder"]), [("new", "A,  b!?", 2)]
    )
    assert_rows(read_text_folder(spark, csv_dir), [('"A,  b!?",2',)])


def test_invalid_count_lines_are_quarantined_with_location_and_reason(spark, tmp_path):
    lines_df = spark.createDataFrame(
        [(1, 0, 1, "A b\t+5"), (1, 0, 2, "c\t1.5 "), (2, 3, 1, None)],
        SCHEMAS["count_lines"],
    )
    load_count_lines(lines_df, str(tmp_path / "good"), str(tmp_path / "bad"))
    assert_rows(spark.read.parquet(str(tmp_path / "good")), [(1, 0, 1, "A b", 5)])
    expected = [(1, 0, 2, "c\t1.5 ", "not_integer"), (2, 3, 1, None, "empty")]
    assert_rows(spark.read.parquet(str(tmp_path / "bad")), expected)


def test_word_index_is_overwritten_and_lookups_use_predicate_pushdown(
    spark, sample_dir, awkward_dir, tmp_path
):
    for data_dir in (sample_dir, awkward_dir):
        build_word_index(
            read_table(spark, data_dir, "corpus_lines"), str(tmp_path / "index")
        )
    matches_df = lookup_words(spark, str(tmp_path / "index"), ["solitary", "tru"])
    assert_rows(matches_df, [("solitary", 19, 1, 1, 1)])
    assert "PushedFilters: [In(word" in executed_plan(matches_df)


@pytest.mark.parametrize("n_files", [400, 800])
def test_word_index_partitions_scale_with_input_and_stay_sorted(
    spark, tmp_path, monkeypatch, n_files
):
    monkeypatch.setattr(word_index, "TEXT_BYTES_PER_TASK", 500, raising=False)
    build_word_index(
        spark.range(n_files).selectExpr("id file_id", "1L line_no", "'b a b' value"),
        str(tmp_path),
    )
    parts = [
        collect_rows(pq.read_table(part)) for part in sorted(tmp_path.glob("part-*"))
    ]
    assert len(parts) == n_files / 100 and max(map(len, parts)) < 400
    expected = [
        (word, file_id, count, 1, n_files)
        for word, count in (("a", 1), ("b", 2))
        for file_id in range(n_files)
    ]
    assert [row for part in parts for row in part] == expected


@pytest.mark.parametrize(("long_id", "short_id"), [(1, None), (None, 1)])
def test_word_index_handles_edge_case_rows_in_long_and_short_files(
    spark, as_if_large, tmp_path, long_id, short_id
):
    edge_cases = [(7, "A b"), (7, "A b"), (None, "c"), (1, None), (2, ""), (3, "?")]
    lines = [(file_id, *line) for file_id in (long_id, short_id) for line in edge_cases]
    lines += [(long_id, 5, "a " * 50), (2, 1, None)]
    index_df = build_word_index(
        spark.createDataFrame(lines, "file_id LONG, line_no LONG, value STRING"),
        str(tmp_path),
    )
    common_rows = [
        (word, file_id, *stats)
        for file_id in (long_id, short_id)
        for word, *stats in (("b", 2, 7), ("c", 1, None))
    ]
    assert_rows(
        index_df,
        [
            (*row, 2)
            for row in (("a", long_id, 52, 5), ("a", short_id, 2, 7), *common_rows)
        ],
    )


def test_file_store_deletes_only_directories_it_created(spark, tmp_path):
    store = FileStore(spark)
    owned_dir = store.new_folder(str(tmp_path), "own")
    other_dir = FileStore(spark).new_folder(str(tmp_path), "foreign")
    for path in (owned_dir, other_dir, str(tmp_path)):
        store.discard(path)
    assert list_dir_names(tmp_path) == [Path(other_dir).name]
