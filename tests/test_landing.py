"""Tests for landing datasets individually and in bulk, and for word counts over the landed data."""

import shutil
from pathlib import Path

import pytest

from lexitally import ReportSettings
from lexitally.plans.batch_report import run_batch_report
from lexitally.plans.folder_reports import run_batch_and_stream_reports
from lexitally.sources import landed, landing
from lexitally.sources.tables import SCHEMAS, read_table
from lexitally.sources.text import read_text_folder
from lexitally.streaming.report import report_stream
from tests.awkward_tables import at
from tests.helpers import assert_rows, list_dir_names, table, write_files


def read_stored_upload(folder, file_id):
    """Return the number of part files containing an upload, along with its full text."""
    part_files = sorted(Path(folder).glob("_landed/*/kind=new/part-*"))
    part_records = [
        [line.split("\t", 1) for line in path.read_bytes().decode().split("\n")[:-1]]
        for path in part_files
    ]
    upload_parts = [
        "".join(f"{text}\n" for tag, text in records if int(tag) == file_id)
        for records in part_records
    ]
    return sum(map(bool, upload_parts)), "".join(upload_parts)


def land(spark, landing_zone, *uploads):
    files = [
        (file_id, "in", name, None, at(file_id), None) for file_id, name, _ in uploads
    ]
    lines = [
        (file_id, 1, "in", at(0), None, value) for file_id, _, value in uploads if value
    ]
    tables = map(
        spark.createDataFrame,
        (files, lines),
        (SCHEMAS["corpus_files"], SCHEMAS["corpus_lines"]),
    )
    return landing.land_uploads(*tables, str(landing_zone))


def test_land_dataset_replaces_only_dataset_with_same_name(
    spark, as_if_large, tmp_path
):
    folder = tmp_path / "in [é] *"

    def land_lines(name, *values):
        landing.land_dataset(
            spark.createDataFrame(enumerate(values), "line_no INT, value STRING"),
            str(folder),
            name,
        )

    write_files(folder, {"a b.txt": "old", "plain.txt": "plain"})
    land_lines("book.txt.gz", "two\r\nlines")
    land_lines("c.txt", "emptied")
    land_lines("a b.txt", "first", None, "\tThird é")
    land_lines("c.txt")
    expected = ["plain", "two", "lines", "first", "", "\tThird é"]
    assert_rows(read_text_folder(spark, str(folder)), [(line,) for line in expected])
    assert list_dir_names(folder) == ["_landed", "a b.txt", "plain.txt"]


def test_land_text_preserves_line_order_across_splits(spark, as_if_large, tmp_path):
    text = "".join(f"line {line_no}\n" for line_no in range(1_000))
    write_files(tmp_path / "source", {"1.txt": "start", "2.txt": text})
    landing.land_text(spark, str(tmp_path / "source"), str(tmp_path / "in"), "book.txt")
    assert read_stored_upload(tmp_path / "in", -1) == (3, f"start\n{text}")


@pytest.mark.parametrize("name", ["../outside.txt", "a/../../b", "", "."])
def test_land_dataset_rejects_path_traversal_and_empty_names(spark, tmp_path, name):
    with pytest.raises(ValueError):
        landing.land_dataset(spark.range(1), str(tmp_path), name)


def test_large_upload_is_stored_in_ordered_part_files(
    spark, as_if_large, awkward_dir, tmp_path
):
    files_df, lines_df = (
        read_table(spark, awkward_dir, name)
        for name in ("corpus_files", "corpus_lines")
    )
    landing.land_uploads(files_df, lines_df, str(tmp_path))
    corpus = table(awkward_dir, "corpus_lines")
    expected_lines = sorted(
        (row["line_no"], row["value"] or "") for row in corpus if row["file_id"] == 1
    )
    n_parts, text = read_stored_upload(tmp_path / "input_dir", 1)
    assert n_parts > 1
    assert text == "".join(f"{value}\n" for _, value in expected_lines)


def test_duplicate_lines_are_written_by_multiple_tasks(spark, as_if_large, tmp_path):
    files_df = spark.createDataFrame(
        [(1, "in", "echo.txt", None, at(0), None)], SCHEMAS["corpus_files"]
    )
    lines_df = spark.range(900, numPartitions=9).selectExpr(
        "1L AS file_id", "1L AS line_no", "'again' AS value"
    )
    landing.land_uploads(files_df, lines_df, str(tmp_path))
    assert read_stored_upload(tmp_path / "in", 1) == (3, "again\n" * 900)


def test_land_uploads_upserts_by_name_and_is_idempotent(spark, tmp_path):
    land(
        spark,
        tmp_path,
        (1, "kept", "one"),
        (2, "revised", "two"),
        (3, "emptied", "three"),
    )
    for _ in range(2):
        uploads_df = land(
            spark, tmp_path, (4, "revised", "zwölf"), (5, "emptied", None)
        )
        summary_df = landing.describe_landed(uploads_df, str(tmp_path))
        assert_rows(
            summary_df, [("in", "revised", 4, 1, 7), ("in", "emptied", 5, 0, 0)]
        )
        assert len(list_dir_names(tmp_path / "in" / "_landed")) == 2
    assert_rows(
        landing.read_landed(spark, str(tmp_path)),
        [("in", "kept", "one"), ("in", "revised", "zwölf")],
    )


def test_batch_read_skips_catalog_until_replacement_is_possible(
    spark, tmp_path, monkeypatch
):
    land(spark, tmp_path, (1, "kept", "one"), (2, "emptied", "two"), (3, "empty", None))
    with monkeypatch.context() as patch:
        patch.setattr(
            landed, "read_catalog", lambda *_: pytest.fail("the catalog was read")
        )
        assert_rows(read_text_folder(spark, str(tmp_path / "in")), [("one",), ("two",)])
    land(spark, tmp_path, (4, "emptied", None))
    assert_rows(read_text_folder(spark, str(tmp_path / "in")), [("one",)])


def test_single_landing_shadows_later_plain_file_with_same_name(spark, tmp_path):
    settings = ReportSettings(
        str(tmp_path / "in"), str(tmp_path / "out"), encrypt=False
    )
    land(spark, tmp_path, (1, "a.txt", "landed"))
    job = report_stream(spark, settings, files_per_batch=None)
    write_files(settings.input_dir, {"a.txt": "hidden", "b.txt": "plain"})
    job.run_once()
    assert (
        Path(settings.report_path).read_text() == "total_words:2\nlanded,1\nplain,1\n"
    )
    assert_rows(read_text_folder(spark, settings.input_dir), [("landed",), ("plain",)])


def test_landing_many_uploads_writes_few_files(spark, tmp_path):
    land(
        spark,
        tmp_path,
        *[(file_id, f"{file_id}.txt", "word") for file_id in range(300)],
    )
    assert len(list(tmp_path.rglob("[!.]*"))) < 15


def test_batch_and_stream_count_landed_data(spark, tmp_path):
    settings = ReportSettings(
        str(tmp_path / "in"), str(tmp_path / "out"), encrypt=False
    )
    report_path = Path(settings.report_path)
    write_files(settings.input_dir, {"plain.txt": "b", "sub/x.txt": "no"})
    land(
        spark,
        tmp_path,
        (1, "a.txt", "a b a"),
        (2, "n" * 250, "long"),
        (3, "z.gz", "z"),
        (4, "_x", "no"),
    )
    run_batch_report(spark, settings)
    assert report_path.read_text() == "total_words:6\na\t2\nb\t2\nlong\t1\nz\t1\n"

    with report_stream(spark, settings).running("100 milliseconds") as query:
        query.processAllAvailable()
        assert report_path.read_text() == "total_words:6\na,2\nb,2\nlong,1\nz,1\n"
        land(spark, tmp_path, (5, "a.txt", "new"), (6, "later.txt", "z"))
        query.processAllAvailable()
        query.processAllAvailable()
    assert report_path.read_text() == "total_words:7\na,2\nb,2\nz,2\nlong,1\n"

    run_batch_report(spark, settings)
    assert report_path.read_text() == "total_words:5\nz\t2\nb\t1\nlong\t1\nnew\t1\n"
    shutil.rmtree(tmp_path / "out" / "_checkpoint_stream")
    report_stream(spark, settings, files_per_batch=None).run_once()
    assert report_path.read_text() == "total_words:5\nz,2\nb,1\nlong,1\nnew,1\n"


def test_completed_folder_stream_closes_state_stores(spark, tmp_path):
    local_dir = Path(
        spark._jvm.org.apache.spark.util.Utils.getLocalDir(spark._jsc.sc().conf())
    )
    manifests_before = set(local_dir.rglob("MANIFEST-*"))
    settings = ReportSettings(str(tmp_path / "zone"), str(tmp_path / "out"))
    result_df = run_batch_and_stream_reports(
        land(spark, settings.input_dir, (1, "a.txt", "a a")), settings
    )
    assert_rows(result_df, [("in", mode, 1, "a", 2, 2) for mode in ("batch", "stream")])
    assert set(local_dir.rglob("MANIFEST-*")) <= manifests_before
