"""Tests for streaming jobs across micro-batches, restarts and replays."""

import os
import shutil
import signal
import threading
import time
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from lexitally import ReportSettings, Tokenizer
from lexitally.operators.counting import select_word_list
from lexitally.sources.reports import Report
from lexitally.sources.tables import SCHEMAS, read_table
from lexitally.streaming import backlog, counts, ingest, monitoring
from lexitally.streaming.jobs import watch_table_folder
from lexitally.streaming.replay import Split, prepare_deliveries
from lexitally.streaming.report import published_report, report_stream
from lexitally.streaming.stored_report import backfill, stored_report_stream
from tests.awkward_tables import at
from tests.helpers import assert_rows, list_dir_names, collect_rows, write_files

DAY_SECONDS = 86_400


@pytest.fixture
def settings(tmp_path):
    return ReportSettings(str(tmp_path / "in"), str(tmp_path / "out"), encrypt=False)


def write_input_file(settings, name, text, days_ago=0):
    staging_path = Path(settings.input_dir, "_draft")
    write_files(settings.input_dir, {staging_path.name: text})
    os.utime(staging_path, (time.time() - days_ago * DAY_SECONDS,) * 2)
    staging_path.rename(staging_path.with_name(name))


def read_report(settings):
    return Path(settings.report_path).read_text()


def delete_last_commit(checkpoint_dir):
    """Delete the latest commit and return its batch ID, simulating a crash between write and commit."""
    last_commit = max(
        Path(checkpoint_dir, "commits").glob("[0-9]*"), key=lambda path: int(path.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
    return int(last_commit.name)


def test_processes_one_file_per_batch_oldest_first_and_publishes_after_each(
    spark, settings, monkeypatch
):
    reports, original_publish = [], Report.publish

    def publish_and_record(report, *args):
        original_publish(report, *args)
        reports.append(read_report(settings))

    monkeypatch.setattr(Report, "publish", publish_and_record)
    write_input_file(settings, "1.txt", "b c", days_ago=1)
    write_input_file(settings, "2.txt", "a b a", days_ago=2)
    write_input_file(settings, "3.txt", "?!", days_ago=3)
    report_stream(spark, settings).run_once()
    assert reports == [
        "total_words:0\n",
        "total_words:3\na,2\nb,1\n",
        "total_words:5\na,2\nb,2\nc,1\n",
    ]
    assert list_dir_names(settings.output_dir) == ["_checkpoint_stream", "output.txt"]


def test_nothing_is_published_without_visible_files(spark, settings):
    write_files(
        settings.input_dir,
        dict.fromkeys(["_x", ".x", "x._COPYING_", "old/x.txt"], "skipped"),
    )
    report_stream(spark, settings).run_once()
    assert not published_report(spark, settings).exists()


def test_restart_ingests_new_files_of_any_age_and_skips_overwritten_files(
    spark, settings
):
    write_input_file(settings, "1.txt", "a b a")
    report_stream(spark, settings).run_once()
    write_input_file(settings, "1.txt", "overwritten")
    write_input_file(settings, "2.txt", "b late", days_ago=400)
    report_stream(spark, settings).run_once()
    assert read_report(settings) == "total_words:5\na,2\nb,2\nlate,1\n"


def test_idle_restart_preserves_report_and_replay_preserves_counts(spark, settings):
    settings = replace(settings, encrypt=True, top_n=1)
    write_input_file(settings, "1.txt", "a b a")
    report_stream(spark, settings).run_once()
    initial_report = read_report(settings)
    key = settings.resolve_key(spark)
    report_stream(spark, settings).run_once()
    assert read_report(settings) == initial_report
    delete_last_commit(f"{settings.output_dir}/_checkpoint_stream")
    report_stream(spark, settings).run_once()
    assert read_report(settings) != initial_report
    assert_rows(
        Report(spark, settings.report_path, key, "csv").rows(), [(1, "a", 2, 3)]
    )


def test_tokenizer_change_requires_new_checkpoint_that_later_runs_resume(
    spark, settings
):
    write_input_file(settings, "1.txt", "r2d2")
    report_stream(spark, settings).run_once()
    letters_only_settings = replace(settings, tokenizer=Tokenizer(charset="a-z"))
    with pytest.raises(ValueError, match="start from scratch"):
        report_stream(spark, letters_only_settings)
    report_stream(spark, letters_only_settings, from_scratch=True).run_once()
    write_input_file(settings, "2.txt", "r")
    report_stream(spark, letters_only_settings).run_once()
    assert read_report(settings) == "total_words:3\nr,2\nd,1\n"


@pytest.mark.parametrize("make_job", [report_stream, stored_report_stream])
def test_clearing_checkpoint_reprocesses_input_even_after_from_scratch_run(
    spark, settings, make_job
):
    write_input_file(settings, "1.txt", "old a")
    make_job(spark, settings).run_once()
    make_job(spark, settings, from_scratch=True).run_once()
    write_input_file(settings, "1.txt", "new a")
    shutil.rmtree(f"{settings.output_dir}/_checkpoint_stream")
    make_job(spark, settings).run_once()
    assert read_report(settings) == "total_words:2\na,1\nnew,1\n"


def test_backfill_runs_once_and_stream_skips_backfilled_files(spark, settings):
    write_input_file(settings, "back log.txt", "a b a")
    assert_rows(backfill(spark, settings), [("a", 2), ("b", 1)])
    with pytest.raises(FileExistsError):
        backfill(spark, settings)
    write_input_file(settings, "back log.txt", "would show if it were counted")
    write_input_file(settings, "between.txt", "b", days_ago=400)
    stored_report_stream(spark, settings, files_per_batch=None).run_once()
    assert delete_last_commit(f"{settings.output_dir}/_checkpoint_stream") == 0
    stored_report_stream(spark, settings).run_once()
    write_input_file(settings, "later.txt", "c")
    stored_report_stream(spark, settings).run_once()
    assert read_report(settings) == "total_words:5\na,2\nb,2\nc,1\n"


def test_first_version_stream_counts_new_uploads_and_survives_checkpoint_reset(
    spark, tmp_path
):
    def upload(file_id, value):
        file_row = (file_id, "in", f"{file_id}.txt", None, at(0), None)
        line_row = (file_id, 1, "in", at(0), None, value)
        for name, row in (("corpus_files", file_row), ("corpus_lines", line_row)):
            spark.createDataFrame([row], SCHEMAS[name]).write.mode("append").parquet(
                f"{tmp_path}/{name}.parquet"
            )

    lines = watch_table_folder(
        spark, f"{tmp_path}/corpus_lines.parquet", SCHEMAS["corpus_lines"]
    )
    job = counts.first_version_stream(
        lines, lambda: read_table(spark, tmp_path, "corpus_files"), f"{tmp_path}/table"
    )
    for file_id, value in [(1, "a"), (2, "a b")]:
        upload(file_id, value)
        job.run_once()
    assert_rows(job.result(), [("a", 2), ("b", 1)])
    upload(3, "c")
    shutil.rmtree(job.checkpoint)
    job.run_once()
    assert_rows(job.result(), [("a", 2), ("b", 1), ("c", 1)])


def test_running_stream_updates_report_only_when_new_files_arrive(spark, settings):
    with report_stream(spark, settings).running("100 milliseconds") as query:
        for file_index, expected in enumerate(
            ["total_words:1\na,1\n", "total_words:2\na,2\n"]
        ):
            write_input_file(settings, f"{file_index}.txt", "a")
            deadline = time.monotonic() + 60
            while not (
                Path(settings.report_path).exists()
                and read_report(settings) == expected
            ):
                assert time.monotonic() < deadline
                query.processAllAvailable()
        written_at = Path(settings.report_path).stat().st_mtime_ns
        time.sleep(0.5)
        assert Path(settings.report_path).stat().st_mtime_ns == written_at
    assert not query.isActive


def test_sigterm_stops_stream_and_restores_signal_handler(spark, settings):
    def send_sigterm_when_active():
        while not spark.streams.active:
            time.sleep(0.1)
        os.kill(os.getpid(), signal.SIGTERM)

    original_handler = signal.getsignal(signal.SIGTERM)
    threading.Thread(target=send_sigterm_when_active, daemon=True).start()
    report_stream(spark, settings).run_until_signalled()
    assert not spark.streams.active
    assert signal.getsignal(signal.SIGTERM) == original_handler


def test_uses_rocksdb_state_store_without_changing_session_config(spark, settings):
    write_input_file(settings, "1.txt", "a")
    (state_operator,) = (
        report_stream(spark, settings).run_once().lastProgress.stateOperators
    )
    assert any(name.startswith("rocksdb") for name in state_operator.customMetrics)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_local_mode_defaults_to_one_state_partition_per_core(spark, settings):
    default_session = spark.newSession()
    default_session.conf.unset("spark.sql.shuffle.partitions")
    write_input_file(settings, "1.txt", "a")
    (state_operator,) = (
        report_stream(default_session, settings).run_once().lastProgress.stateOperators
    )
    assert state_operator.numShufflePartitions == spark.sparkContext.defaultParallelism


TABLE_JOBS = {
    "running counts": lambda stream, path, read: counts.word_count_stream(stream, path),
    "dated counts": lambda stream, path, read: counts.dated_count_stream(stream, path),
    "daily counts": lambda stream, path, read: counts.daily_count_stream(stream, path),
    "first versions": lambda stream, path, read: counts.first_version_stream(
        stream, lambda: read("corpus_files"), path
    ),
    "merged counts": lambda stream, path, read: counts.merged_count_stream(
        stream, path
    ),
    "watched": lambda stream, path, read: monitoring.watched_word_stream(
        stream, select_word_list(read("word_lists")), path
    ),
    "heavy hitters": lambda stream, path, read: monitoring.heavy_hitter_stream(
        stream, path
    ),
    "ingest": lambda stream, path, read: ingest.corpus_stream(stream, path),
}


@pytest.mark.parametrize("name", TABLE_JOBS)
def test_incremental_run_with_restarts_and_replays_matches_single_batch(
    spark, awkward_dir, tmp_path, name
):
    source_df = read_table(
        spark, awkward_dir, "count_lines" if name == "merged counts" else "corpus_lines"
    )

    def make_job(table_name):
        stream = watch_table_folder(spark, str(tmp_path / "arrivals"), source_df.schema)
        return TABLE_JOBS[name](
            stream,
            str(tmp_path / table_name),
            lambda lookup_name: read_table(spark, awkward_dir, lookup_name),
        )

    with prepare_deliveries(source_df, Split.by_key(["line_no"], 2)) as deliveries:
        for delivery in deliveries:
            delivery.drop_into(str(tmp_path / "arrivals"))
            make_job("interrupted").run_once()
            batch_id = delete_last_commit(tmp_path / "interrupted" / "_checkpoint")
            assert (
                make_job("interrupted").run_once().recentProgress[0].batchId == batch_id
            )
    make_job("at_once").run_once()
    expected = collect_rows(make_job("at_once").result())
    assert expected
    assert_rows(make_job("interrupted").result(), expected)


def test_running_totals_keep_one_row_per_delivery_after_replay(
    spark, awkward_dir, tmp_path
):
    def make_job():
        return backlog.running_totals_stream(
            spark, str(tmp_path / "queue"), str(tmp_path / "totals")
        )

    backlog.enqueue_weekly_deliveries(
        read_table(spark, awkward_dir, "corpus_lines").repartition(3),
        str(tmp_path / "queue"),
    )
    make_job().run_once()
    history = sorted(collect_rows(make_job().result()))
    delete_last_commit(tmp_path / "totals" / "counts" / "_checkpoint")
    make_job().run_once()
    assert_rows(make_job().result(), history)
    assert [row[0] for row in history] == [date(2024, 1, day) for day in (1, 8, 22, 29)]


def test_split_by_time_covers_all_rows_in_order(spark, awkward_dir):
    lines = read_table(spark, awkward_dir, "corpus_lines").select("landed_at")
    with prepare_deliveries(lines, Split.by_time(lines, "landed_at", 4)) as deliveries:
        batches = [
            sorted(collect_rows(spark.read.parquet(delivery.folder)))
            for delivery in deliveries
        ]
    assert all(batches) and sum(batches, []) == sorted(collect_rows(lines))


def test_empty_delivery_still_writes_a_file(spark, tmp_path):
    lines = spark.createDataFrame([(1, "only line")], "file_id INT, value STRING")
    with prepare_deliveries(
        lines, Split.by_key(["file_id"], 3), text="value"
    ) as deliveries:
        for delivery in deliveries:
            delivery.drop_into(str(tmp_path))
    assert sorted(path.read_text() for path in tmp_path.iterdir()) == [
        "",
        "",
        "only line\n",
    ]
