"""Maintain a word count report over a watched folder of text files.

All streaming progress is stored under ``_checkpoint_stream`` in the output folder. Delete that
checkpoint folder to reprocess every file on the next run.
"""

import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from lexitally.operators.counting import count_words
from lexitally.settings import ReportSettings
from lexitally.sources.filesystem import FileStore
from lexitally.sources.landed import latest_landing
from lexitally.sources.reports import Report
from lexitally.sources.text import watch_files
from lexitally.streaming.jobs import StreamJob

CHECKPOINT_NAME = "_checkpoint_stream"
_RESTART_PREFIX = "restart_"


def published_report(spark: SparkSession, settings: ReportSettings) -> Report:
    """Return the CSV report that ``report_stream`` publishes."""
    return Report(spark, settings.report_path, settings.resolve_key(spark), "csv")


def report_stream(
    spark: SparkSession,
    settings: ReportSettings,
    *,
    files_per_batch: int | None = 1,
    from_scratch: bool = False,
) -> StreamJob:
    """Count the words in each new file once and overwrite the full report after every batch.

    Counts never expire, and the report is only rewritten when new data arrives. Every batch rewrites
    the whole vocabulary, so increase ``files_per_batch`` for a backlog. ``from_scratch`` creates a new
    checkpoint inside the old one and reprocesses all files; later runs resume from the latest checkpoint.
    """
    settings.tokenizer.validate(spark)
    report = published_report(spark, settings)
    checkpoint = resolve_checkpoint(spark, settings, from_scratch)
    lines = read_input_stream(spark, settings, checkpoint, files_per_batch)
    writer = (
        count_words(lines, tokenizer=settings.tokenizer)
        .writeStream.outputMode("complete")
        .foreachBatch(lambda counts, _batch_id: report.publish(counts, settings.top_n))
    )
    return StreamJob(spark, writer, checkpoint, report.rows, large_state=True)


def resolve_checkpoint(
    spark: SparkSession, settings: ReportSettings, from_scratch: bool = False
) -> str:
    """Return the output folder's latest checkpoint path, or the next one if ``from_scratch`` is set."""
    checkpoint_root = f"{settings.output_dir}/{CHECKPOINT_NAME}"
    restart_dirs = FileStore(spark).folder_names(checkpoint_root, f"{_RESTART_PREFIX}*")
    restart_id = (
        max(
            (int(name.removeprefix(_RESTART_PREFIX)) for name in restart_dirs),
            default=0,
        )
        + from_scratch
    )
    return (
        f"{checkpoint_root}/{_RESTART_PREFIX}{restart_id}"
        if restart_id
        else checkpoint_root
    )


def read_input_stream(
    spark: SparkSession,
    settings: ReportSettings,
    checkpoint: str,
    files_per_batch: int | None,
) -> DataFrame:
    """Return the input stream for a checkpoint, with ``file`` and ``value`` columns."""
    start_landing = resolve_start_landing(
        spark, settings, checkpoint, latest_landing(spark, settings.input_dir)
    )
    return watch_files(spark, settings.input_dir, start_landing, files_per_batch)


def resolve_start_landing(
    spark: SparkSession, settings: ReportSettings, checkpoint: str, landing: int
) -> int:
    """Return the checkpoint's starting landing, initializing it to ``landing`` for a new checkpoint.

    The tokenizer is also recorded and validated, because resuming with a different one would mix vocabularies.
    """
    store = FileStore(spark)
    path = f"{checkpoint}/start.json"
    tokenizer_config = asdict(settings.tokenizer)
    if not store.exists(path):
        store.write_small_file(
            path, json.dumps({"tokenizer": tokenizer_config, "landing": landing})
        )
    metadata = json.loads(store.read_small_file(path))
    if metadata["tokenizer"] != tokenizer_config:
        raise ValueError(
            f"{checkpoint} holds counts from another tokenizer; start from scratch to change it"
        )
    return metadata["landing"]
