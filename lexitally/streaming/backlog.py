"""Process a backlog one delivery per micro-batch, recording the running totals after each.

A delivery is a folder with any number of Parquet files, so ``maxFilesPerTrigger`` alone cannot align batches
with deliveries. Instead, a small manifest is written once a delivery is complete. The stream reads one
manifest per batch, and the batch then reads that delivery in parallel.
"""

import json
import time
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.dates import utc_week
from lexitally.functions.text import DEFAULT_TOKENIZER, Tokenizer
from lexitally.operators.counting import count_words, top_word, total_words
from lexitally.sources.filesystem import FileStore, escape_glob
from lexitally.sources.stored_tables import open_word_counts
from lexitally.sources.text import file_stream_options
from lexitally.streaming.jobs import StreamJob, stream_id
from lexitally.workspace import cached

HISTORY_SCHEMA = "week_start DATE, batch_words BIGINT, total_words BIGINT, distinct_words BIGINT, top_word STRING"

_MANIFESTS = "manifests"
_CLOCK_STEP_MS = 1_000


def enqueue_delivery(
    spark: SparkSession, backlog_dir: str, week_start: date, folder: str
) -> None:
    """Append a completed delivery to the queue by writing its manifest. ``folder`` is relative to ``backlog_dir``."""
    store = FileStore(spark)
    manifest_dir = f"{backlog_dir}/{_MANIFESTS}"
    # The file source orders files by modification time, so the timestamps must be strictly increasing.
    mtime_ms = max(
        time.time_ns() // 1_000_000,
        store.latest_change(manifest_dir, "*.json") + _CLOCK_STEP_MS,
    )
    manifest = json.dumps({"week_start": week_start.isoformat(), "folder": folder})
    store.write_small_file(
        f"{manifest_dir}/{mtime_ms}.json", manifest, replace=False, modified_at=mtime_ms
    )


def enqueue_weekly_deliveries(lines: DataFrame, backlog_dir: str) -> None:
    """Partition lines by the UTC week of ``landed_at`` and enqueue one delivery per week, oldest first."""
    store = FileStore(lines.sparkSession)
    folder = store.new_folder(backlog_dir, "deliveries")
    weekly_df = lines.select("value", utc_week("landed_at").alias("week"))
    weekly_df.write.mode("append").partitionBy("week").parquet(folder)
    for partition_name in sorted(store.folder_names(folder, "week=*")):
        week_start = date.fromisoformat(partition_name.removeprefix("week="))
        enqueue_delivery(
            lines.sparkSession,
            backlog_dir,
            week_start,
            f"{folder.rpartition('/')[2]}/{partition_name}",
        )


def running_totals_stream(
    spark: SparkSession,
    backlog_dir: str,
    path: str,
    tokenizer: Tokenizer = DEFAULT_TOKENIZER,
) -> StreamJob:
    """Count one delivery per batch and append a history row with the running total, vocabulary size and top word.

    History is partitioned by batch ID, so a replayed batch overwrites its row instead of adding a duplicate.
    """
    store = FileStore(spark)
    count_table = open_word_counts(spark, f"{path}/counts")
    history_dir = f"{path}/history"
    manifest_dir = f"{backlog_dir}/{_MANIFESTS}"
    store.ensure_folder(history_dir)
    store.ensure_folder(manifest_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        manifest = batch_df.first()
        lines = spark.read.schema("value STRING").parquet(
            escape_glob(f"{backlog_dir}/{manifest.folder}")
        )
        with cached(count_words(lines, tokenizer=tokenizer)) as batch_counts:
            count_table.upsert_batch(
                batch_counts, batch_id, stream_id(spark, count_table.checkpoint)
            )
            running_totals = count_table.read().agg(
                F.zeroifnull(F.sum("count")).alias("total_words"),
                F.count("*").alias("distinct_words"),
                top_word().alias("top_word"),
            )
            history_df = running_totals.withColumns(
                {
                    "week_start": F.lit(manifest.week_start),
                    "batch_words": total_words(batch_counts).scalar(),
                }
            )
            history_df.write.mode("overwrite").parquet(
                f"{history_dir}/batch_id={batch_id}"
            )

    def read_history() -> DataFrame:
        return (
            spark.read.schema(HISTORY_SCHEMA)
            .parquet(escape_glob(history_dir))
            .drop("batch_id")
        )

    manifest_reader = spark.readStream.schema("week_start DATE, folder STRING").options(
        **file_stream_options(1)
    )
    writer = manifest_reader.json(escape_glob(manifest_dir)).writeStream.foreachBatch(
        process_batch
    )
    return StreamJob(spark, writer, count_table.checkpoint, read_history)
