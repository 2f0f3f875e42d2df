"""A report whose running counts are a stored table, which others can query and a batch run can start off."""

from pyspark.sql import DataFrame, SparkSession

from lexitally.operators.counting import count_words
from lexitally.operators.skew import broadcast_if_small
from lexitally.settings import ReportSettings
from lexitally.sources.filesystem import FileStore, escape_glob
from lexitally.sources.landed import latest_landing
from lexitally.sources.stored_tables import (
    WORD_COUNT_SCHEMA,
    CountTable,
    open_word_counts,
)
from lexitally.sources.text import read_files
from lexitally.streaming.jobs import StreamJob, stream_id
from lexitally.streaming.report import (
    read_input_stream,
    resolve_checkpoint,
    published_report,
    resolve_start_landing,
)

COUNTS_NAME = "counts"

_BACKLOG_COUNTS = "backlog_counts"
_BACKLOG_FILES = "backlog_files"


def open_stored_counts(spark: SparkSession, settings: ReportSettings) -> CountTable:
    """Open the count table that ``stored_report_stream`` maintains in the output folder."""
    return open_word_counts(spark, f"{settings.output_dir}/{COUNTS_NAME}")


def backfill(spark: SparkSession, settings: ReportSettings) -> DataFrame:
    """Count the existing input in a single batch job to bootstrap ``stored_report_stream``.

    Seeds a new checkpoint with the counts and the list of their source files, and returns the counts.
    Both use the same file listing, so a file that arrives mid-run is left to the stream, regardless of its age.
    """
    settings.tokenizer.validate(spark)
    store = FileStore(spark)
    checkpoint = resolve_checkpoint(spark, settings)
    if store.exists(checkpoint):
        raise FileExistsError(f"{checkpoint} shows that counting has already begun")
    with store.scratch_folder(settings.output_dir) as staging_dir:
        staged_checkpoint = f"{staging_dir}/checkpoint"
        landing = resolve_start_landing(
            spark,
            settings,
            staged_checkpoint,
            latest_landing(spark, settings.input_dir),
        )
        lines = read_files(spark, settings.input_dir, landing)
        count_words(lines, tokenizer=settings.tokenizer).write.parquet(
            f"{staged_checkpoint}/{_BACKLOG_COUNTS}"
        )
        lines.select("file").distinct().write.parquet(
            f"{staged_checkpoint}/{_BACKLOG_FILES}"
        )
        store.move_folder(staged_checkpoint, checkpoint)
    return _read_backlog(spark, checkpoint, _BACKLOG_COUNTS)


def stored_report_stream(
    spark: SparkSession,
    settings: ReportSettings,
    *,
    files_per_batch: int | None = 1,
    from_scratch: bool = False,
) -> StreamJob:
    """Like ``report_stream``, but upsert each batch into a stored table and publish the report from that table.

    After a ``backfill``, its counts are merged into the first batch and its files are skipped. A new checkpoint
    rebuilds the table but keeps the same report location and key.
    """
    settings.tokenizer.validate(spark)
    report = published_report(spark, settings)
    table = open_stored_counts(spark, settings)
    checkpoint = resolve_checkpoint(spark, settings, from_scratch)

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        has_backfill = FileStore(spark).exists(f"{checkpoint}/{_BACKLOG_FILES}")
        if has_backfill:
            lines = lines.join(
                broadcast_if_small(_read_backlog(spark, checkpoint, _BACKLOG_FILES)),
                "file",
                "anti",
            )
        counts = count_words(lines, tokenizer=settings.tokenizer)
        if has_backfill and batch_id == 0:
            counts = counts.unionByName(
                _read_backlog(spark, checkpoint, _BACKLOG_COUNTS)
            )
        table.upsert_batch(counts, batch_id, stream_id(spark, checkpoint))
        report.publish(table.read(), settings.top_n)

    writer = read_input_stream(
        spark, settings, checkpoint, files_per_batch
    ).writeStream.foreachBatch(process_batch)
    return StreamJob(spark, writer, checkpoint, report.rows)


def compare_with_report(spark: SparkSession, settings: ReportSettings) -> DataFrame:
    """Full outer join the table and report on ``word``, with ``stored_count``, ``report_count`` and ``total_words``."""
    report = published_report(spark, settings)
    df = (
        report.rows()
        if report.exists()
        else spark.createDataFrame([], f"{WORD_COUNT_SCHEMA}, total_words BIGINT")
    )
    report_counts = df.selectExpr("word", "count AS report_count", "total_words")
    return (
        open_stored_counts(spark, settings)
        .read()
        .toDF("word", "stored_count")
        .join(report_counts, "word", "full")
    )


def _read_backlog(spark: SparkSession, checkpoint: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{checkpoint}/{name}"))
