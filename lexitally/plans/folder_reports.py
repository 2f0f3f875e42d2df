"""Generate encrypted reports for each input folder in a landing zone."""

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from lexitally.functions.names import to_safe_folder_name
from lexitally.operators.counting import count_words
from lexitally.plans.batch_report import run_batch_report
from lexitally.session import session_defaults
from lexitally.settings import ReportSettings
from lexitally.sources.landing import read_landed
from lexitally.sources.reports import Report, publish_reports, read_reports
from lexitally.streaming.report import published_report, report_stream
from lexitally.workspace import iter_row_batches

FOLDERS_AT_ONCE = 6

_ROWS_SCHEMA = "input_dir STRING, mode STRING, position BIGINT, word STRING, count BIGINT, total_words BIGINT"
# Each folder's stream ends after one batch. By default its state stores would stay open while later folders run.
_ONE_BATCH_SETTINGS = {"spark.sql.streaming.stateStore.unloadOnCommit": "true"}


def publish_folder_reports(folders: DataFrame, settings: ReportSettings) -> None:
    """Count words in the visible datasets under ``settings.input_dir`` and publish all reports together.

    Each ``input_dir`` in ``folders`` gets a report in an output folder named after its input folder.
    If a folder has no words to count, its report header has a total of 0.
    """
    spark = folders.sparkSession
    settings.tokenizer.validate(spark)
    options = {
        "top_n": F.lit(settings.top_n).cast("int"),
        "encrypt": F.lit(settings.encrypt),
    }
    reports = _report_paths(folders, settings).withColumns(options)
    lines = read_landed(spark, settings.input_dir, visible_only=True)
    counts = count_words(lines, ["input_dir"], tokenizer=settings.tokenizer)
    publish_reports(
        counts, reports, "input_dir", settings.output_dir, settings.resolve_key(spark)
    )


def read_folder_reports(folders: DataFrame, settings: ReportSettings) -> DataFrame:
    """Read the folder reports as ``input_dir``, ``line_no`` and ``line``, with headers decrypted."""
    reports = _report_paths(folders, settings)
    key = settings.resolve_key(folders.sparkSession)
    return read_reports(reports, settings.output_dir, key).select(
        "input_dir", "line_no", "line"
    )


def run_batch_and_stream_reports(
    folders: DataFrame, settings: ReportSettings
) -> DataFrame:
    """Run the standard batch and streaming jobs on each landing zone folder and return all report rows.

    Reports are written to ``<folder>/batch`` and ``<folder>/stream`` in the output folder and share one
    encryption key. All reports of the same mode are read back together.
    """
    spark = folders.sparkSession
    key = settings.resolve_key(spark)

    def run_folder_jobs(folder: Row) -> dict[str, Report]:
        source = f"{settings.input_dir}/{folder.name}"
        target = f"{settings.output_dir}/{folder.name}"
        batch_settings = replace(
            settings, input_dir=source, output_dir=f"{target}/batch", key=key
        )
        stream_settings = replace(batch_settings, output_dir=f"{target}/stream")
        report_stream(spark, stream_settings, files_per_batch=None).run_once()
        reports = {
            "batch": run_batch_report(spark, batch_settings),
            "stream": published_report(spark, stream_settings),
        }
        return {mode: report for mode, report in reports.items() if report.exists()}

    folder_names = folders.select(
        "input_dir", to_safe_folder_name(F.col("input_dir")).alias("name")
    ).distinct()
    reports_by_mode: dict[str, dict[str, Report]] = defaultdict(dict)
    with session_defaults(spark, _ONE_BATCH_SETTINGS), ThreadPoolExecutor(
        FOLDERS_AT_ONCE
    ) as pool:
        for folder_batch in iter_row_batches(folder_names, FOLDERS_AT_ONCE):
            for folder, reports in zip(
                folder_batch, pool.map(run_folder_jobs, folder_batch)
            ):
                for mode, report in reports.items():
                    reports_by_mode[mode][folder.input_dir] = report

    rows = spark.createDataFrame([], _ROWS_SCHEMA).limit(0)
    for mode, reports in reports_by_mode.items():
        rows = rows.unionByName(
            Report.rows(*reports.values(), input_dir=list(reports)).withColumn(
                "mode", F.lit(mode)
            )
        )
    return rows


def _report_paths(folders: DataFrame, settings: ReportSettings) -> DataFrame:
    path = F.concat(
        to_safe_folder_name(F.col("input_dir")), F.lit(f"/{settings.filename}")
    )
    return folders.select("input_dir").distinct().withColumn("path", path)
