"""Build a word count report from a folder of text files, in a single pass or through staging files."""

from pyspark.sql import SparkSession

from lexitally.operators.counting import count_words, merge_counts
from lexitally.settings import ReportSettings
from lexitally.sources.count_files import read_counts_tsv, write_counts_tsv
from lexitally.sources.filesystem import FileStore
from lexitally.sources.reports import Report
from lexitally.sources.text import read_text_folder, write_normalized


def run_batch_report(spark: SparkSession, settings: ReportSettings) -> Report:
    """Publish the report with one scan of the text. A missing or empty folder is treated as an empty corpus."""
    settings.tokenizer.validate(spark)
    lines = read_text_folder(spark, settings.input_dir, missing_ok=True)
    report = Report(spark, settings.report_path, settings.resolve_key(spark))
    report.publish(count_words(lines, tokenizer=settings.tokenizer), settings.top_n)
    return report


def run_staged_report(spark: SparkSession, settings: ReportSettings) -> Report:
    """Publish the same report as ``run_batch_report``, staging the normalized corpus and counts in storage.

    Both stages are written to scratch folders under the output folder, which are removed whether or not
    the job succeeds. An existing report is replaced only once the new one is complete.
    """
    tokenizer = settings.tokenizer
    tokenizer.validate(spark)
    lines = read_text_folder(spark, settings.input_dir, missing_ok=True)
    report = Report(spark, settings.report_path, settings.resolve_key(spark))
    store = FileStore(spark)
    with (
        store.scratch_folder(settings.output_dir, "_normalized") as normalized_dir,
        store.scratch_folder(settings.output_dir, "_counts") as counts_dir,
    ):
        write_normalized(lines, f"{normalized_dir}/parts", tokenizer)
        counts = count_words(
            read_text_folder(spark, f"{normalized_dir}/parts"), tokenizer=tokenizer
        )
        write_counts_tsv(counts, f"{counts_dir}/parts")
        report.publish(
            merge_counts(read_counts_tsv(spark, f"{counts_dir}/parts"), tokenizer),
            settings.top_n,
        )
    return report
