"""Count the words of text files and publish reports, in batch or as a stream."""

import argparse
import inspect
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from lexitally.functions.count_lines import SEPARATORS
from lexitally.functions.text import DEFAULT_CHARSET, Tokenizer
from lexitally.operators.counting import total_words
from lexitally.plans.batch_report import run_batch_report, run_staged_report
from lexitally.queries.catalog import all_queries
from lexitally.session import build_session
from lexitally.settings import (
    DEFAULT_FILENAME,
    DEFAULT_INPUT_DIR,
    DEFAULT_OUTPUT_DIR,
    ReportSettings,
)
from lexitally.sources.keys import ReportKey
from lexitally.sources.landing import land_text
from lexitally.sources.reports import Report
from lexitally.streaming.report import published_report, report_stream
from lexitally.streaming.stored_report import backfill, stored_report_stream

# Maps each CLI option to its dotted key in the YAML config file.
CONFIG_KEYS = {
    "base": "hdfs_base",
    "input_dir": "input_dir",
    "output_dir": "output_dir",
    "filename": "output.filename",
    "lowercase": "tokenize.lowercase",
    "charset": "tokenize.allowed_charset",
    "top_n": "pipeline.top_n",
    "encrypt": "security.encrypt_total_words",
    "key_path": "security.fernet_key_path",
    "name": "dataset.filename",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. Command-line options take precedence over the config file."""
    options = _parser({}).parse_args(argv)
    if getattr(options, "config", None):
        options = _parser(read_config(options.config)).parse_args(argv)
    options.run(options)


def read_config(path: str) -> dict:
    """Return the options set in a YAML config file. Requires PyYAML."""
    import yaml

    config = yaml.safe_load(Path(path).read_text(encoding="utf-8"))
    options = {}
    for option, dotted_key in CONFIG_KEYS.items():
        value = config
        for key in dotted_key.split("."):
            value = (value or {}).get(key)
        if value is not None:
            options[option] = value
    return options


def _parser(defaults: dict) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lexitally", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    source_options = _source_options()
    report_options = _report_options()
    land = add_command("land", _run_ingest, source_options)
    land.add_argument(
        "source", help="a text file, folder or pattern that Spark can read"
    )
    land.add_argument(
        "--name", default="input.txt", help="the file name in the input folder"
    )
    add_command("batch", _run_batch, source_options, report_options)
    add_command("staged", _run_staged, source_options, report_options)
    stream = add_command("stream", _run_stream, source_options, report_options)
    stream.add_argument(
        "--continuous", action="store_true", help="keep watching until interrupted"
    )
    stream.add_argument(
        "--files-per-batch", type=int, default=1, help="0 admits all waiting files"
    )
    stream.add_argument(
        "--from-scratch",
        action="store_true",
        help="read all files again under a new checkpoint",
    )
    stream.add_argument(
        "--stored",
        action="store_true",
        help="keep the counts as a table, going on from a backfill",
    )
    add_command("backfill", _run_backfill, source_options, report_options)
    show = add_command("show", _show_report, source_options, report_options)
    show.add_argument(
        "--format",
        choices=SEPARATORS,
        default="tsv",
        help="csv for the report of a stream",
    )
    show.add_argument("--rows", type=int, default=20, help="how many rows to print")
    query = add_command("query", _run_query)
    query.add_argument(
        "query", choices=all_queries(), metavar="name", help="see the queries command"
    )
    query.add_argument("data_dir", help="the folder of Parquet tables")
    query.add_argument(
        "--output",
        help="a new folder for the result; without it the first rows are printed",
    )
    add_command("queries", _list_queries)
    for subparser in subparsers.choices.values():
        subparser.set_defaults(**defaults)
    return parser


def _source_options() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--config", help="a YAML file with defaults for the other options"
    )
    parser.add_argument(
        "--base", help="a folder or URI under which the input and output folders lie"
    )
    parser.add_argument("--input-dir", default=DEFAULT_INPUT_DIR)
    return parser


def _report_options() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument("--output-dir", default=DEFAULT_OUTPUT_DIR)
    parser.add_argument("--filename", default=DEFAULT_FILENAME)
    parser.add_argument(
        "--lowercase", action=argparse.BooleanOptionalAction, default=True
    )
    parser.add_argument(
        "--charset", default=DEFAULT_CHARSET, help="the inside of a character class"
    )
    parser.add_argument("--top-n", type=int, help="publish only this many words")
    parser.add_argument(
        "--encrypt",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="encrypt the total",
    )
    parser.add_argument(
        "--key-path", help="the key file, by default in the output folder"
    )
    return parser


def _under_base(options: argparse.Namespace, directory: str) -> str:
    return (
        "/".join([options.base.removesuffix("/"), directory.strip("/")])
        if options.base
        else directory
    )


def _build_job_context(
    options: argparse.Namespace,
) -> tuple[SparkSession, ReportSettings]:
    return build_session(), ReportSettings(
        input_dir=_under_base(options, options.input_dir),
        output_dir=_under_base(options, options.output_dir),
        filename=options.filename,
        tokenizer=Tokenizer(options.lowercase, options.charset),
        top_n=options.top_n,
        encrypt=options.encrypt,
        key_path=options.key_path,
    )


def _print_report_summary(report: Report) -> None:
    if report.exists():
        print(f"{report.path}: {report.total()} words")
    else:
        print(f"{report.path}: nothing published yet")


def _run_ingest(options: argparse.Namespace) -> None:
    """Ingest a text dataset into the input folder, overwriting any dataset with the same name."""
    input_dir = _under_base(options, options.input_dir)
    land_text(build_session(), options.source, input_dir, options.name)
    print(f"{input_dir}: landed {options.name}")


def _run_batch(options: argparse.Namespace) -> None:
    """Count the words in the input folder and publish the report."""
    _print_report_summary(run_batch_report(*_build_job_context(options)))


def _run_staged(options: argparse.Namespace) -> None:
    """Stage normalized text and intermediate count files, then publish the report."""
    _print_report_summary(run_staged_report(*_build_job_context(options)))


def _run_stream(options: argparse.Namespace) -> None:
    """Count the words in files added since the last run and republish the report."""
    spark, settings = _build_job_context(options)
    job = (stored_report_stream if options.stored else report_stream)(
        spark,
        settings,
        files_per_batch=options.files_per_batch or None,
        from_scratch=options.from_scratch,
    )
    if options.continuous:
        job.run_until_signalled()
    else:
        job.run_once()
    _print_report_summary(published_report(spark, settings))


def _run_backfill(options: argparse.Namespace) -> None:
    """Backfill word counts from existing files in one batch run, so "stream --stored" can resume from them."""
    print(
        f"backlog: {total_words(backfill(*_build_job_context(options))).first().total_words} words"
    )


def _show_report(options: argparse.Namespace) -> None:
    """Print the first rows of a published report and its total."""
    spark, settings = _build_job_context(options)
    key = ReportKey.load(spark, settings.stored_key_path) if settings.encrypt else None
    report = Report(spark, settings.report_path, key, options.format)
    report.rows().drop("total_words").orderBy("position").show(
        options.rows, truncate=False
    )
    _print_report_summary(report)


def _run_query(options: argparse.Namespace) -> None:
    """Run a built-in query against a folder of tables."""
    result_df = all_queries()[options.query](build_session(), options.data_dir)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


def _list_queries(_options: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query in all_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
