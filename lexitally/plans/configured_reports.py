"""Generate one report per stored configuration from a shared scan of the corpus."""

import logging
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.text import DEFAULT_CHARSET, RAW_TOKENIZER, Tokenizer
from lexitally.operators.counting import count_words, count_weighted_words
from lexitally.settings import (
    DEFAULT_FILENAME,
    DEFAULT_INPUT_DIR,
    DEFAULT_OUTPUT_DIR,
    ReportSettings,
)
from lexitally.sources.filesystem import FileStore
from lexitally.sources.keys import KEY_FILE_NAME, ReportKey
from lexitally.sources.reports import publish_reports, read_reports
from lexitally.workspace import iter_row_batches

CONFIG_DEFAULTS = {
    "input_dir": DEFAULT_INPUT_DIR,
    "output_dir": DEFAULT_OUTPUT_DIR,
    "filename": DEFAULT_FILENAME,
    "lowercase": True,
    "allowed_charset": DEFAULT_CHARSET,
    "encrypt_total_words": True,
}

# Limits the size of each query plan and of the folder list that it broadcasts.
CONFIGS_PER_SCAN = 200

_log = logging.getLogger(__name__)


def run_configured_reports(
    configs: DataFrame, lines: DataFrame, base_dir: str, key: ReportKey | None = None
) -> dict[int, str]:
    """Publish ``<base_dir>/<config_id>/<output_dir>/<filename>`` for every valid configuration.

    Null settings use their defaults. If ``key`` is omitted, it is loaded from or created in ``base_dir`` as needed.
    Invalid configurations are skipped without affecting the others; returns their rejection reasons by ID.
    """
    spark = configs.sparkSession
    FileStore(spark).ensure_folder(base_dir)
    rejected = {}
    for jobs, errors in _iter_validated_batches(configs):
        for config_id, reason in errors.items():
            _log.warning("configuration %d is skipped: %s", config_id, reason)
        rejected |= errors
        if key is None and any(job.encrypt for job in jobs.values()):
            key = ReportKey.load_or_create(spark, f"{base_dir}/{KEY_FILE_NAME}")
        if jobs:
            _publish_batch(jobs, lines, base_dir, key)
    return rejected


def read_configured_reports(
    configs: DataFrame, base_dir: str, key: ReportKey | None
) -> DataFrame:
    """Read the published reports as ``config_id``, ``line_no`` and ``line``, with headers decrypted.

    The ``encrypted`` column indicates whether the stored total is encrypted.
    """
    paths = {
        config_id: job.report_path
        for jobs, _ in _iter_validated_batches(configs)
        for config_id, job in jobs.items()
    }
    columns = {
        "config_id": pa.array(paths, pa.int64()),
        "path": pa.array(paths.values(), pa.string()),
    }
    reports = configs.sparkSession.createDataFrame(pa.table(columns))
    return read_reports(reports, base_dir, key, allow_plain=True).drop("path")


def _iter_validated_batches(
    configs: DataFrame,
) -> Iterator[tuple[dict[int, ReportSettings], dict[int, str]]]:
    """Yield the valid settings and validation errors for each batch of configurations, keyed by ``config_id``."""
    for batch in iter_row_batches(configs.fillna(CONFIG_DEFAULTS), CONFIGS_PER_SCAN):
        jobs, errors = {}, {}
        for config in batch:
            try:
                jobs[config.config_id] = _parse_config(configs.sparkSession, config)
            except ValueError as error:
                errors[config.config_id] = str(error)
        yield jobs, errors


def _parse_config(spark: SparkSession, config: Row) -> ReportSettings:
    tokenizer = Tokenizer(config.lowercase, config.allowed_charset)
    tokenizer.validate(spark)
    path_parts = [
        part
        for part in f"{config.output_dir}/{config.filename}".split("/")
        if part not in ("", ".")
    ]
    if ".." in path_parts or config.filename.strip("/") in ("", "."):
        raise ValueError(
            "the report must be a file inside the configuration's own folder"
        )
    return ReportSettings(
        input_dir=config.input_dir.strip("/"),
        output_dir="/".join([str(config.config_id), *path_parts[:-1]]),
        filename=path_parts[-1],
        tokenizer=tokenizer,
        top_n=config.top_n,
        encrypt=config.encrypt_total_words,
    )


def _publish_batch(
    jobs: dict[int, ReportSettings],
    lines: DataFrame,
    base_dir: str,
    key: ReportKey | None,
) -> None:
    """Publish a batch of reports, counting each folder's raw tokens once and tokenizing only the distinct tokens."""
    tokenizers = list(dict.fromkeys(job.tokenizer for job in jobs.values()))
    columns = {
        "config_id": pa.array(jobs, pa.int64()),
        "input_dir": [job.input_dir for job in jobs.values()],
        "tokenizer": [tokenizers.index(job.tokenizer) for job in jobs.values()],
        "path": [job.report_path for job in jobs.values()],
        "top_n": pa.array([job.top_n for job in jobs.values()], pa.int32()),
        "encrypt": [job.encrypt for job in jobs.values()],
    }
    reports = lines.sparkSession.createDataFrame(pa.table(columns))
    input_lines = lines.filter(
        F.col("input_dir").isin(sorted(set(columns["input_dir"])))
    )
    token_counts = count_words(
        input_lines, ["input_dir"], tokenizer=RAW_TOKENIZER
    ).join(F.broadcast(reports), "input_dir")
    words = F.coalesce(
        *[
            F.when(F.col("tokenizer") == index, tokenizer.words("word"))
            for index, tokenizer in enumerate(tokenizers)
        ]
    )
    publish_reports(
        count_weighted_words(token_counts, words, ["config_id"]),
        reports,
        "config_id",
        base_dir,
        key,
    )
