"""Reports: one named file with a ``total_words:`` header and then the counts, most frequent first."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.count_lines import (
    format_header,
    format_row,
    header_value,
    parse_row,
    parse_total,
)
from lexitally.functions.names import HIDDEN_PREFIXES, UNFINISHED_SUFFIX, percent_decode
from lexitally.operators.counting import limit_counts, report_order, total_words
from lexitally.operators.ordering import top_rows_per_group
from lexitally.operators.sealing import decrypt_rows, with_headers
from lexitally.operators.skew import lookup_join
from lexitally.sources.filesystem import FileStore, escape_glob
from lexitally.sources.keys import ReportKey
from lexitally.sources.text import number_lines, write_text_file
from lexitally.workspace import (
    cached,
    materialize,
    iter_row_batches,
    create_work_folder,
)

_RENAME_THREADS = 16
_UNREADABLE_SUFFIXES = (
    UNFINISHED_SUFFIX.lower(),
    ".bz2",
    ".deflate",
    ".gz",
    ".gzip",
    ".lz4",
    ".snappy",
    ".zst",
    ".zstd",
)
_SCHEME_AND_HOST = r"\A[^/]*(?://[^/]*)?"


@dataclass(frozen=True)
class Report:
    """A report file with ``tsv`` or ``csv`` rows.

    The total is encrypted with ``key``, which has no default so that callers must opt in to a plaintext total.
    Reading fails if the total is corrupt, encrypted with another key, or plaintext when a key is given.
    """

    spark: SparkSession
    path: str
    key: ReportKey | None
    row_format: str = "tsv"

    def publish(self, counts: DataFrame, top_n: int | None = None) -> None:
        """Overwrite the report. The total covers all counts, including those excluded by ``top_n``."""
        with cached(counts):
            total_df, key = self._with_key(
                total_words=total_words(counts).first().total_words
            )
            header = with_headers(total_df, key).select("header").first().header
            line = format_row(F.col("word"), F.col("count"), self.row_format)
            write_text_file(
                limit_counts(counts, top_n),
                self.path,
                line,
                report_order(),
                header=header,
            )

    def exists(self) -> bool:
        """Return whether the report file exists."""
        return FileStore(self.spark).exists(self.path)

    def total(self) -> int | None:
        """Read the total from the first line only. Return None if that line is not a header."""
        return self._total_in(FileStore(self.spark).read_first_line(self.path))

    def lines(self) -> DataFrame:
        """Return a snapshot of the file as ``line_no`` (1-based) and ``line``, with the total in plaintext."""
        header = F.when(F.col("line_no") == 1, format_header(F.col("total_words")))
        return self._read().select("line_no", F.coalesce(header, "line").alias("line"))

    def rows(self, *others: "Report", **labels: Sequence[str]) -> DataFrame:
        """Parse the report into ``position`` (1-based), ``word``, ``count`` and ``total_words``.

        If the file has no header, every line is a data row. Malformed rows have a null count.

        ``others`` are additional reports with the same row format, read in the same scan. ``labels`` become leading
        columns that identify each report; each label lists one value per report, starting with this one.
        """
        if any(other.row_format != self.row_format for other in others):
            raise ValueError("reports that are read together need the same row format")
        parsed = self._read(*others, **labels).select(
            *labels,
            (F.col("line_no") - F.isnotnull("total_words").cast("int")).alias(
                "position"
            ),
            parse_row(F.col("line"), self.row_format).alias("row"),
            "total_words",
        )
        data_rows = parsed.filter(F.col("position") > 0)
        return data_rows.select(
            *labels, "position", "row.word", "row.count", "total_words"
        )

    def _read(self, *others: "Report", **labels: Sequence[str]) -> DataFrame:
        """Read numbered lines with their total and labels, rechecking each header to detect a concurrent publish."""
        spark = self.spark
        store = FileStore(self.spark)
        reports = [self, *others]
        first_lines = [store.read_first_line(report.path) for report in reports]
        totals = [report._total_in(line) for report, line in zip(reports, first_lines)]
        source_paths = [_ensure_readable_path(spark, report.path) for report in reports]
        suffix_col, suffixes = _unique_path_suffixes(store, source_paths)
        lines = number_lines(
            spark.read.text([escape_glob(path) for path in source_paths]), suffix_col
        )
        for report, line in zip(reports, first_lines):
            if store.read_first_line(report.path) != line:
                raise OSError(f"{report.path} was replaced while it was being read")
        if not others:
            metadata = {name: F.lit(value) for name, (value,) in labels.items()}
            return lines.withColumns(
                {"total_words": F.lit(totals[0]).cast("long"), **metadata}
            )
        metadata = pa.table(
            {"file": suffixes, "total_words": pa.array(totals, pa.int64()), **labels}
        )
        return lookup_join(lines, spark.createDataFrame(metadata), ["file"])

    def _total_in(self, first_line: str) -> int | None:
        line_df, key = self._with_key(line=first_line)
        return (
            _with_total(line_df, key, allow_plain=False)
            .select("total_words")
            .first()
            .total_words
        )

    def _with_key(self, **values: int | str) -> tuple[DataFrame, Column | None]:
        """Return a single-row DataFrame of ``values`` and its key column, if any. Spark evaluates it without a job."""
        if self.key is None:
            return self.spark.createDataFrame(pa.Table.from_pylist([values])), None
        return self.key.row(self.spark, **values), F.col("key")


def publish_reports(
    counts: DataFrame,
    reports: DataFrame,
    join_key: str,
    base_dir: str,
    key: ReportKey | None,
) -> None:
    """Publish multiple tab-separated reports with a single sort and write.

    ``reports`` has one row per report: the ``join_key`` column that selects its counts, its ``path`` relative to
    ``base_dir``, ``top_n`` and ``encrypt``. A report without counts gets a header with a total of 0.
    """
    reports = materialize(reports.withColumn("report", F.monotonically_increasing_id()))
    if key is None and not reports.filter("encrypt").isEmpty():
        raise ValueError("encrypted reports need a key")
    store = FileStore(counts.sparkSession)
    report_counts = lookup_join(
        counts, reports.select(join_key, "report", "top_n"), [join_key]
    ).drop(join_key)
    with cached(report_counts), store.scratch_folder(base_dir) as staging_dir:
        rows = _build_headers(report_counts, reports, key).unionByName(
            _apply_top_n(report_counts, reports), allowMissingColumns=True
        )
        # Header rows have a null count, so they sort first.
        sorted_rows = rows.orderBy("report", F.desc_nulls_first("count"), "word")
        line = F.coalesce("header", format_row(F.col("word"), F.col("count"), "tsv"))
        sorted_rows.select("report", line).write.partitionBy("report").text(
            f"{staging_dir}/parts"
        )

        def commit_report(report: Row) -> None:
            store.join_parts(
                f"{staging_dir}/parts/report={report.report}",
                f"{base_dir}/{report.path}",
            )

        with ThreadPoolExecutor(_RENAME_THREADS) as pool:
            for batch in iter_row_batches(
                reports.select("report", "path"), _RENAME_THREADS
            ):
                list(pool.map(commit_report, batch))


def read_reports(
    reports: DataFrame,
    base_dir: str,
    key: ReportKey | None,
    *,
    allow_plain: bool = False,
) -> DataFrame:
    """Read the report at each ``path`` under ``base_dir``, returning the input columns with ``line_no`` and ``line``.

    Headers are returned with a plaintext total, and ``encrypted`` indicates whether it is stored as a Fernet token.
    ``allow_plain`` accepts plaintext totals as well as encrypted ones.
    """
    spark = reports.sparkSession
    store = FileStore(reports.sparkSession)
    paths = [row.path for row in reports.select("path").toLocalIterator()]
    source_paths = [
        _ensure_readable_path(spark, f"{base_dir}/{path}") for path in paths
    ]
    path_lookup = {
        "path": pa.array(paths, pa.string()),
        "place": pa.array(map(store.path_from_root, source_paths), pa.string()),
    }
    resolved_reports = spark.createDataFrame(pa.table(path_lookup)).join(
        reports, "path"
    )

    lines = number_lines(spark.read.text([escape_glob(path) for path in source_paths]))
    is_first_line = F.col("line_no") == 1
    file_headers = _with_total(
        lines.filter(is_first_line), _key_column(lines, key), allow_plain
    ).select(
        "file",
        percent_decode(F.regexp_replace("file", _SCHEME_AND_HOST, "")).alias("place"),
        format_header(F.col("total_words")).alias("header"),
        (
            F.col("total_words").isNotNull()
            & parse_total(header_value(F.col("line"))).isNull()
        ).alias("encrypted"),
    )
    line = F.coalesce(F.when(is_first_line, F.col("header")), "line")
    report_lines = lookup_join(
        lines, materialize(file_headers.join(resolved_reports, "place")), ["file"]
    )
    return report_lines.select(
        *reports.columns, "line_no", line.alias("line"), "encrypted"
    )


def _ensure_readable_path(spark: SparkSession, path: str) -> str:
    """Return ``path``, or the path of a temporary copy if its name would make Spark skip, reject or decompress it."""
    name = path.rpartition("/")[2]
    if not (
        name.startswith(HIDDEN_PREFIXES)
        or name.lower().endswith(_UNREADABLE_SUFFIXES)
        or ":" in name
    ):
        return path
    copy_path = f"{create_work_folder(spark, 'report')}/copy.txt"
    FileStore(spark).copy_file(path, copy_path)
    return copy_path


def _unique_path_suffixes(
    store: FileStore, paths: Sequence[str]
) -> tuple[Column, list[str]]:
    """Return the fewest trailing segments that uniquely identify the paths, as a file metadata column and as a list.

    Each numbered line is stored with its file name, and a full path would be many times longer than the line itself.
    """
    uri_segments = [store.uri(path).split("/") for path in paths]
    for depth in range(1, max(map(len, uri_segments)) + 1):
        suffixes = ["/".join(segments[-depth:]) for segments in uri_segments]
        if len(set(suffixes)) == len(suffixes):
            return F.substring_index("_metadata.file_path", "/", -depth), suffixes
    raise ValueError("the same report is listed twice")


def _key_column(df: DataFrame, key: ReportKey | None) -> Column | None:
    return None if key is None else key.column(df.sparkSession)


def _build_headers(
    counts: DataFrame, reports: DataFrame, key: ReportKey | None
) -> DataFrame:
    totals = reports.join(total_words(counts, ["report"]), "report", "left").fillna(
        {"total_words": 0}
    )
    header = F.when(F.col("encrypt"), F.col("header")).otherwise(
        format_header(F.col("total_words"))
    )
    return with_headers(totals, _key_column(counts, key)).select(
        "report", header.alias("header")
    )


def _apply_top_n(counts: DataFrame, reports: DataFrame) -> DataFrame:
    """Limit each report to its ``top_n`` rows. A null or non-positive ``top_n`` means no limit."""
    has_limit = F.zeroifnull("top_n") > 0
    max_top_n = reports.filter(has_limit).agg(F.max("top_n")).first()[0]
    if max_top_n is not None:
        ranked = top_rows_per_group(
            counts.filter(has_limit), ["report"], report_order(), max_top_n
        )
        counts = counts.filter(~has_limit).unionByName(
            ranked.filter(F.col("position") <= F.col("top_n")).drop("position")
        )
    return counts.drop("top_n")


def _with_total(
    first_lines: DataFrame, key: Column | None, allow_plain: bool
) -> DataFrame:
    """Add ``total_words`` parsed from each ``line``, or null if the line is not a header."""
    raw_total = header_value(F.col("line"))
    candidates = [parse_total(raw_total)] if key is None or allow_plain else []
    if key is not None:
        first_lines = decrypt_rows(first_lines, raw_total, key)
        candidates.append(parse_total(F.col("content")))
    error = F.raise_error("the total of a report is damaged or needs another key")
    return first_lines.withColumn(
        "total_words", F.when(raw_total.isNotNull(), F.coalesce(*candidates, error))
    )
