"""Bulk operations on published reports, stored as a table of reports and a table of their numbered lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.functions.count_lines import (
    HEADER_PREFIX,
    SEPARATORS,
    header_value,
    parse_total,
)
from lexitally.functions.numbers import checked_sum
from lexitally.operators.counting import merge_counts, parse_count_lines
from lexitally.operators.ordering import (
    top_rows_per_group,
    with_positions,
    with_previous,
)
from lexitally.operators.sealing import KEY, decrypt_rows, with_keys
from lexitally.operators.skew import lookup_join
from lexitally.workspace import materialize


def read_totals(reports: DataFrame, lines: DataFrame, keys: DataFrame) -> DataFrame:
    """Parse each report's header and add ``status``, ``total_words``, ``header_line_no`` and ``n_body_lines``.

    The status is ``ok`` or the reason the total is missing: ``empty``, ``no_header``, ``no_key``, ``bad_token``
    or ``bad_total``.
    """
    headers = lines.filter(_looks_like_header()).select(
        "report_id",
        F.col("line_no").alias("header_line_no"),
        header_value(F.col("value")).alias("stored"),
    )
    report_headers = _with_line_stats(reports, lines).join(
        headers, ["report_id", "header_line_no"], "left"
    )
    is_encrypted = F.col("encrypted")
    decrypted = decrypt_rows(
        with_keys(report_headers, keys),
        F.when(is_encrypted, F.col("stored")),
        F.col(KEY),
    )
    status = (
        F.when(F.col("n_lines") == 0, "empty")
        .when(F.col("stored").isNull(), "no_header")
        .when(is_encrypted & F.col(KEY).isNull(), "no_key")
        .when(is_encrypted & F.col("content").isNull(), "bad_token")
        .when(F.col("total_words").isNull(), "bad_total")
        .otherwise("ok")
    )
    total = parse_total(
        F.when(is_encrypted, F.col("content").cast("string")).otherwise(F.col("stored"))
    )
    n_body_lines = F.col("n_lines") - F.col("stored").isNotNull().cast("int")
    return decrypted.withColumn("total_words", total).select(
        *reports.columns,
        status.alias("status"),
        "total_words",
        "header_line_no",
        n_body_lines.alias("n_body_lines")
    )


def read_rows(reports: DataFrame, lines: DataFrame, *keep: str) -> DataFrame:
    """Parse each report's well-formed rows using its ``row_format``, retaining the report columns in ``keep``."""
    metadata = materialize(
        _with_line_stats(reports, lines).select(
            "report_id", "row_format", "header_line_no", *keep
        )
    )
    body = lookup_join(lines, metadata, ["report_id"]).filter(
        ~F.col("line_no").eqNullSafe(F.col("header_line_no"))
    )
    separator = F.when(F.col("row_format") == "csv", SEPARATORS["csv"]).otherwise(
        SEPARATORS["tsv"]
    )
    return parse_count_lines(body, ["report_id", "line_no", *keep], separator)


def number_rows(rows: DataFrame) -> DataFrame:
    """Add ``position``, the row number within each report."""
    return with_positions(rows, ["report_id"], ["line_no"])


def audit_reports(reports: DataFrame, lines: DataFrame, keys: DataFrame) -> DataFrame:
    """Count each report's malformed, duplicate and out-of-order rows, and check that its rows sum to its total.

    The rows of a report truncated to ``top_n`` may sum to less than the total.
    """
    rows = with_previous(
        read_rows(reports, lines),
        ["report_id"],
        "line_no",
        F.struct("word", "count"),
        "above",
    )
    count, previous = F.col("count"), F.col("above")
    is_misordered = (count > previous["count"]) | (
        (count == previous["count"]) & (F.col("word") < previous["word"])
    )
    metrics = rows.groupBy("report_id").agg(
        F.count("*").alias("n_rows"),
        checked_sum(count).alias("row_sum"),
        (F.count("*") - F.count_distinct("word")).alias("n_repeated"),
        F.count_if(is_misordered).alias("n_misordered"),
    )
    total = F.col("total_words")
    row_sum = F.col("row_sum")
    is_truncated = (F.col("top_n") > 0) & (F.col("top_n") == F.col("n_rows"))
    return (
        read_totals(reports, lines, keys)
        .join(metrics, "report_id", "left")
        .fillna(0, ["n_rows", "row_sum", "n_repeated", "n_misordered"])
        .select(
            "report_id",
            "total_words",
            "n_rows",
            "row_sum",
            (F.col("n_body_lines") - F.col("n_rows")).alias("n_malformed"),
            "n_repeated",
            "n_misordered",
            F.when(is_truncated, row_sum <= total)
            .otherwise(row_sum == total)
            .alias("total_ok"),
        )
    )


def total_history(reports: DataFrame, lines: DataFrame, keys: DataFrame) -> DataFrame:
    """Return each path's readable totals in publication order, with the ``change`` from the previous total.

    Streaming totals never decrease, so a CSV report is flagged as ``lost_state`` if the previous report
    is also CSV and has a higher total.
    """
    readable = materialize(read_totals(reports, lines, keys)).filter(
        F.col("total_words").isNotNull()
    )
    numbered = with_positions(readable, ["output_path"], ["published_at", "report_id"])
    lagged = with_previous(
        numbered,
        ["output_path"],
        "position",
        F.struct("total_words", "row_format"),
        "before",
    )
    change = F.col("total_words") - F.col("before.total_words")
    from_stream = (F.col("row_format") == "csv") & F.col(
        "before.row_format"
    ).eqNullSafe("csv")
    history = lagged.withColumns(
        {"change": change, "lost_state": from_stream & (change < 0)}
    )
    return history.select(
        "output_path", "position", "report_id", "total_words", "change", "lost_state"
    )


def report_changes(reports: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the words ``added``, ``removed`` or ``changed`` between the two latest reports for each path."""
    latest = _get_latest_reports(reports, 2)
    republished = latest.join(
        latest.filter(F.col("position") == 2).select("output_path"),
        "output_path",
        "semi",
    )

    def count_in_report(position: int) -> Column:
        return F.min_by(
            "count", F.when(F.col("position") == position, F.col("line_no"))
        )

    old, new = F.col("old_count"), F.col("new_count")
    return (
        read_rows(republished, lines, "output_path", "position")
        .groupBy("output_path", "word")
        .agg(
            count_in_report(2).alias("old_count"), count_in_report(1).alias("new_count")
        )
        .filter(~old.eqNullSafe(new))
        .withColumn(
            "change",
            F.when(old.isNull(), "added")
            .when(new.isNull(), "removed")
            .otherwise("changed"),
        )
    )


def merge_current_reports(reports: DataFrame, lines: DataFrame) -> DataFrame:
    """Merge the counts from each path's latest report, keeping only the first row per word within a report."""
    rows = read_rows(_get_latest_reports(reports, 1), lines)
    return merge_counts(
        rows.groupBy("report_id", "word").agg(
            F.min_by("count", "line_no").alias("count")
        )
    )


def replace_headers(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Replace the line at each ``report_id`` and ``header_line_no`` with ``header``. Body rows are not shuffled."""
    replaced = (
        lines.filter(_looks_like_header())
        .join(
            headers.withColumnRenamed("header_line_no", "line_no"),
            ["report_id", "line_no"],
            "left",
        )
        .withColumn("value", F.coalesce("header", "value"))
    )
    return lines.filter(~_looks_like_header()).unionByName(replaced.drop("header"))


def _get_latest_reports(reports: DataFrame, limit: int) -> DataFrame:
    return top_rows_per_group(
        reports, ["output_path"], [F.desc("published_at"), F.desc("report_id")], limit
    )


def _looks_like_header() -> Column:
    return F.col("value").startswith(HEADER_PREFIX)


def _with_line_stats(reports: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``n_lines`` and ``header_line_no``. Only a report's first line can be its header."""
    first_line = F.min("line_no")
    first_header = F.min(F.when(_looks_like_header(), F.col("line_no")))
    line_stats = lines.groupBy("report_id").agg(
        F.count("*").alias("n_lines"),
        F.when(first_header == first_line, first_line).alias("header_line_no"),
    )
    return reports.join(line_stats, "report_id", "left").fillna({"n_lines": 0})
