"""Tests for reading and auditing archived reports, checked against a pure-Python reference parser."""

import re
from collections import defaultdict
from itertools import pairwise

import pytest
from pyspark.errors import PySparkException

from lexitally.plans.key_rotation import reencrypt_archive
from lexitally.queries import archive, encryption
from lexitally.sources.tables import read_table
from tests import awkward_tables
from tests.helpers import WHITESPACE, assert_rows, collect_rows, table
from tests.plain_fernet import parse_total, is_valid_key, unseal


def parse_reports(data_dir):
    keys = {row["key_id"]: row["key_text"] for row in table(data_dir, "report_keys")}
    all_lines = sorted(
        table(data_dir, "report_lines"), key=lambda line: line["line_no"]
    )
    for report in table(data_dir, "report_files"):
        lines = [
            line["value"]
            for line in all_lines
            if line["report_id"] == report["report_id"]
        ]
        if not lines or not lines[0].startswith("total_words:"):
            yield report, "no_header" if lines else "empty", None, lines
            continue
        header_value = lines[0].partition(":")[2].strip(WHITESPACE)
        key = keys.get(report["key_id"])
        plaintext = (
            unseal(key, header_value) if report["encrypted"] else header_value.encode()
        )
        if plaintext is None:
            status = "bad_token" if is_valid_key(key) else "no_key"
        else:
            status = "bad_total" if parse_total(plaintext) is None else "ok"
        yield report, status, parse_total(plaintext), lines[1:]


def test_read_published_reports(spark, data_dir):
    expected = [
        (report["report_id"], *status_and_total, len(body))
        for report, *status_and_total, body in parse_reports(data_dir)
    ]
    assert_rows(archive.read_published_reports(spark, data_dir), expected)


def test_report_audit(spark, data_dir):
    expected = []
    for report, _, total, body in parse_reports(data_dir):
        fields = [
            line.partition("," if report["row_format"] == "csv" else "\t")
            for line in body
        ]
        rows = [
            (-int(count), word)
            for word, _, count in fields
            if re.fullmatch(r"(?a)\s*[+-]?\d+\s*", count)
        ]
        row_sum = -sum(negated_count for negated_count, _ in rows)
        is_truncated = len(rows) > 0 and report["top_n"] == len(rows)
        total_ok = (
            None
            if total is None
            else row_sum == total or (is_truncated and row_sum < total)
        )
        n_duplicates = len(rows) - len({word for _, word in rows})
        n_misordered = sum(current < previous for previous, current in pairwise(rows))
        n_malformed = len(body) - len(rows)
        expected.append(
            (
                report["report_id"],
                total,
                len(rows),
                row_sum,
                n_malformed,
                n_duplicates,
                n_misordered,
                total_ok,
            )
        )
    assert_rows(archive.report_audit(spark, data_dir), expected)


def test_report_total_history(spark, data_dir):
    histories, expected = defaultdict(list), []
    for report, status, total, _ in parse_reports(data_dir):
        if status == "ok":
            entry = (
                report["published_at"],
                report["report_id"],
                report["row_format"],
                total,
            )
            histories[report["output_path"]].append(entry)
    for path, history in histories.items():
        prev_format = prev_total = None
        for position, (_, report_id, row_format, total) in enumerate(
            sorted(history), 1
        ):
            change = None if prev_total is None else total - prev_total
            lost_state = row_format == prev_format == "csv" and change < 0
            expected.append((path, position, report_id, total, change, lost_state))
            prev_format, prev_total = row_format, total
    assert_rows(archive.report_total_history(spark, data_dir), expected)


def test_rotate_report_keys(spark, data_dir):
    latest_key_id = max(
        row["key_id"]
        for row in table(data_dir, "report_keys")
        if is_valid_key(row["key_text"])
    )
    expected = []
    for report, status, total, _ in parse_reports(data_dir):
        rotated = report["encrypted"] and status == "ok"
        expected.append(
            (
                report["report_id"],
                latest_key_id if rotated else report["key_id"],
                rotated,
                status,
                total,
            )
        )
    assert_rows(encryption.rotate_report_keys(spark, data_dir), expected)


def test_key_rotation_changes_only_readable_encrypted_headers(
    spark, awkward_dir, tmp_path
):
    tables = [
        read_table(spark, awkward_dir, name)
        for name in ("report_files", "report_lines", "report_keys")
    ]
    reencrypt_archive(*tables, str(tmp_path))
    before = sorted(collect_rows(tables[1]))
    after = sorted(collect_rows(spark.read.parquet(str(tmp_path / "lines"))))
    assert [line[:2] for line in after] == [line[:2] for line in before]
    new_tokens = [
        new[2].removeprefix("total_words:")
        for old, new in zip(before, after)
        if old != new
    ]
    assert [unseal(awkward_tables.KEYS[5], token) for token in new_tokens] == [
        b"11",
        b"50",
        b"8",
    ]


def test_edge_case_reports_cover_every_status(awkward_dir):
    statuses = {status for _, status, _, _ in parse_reports(awkward_dir)}
    assert statuses == {"ok", "empty", "no_header", "no_key", "bad_token", "bad_total"}


def test_report_audit_raises_when_row_sum_overflows_bigint(spark, tmp_path):
    tables = awkward_tables.build_tables()
    tables["report_lines"] += [(0, 50, f"huge\t{awkward_tables.MAX_INT64}")]
    with pytest.raises(PySparkException, match="does not fit BIGINT"):
        archive.report_audit(spark, awkward_tables.write(tmp_path, tables)).collect()
