"""Test encrypted totals against a reference implementation built on OpenSSL and the standard library."""

import base64
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lexitally import ReportKey
from lexitally.functions import fernet
from lexitally.operators import sealing
from lexitally.plans.key_rotation import reencrypt_totals
from lexitally.queries import encryption
from lexitally.sources.tables import read_table
from tests import plain_fernet
from tests.awkward_tables import KEYS
from tests.helpers import assert_rows, table, words
from tests.plain_fernet import (
    parse_total,
    is_valid_key,
    extract_iv,
    make_test_key,
    extract_timestamp,
    unseal,
)


def load_valid_keys(data_dir):
    return {
        row["key_id"]: row["key_text"]
        for row in table(data_dir, "report_keys")
        if is_valid_key(row["key_text"])
    }


def load_decrypted_totals(data_dir):
    keys = load_valid_keys(data_dir)
    rows = table(data_dir, "sealed_totals")
    return {
        row["seal_id"]: {
            **row,
            "content": unseal(keys.get(row["key_id"]), row["token"]),
        }
        for row in rows
    }


def create_key_df(spark, key_text):
    return spark.createDataFrame([(1, key_text)], "key_id BIGINT, key_text STRING")


def create_encrypted_df(spark, tokens):
    rows = [(index, 1, token) for index, token in enumerate(tokens)]
    return spark.createDataFrame(rows, "seal_id BIGINT, key_id BIGINT, token STRING")


@pytest.mark.parametrize(
    "content", [b"", b"0", b"401751", b"9223372036854775807", b"x" * 100]
)
def test_token_equals_openssl_byte_for_byte(spark, content):
    key = fernet.parse_key(F.lit(make_test_key(200)))
    body = fernet.encrypt(
        F.lit(content),
        key,
        F.lit(bytes(range(16))),
        F.timestamp_seconds(F.lit(1_700_000_000)),
    )
    token = spark.range(1).select(fernet.sign(body, key)).first()[0]
    assert token == plain_fernet.encrypt(
        make_test_key(200), content, seconds=1_700_000_000
    )


def test_encrypt_totals(spark, data_dir):
    keys = load_valid_keys(data_dir)
    totals = {row["total_id"]: row for row in table(data_dir, "run_totals")}
    result = encryption.encrypt_totals(spark, data_dir).collect()
    assert sorted(row.total_id for row in result) == sorted(totals)
    for row in result:
        key = keys.get(totals[row.total_id]["key_id"])
        total = totals[row.total_id]["total_words"] or 0
        if key is None:
            assert row[1:] == ("no_key", None, None, None)
            continue
        assert (row.status, row.decrypted) == ("ok", total)
        assert unseal(key, row.token) == str(total).encode()
        assert (
            row.token_length
            == len(row.token)
            == (100 if len(str(total)) <= 15 else 120)
        )
        assert abs(
            datetime.now(timezone.utc) - extract_timestamp(row.token)
        ) < timedelta(minutes=10)
    both_runs = result + encryption.encrypt_totals(spark, data_dir).collect()
    ivs = [extract_iv(row.token) for row in both_runs if row.token]
    assert len(set(ivs)) == len(ivs)


def test_decrypt_totals(spark, data_dir):
    keys, expected = load_valid_keys(data_dir), []
    for seal_id, row in load_decrypted_totals(data_dir).items():
        if row["key_id"] not in keys:
            expected.append((seal_id, "no_key", None, None))
        elif parse_total(row["content"]) is None:
            expected.append(
                (
                    seal_id,
                    "bad_token" if row["content"] is None else "bad_total",
                    None,
                    None,
                )
            )
        else:
            expected.append(
                (
                    seal_id,
                    "ok",
                    parse_total(row["content"]),
                    extract_timestamp(row["token"]),
                )
            )
    assert_rows(encryption.decrypt_totals(spark, data_dir), expected)


def test_sealed_total_sums(spark, data_dir):
    totals_by_day = defaultdict(list)
    for row in load_decrypted_totals(data_dir).values():
        totals_by_day[row["received_at"].date()].append(parse_total(row["content"]))
    expected = [
        (
            day,
            len(totals) - totals.count(None),
            totals.count(None),
            sum(filter(None, totals)),
        )
        for day, totals in totals_by_day.items()
    ]
    assert_rows(encryption.sealed_total_sums(spark, data_dir), expected)


def test_rotate_total_keys(spark, data_dir):
    keys = load_valid_keys(data_dir)
    original_rows = load_decrypted_totals(data_dir)
    result = encryption.rotate_total_keys(spark, data_dir).collect()
    assert sorted(row.seal_id for row in result) == sorted(original_rows)
    for row in result:
        original = original_rows[row.seal_id]
        if original["content"] is None:
            assert row[1:] == ("kept", original["key_id"], original["token"], None)
        else:
            assert (row.status, row.key_id, row.total_words) == (
                "rotated",
                max(keys),
                parse_total(original["content"]),
            )
            assert unseal(keys[max(keys)], row.token) == original["content"]
            assert extract_iv(row.token) != extract_iv(original["token"])


def test_encrypted_source_headers(spark, data_dir):
    keys = load_valid_keys(data_dir)
    totals = defaultdict(int)
    for document in table(data_dir, "documents"):
        totals[document["source"]] += len(words(document["text"]))
    result = encryption.encrypted_source_headers(spark, data_dir).collect()
    assert len(result) == len(totals)
    for source, plain_header, header, total in result:
        assert (plain_header, total) == (
            f"total_words:{totals[source]}",
            totals[source],
        )
        assert (
            unseal(keys[min(keys)], header.removeprefix("total_words:"))
            == str(total).encode()
        )


def test_detects_tampering_at_every_token_position(spark):
    token = plain_fernet.encrypt(make_test_key(1), b"12345")
    tampered_tokens = [
        token[:index] + replacement + token[index + 1 :]
        for index, character in enumerate(token)
        for replacement in {"A", "_", "/", "=", chr(ord(character) + 1)} - {character}
    ]
    result_df = sealing.decrypt_totals(
        create_encrypted_df(spark, tampered_tokens),
        create_key_df(spark, make_test_key(1)),
    )
    assert_rows(
        result_df.groupBy("status").count(), [("bad_token", len(tampered_tokens))]
    )


def test_out_of_range_timestamp_does_not_fail_decryption(spark):
    token = plain_fernet.encrypt(make_test_key(1), b"5", seconds=2**64 - 1)
    result_df = sealing.decrypt_totals(
        create_encrypted_df(spark, [token]), create_key_df(spark, make_test_key(1))
    )
    assert_rows(result_df, [(0, "ok", 5, None)])


def test_strict_mode_fails_on_wrong_key_even_when_only_counting(spark):
    encrypted_df = create_encrypted_df(
        spark, [plain_fernet.encrypt(make_test_key(1), b"5")]
    )
    assert (
        sealing.decrypt_totals(
            encrypted_df, create_key_df(spark, make_test_key(1)), strict=True
        ).count()
        == 1
    )
    with pytest.raises(PySparkException, match="total 0 cannot be read: bad_token"):
        sealing.decrypt_totals(
            encrypted_df, create_key_df(spark, make_test_key(2)), strict=True
        ).count()


def test_constant_totals_produce_valid_tokens_with_unique_ivs(spark):
    key = ReportKey(make_test_key(9))
    tokens = [
        row.token
        for row in sealing.encrypt_rows(
            spark.range(30), F.lit("7"), key.column(spark)
        ).collect()
    ]
    assert {unseal(key.text, token) for token in tokens} == {b"7"}
    assert len({extract_iv(token) for token in tokens}) == 30


def test_key_does_not_leak_into_query_plan_or_repr(spark):
    key = ReportKey(make_test_key(9))
    encrypted_df = sealing.encrypt_rows(spark.range(2), F.lit("7"), key.column(spark))
    encrypted_df.collect()
    debug_text = (encrypted_df._jdf.queryExecution().toString() + repr(key)).lower()
    raw_key = base64.urlsafe_b64decode(key.text)
    assert not any(
        secret.lower() in debug_text
        for secret in (key.text[:20], raw_key[:8].hex(), raw_key[16:24].hex())
    )


def test_key_rotation_output_excludes_plaintext_totals(spark, awkward_dir, tmp_path):
    encrypted_df = read_table(spark, awkward_dir, "sealed_totals")
    reencrypt_totals(
        encrypted_df,
        read_table(spark, awkward_dir, "report_keys"),
        str(tmp_path / "rotated"),
    )
    assert spark.read.parquet(str(tmp_path / "rotated")).columns == [
        "seal_id",
        "status",
        "key_id",
        "token",
    ]


def test_select_key_raises_without_valid_key(spark):
    with pytest.raises(ValueError, match="no usable key"):
        sealing.select_key(create_key_df(spark, KEYS[4]), newest=False)


def test_key_file_is_created_once_with_owner_only_permissions(spark, tmp_path):
    path = tmp_path / "keys" / "_fernet.key"
    key = ReportKey.load_or_create(spark, str(path))
    assert ReportKey.load_or_create(spark, str(path)) == key != ReportKey.generate()
    assert path.read_text() == key.text
    assert path.stat().st_mode & 0o077 == 0


def test_corrupt_key_file_raises_and_is_not_overwritten(spark, tmp_path):
    path = tmp_path / "_fernet.key"
    path.write_text(KEYS[4])
    with pytest.raises(ValueError) as exc_info:
        ReportKey.load_or_create(spark, str(path))
    assert KEYS[4] not in str(exc_info.value)
    assert path.read_text() == KEYS[4]
