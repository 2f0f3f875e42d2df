"""Encryption, verification and key rotation for tables of word totals.

Rows reference their key by ``key_id``. Key material is held in an internal column that is excluded from results.
"""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.functions import fernet
from lexitally.functions.count_lines import format_header, parse_total
from lexitally.functions.dates import utc_day
from lexitally.functions.numbers import WIDE_INTEGER
from lexitally.operators.skew import lookup_join

KEY = "_key"
_NONCE_BYTES = 16


def usable_keys(keys: DataFrame) -> DataFrame:
    """Return the ``key_id`` and parsed key for each row whose ``key_text`` is a valid Fernet key."""
    return keys.filter(fernet.is_key("key_text")).select(
        "key_id", fernet.parse_key("key_text").alias(KEY)
    )


def select_key(keys: DataFrame, *, newest: bool) -> tuple[int, Column]:
    """Return the highest valid key ID if ``newest``, otherwise the lowest, and its key as a scalar subquery."""
    valid_keys = usable_keys(keys)
    key_id = valid_keys.agg(F.max("key_id") if newest else F.min("key_id")).first()[0]
    if key_id is None:
        raise ValueError("there is no usable key")
    return key_id, valid_keys.filter(F.col("key_id") == key_id).select(KEY).scalar()


def with_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Add each row's key, or null if its ``key_id`` is null, unknown or refers to an invalid key."""
    return lookup_join(rows, usable_keys(keys), ["key_id"], "left")


def encrypt_rows(
    rows: DataFrame, plaintext: Column, key: Column, output_col: str = "token"
) -> DataFrame:
    """Add a Fernet token for each row's plaintext, or null if the plaintext or key is null.

    The IV is derived from a nonce that is unique per call and row. Since ``uuid`` is
    nondeterministic, Spark computes the body once and signs exactly the bytes that it emits.
    """
    nonce = F.concat(F.lit(secrets.token_bytes(_NONCE_BYTES)), F.uuid().cast("binary"))
    body = fernet.encrypt(
        plaintext.cast("binary"),
        key,
        fernet.derive_iv(key, nonce),
        F.current_timestamp(),
    )
    return (
        rows.withColumn("_body", body)
        .withColumn(output_col, fernet.sign(F.col("_body"), key))
        .drop("_body")
    )


def decrypt_rows(rows: DataFrame, token: Column, key: Column) -> DataFrame:
    """Verify and decrypt each token, adding ``content`` and ``issued_at``. Both are null for invalid tokens."""
    raw_token = F.col("_raw")
    return (
        rows.withColumn("_raw", fernet.decode_token(token))
        .withColumn("content", fernet.verify_and_decrypt(raw_token, key))
        .withColumn(
            "issued_at",
            F.when(F.col("content").isNotNull(), fernet.issue_time(raw_token)),
        )
        .drop("_raw")
    )


def with_headers(totals: DataFrame, key: Column | None) -> DataFrame:
    """Add the report ``header`` for each ``total_words``, encrypted if a key is given."""
    if key is None:
        return totals.withColumn("header", format_header(F.col("total_words")))
    encrypted = encrypt_rows(totals, F.col("total_words").cast("string"), key, "header")
    return encrypted.withColumn("header", format_header(F.col("header")))


def encrypt_totals(totals: DataFrame, keys: DataFrame) -> DataFrame:
    """Encrypt each total with its own key, then decrypt the token as a round-trip check.

    A null total is treated as 0. A row without a valid key gets status ``no_key`` and a null token.
    """
    key = F.col(KEY)
    encrypted = encrypt_rows(
        with_keys(totals, keys), F.coalesce("total_words", F.lit(0)).cast("string"), key
    )
    return decrypt_rows(encrypted, F.col("token"), key).select(
        "total_id",
        F.when(key.isNull(), "no_key").otherwise("ok").alias("status"),
        "token",
        F.length("token").alias("token_length"),
        F.col("content").cast("string").try_cast("long").alias("decrypted"),
    )


def decrypt_totals(
    encrypted: DataFrame, keys: DataFrame, *, strict: bool = False
) -> DataFrame:
    """Verify and decrypt each total, with status ``ok``, ``no_key``, ``bad_token`` or ``bad_total``.

    With ``strict``, the first row that is not ``ok`` fails the job, regardless of which columns are selected.
    """
    status = (
        F.when(F.col(KEY).isNull(), "no_key")
        .when(F.col("content").isNull(), "bad_token")
        .when(F.col("total_words").isNull(), "bad_total")
        .otherwise("ok")
    )
    is_ok = F.col("status") == "ok"
    decrypted = _decrypt_sent_totals(encrypted, keys).withColumn("status", status)
    if strict:
        error_message = F.format_string(
            "total %d cannot be read: %s", "seal_id", "status"
        )
        decrypted = decrypted.filter(F.assert_true(is_ok, error_message).isNull())
    return decrypted.select(
        "seal_id",
        "status",
        "total_words",
        F.when(is_ok, F.col("issued_at")).alias("issued_at"),
    )


def rotate_keys(
    encrypted: DataFrame, keys: DataFrame, new_key_id: int, new_key: Column
) -> DataFrame:
    """Re-encrypt every valid token with a new key. Other rows are left unchanged, with status ``kept``."""
    reencrypted = encrypt_rows(
        _decrypt_sent_totals(encrypted, keys), F.col("content"), new_key, "new_token"
    )
    is_rotated = F.col("new_token").isNotNull()
    return reencrypted.select(
        "seal_id",
        F.when(is_rotated, "rotated").otherwise("kept").alias("status"),
        F.when(is_rotated, F.lit(new_key_id).cast("long"))
        .otherwise(F.col("key_id"))
        .alias("key_id"),
        F.coalesce("new_token", "token").alias("token"),
    )


def sum_totals_per_day(encrypted: DataFrame, keys: DataFrame) -> DataFrame:
    """Sum the readable totals per UTC day and count readable and unreadable rows. Sums may exceed 64 bits."""
    decrypted = _decrypt_sent_totals(
        encrypted.withColumn("received_day", utc_day("received_at")),
        keys,
        "received_day",
    )
    total = F.col("total_words")
    return decrypted.groupBy("received_day").agg(
        F.count(total).alias("n_readable"),
        F.count_if(total.isNull()).alias("n_unreadable"),
        F.sum(F.coalesce(total, F.lit(0)).cast(WIDE_INTEGER)).alias("total_words"),
    )


def _decrypt_sent_totals(
    encrypted: DataFrame, keys: DataFrame, *keep: str
) -> DataFrame:
    """Decrypt and parse totals. Resent rows are exact duplicates, so deduplicate first to avoid redundant work."""
    deduplicated = with_keys(
        encrypted.select("seal_id", "key_id", "token", *keep).distinct(), keys
    )
    return decrypt_rows(deduplicated, F.col("token"), F.col(KEY)).withColumn(
        "total_words", parse_total(F.col("content"))
    )
