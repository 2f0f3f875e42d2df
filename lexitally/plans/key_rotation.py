"""Re-encrypt stored totals and archived reports with the newest key so that older keys can be retired.

Each job reads back its output so that it can be verified before any key is retired.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.functions.count_lines import parse_total
from lexitally.operators.report_archive import read_totals, replace_headers
from lexitally.operators.sealing import (
    select_key,
    rotate_keys,
    decrypt_rows,
    with_headers,
)
from lexitally.sources.tables import write_table
from lexitally.workspace import materialize


def reencrypt_totals(
    encrypted_totals: DataFrame, keys: DataFrame, path: str
) -> DataFrame:
    """Write the re-encrypted table, which contains tokens but no plaintext totals.

    Returns the stored rows with ``total_words`` decrypted from each new token.
    """
    key_id, key = select_key(keys, newest=True)
    stored = write_table(rotate_keys(encrypted_totals, keys, key_id, key), path)
    decrypted = decrypt_rows(
        stored, F.when(F.col("status") == "rotated", F.col("token")), key
    )
    return decrypted.select(
        *stored.columns, parse_total(F.col("content")).alias("total_words")
    )


def reencrypt_archive(
    reports: DataFrame, lines: DataFrame, keys: DataFrame, output_dir: str
) -> DataFrame:
    """Copy the archive to ``reports`` and ``lines`` under ``output_dir``, re-encrypting its headers.

    Unencrypted reports and those with an unreadable total are copied unchanged. Returns each stored
    report's ``key_id``, whether it was ``rotated``, and its ``status`` and ``total_words`` as read back.
    """
    key_id, key = select_key(keys, newest=True)
    decrypted = read_totals(reports, lines, keys).filter(
        F.col("encrypted") & F.col("total_words").isNotNull()
    )
    headers = materialize(
        with_headers(decrypted, key).select("report_id", "header_line_no", "header")
    )
    flagged = reports.join(headers, "report_id", "left").withColumn(
        "rotated", F.col("header").isNotNull()
    )
    rekeyed = flagged.withColumn(
        "key_id", F.when(F.col("rotated"), key_id).otherwise(F.col("key_id"))
    )
    stored_reports = write_table(
        rekeyed.select(*reports.columns, "rotated"), f"{output_dir}/reports"
    )
    stored_lines = write_table(replace_headers(lines, headers), f"{output_dir}/lines")
    stored_totals = read_totals(stored_reports, stored_lines, keys)
    return stored_totals.select(
        "report_id", "key_id", "rotated", "status", "total_words"
    )
