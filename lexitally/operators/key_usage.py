"""Report which records still depend on each encryption key, for review before a key is retired."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.functions import fernet
from lexitally.functions.dates import utc_day

_USAGE_COUNT_COLUMNS = ("n_reports", "n_sealed", "n_waiting")


def summarize_key_usage(
    keys: DataFrame, reports: DataFrame, sent: DataFrame, pending: DataFrame
) -> DataFrame:
    """Count the encrypted reports, sent totals and pending totals referencing each key, with its last day of use.

    ``status`` is ``usable``, ``unusable``, or ``unknown`` for a referenced ID that is missing from ``keys``. Rows
    that reference no key are counted under a null ID.
    """
    usage_events = (
        _to_usage_events(reports.filter("encrypted"), "published_at", "n_reports")
        .unionByName(
            _to_usage_events(
                sent.select("seal_id", "key_id", "received_at").distinct(),
                "received_at",
                "n_sealed",
            )
        )
        .unionByName(_to_usage_events(pending, "finished_at", "n_waiting"))
    )
    counts = usage_events.groupBy("key_id").agg(
        *[
            F.count_if(F.col("tally") == name).alias(name)
            for name in _USAGE_COUNT_COLUMNS
        ],
        utc_day(F.max("used_at")).alias("last_used_day"),
    )
    status = F.when(fernet.is_key("key_text"), "usable").otherwise("unusable")
    key_status = keys.select("key_id", status.alias("status"))
    return (
        key_status.join(counts, "key_id", "full")
        .fillna("unknown", ["status"])
        .fillna(0, list(_USAGE_COUNT_COLUMNS))
    )


def _to_usage_events(df: DataFrame, timestamp_col: str, metric_name: str) -> DataFrame:
    return df.select(
        "key_id",
        F.col(timestamp_col).alias("used_at"),
        F.lit(metric_name).alias("tally"),
    )
