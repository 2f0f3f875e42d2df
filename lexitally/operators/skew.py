"""Joins and group sums that keep partitions balanced when keys are skewed.

Adaptive query execution splits a skewed join only when both inputs come directly from a shuffle, which
is not the case when one is an aggregate. These helpers do not rely on it. They never broadcast
a lookup table larger than ``spark.lexitally.broadcastLimitBytes``, and their joins are null-safe.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from lexitally.session import shuffle_partitions
from lexitally.workspace import materialize

BROADCAST_LIMIT_SETTING = "spark.lexitally.broadcastLimitBytes"
SALT = "_salt"

_DEFAULT_BROADCAST_LIMIT_BYTES = 64 << 20
_FIELD_BYTES = 8
_HASH_ENTRY_BYTES = 32


def fits_broadcast(rows: DataFrame) -> bool:
    """Scan the rows and return whether their estimated size is within the broadcast limit."""
    size_bytes = rows.agg(F.sum(_estimate_row_bytes(rows.schema))).first()[0] or 0
    return size_bytes <= _broadcast_limit(rows.sparkSession)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the rows fit within the broadcast limit. Intended for joins without hot keys."""
    return F.broadcast(rows) if fits_broadcast(rows) else rows


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table of any size that has one row per key; ``how`` is inner, left, semi or anti.

    The lookup is broadcast if it fits. Otherwise a salted join is used, which needs an extra pass over
    the key columns of ``rows``. Materialize any input whose join keys are expensive to compute.
    """
    if fits_broadcast(lookup):
        return _join(rows, F.broadcast(lookup), keys, how)
    return salted_join(rows, lookup, keys, find_hot_keys(rows, keys), how)


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return the keys with more rows than half an average shuffle partition, and the number of salt buckets for each.

    This threshold allows at most two hot keys per shuffle partition. Keys are stored as hashes, so the result is
    safe to broadcast. ``weight`` names a column holding the number of rows that each input row represents.
    """
    key_counts = rows.groupBy(F.xxhash64(*keys).alias("_key_hash")).agg(
        F.sum(weight or F.lit(1)).alias("_rows")
    )
    share = F.col("_rows") / key_counts.agg(F.sum("_rows")).scalar()
    n_buckets = F.ceil(share * 2 * shuffle_partitions(rows.sparkSession)).cast("int")
    return materialize(
        key_counts.select("_key_hash", n_buckets.alias("_slices")).filter(
            F.col("_slices") > 1
        )
    )


def with_salt(rows: DataFrame, keys: Sequence[str], hot_keys: DataFrame) -> DataFrame:
    """Add ``_salt``: a 1-based bucket for hot keys, otherwise 0. Rows with the same key and partition share a salt."""
    salt = F.zeroifnull(F.spark_partition_id() % F.col("_slices") + 1)
    return (
        _with_slice_counts(rows, keys, hot_keys).withColumn(SALT, salt).drop("_slices")
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    hot_keys: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Run one sort-merge join, replicating the lookup row of each key from ``find_hot_keys`` per salt bucket."""
    salts = F.coalesce(F.sequence(F.lit(1), "_slices"), F.array(F.lit(0)))
    salted_lookup = (
        _with_slice_counts(lookup, keys, hot_keys)
        .withColumn(SALT, F.explode(salts))
        .drop("_slices")
    )
    return _join(
        with_salt(rows, keys, hot_keys), salted_lookup.hint("merge"), [*keys, SALT], how
    ).drop(SALT)


def with_group_sums(rows: DataFrame, keys: Sequence[str], **exprs: Column) -> DataFrame:
    """Compute ``sum(...) OVER (PARTITION BY keys)`` without sending a whole group to one task.

    Single-row groups use their own value as the sum, which keeps the long tail out of the lookup table. The
    input is read more than once, so it should be materialized.
    """
    sums = rows.groupBy(*keys).agg(
        F.count("*").alias("_members"),
        *[F.sum(value).alias(name) for name, value in exprs.items()],
    )
    multi_row_sums = materialize(sums.filter(F.col("_members") > 1).drop("_members"))
    joined = lookup_join(rows, multi_row_sums, keys, "left")
    return joined.withColumns(
        {name: F.coalesce(F.col(name), value) for name, value in exprs.items()}
    )


def _with_slice_counts(
    rows: DataFrame, keys: Sequence[str], hot_keys: DataFrame
) -> DataFrame:
    return rows.join(
        F.broadcast(hot_keys), F.xxhash64(*keys) == F.col("_key_hash"), "left"
    ).drop("_key_hash")


def _join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(lookup.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def _broadcast_limit(spark: SparkSession) -> int:
    return int(
        spark.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT_BYTES))
    )


def _estimate_row_bytes(schema: StructType) -> Column:
    """Estimate a row's size in bytes in a broadcast hash table."""
    return sum(
        (_estimate_value_bytes(F.col(field.name), field.dataType) for field in schema),
        F.lit(_HASH_ENTRY_BYTES),
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            F.lit(_FIELD_BYTES),
        )
    if isinstance(data_type, ArrayType):
        overhead = F.lit(_FIELD_BYTES).cast("long")
        array_bytes = F.aggregate(
            value,
            overhead,
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
        return F.coalesce(array_bytes, overhead)
    if isinstance(data_type, MapType):
        raise TypeError(
            f"cannot measure a lookup column of type {data_type.simpleString()}"
        )
    if isinstance(data_type, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(value), F.lit(0)).cast("long") + _FIELD_BYTES
    return F.lit(_FIELD_BYTES)
