"""Overflow-checked sums for external counts, which may be arbitrarily large."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE_INTEGER = "decimal(38,0)"


def narrow_to_bigint(value: Column) -> Column:
    """Cast to BIGINT and fail the job on overflow, regardless of ANSI mode."""
    bigint_value = value.try_cast("long")
    overflow_error = F.raise_error("a sum of counts does not fit BIGINT")
    return F.when(value.isNotNull() & bigint_value.isNull(), overflow_error).otherwise(
        bigint_value
    )


def checked_sum(count: Column) -> Column:
    """Sum counts, failing only if the final result overflows, so the outcome is independent of row order."""
    return narrow_to_bigint(F.sum(count.cast(WIDE_INTEGER)))
