"""Row numbers, running sums, lag and top-N for ordered groups of any size.

A plain window function processes each group in a single task. These operators split a group into ordered chunks
and process each chunk independently, exchanging only one or two rows per chunk to carry values across boundaries.
Group keys must not be null.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexitally.functions.text import ColumnOrName
from lexitally.operators.skew import lookup_join
from lexitally.workspace import materialize

# Row ID column whose values are consecutive within a partition.
SERIAL = "serial"
LINE_CHUNK_BITS = 16
SHORT_LIST_ROWS = 10_000


def sort_into_partitions(rows: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Sort the rows and add each row's partition ID (``task``) and row ID (``serial``).

    Range partitioning samples its boundaries, so the result is materialized to keep them stable for later steps.
    """
    ordered = rows.orderBy(*order)
    return materialize(
        ordered.withColumns(
            {"task": F.spark_partition_id(), SERIAL: F.monotonically_increasing_id()}
        )
    )


def with_running_sums(
    rows: DataFrame,
    keys: Sequence[str],
    run: Sequence[str],
    run_order: Sequence[ColumnOrName] = (),
    **steps: Column,
) -> DataFrame:
    """Add running sums to sorted, materialized rows without reshuffling them.

    Rows with the same ``keys`` and ``run`` must have consecutive ``serial`` values and equal ``steps``. Runs within
    a group are ordered by ``run_order``, which defaults to ``run``. A step of ``lit(1)`` produces row numbers.
    """
    run_keys = [*keys, *run]
    earlier_runs = (
        Window.partitionBy(*keys)
        .orderBy(*(run_order or run))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    run_offsets = (
        rows.groupBy(*run_keys)
        .agg(
            F.min(SERIAL).alias("_first"),
            *[F.sum(step).alias(name) for name, step in steps.items()],
        )
        .withColumns(
            {name: F.zeroifnull(F.sum(name).over(earlier_runs)) for name in steps}
        )
    )
    position_in_run = F.col(SERIAL) - F.col("_first") + 1
    return (
        lookup_join(rows, materialize(run_offsets), run_keys)
        .withColumns(
            {name: F.col(name) + position_in_run * step for name, step in steps.items()}
        )
        .drop("_first")
    )


def with_positions(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group, for any total order. Shuffles the rows once."""
    sorted_rows = sort_into_partitions(rows, [*keys, *order])
    return with_running_sums(sorted_rows, keys, ["task"], position=F.lit(1)).drop(
        "task", SERIAL
    )


def with_previous(
    rows: DataFrame, keys: Sequence[str], line_no: str, value: Column, name: str
) -> DataFrame:
    """Add the previous row's ``value``, or null for the first row of a group. ``value`` must be non-null.

    Line numbers must be unique within a group. Most rows are resolved within their chunk of 65,536 line numbers.
    Only each chunk's first and last rows are passed to a second, coarser chunk level, and then to a group-wide window.
    """
    resolved = []
    remaining = rows.withColumn("_waiting", F.lit(True))
    is_first = F.col(name).isNull()
    is_pending = F.col("_waiting")
    for bits in (LINE_CHUNK_BITS, 2 * LINE_CHUNK_BITS):
        window = Window.partitionBy(*keys, F.shiftright(line_no, bits)).orderBy(line_no)
        lagged = remaining.withColumns(
            {name: F.lag(value).over(window), "_next": F.lead(line_no).over(window)}
        )
        resolved.append(lagged.filter(is_pending & ~is_first))
        remaining = lagged.filter(is_first | F.isnull("_next")).select(
            *rows.columns, is_first.alias("_waiting")
        )
    group_window = Window.partitionBy(*keys).orderBy(line_no)
    resolved.append(
        remaining.withColumn(name, F.lag(value).over(group_window)).filter(is_pending)
    )
    return reduce(
        DataFrame.unionByName, [df.select(*rows.columns, name) for df in resolved]
    )


def top_rows(rows: DataFrame, order: Sequence[ColumnOrName], limit: int) -> DataFrame:
    """Return the top ``limit`` rows with their ``position``. Small limits merge the top rows of each partition."""
    if limit > SHORT_LIST_ROWS:
        return _limit_by_position(with_positions(rows, [], order), limit)
    return (
        rows.orderBy(*order)
        .limit(limit)
        .withColumn("position", F.row_number().over(Window.orderBy(*order)))
    )


def top_rows_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group with their ``position``.

    Up to ``windowGroupLimitThreshold``, Spark applies the limit in each task before the shuffle, so skewed
    groups shuffle few rows. Larger limits fall back to ``with_positions``.
    """
    if limit <= int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = rows.withColumn(
            "position", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
    else:
        ranked = with_positions(rows, keys, order)
    return _limit_by_position(ranked, limit)


def _limit_by_position(ranked: DataFrame, limit: int) -> DataFrame:
    return ranked.filter(F.col("position") <= limit).withColumn(
        "position", F.col("position").cast("int")
    )
