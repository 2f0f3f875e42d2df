"""Load count files and quarantine malformed lines for inspection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.functions.count_lines import validate_line
from lexitally.operators.counting import parse_count_lines
from lexitally.sources.tables import write_table

LINE_KEY = ("run_id", "shard_no", "line_no")


def load_count_lines(
    lines: DataFrame, table_path: str, quarantine_path: str
) -> DataFrame:
    """Write valid lines as typed rows and quarantine invalid ones unchanged, with their line key and ``verdict``.

    Returns ``n_lines`` per run and verdict, counted from the written tables.
    """
    loaded = write_table(parse_count_lines(lines, LINE_KEY), table_path)
    validated = lines.select(
        *LINE_KEY, "value", validate_line(F.col("value")).alias("verdict")
    )
    quarantined = write_table(
        validated.filter(F.col("verdict") != "ok"), quarantine_path
    )
    return (
        loaded.select("run_id", F.lit("ok").alias("verdict"))
        .unionByName(quarantined.select("run_id", "verdict"))
        .groupBy("run_id", "verdict")
        .agg(F.count("*").alias("n_lines"))
    )
