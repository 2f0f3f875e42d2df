"""Append streaming data to a stored table with exactly-once semantics."""

from pyspark.sql import DataFrame

from lexitally.functions.dates import utc_day
from lexitally.sources.filesystem import escape_glob
from lexitally.streaming.jobs import StreamJob


def append_stream(stream_df: DataFrame, path: str, *partition_by: str) -> StreamJob:
    """Append every row to a Parquet table.

    Spark's file sink records the files of each committed batch in a metadata log. Readers use that log, so
    partial output from an interrupted batch is never visible.
    """
    spark = stream_df.sparkSession
    writer = (
        stream_df.writeStream.format("parquet")
        .option("path", path)
        .partitionBy(*partition_by)
    )

    def read_output() -> DataFrame:
        return (
            spark.read.schema(stream_df.schema)
            .parquet(escape_glob(path))
            .select(stream_df.columns)
        )

    return StreamJob(spark, writer, f"{path}/_checkpoint", read_output)


def corpus_stream(lines: DataFrame, path: str) -> StreamJob:
    """Append the lines of incoming files to a corpus table partitioned by ``landed_day``."""
    corpus_df = lines.select(
        "file_id", "line_no", utc_day("landed_at").alias("landed_day"), "value"
    )
    return append_stream(corpus_df, path, "landed_day")
