"""Read and write the Parquet tables at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.sources.filesystem import escape_glob

SCHEMAS = {
    "corpus_lines": (
        "file_id BIGINT, line_no BIGINT, input_dir STRING, landed_at TIMESTAMP, modified_at TIMESTAMP, value STRING"
    ),
    "corpus_files": (
        "file_id BIGINT, input_dir STRING, file_name STRING, source_url STRING, landed_at TIMESTAMP, genre STRING"
    ),
    "count_lines": "run_id BIGINT, shard_no INT, line_no BIGINT, value STRING",
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "job_configs": (
        "config_id BIGINT, input_dir STRING, output_dir STRING, filename STRING, lowercase BOOLEAN, "
        "allowed_charset STRING, top_n INT, encrypt_total_words BOOLEAN"
    ),
    "report_files": (
        "report_id BIGINT, output_path STRING, published_at TIMESTAMP, row_format STRING, top_n INT, "
        "encrypted BOOLEAN, key_id BIGINT"
    ),
    "report_keys": "key_id BIGINT, key_path STRING, key_text STRING",
    "report_lines": "report_id BIGINT, line_no BIGINT, value STRING",
    "run_totals": "total_id BIGINT, key_id BIGINT, finished_at TIMESTAMP, total_words BIGINT",
    "sealed_totals": "seal_id BIGINT, key_id BIGINT, received_at TIMESTAMP, token STRING",
    "word_lists": "list_name STRING, word STRING",
}

REPARTITION_SETTING = "spark.lexitally.spreadTasks"

_REPARTITION_BLOCK_BITS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        escape_glob(_table_path(data_dir, name))
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


def read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``corpus_lines``, optionally repartitioned for tokenization."""
    return read_repartitioned(spark, data_dir, "corpus_lines")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``, optionally repartitioned for tokenization."""
    return read_repartitioned(spark, data_dir, "documents")


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, repartitioning it if ``spark.lexitally.spreadTasks`` sets a partition count.

    This helps when a table has fewer row groups than there are cores. Rows are hash-partitioned in small blocks
    by their position in the file, which avoids key skew and is deterministic across task retries.
    """
    df = read_table(spark, data_dir, name)
    num_partitions = int(spark.conf.get(REPARTITION_SETTING, "0"))
    if not num_partitions:
        return df
    block_hash = F.xxhash64(
        "_metadata.file_name",
        F.shiftright("_metadata.row_index", _REPARTITION_BLOCK_BITS),
    )
    return (
        df.withColumn("_block", block_hash)
        .repartition(num_partitions, "_block")
        .drop("_block")
    )


def _table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"
