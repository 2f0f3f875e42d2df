"""Input tables and vocabulary files for the training-data jobs."""

import base64
import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from lexitally.sources.filesystem import escape_glob
from lexitally.sources.tables import SCHEMAS

DOCUMENTS_SCHEMA = SCHEMAS["documents"]
PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"

BYTE_BPE_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_BPE_FILE = "word_bpe_49k.json"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``benchmark`` Parquet table with all its stored columns."""
    return spark.read.parquet(escape_glob(f"{data_dir}/{table_name}.parquet"))


def tokenizer_file(filename: str, directory: str | None = None) -> str:
    """Return the path to a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], filename))


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a BPE rank file. Each line has a base64-encoded token and its rank, which is also the token id."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}
