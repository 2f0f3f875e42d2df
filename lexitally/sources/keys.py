"""Generate, store and load the Fernet key that encrypts a report's total."""

import base64
import re
import secrets
from dataclasses import dataclass, field

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession

from lexitally.functions import fernet
from lexitally.functions.text import ASCII_WHITESPACE
from lexitally.sources.filesystem import FileStore

KEY_FILE_NAME = "_fernet.key"
_KEY_BYTES = 32


@dataclass(frozen=True)
class ReportKey:
    """A validated Fernet key that is never exposed in ``repr``, error messages or query plans."""

    text: str = field(repr=False)

    def __post_init__(self):
        if not re.fullmatch(fernet.KEY_PATTERN, self.text.strip(ASCII_WHITESPACE)):
            raise ValueError("a key must be the padded URL-safe base64 of 32 bytes")

    @classmethod
    def generate(cls) -> "ReportKey":
        """Generate a key from the operating system's secure random source."""
        return cls(base64.urlsafe_b64encode(secrets.token_bytes(_KEY_BYTES)).decode())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ReportKey":
        """Load a key from a file."""
        return cls(FileStore(spark).read_small_file(path))

    @classmethod
    def load_or_create(cls, spark: SparkSession, path: str) -> "ReportKey":
        """Load the key, creating it first if it does not exist. An existing key is never overwritten."""
        store = FileStore(spark)
        if not store.exists(path):
            try:
                store.write_small_file(
                    path, cls.generate().text, replace=False, private=True
                )
            except Py4JJavaError:
                # A concurrent job may have written its key first, in which case both jobs use that key.
                if not store.exists(path):
                    raise
        return cls.load(spark, path)

    def row(self, spark: SparkSession, **values: int | str) -> DataFrame:
        """Return a single-row DataFrame with a ``key`` column and the given values.

        The key is passed as data because literals appear in query plans.
        """
        key_df = spark.createDataFrame(
            pa.Table.from_pylist([{"key": self.text, **values}])
        )
        return key_df.withColumn("key", fernet.parse_key("key"))

    def column(self, spark: SparkSession) -> Column:
        """Return the key as a scalar subquery for use in expressions on any DataFrame."""
        return self.row(spark).scalar()
