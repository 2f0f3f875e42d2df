"""Settings shared by the batch, staged and streaming report jobs."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from lexitally.functions.text import DEFAULT_TOKENIZER, Tokenizer
from lexitally.sources.keys import KEY_FILE_NAME, ReportKey

DEFAULT_INPUT_DIR = "input_dir"
DEFAULT_OUTPUT_DIR = "output_dir"
DEFAULT_FILENAME = "output.txt"


@dataclass(frozen=True)
class ReportSettings:
    """Input, output and content settings for a report job.

    Attributes:
        input_dir: Folder of input text files.
        output_dir: Folder for the report and, by default, the key and streaming checkpoint.
        filename: Name of the report file in ``output_dir``.
        tokenizer: Tokenizer that controls lowercasing and the allowed characters.
        top_n: Maximum number of words to publish. None, zero or a negative number means no limit.
        encrypt: Whether to encrypt the total in the header.
        key: Encryption key. If omitted, the key at ``key_path`` is loaded or created.
        key_path: Path to the key file. Defaults to ``_fernet.key`` in ``output_dir``.
    """

    input_dir: str
    output_dir: str
    filename: str = DEFAULT_FILENAME
    tokenizer: Tokenizer = DEFAULT_TOKENIZER
    top_n: int | None = None
    encrypt: bool = True
    key: ReportKey | None = None
    key_path: str | None = None

    def __post_init__(self):
        if self.top_n is not None and type(self.top_n) is not int:
            raise TypeError(f"top_n must be an integer or None, not {self.top_n!r}")

    @property
    def report_path(self) -> str:
        """Path to the published report."""
        return f"{self.output_dir}/{self.filename}"

    @property
    def stored_key_path(self) -> str:
        """Path to the encryption key file."""
        return self.key_path or f"{self.output_dir}/{KEY_FILE_NAME}"

    def resolve_key(self, spark: SparkSession) -> ReportKey | None:
        """Return the key, loading or creating it if needed. If encryption is disabled, return None without any I/O."""
        if not self.encrypt:
            return None
        return self.key or ReportKey.load_or_create(spark, self.stored_key_path)
