"""Convert raw documents to training token IDs: filter by language, deduplicate, decontaminate and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Every stage except the last
filters ``docs`` and leaves its columns unchanged. Empty input produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.llm.byte_bpe import encode_documents
from lexitally.llm.contamination import drop_contaminated
from lexitally.llm.exact_duplicates import drop_exact_duplicates
from lexitally.llm.language_id import fit_language_model
from lexitally.llm.near_duplicates import drop_near_duplicates
from lexitally.llm.tables import BYTE_BPE_FILE, read_input, read_ranks, tokenizer_file
from lexitally.sources.tables import write_table
from lexitally.workspace import create_work_folder


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled rows and drop documents where no language exceeds 50% probability.

    Null texts and texts without letters are also dropped. Rows are not filtered on their own label, which may be null.
    """
    return fit_language_model(
        docs, read_ranks(tokenizer_file(BYTE_BPE_FILE))
    ).drop_unidentified(docs)


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping one row with the largest ID. Null is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ID in each cluster linked by 80% five-word shingle overlap. Texts without words are kept."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_input(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``ids``, ``n_tokens`` and a SHA-256 of the decoded bytes per row. Null text has no tokens."""
    encoded_df = encode_documents(docs, tokenizer_file(BYTE_BPE_FILE), round_trip=True)
    return encoded_df.select(
        "doc_id", "ids", "n_tokens", F.sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory to avoid recomputation."""
    docs = read_input(spark, sf_dir, "documents")
    work_dir = create_work_folder(spark, "pipeline")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{work_dir}/{name}")
    return docs
