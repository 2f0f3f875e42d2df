"""Queries that run each operator on a full table in a data directory. Large outputs are summarized as digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.llm import personal_data, url_filter
from lexitally.llm.byte_bpe import encode_documents
from lexitally.llm.contamination import find_contamination
from lexitally.llm.exact_duplicates import find_exact_duplicates
from lexitally.llm.language_id import fit_language_model
from lexitally.llm.licenses import scan_licenses
from lexitally.llm.main_text import extract_main_text
from lexitally.llm.near_duplicates import Similarity, find_near_duplicates
from lexitally.llm.tables import (
    BYTE_BPE_FILE,
    WORD_BPE_FILE,
    read_input,
    read_ranks,
    tokenizer_file,
)
from lexitally.llm.token_files import write_token_dataset
from lexitally.workspace import create_work_folder

NEAR_DUPLICATE_SIMILARITY = Similarity(min_percent=85, shingle_words=5)
END_OF_DOCUMENT_ID = 2
URL_RULES = [
    url_filter.UrlRule("allow", "com"),
    url_filter.UrlRule("block", "example.com", "/en/"),
    url_filter.UrlRule("allow", "www.example.com", "/en/"),
    url_filter.UrlRule("block", "net", "/es/"),
    url_filter.UrlRule("block", "net", "/fr/"),
]

EXACT_DUPLICATE_GROUPS_SQL = """
WITH contents AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS content
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(content) AS text_sha256
FROM contents WINDOW copies AS (PARTITION BY content)
"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using an 85% Jaccard threshold on five-word shingles."""
    return find_near_duplicates(
        read_input(spark, data_dir, "documents"), NEAR_DUPLICATE_SIMILARITY
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licenses, their most restrictive terms and the matching sentence ids."""
    detections = scan_licenses(read_input(spark, data_dir, "documents"))
    return detections.withColumns(
        {name: F.array_join(name, ",") for name in ("licenses", "sentence_ids")}
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans. The per-kind counts and the digest cover base spans only."""
    classifier = personal_data.fit_span_classifier(personal_data.starter_lessons(spark))
    detections = personal_data.find_personal_data(
        read_input(spark, data_dir, "documents"), classifier
    )
    base_spans = F.filter("spans", lambda span: span["is_base"])

    def count_base_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )

    return detections.select(
        "doc_id",
        *map(count_base_spans, personal_data.BASE_KINDS),
        _list_digest(format_spans(base_spans)).alias("base_sha256"),
        F.array_join(format_spans(F.col("spans")), ",").alias("spans"),
        (F.size("spans") - F.size(base_spans)).cast("long").alias("n_added"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group size and the id of the document to keep."""
    return find_exact_duplicates(read_input(spark, data_dir, "documents"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing boilerplate such as menus, ads, comments and markup."""
    return extract_main_text(read_input(spark, data_dir, "pages"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with the multilingual byte-level BPE vocabulary."""
    docs = read_input(spark, data_dir, "documents")
    return encode_documents(
        docs, tokenizer_file(BYTE_BPE_FILE), round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        _list_digest(F.col("ids").cast("array<string>")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, read them back, and return each one's offset, length and checksum."""
    docs = read_input(spark, data_dir, "documents")
    output_dir = create_work_folder(spark, "tokens")
    dataset = write_token_dataset(
        docs, output_dir, tokenizer_file(WORD_BPE_FILE), END_OF_DOCUMENT_ID
    )
    return dataset.documents().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by ``URL_RULES``, falling back to a classifier trained on seed-word-labelled pages."""
    pages = read_input(spark, data_dir, "pages")
    segmenter = url_filter.Segmenter.from_vocabulary(
        tokenizer_file(WORD_BPE_FILE), url_filter.SEED_WORDS
    )
    classifier = url_filter.fit_url_classifier(
        url_filter.label_by_seed_words(pages, segmenter), segmenter
    )
    return url_filter.judge_urls(pages, URL_RULES, classifier)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are ``held_out`` from training to measure accuracy."""
    docs = read_input(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    model = fit_language_model(
        docs.filter(~held_out), read_ranks(tokenizer_file(BYTE_BPE_FILE))
    )
    return model.predict(docs).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, count the words covered by benchmark 10-grams and the benchmark items matched."""
    contamination = find_contamination(
        read_input(spark, data_dir, "documents"),
        read_input(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _list_digest(F.sort_array(F.col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        "contaminated",
    )


def _list_digest(strings: Column) -> Column:
    return F.sha2(F.array_join(strings, ","), 256)
