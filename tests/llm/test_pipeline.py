"""Test that each pipeline stage filters out the documents it targets and clean documents are encoded as token IDs."""

import pytest

import corpus_pipeline
from lexitally.llm.byte_bpe import decode_documents
from lexitally.llm.tables import DOCUMENTS_SCHEMA
from tests.helpers import assert_rows
from tests.llm.inputs import documents, generate_text

CLEAN, COPIED, REVISED, SECRET = (
    " ".join(generate_text(seed, 80)) for seed in range(4)
)
TEXTS = {
    1: CLEAN,
    2: None,
    3: "12 34",
    4: COPIED.upper(),
    5: COPIED,
    6: REVISED,
    7: f"{REVISED} more",
    8: f"It says {SECRET}",
    9: " ".join(generate_text(9, 40_000)),
}


@pytest.mark.parametrize(
    ("texts", "survivors"), [(TEXTS, [1, 5, 6, 9]), ({}, [])], ids=["planted", "empty"]
)
def test_only_clean_documents_are_encoded(spark, tmp_path, rank_file, texts, survivors):
    rows = [
        (doc_id, text, None if doc_id == 1 else "en", None, None)
        for doc_id, text in texts.items()
    ]
    documents(spark, rows + rows[:1], DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spark.createDataFrame([(1, SECRET)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    decoded_df = decode_documents(corpus_pipeline.run(spark, str(tmp_path)), rank_file)
    assert_rows(decoded_df, [(doc_id, texts[doc_id].encode()) for doc_id in survivors])
