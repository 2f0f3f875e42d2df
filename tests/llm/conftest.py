"""Shared fixtures for the training-data operator tests."""

import pyarrow.parquet as pq
import pytest

from lexitally.llm.tables import BYTE_BPE_FILE, tokenizer_file


@pytest.fixture(scope="session")
def sample_texts(sample_dir):
    """Return the text of each generated document, keyed by doc_id."""
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def rank_file():
    return tokenizer_file(BYTE_BPE_FILE)
