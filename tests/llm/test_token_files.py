"""Test token files against the tokenizers library, and random access reads against the written token IDs."""

import io
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lexitally.llm import queries
from lexitally.llm.tables import WORD_BPE_FILE, tokenizer_file
from lexitally.llm.token_files import TokenFile, write_token_dataset
from lexitally.llm.token_files.encoder import BatchEncoder
from lexitally.llm.token_files.file_format import write_token_file
from tests.helpers import assert_rows
from tests.llm.inputs import documents

EDGE_CASE_FRAGMENTS = [
    *"aSé'.,!<=Σ İß1\n\x0b\x1c\x85\xa0̸́K",
    "'s",
    "'LL",
    "<|endoftext|>",
    "<|startoftext|>",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_file(WORD_BPE_FILE))


@pytest.fixture(scope="module", params=[WORD_BPE_FILE, "byte_bpe_50k.json"])
def encoder_and_library(request):
    tokenizer_json = Path(tokenizer_file(request.param)).read_text(encoding="utf-8")
    return BatchEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def get_reference_token_ids(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def test_sample_round_trip_matches_reference_tokenizer(
    spark, sample_dir, sample_texts, library
):
    expected, start = [], 0
    for doc_id, text in sorted(sample_texts.items()):
        ids = get_reference_token_ids(library, text)
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert_rows(queries.token_file_round_trip(spark, sample_dir), expected)


@settings(max_examples=600, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.one_of(
            st.text(), st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)
        ),
        min_size=1,
    )
)
def test_batch_encoding_matches_reference_tokenizer(encoder_and_library, texts):
    encoder, tokenizer = encoder_and_library
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    ids, counts = encoder.encode(pa.array(texts))
    assert (ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


@pytest.mark.parametrize("n_distinct", [1, 256, 257, 70_000])
def test_token_file_supports_random_access(n_distinct):
    rng = np.random.default_rng(1)
    ids = rng.permutation(
        np.concatenate([np.arange(n_distinct), rng.zipf(1.5, 3_000) % n_distinct])
    )
    output = io.BytesIO()
    write_token_file(
        output,
        pa.array([5, None], pa.int64()),
        np.array([7, len(ids) - 7]),
        [ids[:100], ids[100:]],
    )
    token_file = TokenFile(pa.BufferReader(output.getvalue()))
    assert (token_file.doc_ids().to_pylist(), token_file.doc_offsets().tolist()) == (
        [5, None],
        [0, 7, len(ids)],
    )
    assert token_file.tokens(0, len(ids)).tolist() == ids.tolist()
    positions = [
        0,
        511,
        512,
        513,
        len(ids) - 1,
        *rng.integers(len(ids), size=300).tolist(),
    ]
    assert [token_file.tokens(pos, pos + 1)[0] for pos in positions] == ids[
        positions
    ].tolist()
    with pytest.raises(IndexError):
        token_file.tokens(len(ids), len(ids) + 1)


def test_multi_file_dataset_handles_nulls_duplicates_and_long_texts(
    spark, tmp_path, library
):
    long_text = "many words, " * 200_000
    sorted_docs = [
        (None, "no id"),
        (-1, None),
        (2, ""),
        (3, "Twice"),
        (3, "Twice"),
        (4, long_text),
        (5, "the end"),
    ]
    output_dir = str(tmp_path / "odd [name] 100%")
    dataset = write_token_dataset(
        documents(spark, sorted_docs[::-1]),
        output_dir,
        tokenizer_file(WORD_BPE_FILE),
        2,
        1,
    )
    stored_rows = dataset.documents().orderBy("start").collect()
    expected = [get_reference_token_ids(library, text) for _, text in sorted_docs]
    assert [row.doc_id for row in stored_rows] == [doc_id for doc_id, _ in sorted_docs]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in stored_rows] == expected
    assert dataset.manifest().count() > 1

    all_ids = sum(expected, [])
    valid_positions = [0, 3, 5, 400_000, len(all_ids) - 1]
    positions_df = spark.createDataFrame(
        [(pos,) for pos in [*valid_positions, -1, None, len(all_ids)]], "position long"
    )
    assert_rows(
        dataset.tokens_at(positions_df),
        [(pos, all_ids[pos]) for pos in valid_positions],
    )


def test_empty_input_writes_empty_dataset_and_rejects_overwrite(spark, tmp_path):
    args = documents(spark, []), str(tmp_path), tokenizer_file(WORD_BPE_FILE), 2
    assert write_token_dataset(*args).documents().count() == 0
    with pytest.raises(FileExistsError):
        write_token_dataset(*args)
