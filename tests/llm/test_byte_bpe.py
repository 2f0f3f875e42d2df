"""Test tree-reduction BPE against tiktoken and verify lossless round trips."""

import hashlib
import unicodedata
from itertools import groupby

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from lexitally.llm import queries
from lexitally.llm.byte_bpe import (
    SPLIT_PATTERN,
    TreeCodec,
    decode_documents,
    encode_documents,
)
from lexitally.llm.tables import read_ranks
from tests.helpers import assert_rows
from tests.llm.inputs import documents

ALPHABETS = ["aeinrst", "ab", ".-= \n", "01", "日本語é"]


@pytest.fixture(scope="module")
def library(rank_file):
    return tiktoken.Encoding(
        "plain",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=read_ranks(rank_file),
        special_tokens={},
    )


@pytest.fixture(scope="module")
def codec(rank_file):
    return TreeCodec(read_ranks(rank_file))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_sample_matches_tiktoken(spark, sample_dir, sample_texts, library):
    token_ids_by_doc = {
        doc_id: library.encode_ordinary(text) for doc_id, text in sample_texts.items()
    }
    expected = [
        (
            doc_id,
            len(token_ids),
            sha256(",".join(map(str, token_ids))),
            sha256(sample_texts[doc_id]),
        )
        for doc_id, token_ids in token_ids_by_doc.items()
    ]
    assert_rows(queries.byte_bpe_round_trip(spark, sample_dir), expected)


@settings(max_examples=1_500, deadline=None, derandomize=True, database=None)
@given(
    st.one_of(st.text(), *(st.text(alphabet, max_size=200) for alphabet in ALPHABETS))
)
def test_arbitrary_text_matches_tiktoken_and_round_trips(codec, library, text):
    token_ids = codec.encode(text)
    assert token_ids.tolist() == library.encode_ordinary(text)
    assert codec.decode(token_ids) == text.encode()


def test_unicode_character_classes_match_tiktoken(codec, library):
    characters = [
        char
        for char in map(chr, range(0x34000))
        if unicodedata.category(char) not in ("Cn", "Cs")
    ]
    for _, plane in groupby(characters, key=lambda char: ord(char) >> 16):
        text = "".join(f"a{char}'s 1{char}'s  {char}" for char in plane)
        assert codec.encode(text).tolist() == library.encode_ordinary(text)


@pytest.mark.parametrize("sign", "-=a0 ")
def test_long_runs_with_large_merge_windows_match_tiktoken(codec, library, sign):
    for length in (63, 200, 1_001):
        assert codec.encode(sign * length).tolist() == library.encode_ordinary(
            sign * length
        )


def test_join_is_independent_of_split_position(codec):
    data = "internationalisierungsbemühungenaaaaaaaaaaaaa".encode()
    joined = {
        codec.join(codec.reduce(data[:split]), codec.reduce(data[split:]))
        for split in range(1, len(data))
    }
    assert joined == {codec.reduce(data)}


def test_handles_nulls_duplicates_and_very_long_piece(spark, rank_file, library):
    rows = [
        (1, None),
        (2, ""),
        (3, "<|endoftext|>"),
        (3, "<|endoftext|>"),
        (None, "x\0y"),
        (4, "thean" * 40_000),
    ]
    encoded_df = encode_documents(documents(spark, rows), rank_file)
    assert [(row.doc_id, row.ids) for row in encoded_df.collect()] == [
        (doc_id, library.encode_ordinary(text or "")) for doc_id, text in rows
    ]
    decoded_texts = [
        row.decoded.decode()
        for row in decode_documents(encoded_df, rank_file).collect()
    ]
    assert decoded_texts == [text or "" for _, text in rows]


def test_decode_handles_unknown_and_null_token_ids(spark, rank_file):
    encoded_df = spark.createDataFrame(
        [(1, [10**6]), (2, None), (3, [None])], "doc_id long, ids array<int>"
    )
    assert [
        row.decoded for row in decode_documents(encoded_df, rank_file).collect()
    ] == [None, b"", None]


def test_empty_input_returns_no_rows(spark, rank_file):
    assert encode_documents(documents(spark, []), rank_file).count() == 0
