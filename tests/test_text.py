"""Tests for tokenization, text normalization and count merging on small inputs."""

import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lexitally import Tokenizer
from lexitally.functions.text import RAW_TOKENIZER, split_whitespace
from lexitally.operators import counting
from tests.helpers import assert_rows, collect_rows, session_settings, words

TEXTS_STRATEGY = st.lists(
    st.text("abzAZ019 \t\n'-.,éßİΣK \U0001f56f", max_size=30), max_size=30
)
hypothesis_settings = settings(
    max_examples=12, deadline=None, derandomize=True, database=None
)


def create_lines_df(spark, texts):
    return spark.createDataFrame(pa.table({"value": pa.array(texts, pa.string())}))


@pytest.mark.parametrize(
    ("tokenizer", "text", "expected"),
    [
        (Tokenizer(), "Hello WORLD", ["hello", "world"]),
        (
            Tokenizer(),
            "Don't stop-me_now 3.14",
            ["don", "t", "stop", "me", "now", "3", "14"],
        ),
        (Tokenizer(), "Café Straße niño", ["caf", "stra", "e", "ni", "o"]),
        (Tokenizer(), "a\tb c 007 7", ["a", "b", "c", "007", "7"]),
        (Tokenizer(), "Kelvin İzmir", ["kelvin", "i", "zmir"]),
        (Tokenizer(), "!!! ...", []),
        (Tokenizer(), None, []),
        (Tokenizer(lowercase=False), "Hello WORLD", ["ello"]),
        (Tokenizer(False, "A-Za-z"), "Hello WORLD", ["Hello", "WORLD"]),
        (Tokenizer(charset="a-z'"), "Don't stop", ["don't", "stop"]),
        (Tokenizer(charset="-a-z"), "stop-me, now", ["stop-me", "now"]),
        (Tokenizer(charset="b-d2-3"), "abcde 1234", ["bcd", "23"]),
        (Tokenizer(charset=r"a-z \t"), "a b\tc", ["a", "b", "c"]),
        (Tokenizer(charset="^0-9"), "a1b. c", ["a", "b.", "c"]),
        (Tokenizer(charset=r"\p{L}\p{N}"), "ΟΔΟΣ Straße x²", ["οδος", "straße", "x²"]),
        (Tokenizer(charset=""), "nothing is allowed", []),
    ],
)
def test_tokenizer_splits_text_into_words(spark, tokenizer, text, expected):
    tokenizer.validate(spark)
    lines = create_lines_df(spark, [text])
    assert collect_rows(counting.tokenize(lines, tokenizer=tokenizer)) == list(
        enumerate(expected, 1)
    )
    tokens = lines.select(
        F.explode(split_whitespace(tokenizer.normalize("value"))).alias("word")
    )
    assert [
        word for (word,) in collect_rows(counting.drop_empty_words(tokens))
    ] == expected


@pytest.mark.parametrize("charset", ["z-a", "9-0", "a\\", "[a", r"\p{Nothing}", "z-A"])
def test_malformed_character_sets_are_rejected(spark, charset):
    with pytest.raises(ValueError, match="invalid character set"):
        Tokenizer(charset=charset).validate(spark)


@hypothesis_settings
@given(texts=TEXTS_STRATEGY)
def test_normalization_matches_python_reference_and_is_idempotent(spark, texts):
    tokenizer = Tokenizer()
    cleaned_df = create_lines_df(spark, texts).select(
        tokenizer.normalize("value").alias("once"), tokenizer.strip("value")
    )
    expected = [
        tuple(
            re.sub("[^ a-z0-9]+", replacement, text.lower())
            for replacement in (" ", "", " ")
        )
        for text in texts
    ]
    assert collect_rows(cleaned_df.select("*", tokenizer.normalize("once"))) == expected


@hypothesis_settings
@given(first=TEXTS_STRATEGY, second=TEXTS_STRATEGY)
def test_merged_partial_counts_match_full_counts(spark, first, second):
    partial_counts = counting.count_words(create_lines_df(spark, first)).union(
        counting.count_words(create_lines_df(spark, second))
    )
    expected = Counter(word for text in first + second for word in words(text))
    assert_rows(counting.merge_counts(partial_counts), expected.items())
    assert_rows(counting.total_words(partial_counts), [(expected.total(),)])


@hypothesis_settings
@given(texts=TEXTS_STRATEGY, charset=st.sampled_from(["a-z0-9", r"\p{L}", "^a"]))
def test_retokenized_raw_counts_match_direct_counts(spark, texts, charset):
    lines = create_lines_df(spark, texts)
    tokenizer = Tokenizer(charset=charset)
    retokenized_counts = counting.count_weighted_words(
        counting.count_words(lines, tokenizer=RAW_TOKENIZER), tokenizer.words("word")
    )
    assert_rows(
        retokenized_counts,
        collect_rows(counting.count_words(lines, tokenizer=tokenizer)),
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_merge_counts_fails_only_when_final_sum_overflows_bigint(spark, ansi):
    def merge_partial_counts(*counts):
        return counting.merge_counts(
            spark.createDataFrame([("a", count) for count in counts], ["word", "count"])
        )

    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_rows(merge_partial_counts(2**63 - 1, 5, -6), [("a", 2**63 - 2)])
        with pytest.raises(PySparkException, match="does not fit BIGINT"):
            merge_partial_counts(2**63 - 1, 1).collect()
