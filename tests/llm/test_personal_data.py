"""Test base PII spans against reference regexes, and classifier-detected spans on held-out sentences.

All addresses and numbers are synthetic test data.
"""

import hashlib
import random
import re

import pytest

from lexitally.llm import queries
from lexitally.llm.personal_data import (
    BASE_KINDS,
    find_personal_data,
    fit_span_classifier,
    redact_personal_data,
    starter_lessons,
)
from lexitally.llm.personal_data.classifier import calibrate
from tests.helpers import assert_rows
from tests.llm.inputs import collect_by_id, documents, uses_python_workers

REDACTIONS = {
    "😀 Ask jo.doe@mail.example.org or 10.0.0.255.": "😀 Ask <EMAIL> or <IP>.",
    "Ping robin [at] example [dot] org today": "Ping <EMAIL> today",
    "It came from 2001:db8::8a2e:370:7334 again": "It came from <IP> again",
    "We are on (415) 555-0132, or +44 20 7946 0958": "We are on <PHONE>, or <PHONE>",
    "My mobile is 4155550132.": "My mobile is <PHONE>.",
    "Paid with 4111 1111 1111 1111 0429 123": "Paid with <CARD> 0429 123",
    "credit card 4111111111111112": "credit card <CARD>",
    "Filed as 219-09-9999 last May": "Filed as <SSN> last May",
    "Pay DE89 3704 0044 0532 0130 00 soon": "Pay <IBAN> soon",
}
NON_PII_TEXTS = [
    "Your order 4155550132 left on 2024-03-18 at 12:30:45.",
    "The sum 4111111111111112 is large, as are 12.345.678 people.",
    "See ISBN 978-0-306-40615-7, printed 1998-2004.",
    "Look at example.com and at 300.1.2.3 too",
    "",
    None,
]


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def find_base_spans(text):
    def get_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    detectors = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (r"[0-9]+(\.[0-9]+){3}", lambda value: max(map(int, value.split("."))) <= 255),
        (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 14 <= len(get_digits(value)) <= 19
            and passes_luhn(get_digits(value)),
        ),
        (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 10 <= len(get_digits(value)) <= 15),
    ]
    spans = [
        (match.start(), kind_index, match.end())
        for kind_index, (pattern, is_valid) in enumerate(detectors)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return [
        (BASE_KINDS[kind_index], start, end) for start, kind_index, end in sorted(spans)
    ]


@pytest.fixture(scope="module")
def classifier(spark):
    return fit_span_classifier(starter_lessons(spark))


def test_sample_spans_match_reference_regexes(spark, sample_dir, sample_texts):
    expected = []
    for doc_id, text in sample_texts.items():
        spans = find_base_spans(text)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in BASE_KINDS]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
                0,
            )
        )
    spans_df = queries.personal_data_spans(spark, sample_dir)
    assert_rows(spans_df, expected)
    assert not uses_python_workers(spans_df)


def test_base_spans_match_reference_on_random_text(spark, classifier):
    fragments = [
        *"0123456789.. -+(@_aé😀",
        "255.",
        "0001.",
        "256",
        "a@b.c",
        "1.2.3.4",
        "4111111111111111",
        "+14155550132",
    ]
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(fragments, k=length)) for length in [*range(300), 5_000]
    ]
    rows_by_id = collect_by_id(
        find_personal_data(documents(spark, enumerate(texts)), classifier)
    )
    for doc_id, text in enumerate(texts):
        assert [
            (span.kind, span.start, span.end)
            for span in rows_by_id[doc_id].spans
            if span.is_base
        ] == find_base_spans(text)


def test_redacts_pii_and_preserves_similar_non_pii(spark, classifier):
    expected = REDACTIONS | {text: text for text in NON_PII_TEXTS}
    docs_df = documents(spark, enumerate(expected))
    redacted_df = redact_personal_data(docs_df, classifier)
    assert redacted_df.dtypes == docs_df.dtypes
    assert [row.text for row in redacted_df.collect()] == list(expected.values())


def test_handles_long_text_duplicate_rows_and_null_ids(spark, classifier):
    prefix = "a" * 300_000 + " " + "1 " * 50_000 + "x " + "9" * 100_000 + " "
    address = "me@" + "b." * 20_000 + "org"
    spans_df = find_personal_data(
        documents(spark, [(None, prefix + address)] * 2), classifier
    )
    span = {
        "start": len(prefix),
        "end": len(prefix + address),
        "kind": "email",
        "is_base": True,
    }
    assert spans_df.toArrow().to_pylist() == [{"doc_id": None, "spans": [span]}] * 2


def test_finds_only_base_spans_without_training_data(spark):
    untrained_classifier = fit_span_classifier(starter_lessons(spark, 0))
    redacted_df = redact_personal_data(
        documents(spark, [(1, "a@b.c (415) 555-0132")]), untrained_classifier
    )
    assert redacted_df.first().text == "<EMAIL> (415) 555-0132"
    assert find_personal_data(documents(spark, []), untrained_classifier).count() == 0


@pytest.mark.parametrize(("miss_cost", "threshold"), [(1.0, 2.5), (3.0, 1.5)])
def test_higher_false_negative_cost_lowers_threshold(spark, miss_cost, threshold):
    rows = [
        ("ip", 3.0, 1.0),
        ("ip", 2.0, 1.0),
        ("ip", 2.0, 0.0),
        ("ip", 2.0, 0.0),
        ("ip", 1.0, 0.0),
        ("ssn", 5.0, 0.0),
    ]
    scored_df = spark.createDataFrame(rows, "kind string, score double, label double")
    assert calibrate(scored_df, miss_cost) == {"ip": threshold}
