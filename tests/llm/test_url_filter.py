"""Test segmentation against brute force, naive Bayes against its formula, and URL rules. All URLs are synthetic."""

import math
from itertools import product

import pytest

from lexitally.llm import queries
from lexitally.llm.tables import WORD_BPE_FILE, tokenizer_file
from lexitally.llm.url_filter import (
    SEED_WORDS,
    Segmenter,
    fit_url_classifier,
    judge_urls,
    label_by_seed_words,
)
from tests.helpers import assert_rows
from tests.llm.inputs import collect_by_id, documents

SCHEMA = "page_id long, url string"


@pytest.fixture(scope="module")
def segmenter():
    return Segmenter.from_vocabulary(tokenizer_file(WORD_BPE_FILE), SEED_WORDS)


def generate_splits(name):
    if not name:
        yield []
    for end in range(1, len(name) + 1):
        yield from ([name[:end], *rest] for rest in generate_splits(name[end:]))


def test_segmenter_finds_most_probable_split():
    small_segmenter = Segmenter.from_ranked_words(
        ["ab", "a", "bab", "b", "aab", "abba"]
    )
    for name in map("".join, product("ab", repeat=7)):
        min_cost = min(
            sum(small_segmenter.costs.get(word, math.inf) for word in words)
            for words in generate_splits(name)
        )
        assert "".join(small_segmenter.split(name)) == name
        assert sum(
            map(small_segmenter.costs.get, small_segmenter.split(name))
        ) == pytest.approx(min_cost)


@pytest.mark.parametrize(
    "words",
    ["best online casino", "sussex university", "cheap pills", "news 日本語 today", ""],
)
def test_segmenter_splits_concatenated_words(segmenter, words):
    assert segmenter.split(words.replace(" ", "")) == words.split()


def test_log_odds_match_formula_and_large_site_counts_once(spark, segmenter):
    examples = [
        ("x://casinocasino/news", True),
        ("x://news", None),
        (None, True),
        ("x://garden", False),
    ]
    examples += [(f"x://news/{page}", False) for page in range(50)]
    classifier = fit_url_classifier(
        documents(spark, examples, "url string, blocked boolean"),
        segmenter,
        smoothing=1,
    )
    scored_df = classifier.score(
        documents(spark, [(1, "x://casinonews.unseen/NEWS")], SCHEMA)
    )
    casino_ratio = ((2 / 3 + 1) / 4) / (1 / 5)
    news_ratio = ((1 / 3 + 1) / 4) / (2 / 5)
    odds = 2 / 3 * casino_ratio * news_ratio**2
    assert scored_df.first().log_odds == pytest.approx(math.log(odds))


def test_rules_take_precedence_and_edge_case_urls_are_handled(spark, segmenter):
    long_host = "gardening" * 2_000 + ".org"
    cases = {
        "HTTP://Casino.COM/?en": ("casino.com", "/", "com/", "allow"),
        "http://a.example.com/en/1#x": (
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "http://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "http://net/fr/x?u=a://b": ("net", "/fr/x", "net/fr/", "block"),
        "http://garden.net/ES/": ("garden.net", "/ES/", None, "allow"),
        "http://bestonlinecasino.org/": ("bestonlinecasino.org", "/", None, "block"),
        "http://É.com?x/": ("É.com", "", None, "allow"),
        f"http://{long_host}/%zz": (long_host, "/%zz", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = documents(spark, [(None, url) for url in cases] * 2, SCHEMA)
    classifier = fit_url_classifier(label_by_seed_words(pages_df, segmenter), segmenter)
    verdicts_df = judge_urls(pages_df, queries.URL_RULES, classifier).drop("log_odds")
    assert_rows(verdicts_df, [(None, *row) for row in cases.values()] * 2)


def test_classifier_blocks_suspicious_sample_hosts(spark, sample_dir):
    unmatched_rows = [
        row
        for row in collect_by_id(queries.url_verdicts(spark, sample_dir)).values()
        if row.rule is None
    ]
    assert unmatched_rows and all(
        (row.verdict == "block") == ("-" in row.host) for row in unmatched_rows
    )


def test_empty_input_returns_no_verdicts(spark, segmenter):
    pages_df = documents(spark, [], SCHEMA)
    assert (
        judge_urls(
            pages_df,
            [],
            fit_url_classifier(label_by_seed_words(pages_df, segmenter), segmenter),
        ).count()
        == 0
    )
