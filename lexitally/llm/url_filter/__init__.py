"""Filter pages by URL using manually curated rules, falling back to a classifier over host and path words."""

from lexitally.llm.url_filter.classifier import (
    SEED_WORDS,
    UrlClassifier,
    fit_url_classifier,
    label_by_seed_words,
)
from lexitally.llm.url_filter.rules import UrlRule, judge_urls
from lexitally.llm.url_filter.words import Segmenter

__all__ = [
    "SEED_WORDS",
    "Segmenter",
    "UrlClassifier",
    "UrlRule",
    "fit_url_classifier",
    "judge_urls",
    "label_by_seed_words",
]
