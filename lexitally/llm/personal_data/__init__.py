"""PII detection: high-recall regexes generate candidate spans, and gradient-boosted trees select those to redact."""

from lexitally.llm.personal_data.candidates import BASE_KINDS
from lexitally.llm.personal_data.classifier import SpanClassifier, fit_span_classifier
from lexitally.llm.personal_data.detection import (
    find_personal_data,
    redact_personal_data,
)
from lexitally.llm.personal_data.lessons import starter_lessons

__all__ = [
    "BASE_KINDS",
    "SpanClassifier",
    "find_personal_data",
    "fit_span_classifier",
    "redact_personal_data",
    "starter_lessons",
]
