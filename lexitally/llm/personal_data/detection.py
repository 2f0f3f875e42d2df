"""Detect and redact PII. Rows are processed independently, regardless of id, with no shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.llm.columns import let, or_empty, running
from lexitally.llm.personal_data.candidates import (
    BASE_GENERATORS,
    KINDS,
    LOOSE_GENERATORS,
    propose,
)
from lexitally.llm.personal_data.classifier import SpanClassifier


def find_personal_data(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans`` (``start``, exclusive ``end``, ``kind`` and ``is_base``).

    Offsets are in code points. Spans are sorted by start, then in ``KINDS`` order. Base spans are always included.
    Spans accepted by the classifier are included unless nested in another span. Null and empty texts have no spans,
    and empty input returns an empty result.
    """
    return docs.select(
        "doc_id", _detect_spans(or_empty("text"), classifier).alias("spans")
    )


def redact_personal_data(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``<EMAIL>``. Nulls are preserved."""

    def replace_spans(spans: Column, characters: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(
                F.slice(characters, start + 1, F.greatest(end - start, F.lit(0))), ""
            )

        def build_segment(span: Column, prev_max_end: Column) -> Column:
            placeholder = F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
            return F.when(
                span["end"] > prev_max_end,
                F.concat(slice_text(prev_max_end, span["start"]), placeholder),
            )

        segments = F.zip_with(spans, running(spans["end"], F.greatest), build_segment)
        return F.concat(
            F.array_join(segments, ""),
            slice_text(F.array_max(spans["end"]), F.size(characters)),
        )

    def redact_text(spans: Column) -> Column:
        redacted = let(
            F.split("text", ""), lambda characters: replace_spans(spans, characters)
        )
        return F.when(F.size(spans) > 0, redacted).otherwise(F.col("text"))

    return docs.withColumn(
        "text", let(_detect_spans(or_empty("text"), classifier), redact_text)
    )


def _detect_spans(text: Column, classifier: SpanClassifier) -> Column:
    base_spans = _with_span_sort_keys(propose(BASE_GENERATORS, text), is_base=True)
    predicted_spans = _with_span_sort_keys(
        F.filter(propose(LOOSE_GENERATORS, text), classifier.accepts), is_base=False
    )
    spans = let(
        F.sort_array(F.concat(base_spans, predicted_spans))["span"], _drop_nested_spans
    )
    keyed_spans = F.transform(
        spans,
        lambda span: F.struct(
            span["start"],
            F.array_position(F.lit(KINDS), span["kind"]),
            span.alias("span"),
        ),
    )
    return F.sort_array(keyed_spans)["span"]


def _with_span_sort_keys(candidates: Column, is_base: bool) -> Column:
    """Convert each candidate to a ``span``, prefixed with sort keys that order it after all enclosing spans."""

    def add_sort_keys(candidate: Column) -> Column:
        fields = [candidate[name].alias(name) for name in ("start", "end", "kind")]
        span = F.struct(*fields, F.lit(is_base).alias("is_base"))
        return F.struct(
            candidate["start"],
            -candidate["end"],
            F.lit(not is_base),
            span.alias("span"),
        )

    return F.transform(candidates, add_sort_keys)


def _drop_nested_spans(spans: Column) -> Column:
    return let(
        running(spans["end"], F.greatest),
        lambda prev_max_ends: F.filter(
            spans, lambda span, i: span["is_base"] | (span["end"] > prev_max_ends[i])
        ),
    )
