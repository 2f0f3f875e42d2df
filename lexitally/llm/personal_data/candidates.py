"""Generate candidate PII spans and extract their format and context features.

All patterns run in linear time and constant stack space: quantifiers are possessive or bounded, and a match can
start only at the beginning of a run of matching characters.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from lexitally.llm.columns import let, running

CONTEXT_CHARS = 32

_DIGIT = "[0-9]"
_DOUBLED_DIGIT_SUMS = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates candidates from the leftmost non-overlapping matches of ``pattern`` that pass ``check``.

    ``sign`` is a much cheaper prefilter regex that occurs in every match, so texts without it are skipped.
    """

    kind: str
    sign: str
    pattern: str
    check: Callable[[Column], Column] | None = None

    def propose(self, text: Column) -> Column:
        """Return structs of ``kind``, ``start``, ``end``, ``value`` and the ``before`` and ``after`` context."""

        def build_candidates(matches: Column, gaps: Column) -> Column:
            def build_candidate(gap_start: Column, i: Column) -> Column:
                start = gap_start + F.length(gaps[i])
                return F.struct(
                    F.lit(self.kind).alias("kind"),
                    start.alias("start"),
                    (start + F.length(matches[i])).alias("end"),
                    matches[i].alias("value"),
                    F.substring(gaps[i], -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"),
                    F.substring(gaps[i + 1], 1, CONTEXT_CHARS).alias("after"),
                )

            segment_lengths = F.transform(
                matches, lambda value, i: F.length(gaps[i]) + F.length(value)
            )
            return F.transform(running(segment_lengths, add), build_candidate)

        def locate(matches: Column) -> Column:
            return F.when(
                F.size(matches) > 0,
                let(
                    F.split(text, self.pattern),
                    lambda gaps: build_candidates(matches, gaps),
                ),
            )

        candidates = F.when(
            text.rlike(self.sign),
            let(F.regexp_extract_all(text, F.lit(self.pattern), 0), locate),
        )
        if self.check is not None:
            candidates = F.filter(
                candidates, lambda candidate: self.check(candidate["value"])
            )
        return F.coalesce(candidates, F.array())


def propose(generators: Sequence[CandidateGenerator], text: Column) -> Column:
    """Concatenate the candidates from all generators. Candidates may overlap."""
    return F.concat(*[generator.propose(text) for generator in generators])


def luhn_remainder(value: Column) -> Column:
    """Return the Luhn checksum (mod 10) of the digits in a string, which is 0 for a valid card number."""

    def luhn_term(digit: Column, position: Column) -> Column:
        return F.when(position % 2 == 0, digit).otherwise(
            F.lit(_DOUBLED_DIGIT_SUMS)[digit]
        )

    digits = F.reverse(F.regexp_extract_all(value, F.lit(_DIGIT), 0)).cast("array<int>")
    return F.aggregate(
        F.transform(digits, luhn_term), F.lit(0), lambda acc, x: (acc + x) % 10
    )


def _count_matches(value: Column, pattern: str) -> Column:
    return F.size(F.regexp_extract_all(value, F.lit(pattern), 0))


def _has_valid_octets(value: Column) -> Column:
    return ~value.rlike("[1-9][0-9]{3}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9]")


def _is_card_number(value: Column) -> Column:
    return _count_matches(value, _DIGIT).between(14, 19) & (luhn_remainder(value) == 0)


# High-precision patterns. Any match that passes validation is redacted.
BASE_GENERATORS = [
    CandidateGenerator(
        "email",
        "@",
        r"(?:\G|(?<![\w.%+-]))[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    CandidateGenerator(
        "ip", _DIGIT, r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _has_valid_octets
    ),
    CandidateGenerator("card", _DIGIT, r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    CandidateGenerator(
        "phone",
        r"\+",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: _count_matches(value, _DIGIT).between(10, 15),
    ),
]
BASE_KINDS = [generator.kind for generator in BASE_GENERATORS]

_AT = r"(?: ?@ ?| ?[\[({]at[\])}] ?| at )"
_DOT = r"(?:\.| ?[\[({](?:dot|\.)[\])}] ?| dot )"

# Obfuscated, country-specific and unvalidated formats. Most matches are not PII, so the classifier filters them.
LOOSE_GENERATORS = [
    CandidateGenerator(
        "email",
        r"[@\[({ ](?:(?<=@)|(?i:at[\])}]|dot\b))",
        rf"(?i)(?<![\p{{L}}\w.%+-])[\p{{L}}\w.%+-]++{_AT}[\p{{L}}0-9-]++(?:{_DOT}[\p{{L}}0-9-]++)++",
    ),
    CandidateGenerator(
        "ip", ":", r"(?<![\w:])(?:\p{XDigit}{0,4}:){2,7}\p{XDigit}{1,4}(?![\w:])"
    ),
    CandidateGenerator(
        "ip", _DIGIT, rf"[0-9](?<!\w.)[0-9]{{0,2}}(?:{_DOT}[0-9]{{1,3}}){{3}}(?!\w)"
    ),
    CandidateGenerator(
        "card",
        _DIGIT,
        r"\d(?<!\w.)\d{3}(?:(?:[ .-]\d{4}){3}|[ .-]\d{6}[ .-]\d{5}|\d{9,15})\b",
    ),
    CandidateGenerator(
        "phone", _DIGIT, r"[+(0-9](?<![\w+(].)\+?(?:[ ()./-]{0,2}[0-9]){6,15}\b"
    ),
    CandidateGenerator(
        "ssn", _DIGIT, r"[0-9](?<![\w-].)[0-9]{2}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![\w-])"
    ),
    CandidateGenerator(
        "iban",
        _DIGIT,
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b",
    ),
]
KINDS = list(
    dict.fromkeys(generator.kind for generator in BASE_GENERATORS + LOOSE_GENERATORS)
)

# Keyword prefixes that indicate each PII kind, and keywords that precede or follow a non-PII number.
_CONTEXT_KEYWORDS = {
    "email": "e-?mail|mail|contact|write|reach|kontakt|correo|courriel",
    "ip": r"ip\b|ipv|address|host|client|server|login",
    "card": "card|visa|mastercard|amex|credit|karte|kreditkarte|carte|tarjeta",
    "phone": r"phone|t[eé]l\b|t[eé]l[eé][fp]|call|mobil|cell|fax|dial|contact|reach",
    "ssn": "ssn|social security|taxpayer",
    "iban": "iban|account|bank|transfer|konto|compte|cuenta",
}
_NON_PII_KEYWORDS = r"order|invoice|isbn|version|serial|tracking|ref\b|sku|id\b|build|total|price|timestamp|mac\b|part\b"
_UNITS = r"^ ?(?:[€$%]|(?:usd|eur|euros|dollars|km|kg|bytes|ms|people)\b)"
_DATE = r"^(?:(?:19|20)\d\d[./-]\d\d?[./-]\d\d?|\d\d?[./-]\d\d?[./-](?:19|20)\d\d|[12]\d{3}[ -][12]\d{3}$)\b"


def features(candidate: Column) -> Column:
    """Return a candidate's format and context features as an array of doubles."""
    kind = candidate["kind"]
    value = candidate["value"]
    before = F.lower(candidate["before"])
    has_keyword = F.coalesce(
        *[
            F.when(kind == name, before.rlike(rf"\b(?:{keywords})"))
            for name, keywords in _CONTEXT_KEYWORDS.items()
        ]
    )
    feature_cols = [
        *[kind == name for name in KINDS],
        *[
            _count_matches(value, pattern)
            for pattern in (_DIGIT, "[0-9]+", r"\.", "-", " ", ":")
        ],
        *[
            value.rlike(pattern)
            for pattern in (
                r"^[+(0]",
                "^[3-6]",
                "::",
                r"(?i)[@\[({]| dot ",
                r"\D\d{4}$",
                _DATE,
            )
        ],
        value.rlike(r"\p{L}{2}$"),
        value.rlike(r"^(?:1\D)?\d{3}\D\d{2,3}\D\d{4}$"),
        luhn_remainder(value) == 0,
        _has_valid_octets(value),
        has_keyword,
        before.rlike(rf"\b(?:{_NON_PII_KEYWORDS})"),
        F.lower(candidate["after"]).rlike(_UNITS),
    ]
    return F.array(*[feature.cast("double") for feature in feature_cols])
