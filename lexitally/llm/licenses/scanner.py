"""Split texts into sentences, map sentences to identifiers, and match identifier sequences to licenses."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.llm.columns import let, or_empty
from lexitally.llm.licenses import knowledge

UNKNOWN = "UNKNOWN"

# Terminal punctuation before whitespace (except in abbreviations), or a line that is blank apart from comment markers.
_SENTENCE_END = r"[.!?](?<!\bv\.|\bver\.|\binc\.)(?=\s)|\n[ \t\r#*/;-]*+\n"
_NORMALIZATION_RULES = [
    ("©", " copyright "),
    (r"(?<=\d)\+", " or later"),
    (r"(?<!\d)\.|\.(?!\d)", " "),
    (r"[^\p{L}\d.]+", " "),
]
# A license match also consumes the copyright notices immediately before it.
_COPYRIGHT_PREFIX_PATTERN = "(?: COPYRIGHT| RIGHTS-RESERVED){0,16}"


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, sorted ``licenses``, their most restrictive ``terms`` and ``sentence_ids`` for each row.

    Licenses use SPDX names where the text is specific enough. ``sentence_ids`` are in text order, with ``UNKNOWN``
    for unrecognized legal sentences. Null or empty texts and those with no legal wording get empty lists and null
    terms. Rows are scanned independently, regardless of id, with no shuffle. Empty input returns an empty result.
    """
    identified = docs.select(
        "doc_id", let(F.lower(or_empty("text")), _sentence_ids).alias("sentence_ids")
    )
    matched = identified.withColumn("matches", _apply_rules(F.col("sentence_ids")))
    licenses, terms = (
        F.regexp_extract_all("matches", F.lit(r" =(\S+)/(\S+)"), group)
        for group in (1, 2)
    )
    return matched.select(
        "doc_id",
        F.sort_array(F.array_distinct(licenses)).alias("licenses"),
        F.try_element_at(
            F.array_intersect(F.lit(knowledge.TERMS), terms), F.lit(-1)
        ).alias("terms"),
        "sentence_ids",
    )


def _sentence_ids(text: Column) -> Column:
    legal_sentences = F.filter(
        F.split(text, _SENTENCE_END),
        lambda sentence: sentence.rlike(knowledge.LEGAL_STEMS),
    )
    return F.flatten(F.transform(F.transform(legal_sentences, _normalize), _identify))


def _normalize(sentence: Column) -> Column:
    return F.trim(
        _apply_replacements(sentence, _NORMALIZATION_RULES + knowledge.SPELLINGS)
    )


def _identify(sentence: Column) -> Column:
    """Return a sentence's identifiers. There can be several when unpunctuated lines are parsed as one sentence."""
    patterns = knowledge.CLAUSES + knowledge.NAMES
    heading = f"^(?:the )?(?:gnu )?{_any_of(knowledge.NAMES)}{knowledge.HEADING_SUFFIX_PATTERN}$"
    all_matches, clauses = (
        F.regexp_extract_all(sentence, F.lit(_any_of(p)), 0)
        for p in (patterns, knowledge.CLAUSES)
    )
    matches = F.when(
        sentence.rlike(f"{knowledge.GRANT_PATTERN}|{heading}"), all_matches
    ).otherwise(clauses)

    def to_identifier(phrase: Column) -> Column:
        anchored = [(name, f"^(?:{pattern})$") for name, pattern in patterns]
        candidates = [
            F.when(phrase.rlike(regex), F.regexp_replace(phrase, regex, name))
            for name, regex in anchored
        ]
        return F.translate(F.upper(F.coalesce(*candidates)), " ", "-")

    identifiers = F.transform(matches, to_identifier)
    return let(
        identifiers,
        lambda ids: F.when(F.size(ids) > 0, ids).otherwise(F.lit([UNKNOWN])),
    )


def _apply_rules(sentence_ids: Column) -> Column:
    """Join the identifiers into a string and apply the rules in order, replacing matches with ``=license/terms``."""
    rules = [
        (_sequence_pattern(rule.sentences), f" ={rule.license}/{rule.terms}")
        for rule in knowledge.RULES
    ]
    return _apply_replacements(
        F.concat(F.lit(" "), F.array_join(sentence_ids, " ")), rules
    )


def _sequence_pattern(sentences: str) -> str:
    def token_to_regex(token: str) -> str:
        identifier = token.removesuffix("?").replace("*", r"(\S+)")
        return rf"(?: {identifier}(?!\S))" + ("?" if token.endswith("?") else "")

    return _COPYRIGHT_PREFIX_PATTERN + "".join(map(token_to_regex, sentences.split()))


def _any_of(patterns: list[tuple[str, str]]) -> str:
    return r"\b(?:" + "|".join(pattern for _, pattern in patterns) + r")\b"


def _apply_replacements(text: Column, replacements: list[tuple[str, str]]) -> Column:
    return reduce(
        lambda acc, replacement: F.regexp_replace(acc, *replacement), replacements, text
    )
