"""Synthetic training data to bootstrap the PII classifier: random values in common formats, plus hard negatives.

Format placeholders are ``#`` for any digit, ``%`` for a digit from 2 to 9, ``^`` for a hexadecimal digit, ``~`` for
a letter and ``!`` for the Luhn check digit.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.llm.columns import constant
from lexitally.llm.personal_data.candidates import luhn_remainder

_ALPHABETS = {
    "#": string.digits,
    "%": "23456789",
    "^": "0123456789abcdef",
    "~": string.ascii_lowercase,
}

# Formats labelled as PII unless the preceding context indicates otherwise.
_UNAMBIGUOUS_FORMATS = {
    "email": [
        "~~~ [at] ~~~~ [dot] com",
        "~~.~~~(at)~~~.org",
        "~~~~~ at ~~~~ dot net",
        "~~é~#@~~ü~.de",
        "~~ @ ~~~.fr",
    ],
    "ip": [
        "2^^^:^^^:^^^^:^^^^:^^:^^^^:^^^:^^^^",
        "2^^^:^^^::^^^^:^^",
        "fe80::^^^",
        "1##[.]##[.]#[.]1##",
    ],
    "card": [
        "4###.####.####.###!",
        "5### #### #### ###!",
        "4##############!",
        "37## ###### ####!",
        "4###########!",
    ],
    "phone": [
        "(%##) %##-####",
        "%##-%##-####",
        "%##.%##.####",
        "1-%##-%##-####",
        "0% ## ## ## ##",
        "0%# #### ####",
    ],
    "ssn": ["%##-##-####", "1##-##-####"],
    "iban": [
        "DE## #### #### #### #### ##",
        "FR#########################",
        "GB## BANK #### #### #### ##",
    ],
}
# Formats labelled as PII only when the preceding context indicates it.
_AMBIGUOUS_FORMATS = {
    "card": ["%###############", "%### #### #### ####", "%###-####-####-####"],
    "phone": ["%#########", "%##-####", "0%#/#######", "%## ### ###", "0%## #######"],
    "ssn": ["%########", "1########"],
}
# Hard negatives: dates, amounts, product numbers, versions, timestamps, MAC addresses and links.
_NON_PII_FORMATS = [
    *[
        "20##-0%-1#",
        "1#.0%.19##",
        "0%/2#/20##",
        "20##-0%-1# 1#:##:##",
        "19##-20##",
        "%.###.###",
        "%# ### ###",
    ],
    *[
        "%#####.##",
        "#.########",
        "978-#-###-#####-#",
        "# ## # ## ### #",
        "%.#.%##.%##",
        "~~~~@%.#.#",
    ],
    *["^^:^^:^^:^^:^^:^^", "~~~~ at ~~~~~.com"],
]
_PII_PREFIXES = {
    "email": ["Email: ", "write to ", "Contact "],
    "ip": ["IP ", "login from ", "client address: "],
    "card": ["Card number: ", "my Visa is ", "tarjeta "],
    "phone": ["Phone: ", "call me on ", "Tel. "],
    "ssn": ["SSN ", "social security number: "],
    "iban": ["IBAN: ", "transfer it to "],
}
_NEUTRAL_PREFIXES = ["", "and then ", "here it is: "]
_NON_PII_PREFIXES = ["Order ", "invoice no. ", "serial: ", "tracking number "]
_SUFFIXES = ["", ".", " and so on", ", thanks"]
_UNITS = [" USD", " bytes", " km"]


def starter_lessons(spark: SparkSession, n_examples: int = 8_000) -> DataFrame:
    """Generate deterministic training rows of ``text`` and ``spans`` for ``fit_span_classifier``."""
    templates = constant(
        _build_example_templates(),
        "array<struct<kind: string, format: string, openings: array<string>, endings: array<string>>>",
    )
    alphabets = constant(
        {symbol: list(chars) for symbol, chars in _ALPHABETS.items()},
        "map<string, array<string>>",
    )

    def fill_placeholder(symbol: Column, position: Column) -> Column:
        return F.coalesce(
            _choose_by_hash(F.try_element_at(alphabets, symbol), position), symbol
        )

    sampled = spark.range(n_examples).withColumn(
        "drawn", _choose_by_hash(templates, F.lit("situation"))
    )
    parts = sampled.select(
        "drawn.kind",
        _choose_by_hash(F.col("drawn.openings"), F.lit("opening")).alias("opening"),
        F.array_join(
            F.transform(F.split("drawn.format", ""), fill_placeholder), ""
        ).alias("value"),
        _choose_by_hash(F.col("drawn.endings"), F.lit("ending")).alias("ending"),
    )
    check_digit = (10 - luhn_remainder(F.translate("value", "!", "0"))) % 10
    span = F.struct(
        "kind",
        F.length("opening").alias("start"),
        F.length(F.concat("opening", "value")).alias("end"),
    )
    return parts.select(
        F.concat(
            "opening",
            F.replace("value", F.lit("!"), check_digit.cast("string")),
            "ending",
        ).alias("text"),
        F.when(F.col("kind").isNotNull(), F.array(span)).alias("spans"),
    )


def _build_example_templates() -> list[dict]:
    templates = [
        (None, fmt, _NEUTRAL_PREFIXES + _NON_PII_PREFIXES, _SUFFIXES + _UNITS)
        for fmt in _NON_PII_FORMATS
    ]
    templates += [
        (None, fmt, _PII_PREFIXES["phone"], _SUFFIXES) for fmt in _NON_PII_FORMATS
    ]
    for kind, formats in _UNAMBIGUOUS_FORMATS.items():
        for fmt in formats:
            templates += [
                (kind, fmt, _PII_PREFIXES[kind], _SUFFIXES),
                (kind, fmt, _NEUTRAL_PREFIXES, _SUFFIXES),
            ]
            templates.append(
                (
                    None if kind in _AMBIGUOUS_FORMATS else kind,
                    fmt,
                    _NON_PII_PREFIXES,
                    _SUFFIXES,
                )
            )
    for kind, formats in _AMBIGUOUS_FORMATS.items():
        for fmt in formats:
            templates += [
                (kind, fmt, _PII_PREFIXES[kind], _SUFFIXES),
                (None, fmt, _NON_PII_PREFIXES, _SUFFIXES),
            ]
            templates.append((None, fmt, _NEUTRAL_PREFIXES, _SUFFIXES + _UNITS))
    return [
        dict(zip(("kind", "format", "openings", "endings"), template))
        for template in templates
    ]


def _choose_by_hash(choices: Column, salt: Column) -> Column:
    return F.get(
        choices, F.pmod(F.xxhash64("id", salt), F.array_size(choices)).cast("int")
    )
