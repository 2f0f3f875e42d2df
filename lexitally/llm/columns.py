"""Column expressions shared by multiple operators."""

import json
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCAN_BLOCK = 128


def or_empty(col_name: str) -> Column:
    """Return the named column with nulls replaced by empty strings."""
    return F.coalesce(F.col(col_name), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z, using the much faster ``lower`` when the text is pure ASCII."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and bind it in ``body``. Inside a lambda, Spark would re-evaluate it on every use."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def constant(value: object, schema: str) -> Column:
    """Convert nested Python lists and dictionaries to a single typed literal."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an exclusive prefix scan (running sum or maximum) of an integer array, starting from 0.

    The array is processed in blocks because appending to an accumulator would copy it for every element.
    """

    def fold(elements: Column, initial: Column) -> Column:
        return F.aggregate(elements, initial, lambda acc, x: combine(acc, x))

    def split_into_blocks(elements: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(elements), F.lit(1)), F.lit(_SCAN_BLOCK)
        )
        return F.transform(starts, lambda start: F.slice(elements, start, _SCAN_BLOCK))

    def scan(block: Column, carry: Column) -> Column:
        return let(
            carry,
            lambda initial: F.transform(
                block, lambda _, i: fold(F.slice(block, 1, i), initial)
            ),
        )

    def scan_blocks(blocks: Column) -> Column:
        return let(
            F.transform(blocks, lambda block: fold(block, F.lit(0))),
            lambda totals: F.transform(
                blocks,
                lambda block, i: scan(block, fold(F.slice(totals, 1, i), F.lit(0))),
            ),
        )

    return F.flatten(let(let(values, split_into_blocks), scan_blocks))
