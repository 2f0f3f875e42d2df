"""Parse and format lines in count files and reports: ``word<TAB>count``, ``word,count`` and the header."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lexitally.functions.text import trim_whitespace

HEADER_PREFIX = "total_words:"
SEPARATORS = {"tsv": "\t", "csv": ","}

# Use RFC 4180 quoting and disable trimming so that every token round-trips unchanged.
CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_PADDED_INTEGER = r"\A\s*[+-]?[0-9]+\s*\z"
_DIGITS = r"\A[0-9]+\z"


def parse_line_word(line: Column, separator: Column) -> Column:
    """Return the text before the first separator, unchanged."""
    return F.left(line, F.instr(line, separator) - 1)


def parse_line_count(line: Column, separator: Column) -> Column:
    """Parse the BIGINT after the first separator, returning null if the line is malformed."""
    count_text = _count_field(line, separator)
    return F.when(count_text.rlike(_PADDED_INTEGER), count_text.try_cast("long"))


def validate_line(line: Column) -> Column:
    """Return ``ok`` for a valid TSV line, otherwise the error code of the first failed check."""
    count_text = _count_field(line, F.lit(SEPARATORS["tsv"]))
    return (
        F.when(line.isNull() | (line == ""), "empty")
        .when(count_text.isNull(), "no_tab")
        .when(~count_text.rlike(_PADDED_INTEGER), "not_integer")
        .when(count_text.try_cast("long").isNull(), "out_of_range")
        .otherwise("ok")
    )


def format_row(word: Column, count: Column, row_format: str) -> Column:
    """Format a count line. In CSV, quote words that contain a comma or quote, or start with a byte order mark."""
    unquoted = F.concat(word, F.lit(SEPARATORS[row_format]), count.cast("string"))
    if row_format == "tsv":
        return unquoted
    needs_quotes = word.contains(",") | word.contains('"') | word.startswith("\ufeff")
    quoted = F.concat(
        F.lit('"'),
        F.replace(word, F.lit('"'), F.lit('""')),
        F.lit('",'),
        count.cast("string"),
    )
    return F.when(needs_quotes, quoted).otherwise(unquoted)


def parse_row(line: Column, row_format: str) -> Column:
    """Parse ``format_row`` output into a struct of ``word`` and ``count``. The count is null if malformed."""
    separator = F.lit(SEPARATORS[row_format])
    parsed = F.struct(
        parse_line_word(line, separator).alias("word"),
        parse_line_count(line, separator).alias("count"),
    )
    if row_format == "tsv":
        return parsed
    return F.when(
        line.startswith('"'), F.from_csv(line, "word STRING, count BIGINT", CSV_OPTIONS)
    ).otherwise(parsed)


def format_header(total_or_token: Column) -> Column:
    """Format the report header from a plaintext total or its encrypted token."""
    return F.concat(F.lit(HEADER_PREFIX), total_or_token.cast("string"))


def header_value(line: Column) -> Column:
    """Extract the trimmed total or token from a header line. Return null for any other line."""
    return F.when(
        line.startswith(HEADER_PREFIX),
        trim_whitespace(F.substr(line, F.lit(len(HEADER_PREFIX) + 1))),
    )


def parse_total(content: Column) -> Column:
    """Parse a string or binary total, returning null unless it contains only digits and fits in a BIGINT."""
    text = content.cast("string")
    return F.when(text.rlike(_DIGITS), text.try_cast("long"))


def _count_field(line: Column, separator: Column) -> Column:
    separator_pos = F.instr(line, separator)
    return F.when(separator_pos > 0, F.substr(line, separator_pos + 1))
