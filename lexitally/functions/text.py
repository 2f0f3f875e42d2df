"""Text tokenization using built-in Spark expressions."""

import re
from dataclasses import dataclass

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

ColumnOrName = Column | str

DEFAULT_CHARSET = "a-z0-9"
UNICODE_CHARSET = r"\p{L}\p{N}"
NON_WHITESPACE = r"\S"
ASCII_WHITESPACE = " \t\n\v\f\r"

_RANGE = re.compile(r"[a-z]-[a-z]|[A-Z]-[A-Z]|[0-9]-[0-9]")
# Matches character sets that contain no whitespace and can be embedded anywhere in a character class.
_PLAIN_CHARSET = re.compile(rf"(?:{_RANGE.pattern}|\\p\{{[LNM]\}}|[^\s\\\[\]^&-])+")


def expand_charset_ranges(charset: str) -> str:
    """Expand the ASCII letter and digit ranges of a plain character set into individual characters.

    Java uses a lookup table for individual characters but tests ranges sequentially, which can be many
    times slower. Reversed ranges are left unchanged so that they fail validation.
    """

    def expand_range(match: re.Match) -> str:
        first, _, last = match[0]
        return "".join(map(chr, range(ord(first), ord(last) + 1))) or match[0]

    return _RANGE.sub(expand_range, charset)


@dataclass(frozen=True)
class Tokenizer:
    """Configurable regex-based word tokenizer.

    Text is optionally lowercased first. A word is then a maximal run of allowed characters.
    ``charset`` is the body of a Java character class, without the brackets; an empty one matches
    nothing. ASCII whitespace always separates words, regardless of the character set.
    """

    lowercase: bool = True
    charset: str = DEFAULT_CHARSET

    def fold_case(self, text: ColumnOrName) -> Column:
        """Lowercase the text if ``lowercase`` is enabled."""
        if self.lowercase:
            return F.lower(text)
        return F.col(text) if isinstance(text, str) else text

    def words(self, text: ColumnOrName) -> Column:
        """Extract the words in order. Equivalent to splitting the output of ``normalize``, but in one pass."""
        return F.regexp_extract_all(self.fold_case(text), F.lit(self._word_pattern), 0)

    def has_words(self, text: ColumnOrName) -> Column:
        """Check whether the text contains a word, stopping at the first match."""
        return self.fold_case(text).rlike(self._word_pattern)

    def word_total(self, text: ColumnOrName) -> Column:
        """Count the words in the text, returning 0 for null."""
        return F.coalesce(F.array_size(self.words(text)), F.lit(0)).cast("long")

    def normalize(self, text: ColumnOrName) -> Column:
        """Replace each run of disallowed characters with a space: ``Don't`` becomes ``don t``."""
        return F.regexp_replace(self.fold_case(text), self._disallowed_pattern, " ")

    def strip(self, text: ColumnOrName) -> Column:
        """Remove disallowed characters but keep spaces: ``Don't`` becomes ``dont``."""
        return F.regexp_replace(self.fold_case(text), self._disallowed_pattern, "")

    def validate(self, spark: SparkSession) -> None:
        """Raise ``ValueError`` for a malformed character set before any data is read."""
        try:
            for pattern in (self._word_pattern, self._disallowed_pattern):
                spark._jvm.java.util.regex.Pattern.compile(pattern)
        except IllegalArgumentException as error:
            raise ValueError(f"invalid character set {self.charset!r}") from error

    @property
    def allowed_class(self) -> str:
        """Regex matching a single allowed word character."""
        if _PLAIN_CHARSET.fullmatch(self.charset):
            return f"[{expand_charset_ranges(self.charset)}]"
        if self.charset == NON_WHITESPACE:
            return NON_WHITESPACE
        return f"[[{self.charset}]&&{NON_WHITESPACE}]" if self.charset else r"[^\s\S]"

    @property
    def disallowed_class(self) -> str:
        """Regex matching a single character that is neither allowed nor a space."""
        if not self.charset or _PLAIN_CHARSET.fullmatch(self.charset):
            return f"[^ {expand_charset_ranges(self.charset)}]"
        return f"[^ [{self.charset}]]"

    @property
    def _word_pattern(self) -> str:
        return f"{self.allowed_class}+"

    @property
    def _disallowed_pattern(self) -> str:
        return f"{self.disallowed_class}+"


DEFAULT_TOKENIZER = Tokenizer()

# Splits on ASCII whitespace and preserves tokens verbatim. No other tokenizer produces a word that
# spans two raw tokens, so raw token counts can be re-tokenized instead of the original text.
RAW_TOKENIZER = Tokenizer(lowercase=False, charset=NON_WHITESPACE)


def split_whitespace(text: ColumnOrName) -> Column:
    """Split on runs of ASCII whitespace. Leading or trailing whitespace produces an empty element."""
    return F.split(text, r"\s+")


def trim_whitespace(text: ColumnOrName) -> Column:
    """Remove leading and trailing ASCII whitespace; Spark's ``trim`` removes spaces only."""
    return F.btrim(text, F.lit(ASCII_WHITESPACE))


def word_windows(words: Column, width: int) -> Column:
    """Return a sliding window starting at each word: a struct of ``w0`` to ``w<width - 1>``, null-padded at the end."""
    length = F.greatest(F.array_size(words), F.lit(0))
    return F.arrays_zip(
        *[
            F.slice(words, offset + 1, length).alias(f"w{offset}")
            for offset in range(width)
        ]
    )
