"""Column expressions for filtering input files by name and escaping names for use in paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HIDDEN_PREFIXES = ("_", ".")
UNFINISHED_SUFFIX = "._COPYING_"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ESCAPE_MARKER = "~"


def skip_reason(file_name: Column) -> Column:
    """Return the reason a file is skipped (``hidden``, ``unfinished`` or ``in_subfolder``), or null if it is read."""
    return (
        F.when(F.substring(file_name, 1, 1).isin(*HIDDEN_PREFIXES), "hidden")
        .when(file_name.endswith(UNFINISHED_SUFFIX), "unfinished")
        .when(file_name.contains("/"), "in_subfolder")
    )


def is_visible(file_name: Column) -> Column:
    """Check whether a file with this name is read as input."""
    return skip_reason(file_name).isNull()


def to_safe_folder_name(name: Column) -> Column:
    """Return the name if it is already a short, safe path segment, otherwise a sanitized prefix plus a hash."""
    prefix = F.left(F.regexp_replace(name, "[^A-Za-z0-9]+", "-"), F.lit(40))
    sanitized = F.concat(
        F.lit("for-"), prefix, F.lit("."), F.left(F.sha2(name, 256), F.lit(32))
    )
    return F.when(name.rlike(r"\A[A-Za-z0-9][\w-]{0,99}\z"), name).otherwise(sanitized)


def percent_decode(encoded: Column) -> Column:
    """Decode a percent-encoded URI, preserving literal plus signs."""
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))


def to_partition_value(name: Column) -> Column:
    """Escape a name for use as a partition value.

    Spark escapes unsafe characters itself, but it reads an empty value back as null and skips
    directories that look like in-progress copies. Append ``~`` to such names and to those already ending in ``~``.
    """
    needs_escape = (
        name.isin("", _NULL_PARTITION)
        | name.endswith(UNFINISHED_SUFFIX)
        | name.endswith(_ESCAPE_MARKER)
    )
    return F.when(needs_escape, F.concat(name, F.lit(_ESCAPE_MARKER))).otherwise(name)


def from_partition_value(value: Column) -> Column:
    """Unescape a value produced by ``to_partition_value``."""
    return F.when(
        value.endswith(_ESCAPE_MARKER), F.left(value, F.length(value) - 1)
    ).otherwise(value)
