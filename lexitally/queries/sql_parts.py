"""Shared DuckDB SQL fragments for the SQL equivalents of the queries."""

WORDS = "regexp_extract_all(lower(coalesce(value, '')), '[a-z0-9]+')"
LANDED_DAY = "(landed_at AT TIME ZONE 'UTC')::DATE"
LANDED_WEEK = f"date_trunc('week', {LANDED_DAY})::DATE"
REPORT_ORDER = "ORDER BY count DESC, word"

OCCURRENCES = f"(SELECT * EXCLUDE (value), unnest({WORDS}) AS word FROM corpus_lines)"
CORPUS_COUNTS = f"(SELECT word, count(*) AS count FROM {OCCURRENCES} GROUP BY ALL)"
FOLDER_COUNTS = (
    f"(SELECT input_dir, word, count(*) AS count FROM {OCCURRENCES} GROUP BY ALL)"
)
FILE_COUNTS = (
    f"(SELECT file_id, word, count(*) AS count FROM {OCCURRENCES} GROUP BY ALL)"
)

DOCUMENT_WORDS = "regexp_extract_all(lower(coalesce(text, '')), '[a-z0-9]+')"
DOCUMENT_COUNTS = f"""(
SELECT word, count(*) AS count FROM (SELECT unnest({DOCUMENT_WORDS}) AS word FROM documents) GROUP BY ALL)"""

WHITESPACE = r"[ \t\n\x0B\f\r]"
RAW_TOKEN = r"[^ \t\n\x0B\f\r]+"
INTEGER = f"{WHITESPACE}*([+-]?[0-9]+){WHITESPACE}*"
CLEAN_WORD = "regexp_replace(lower(word), '[^ a-z0-9]+', '', 'g')"
VISIBLE = r"NOT regexp_matches(file_name, '^[_.]|\._COPYING_$|/')"


def select_uploads(direction: str) -> str:
    """Build SQL that selects the earliest (``ASC``) or latest (``DESC``) upload per folder and file name."""
    return f"""(
SELECT * FROM corpus_files
QUALIFY row_number() OVER (
  PARTITION BY input_dir, file_name ORDER BY landed_at {direction}, file_id {direction}) = 1)"""


def parse_count_lines(lines: str, separator: str) -> str:
    """Build SQL that parses delimited lines into ``word`` and a 64-bit ``count``, dropping malformed lines."""
    return f"""(
SELECT * FROM (
  SELECT *, left(value, cut - 1) AS word,
         try_cast(regexp_extract(substr(value, cut + 1), '^{INTEGER}$', 1) AS BIGINT) AS count
  FROM (SELECT *, strpos(value, {separator}) AS cut FROM {lines}) WHERE cut > 0)
WHERE count IS NOT NULL)"""


def report_lines(counts: str, separator: str) -> str:
    """Build SQL that formats a count table as numbered report lines with an unencrypted header."""
    return f"""
SELECT 1::BIGINT AS line_no, 'total_words:' || coalesce(sum(count), 0) AS line FROM {counts}
UNION ALL
SELECT 1 + row_number() OVER ({REPORT_ORDER}), word || {separator} || count FROM {counts}"""


def report_rows(counts: str) -> str:
    """Build SQL that ranks a count table in report order and adds the total word count to each row."""
    return f"""
SELECT row_number() OVER ({REPORT_ORDER}) AS position, word, count, (sum(count) OVER ())::BIGINT AS total_words
FROM {counts}"""


COUNT_ROWS = parse_count_lines("count_lines", "chr(9)")
