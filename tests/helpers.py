"""Plain-Python helpers for computing and comparing expected results."""

import re
from collections import Counter, defaultdict
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

WHITESPACE = " \t\n\v\f\r"


def table(data_dir, name):
    """Read a table's rows as dictionaries, with timestamps in UTC."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def words(text):
    """Tokenize text into words using the default settings."""
    return re.findall("[a-z0-9]+", (text or "").lower())


def corpus_counts(data_dir):
    """Return word counts for the whole corpus."""
    return Counter(
        word
        for line in table(data_dir, "corpus_lines")
        for word in words(line["value"])
    )


def counts_by(data_dir, key_func):
    """Return word counts for each group of corpus lines, including groups with no words."""
    counts = defaultdict(Counter)
    for line in table(data_dir, "corpus_lines"):
        counts[key_func(line)].update(words(line["value"]))
    return dict(counts)


def rank_counts(counts):
    """Return (word, count) pairs in report order: count descending, then word ascending."""
    return sorted(counts.items(), key=lambda item: (-item[1], item[0]))


def collect_rows(df):
    """Collect the rows of a DataFrame or Arrow table as tuples, with timezone-aware timestamps."""
    arrow_table = df if isinstance(df, pa.Table) else df.toArrow()
    return list(zip(*[column.to_pylist() for column in arrow_table.columns]))


def assert_rows(df, expected):
    """Assert that the DataFrame has exactly the expected rows, ignoring order and comparing floats approximately."""

    def sort_key(row):
        return [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]

    actual = sorted(collect_rows(df), key=sort_key)
    expected = sorted(map(tuple, expected), key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(x, rel=1e-9, abs=1e-12) if isinstance(x, float) else x
                for x in expected_row
            )
    assert len(actual) == len(expected)


def write_files(directory, files):
    """Write text files verbatim, creating parent directories as needed."""
    for name, text in files.items():
        path = Path(directory, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())


def list_dir_names(directory):
    """Return the sorted names of a directory's immediate entries, including hidden ones."""
    return sorted(path.name for path in Path(directory).iterdir())


def executed_plan(df):
    """Execute the DataFrame and return its final physical plan, omitting the AQE initial plan sections."""
    df.collect()
    lines, initial_plan_indent = [], None
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        indent = len(line) - len(line.lstrip(" :+-"))
        if "== Initial Plan ==" in line and (
            initial_plan_indent is None or indent < initial_plan_indent
        ):
            initial_plan_indent = indent
        elif initial_plan_indent is None or indent < initial_plan_indent:
            initial_plan_indent = None
            lines.append(line)
    return "\n".join(lines)


@contextmanager
def session_settings(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
