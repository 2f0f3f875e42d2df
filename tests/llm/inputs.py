"""Helpers for building small DataFrames with edge cases that every operator must handle."""

import random

from pyspark.sql import functions as F

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    _salt _slices _key_hash component content count digest found gram group host ids kept key kind leaked member
    n_tokens n_words path pivot position row rule score sentence signature spans start verdict word words
""".split()


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def documents(spark, rows, schema="doc_id long, text string"):
    """Create a multi-partition DataFrame with extra columns to expose column name collisions."""
    return with_conflicting_columns(spark.createDataFrame(list(rows), schema))


def generate_text(seed, n_words):
    """Generate a list of distinct synthetic words."""
    return [
        f"w{number}" for number in random.Random(seed).sample(range(10**7), n_words)
    ]


def collect_by_id(df):
    """Collect rows into a dict keyed by the first column, asserting that the keys are unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}


def uses_python_workers(df):
    """Return whether the DataFrame's plan, after any checkpoint, runs Python on the executors."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("EvalPython", "InPandas", "InArrow"))
