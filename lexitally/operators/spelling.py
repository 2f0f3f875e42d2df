"""Group rare spellings under the frequent word that they are probably a typo of."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexitally.operators.counting import report_order
from lexitally.operators.skew import with_group_sums
from lexitally.session import shuffle_partitions
from lexitally.workspace import materialize

MIN_WORD_LENGTH = 5
MAX_WORD_LENGTH = 30
PARENT_RATIO = 2

# Placeholder for any single character. Safe to use because no tokenizer allows tabs in a word.
_WILDCARD = "\t"


def find_spelling_parents(counts: DataFrame) -> DataFrame:
    """Return each word's most frequent neighbour at edit distance 1, if it is at least twice as frequent.

    Only words of 5 to 30 characters without digits are eligible. To avoid pairwise comparisons, each word's
    single-wildcard patterns serve as blocking keys: words that share a pattern are neighbours. A pattern
    matches at most one word per letter, and only its most frequent word is a candidate parent.
    """
    eligible = counts.filter(
        F.length("word").between(MIN_WORD_LENGTH, MAX_WORD_LENGTH)
        & ~F.col("word").rlike("[0-9]")
    )
    # Set the partition count explicitly, because AQE cannot anticipate the fan-out from the explodes.
    patterns = (
        eligible.repartition(shuffle_partitions(counts.sparkSession), "word")
        .withColumn("cut", F.explode(F.sequence(F.lit(0), F.length("word"))))
        .withColumn("replaced", F.explode(F.array(F.lit(0), F.lit(1))))
        .filter(F.col("cut") + F.col("replaced") <= F.length("word"))
        .select(
            "word",
            "count",
            _wildcard_pattern(F.col("word"), F.col("cut"), F.col("replaced")).alias(
                "pattern"
            ),
        )
    )
    window = Window.partitionBy("pattern").orderBy(*report_order())
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        patterns.withColumns(
            {
                "parent": F.first("word").over(window),
                "parent_count": F.first("count").over(window),
            }
        )
        .filter(F.col("parent_count") >= PARENT_RATIO * F.col("count"))
        .groupBy("word")
        .agg(
            F.min(F.struct((-F.col("parent_count")).alias("rarity"), "parent"))[
                "parent"
            ].alias("parent")
        )
    )


def group_spelling_variants(counts: DataFrame) -> DataFrame:
    """Add each word's ``root`` spelling, the number of parent ``hops`` to it, and the total count for that root."""
    counts = materialize(counts)
    with_roots = counts.join(
        _resolve_roots(materialize(find_spelling_parents(counts))), "word", "left"
    ).withColumns(
        {"root": F.coalesce("root", "word"), "hops": F.coalesce("hops", F.lit(0))}
    )
    with_totals = with_group_sums(
        materialize(with_roots), ["root"], root_count=F.col("count")
    )
    return with_totals.select("word", "count", "root", "hops", "root_count")


def _wildcard_pattern(word: Column, offset: Column, n_replaced: Column) -> Column:
    """Insert a wildcard after ``offset`` characters, replacing the next ``n_replaced`` characters."""
    return F.concat(
        F.left(word, offset), F.lit(_WILDCARD), F.substr(word, offset + n_replaced + 1)
    )


def _resolve_roots(parents: DataFrame) -> DataFrame:
    """Return ``root`` and ``hops`` for each word that has a parent.

    Roots are propagated breadth-first, one level per iteration. Counts at least double with each hop towards the
    root, so there are fewer than 64 levels. The join key is the direct parent, which has few children, limiting skew.
    """
    frontier = parents.join(
        parents.select(F.col("word").alias("parent")), "parent", "anti"
    )
    frontier = materialize(
        frontier.select("word", F.col("parent").alias("root"), F.lit(1).alias("hops"))
    )
    resolved = frontier
    while not frontier.isEmpty():
        children = parents.join(frontier.withColumnRenamed("word", "parent"), "parent")
        frontier = materialize(
            children.select("word", "root", (F.col("hops") + 1).alias("hops"))
        )
        resolved = resolved.unionByName(frontier)
    return resolved
