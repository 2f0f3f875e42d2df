"""Keyword extraction per folder, file or week. Each operator takes a table of grouped word counts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexitally.operators.counting import report_order
from lexitally.operators.ordering import top_rows_per_group
from lexitally.operators.skew import lookup_join, with_group_sums
from lexitally.workspace import materialize

_SCORE_DECIMALS = 9


def top_content_words(
    counts: DataFrame, by: str, stop_words: DataFrame, limit: int = 20
) -> DataFrame:
    """Return each group's most frequent non-stop words, with their ``share`` of all words in the group."""
    counts = materialize(counts)
    top_words = top_rows_per_group(
        lookup_join(counts, stop_words, ["word"], "anti"), [by], report_order(), limit
    )
    share = F.col("count") / F.col("size")
    return top_words.join(_group_sizes(counts, by), by).select(
        by, "position", "word", "count", share.alias("share")
    )


def overrepresented_words(counts: DataFrame, by: str, limit: int = 20) -> DataFrame:
    """Return the words overrepresented in each group relative to the rest, ranked by log-likelihood ``score``."""
    counts = materialize(counts)
    sizes = materialize(_group_sizes(counts, by))
    word_stats = (
        lookup_join(
            with_group_sums(counts, ["word"], word_total=F.col("count")), sizes, [by]
        )
        .withColumn("other_count", F.col("word_total") - F.col("count"))
        .withColumn("other_size", sizes.agg(F.sum("size")).scalar() - F.col("size"))
    )
    count = F.col("count")
    size = F.col("size")
    other_count = F.col("other_count")
    other_size = F.col("other_size")
    pooled_rate = (count + other_count) / (size + other_size)

    def log_likelihood_term(observed: Column, n_words: Column) -> Column:
        return F.when(
            observed > 0, observed * F.log(observed / (n_words * pooled_rate))
        ).otherwise(0.0)

    # Compare rates exactly by cross-multiplying. Use decimals because the products overflow 64 bits at scale.
    is_overrepresented = (
        count.cast("decimal(19,0)") * other_size
        > other_count.cast("decimal(19,0)") * size
    )
    scored = word_stats.filter(is_overrepresented).withColumn(
        "score",
        2
        * (
            log_likelihood_term(count, size)
            + log_likelihood_term(other_count, other_size)
        ),
    )
    top_words = top_rows_per_group(scored, [by], [F.desc("score"), "word"], limit)
    return top_words.select(by, "position", "word", "count", "other_count", "score")


def with_file_frequency(counts: DataFrame) -> DataFrame:
    """Add each word's document frequency as ``n_files``. Expects materialized counts per file and word."""
    return with_group_sums(counts, ["word"], n_files=F.lit(1))


def characteristic_words(counts: DataFrame, limit: int = 5) -> DataFrame:
    """Return each file's top words by TF-IDF ``score``. Scores that differ only by floating-point error tie."""
    counts = materialize(counts)
    total_files = counts.agg(F.count_distinct("file_id")).scalar()
    scored = with_file_frequency(counts).withColumn(
        "score", F.col("count") * F.log(total_files / F.col("n_files"))
    )
    rounded_score = F.rint(F.col("score") * 10**_SCORE_DECIMALS)
    top_words = top_rows_per_group(
        scored, ["file_id"], [rounded_score.desc(), "word"], limit
    )
    return top_words.select("file_id", "position", "word", "count", "n_files", "score")


def trending_words(counts: DataFrame, limit: int = 20) -> DataFrame:
    """Return the words with the highest growth over the previous calendar week, given counts per ``week_start``.

    The count ratio uses add-one smoothing so that it is finite for new words. ``growth`` is that ratio
    normalized by the total word counts of the two weeks.
    """
    week = F.col("week_start")

    def previous_week_value(col_name: str, *keys: str) -> Column:
        """Return the previous calendar week's value, or null. Each window partition has at most one row per week."""
        week_window = Window.partitionBy(*keys).orderBy(week)
        return F.when(
            F.lag(week).over(week_window) == F.date_sub(week, 7),
            F.lag(col_name).over(week_window),
        )

    sizes = _group_sizes(counts, "week_start").withColumn(
        "previous_size", previous_week_value("size")
    )
    ratios = counts.withColumn(
        "previous_count", F.coalesce(previous_week_value("count", "word"), F.lit(0))
    ).withColumn("ratio", (F.col("count") + 1) / (F.col("previous_count") + 1))
    growth = F.col("ratio") * F.col("previous_size") / F.col("size")
    return (
        top_rows_per_group(
            ratios, ["week_start"], [F.desc("ratio"), *report_order()], limit
        )
        .join(sizes.filter(F.col("previous_size").isNotNull()), "week_start")
        .select(
            "week_start",
            "position",
            "word",
            "count",
            "previous_count",
            growth.alias("growth"),
        )
    )


def _group_sizes(counts: DataFrame, by: str) -> DataFrame:
    return counts.groupBy(by).agg(F.sum("count").alias("size"))
