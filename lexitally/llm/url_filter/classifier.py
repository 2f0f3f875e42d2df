"""Multinomial naive Bayes over URL words. The model is a DataFrame, so it need not fit on one machine."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.llm.url_filter.words import Segmenter
from lexitally.operators.skew import lookup_join
from lexitally.workspace import materialize, store

# Keywords associated with gambling, adult, drug sales, piracy and advertising sites.
SEED_WORDS = """
    baccarat bets betting blackjack bookmaker casino casinos gambling jackpot poker roulette slots
    adult erotic escort escorts hentai nude nudes porn porno sex xxx
    cialis levitra pills steroids tramadol viagra xanax
    keygen malware payday phishing scam torrents warez
    ads adserver clickbait popunder spam
""".split()


@dataclass(frozen=True)
class UrlClassifier:
    """Models the log odds of blocking a URL as a ``prior`` plus ``weights``, with one row per training ``word``."""

    segmenter: Segmenter
    prior: float
    weights: DataFrame

    def score(self, pages: DataFrame) -> DataFrame:
        """Return ``page_id``, ``url``, ``words`` and ``log_odds`` for each row, ignoring out-of-vocabulary words."""
        words = self.segmenter.words(pages.sparkSession, F.col("url"))
        urls = store(
            pages.select(
                "page_id",
                "url",
                words.alias("words"),
                F.monotonically_increasing_id().alias("row"),
            )
        )
        weighted_words = lookup_join(
            urls.select("row", F.explode("words").alias("word")), self.weights, ["word"]
        )
        weight_sums = weighted_words.groupBy("row").agg(
            F.sum("weight").alias("evidence")
        )
        log_odds = F.round(self.prior + F.zeroifnull("evidence"), 9)
        return urls.join(weight_sums, "row", "left").select(
            "page_id", "url", "words", log_odds.alias("log_odds")
        )


def label_by_seed_words(
    pages: DataFrame, segmenter: Segmenter, seed_words: Sequence[str] = SEED_WORDS
) -> DataFrame:
    """Generate weak labels for an unlabelled crawl: a ``url`` is ``blocked`` if any of its words is a seed word."""
    words = segmenter.words(pages.sparkSession, F.col("url"))
    return pages.select(
        "url", F.arrays_overlap(words, F.lit(list(seed_words))).alias("blocked")
    )


def fit_url_classifier(
    labelled_urls: DataFrame, segmenter: Segmenter, smoothing: float = 0.002
) -> UrlClassifier:
    """Fit a classifier on the ``url`` and ``blocked`` columns, dropping rows where either is null.

    Examples are deduplicated by words and label so that a large site's numbered pages do not dominate.
    Word counts are normalized per URL so that long URLs do not dominate either. If either class has no
    examples, all word weights are zero. If both are empty, the prior log odds are also zero.
    """
    words = segmenter.words(labelled_urls.sparkSession, F.col("url"))
    valid_rows = labelled_urls.select("url", "blocked").dropna()
    examples = materialize(
        valid_rows.select(words.alias("words"), "blocked").distinct()
    )
    occurrences = examples.select(
        "blocked", F.size("words").alias("n_words"), F.explode("words").alias("word")
    )
    counts = materialize(
        occurrences.groupBy("word").agg(*_sums_by_label(1 / F.col("n_words")))
    )
    url_counts = examples.agg(*_sums_by_label(F.lit(1))).first()
    totals = counts.agg(
        *[F.sum(F.col(label) + smoothing).alias(label) for label in ("bad", "good")]
    ).first()
    log_bad, log_good = (
        F.log((F.col(label) + smoothing) / (totals[label] or 1.0))
        for label in ("bad", "good")
    )
    weights = counts.select(
        "word",
        (
            log_bad - log_good if url_counts.bad and url_counts.good else F.lit(0.0)
        ).alias("weight"),
    )
    return UrlClassifier(
        segmenter,
        math.log((url_counts.bad + smoothing) / (url_counts.good + smoothing)),
        weights,
    )


def _sums_by_label(value: Column) -> list[Column]:
    conditions = {"bad": F.col("blocked"), "good": ~F.col("blocked")}
    return [
        F.zeroifnull(F.sum(F.when(condition, value))).alias(label)
        for label, condition in conditions.items()
    ]
