"""Predict a file's genre from its word counts with multinomial naive Bayes.

The model is two DataFrames, so unlike MLlib's it need not fit on one machine, and no words or genres are dropped.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.operators.skew import lookup_join
from lexitally.workspace import materialize


@dataclass(frozen=True)
class GenreModel:
    """Naive Bayes with add-one smoothing over the training vocabulary and priors proportional to file counts.

    ``words`` holds the occurrence count (``seen``) of each observed ``word`` and ``genre`` pair. ``genres`` holds
    each genre's ``n_files`` and smoothed ``n_words``.
    """

    genres: DataFrame
    words: DataFrame

    @classmethod
    def fit(cls, counts: DataFrame, labels: DataFrame) -> "GenreModel":
        """Fit on materialized ``counts`` per ``file_id`` and word, and ``labels`` mapping ``file_id`` to ``genre``."""
        labelled_counts = lookup_join(
            counts, labels.select("file_id", "genre"), ["file_id"]
        )
        words = materialize(
            labelled_counts.groupBy("word", "genre").agg(F.sum("count").alias("seen"))
        )
        vocabulary_size = max(words.select("word").distinct().count(), 1)
        genres = (
            labels.groupBy("genre")
            .agg(F.count("*").alias("n_files"))
            .join(
                words.groupBy("genre").agg(F.sum("seen").alias("n_words")),
                "genre",
                "left",
            )
            .withColumn("n_words", F.zeroifnull("n_words") + vocabulary_size)
        )
        return cls(materialize(genres), words)

    def predict(self, counts: DataFrame, files: DataFrame) -> DataFrame:
        """Add ``predicted_genre`` to ``files``, ignoring out-of-vocabulary words and breaking ties by code point.

        Each file is scored against genres it shares a word with, plus the few that could rank first with no overlap.
        """
        genre_counts = self.words.groupBy("word").agg(
            F.collect_list(F.struct("genre", "seen")).alias("sightings")
        )
        file_counts = lookup_join(counts, files.select("file_id"), ["file_id"], "semi")
        known_words = lookup_join(file_counts, materialize(genre_counts), ["word"])
        matches = known_words.select(
            "file_id", "count", F.posexplode("sightings").alias("nth", "of")
        ).select(
            "file_id",
            "of.genre",
            (F.col("count") * F.log1p("of.seen")).alias("evidence"),
            F.when(F.col("nth") == 0, F.col("count")).alias("n_known"),
        )
        fallbacks = files.select("file_id", self._contenders().alias("genres")).select(
            "file_id", F.explode("genres").alias("genre"), F.lit(0.0), F.lit(0)
        )
        sum_exprs = [
            F.zeroifnull(F.sum(name)).alias(name) for name in ("evidence", "n_known")
        ]
        candidates = materialize(
            matches.union(fallbacks).groupBy("file_id", "genre").agg(*sum_exprs)
        )
        file_lengths = candidates.groupBy("file_id").agg(
            F.sum("n_known").alias("length")
        )
        neg_log_posterior = (
            F.col("length") * F.log("n_words") - F.col("evidence") - F.log("n_files")
        )
        predictions = (
            lookup_join(candidates, self.genres, ["genre"])
            .join(file_lengths, "file_id")
            .groupBy("file_id")
            .agg(
                F.min(F.struct(F.round(neg_log_posterior, 9), "genre"))["genre"].alias(
                    "predicted_genre"
                )
            )
        )
        return files.join(predictions, "file_id", "left")

    def _contenders(self) -> Column:
        """Return the fallback genres: for each file count, the genre with the fewest words and the first by name.

        With n labelled files there are fewer than sqrt(2n) distinct file counts, which bounds the array size.
        """
        smallest_genre = F.min(F.struct("n_words", "genre"))["genre"]
        candidates = self.genres.groupBy("n_files").agg(
            F.array(smallest_genre, F.min("genre")).alias("genres")
        )
        return candidates.agg(
            F.array_distinct(F.flatten(F.collect_list("genres")))
        ).scalar()
