"""Train and apply per-language unigram models over a fixed, public subword vocabulary.

A text's likelihood under a language is the product of its word likelihoods, each summed over all segmentations. Words
are lowercased runs of letters and marks. Runs over 128 characters are split into multiple words, not truncated.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.llm.columns import or_empty
from lexitally.llm.language_id.lattice import Lattice, PieceTrie
from lexitally.llm.tasks import Batches, bounded_ranges, map_batches, ship_library
from lexitally.operators.ordering import top_rows_per_group
from lexitally.operators.skew import broadcast_if_small
from lexitally.workspace import materialize

UNDETERMINED = "und"

_WORD_PATTERN = r"[\p{L}\p{M}]{1,128}"
# Shared by all languages so that pieces unseen in training do not bias the prediction.
_SMOOTHING_WEIGHT = 0.001
_WORDS_PER_BATCH = 1_000_000


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Unigram language classifier. ``log_probs`` has shape (languages, pieces), independent of corpus size."""

    trie: PieceTrie
    languages: list[str]
    log_probs: np.ndarray

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and ``score`` (its posterior under a uniform prior) for each row.

        Predictions use the full text and no other column. Ties go to the language that sorts first. Null texts
        and texts without letters get ``und`` with score 0, as do all texts if the model has no languages.
        Empty input returns an empty result.
        """
        return docs.select(
            "doc_id", self._prediction(docs.sparkSession).alias("found")
        ).select("doc_id", "found.*")

    def drop_unidentified(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Keep the rows whose prediction score is positive and at least ``min_score``."""
        return docs.filter(
            self._prediction(docs.sparkSession)["score"]
            >= max(min_score, np.finfo(float).tiny)
        )

    def _prediction(self, spark: SparkSession) -> Column:
        ship_library(spark)
        broadcast_model = spark.sparkContext.broadcast(self)

        @F.arrow_udf("lang_pred string, score double")
        def predict_language(texts: pa.Array) -> pa.Array:
            ranges = bounded_ranges(
                pc.list_value_length(texts).to_numpy(), _WORDS_PER_BATCH
            )
            return pa.concat_arrays(
                [
                    broadcast_model.value._identify(texts[row_range])
                    for row_range in ranges
                ]
            )

        return predict_language(
            F.when(or_empty("text").rlike(r"\p{L}"), _extract_words()).otherwise(
                F.array()
            )
        )

    def _identify(self, texts: pa.ListArray) -> pa.StructArray:
        """Predict the language of each tokenized text, scoring each distinct word in the batch once."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        lengths = pc.list_value_length(texts).to_numpy()
        words = texts.flatten().dictionary_encode()
        if self.languages and len(words):
            has_words = lengths > 0
            word_ids = words.indices.to_numpy()
            starts = (np.cumsum(lengths) - lengths)[has_words]
            totals = np.array(
                [
                    np.add.reduceat(row[word_ids], starts)
                    for row in self._score(words.dictionary)
                ]
            )
            labels[has_words] = np.array(self.languages, object)[totals.argmax(axis=0)]
            scores[has_words] = 1 / np.exp(totals - totals.max(axis=0)).sum(axis=0)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), pa.array(scores)], ["lang_pred", "score"]
        )

    def _score(self, words: pa.Array) -> Iterable[np.ndarray]:
        return map(Lattice(self.trie, words).log_likelihoods, self.log_probs)


def fit_language_model(
    labeled_docs: DataFrame,
    pieces: Iterable[bytes],
    *,
    docs_per_language: int = 1_000,
    passes: int = 3,
) -> LanguageModel:
    """Fit piece probabilities from ``doc_id``, ``text`` and ``lang`` using expectation-maximization (EM).

    Training uses the full text of up to ``docs_per_language`` documents per language, sampled by a hash of
    their id. Rows with no language or no words contribute nothing. Word counts are computed once, and each
    of the ``passes`` runs a Spark job over them that returns an expected count per language and piece.
    """
    docs = labeled_docs.filter("lang IS NOT NULL").select(
        "lang", F.xxhash64("doc_id").alias("draw"), "text"
    )
    sample_keys = top_rows_per_group(
        docs.select("lang", "draw"), ["lang"], ["draw"], docs_per_language
    )
    sample = docs.join(
        broadcast_if_small(materialize(sample_keys.select("lang", "draw"))),
        ["lang", "draw"],
        "semi",
    )
    counts = materialize(
        sample.select("lang", F.explode(_extract_words()).alias("word"))
        .groupBy("lang", "word")
        .count()
    )

    trie = PieceTrie(pieces)
    languages = sorted(row.lang for row in counts.select("lang").distinct().collect())
    uniform = np.full((len(languages), len(trie.pieces)), 1 / len(trie.pieces))
    model = LanguageModel(trie, languages, np.log(uniform))
    for _ in range(passes if languages else 0):
        piece_counts = _expected_piece_counts(counts, model)
        probs = piece_counts / piece_counts.sum(axis=1, keepdims=True)
        model = LanguageModel(
            trie,
            languages,
            np.log((1 - _SMOOTHING_WEIGHT) * probs + _SMOOTHING_WEIGHT * uniform),
        )
    return model


def _expected_piece_counts(word_counts: DataFrame, model: LanguageModel) -> np.ndarray:
    broadcast_model = word_counts.sparkSession.sparkContext.broadcast(model)

    def count_pieces(batches: Batches) -> Batches:
        local_model = broadcast_model.value
        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                lang_batch = batch.filter(pc.equal(batch["lang"], lang))
                lang_index = local_model.languages.index(lang)
                lattice = Lattice(local_model.trie, lang_batch["word"])
                counts = lattice.expected_counts(
                    local_model.log_probs[lang_index], lang_batch["count"].to_numpy()
                )
                ids = np.flatnonzero(counts)
                yield pa.record_batch(
                    {
                        "language": np.full(len(ids), lang_index),
                        "piece": ids,
                        "uses": counts[ids],
                    }
                )

    partial_counts = map_batches(
        word_counts, count_pieces, "language long, piece long, uses double"
    )
    totals = (
        partial_counts.groupBy("language", "piece")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )
    broadcast_model.unpersist()
    piece_counts = np.zeros_like(model.log_probs)
    piece_counts[totals["language"].to_numpy(), totals["piece"].to_numpy()] = totals[
        "uses"
    ].to_numpy()
    return piece_counts


def _extract_words() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(_WORD_PATTERN), 0)
