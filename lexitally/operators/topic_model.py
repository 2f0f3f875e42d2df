"""Latent Dirichlet allocation (LDA) by variational Bayes, with one Spark job per pass over the passages.

In each pass, tasks infer their passages' topic mixtures and compute expected word counts per topic, which Spark then
sums. Only the topic matrices are collected to the driver, and their size is independent of the corpus. The updates
match MLlib's online LDA, which is slower because it uses fixed-point iteration instead of Newton's method.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import LDA
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.tasks import Batches, map_batches
from lexitally.workspace import store

# Use a uniform prior on the topic mixtures, because a sparse prior tends to merge topics.
MIX_PRIOR = 1.0
LEARNING_OFFSET = 1.0
LEARNING_DECAY = 0.51
# A mixture has converged once its mean absolute change, in words per topic, is within this tolerance.
TOLERANCE = 1e-3

_CELLS_PER_BLOCK = 1 << 15
_NEWTON_STEPS = 30
_MAX_SHRINKAGE = 0.9
# Prevents squared likelihoods from underflowing in single precision.
_MIN_WEIGHT = 1e-15


def fit_topics(
    passages: DataFrame, n_topics: int, iterations: int, seeds: Sequence[int]
) -> np.ndarray:
    """Fit one model per seed and return Dirichlet parameters of shape (models, topics, features).

    Each iteration updates all models in one full pass over ``features``. MLlib only provides the random
    initialization: it is given one row to determine the number of features and does not train on it.
    """
    initial_models = (
        LDA(k=n_topics, maxIter=0, seed=seed).fit(passages.limit(1)) for seed in seeds
    )
    models = np.stack([model.topicsMatrix().toArray().T for model in initial_models])
    for iteration in range(1, iterations + 1):
        step_size = (LEARNING_OFFSET + iteration) ** -LEARNING_DECAY
        models = (1 - step_size) * models + step_size * (
            expected_topic_counts(passages, models) + 1 / n_topics
        )
    return models


def expected_topic_counts(passages: DataFrame, models: np.ndarray) -> np.ndarray:
    """Compute the expected count of each feature per model and topic (the E-step)."""
    weights_bc = passages.sparkSession.sparkContext.broadcast(_feature_weights(models))
    n_features = models.shape[-1]

    def compute_partial_counts(batches: Batches) -> Batches:
        totals = np.zeros(weights_bc.value.swapaxes(1, 2).shape)
        for batch in batches:
            for _, features, counts in _iter_padded_blocks(batch["bag"]):
                for weights, model_totals in zip(weights_bc.value, totals):
                    mixtures, likelihoods = _solve_topic_mixtures(
                        weights, features, counts
                    )
                    ratios = counts / likelihoods
                    for total, topic_weight in zip(
                        model_totals, np.exp(_digamma(mixtures)).T
                    ):
                        total += np.bincount(
                            features.ravel(),
                            (topic_weight[:, None] * ratios).ravel(),
                            n_features,
                        )
        for row, total in enumerate(
            (totals * weights_bc.value.swapaxes(1, 2)).reshape(-1, n_features)
        ):
            yield pa.record_batch({"row": [row], "counts": [total.tobytes()]})

    def sum_partial_counts(partials: pa.Table) -> pa.Table:
        total = sum(
            np.frombuffer(partial.as_buffer()) for partial in partials["counts"]
        )
        return pa.table({"row": partials["row"][:1], "counts": [total.tobytes()]})

    schema = "row long, counts binary"
    partial_counts = map_batches(
        passages.select(F.unwrap_udt("features").alias("bag")),
        compute_partial_counts,
        schema,
    )
    rows = sorted(
        partial_counts.groupBy("row").applyInArrow(sum_partial_counts, schema).collect()
    )
    weights_bc.destroy()
    return np.reshape([np.frombuffer(row.counts) for row in rows], models.shape)


def infer_best_topic_mixtures(passages: DataFrame, models: np.ndarray) -> DataFrame:
    """Replace ``features`` with the topic ``mix`` from the model with the highest evidence lower bound (ELBO)."""
    inferred = store(infer_topic_mixtures(passages, models))
    bounds = dict(inferred.groupBy("start").agg(F.sum("bound")).collect())
    kl_penalties = _dirichlet_kl_divergence(models, 1 / models.shape[1]).sum(axis=1)
    best_index = max(
        range(len(models)),
        key=lambda model_index: bounds[model_index] - kl_penalties[model_index],
    )
    return inferred.filter(F.col("start") == best_index).drop("start", "bound")


def infer_topic_mixtures(passages: DataFrame, models: np.ndarray) -> DataFrame:
    """Infer the topic ``mix`` and a log-likelihood lower ``bound`` for each passage and model (``start``)."""
    weights_bc = passages.sparkSession.sparkContext.broadcast(_feature_weights(models))
    metadata = passages.drop("features")

    def infer_batches(batches: Batches) -> Batches:
        for batch in batches:
            for row_indices, features, counts in _iter_padded_blocks(batch["bag"]):
                block = batch.drop_columns("bag").take(row_indices)
                for model_index, weights in enumerate(weights_bc.value):
                    mixtures, likelihoods = _solve_topic_mixtures(
                        weights, features, counts
                    )
                    totals = mixtures.sum(axis=1, keepdims=True)
                    log_likelihood = (
                        counts * (np.log(likelihoods) - _digamma(totals))
                    ).sum(axis=1)
                    outputs = [
                        [model_index] * len(row_indices),
                        list(mixtures / totals),
                        log_likelihood - _dirichlet_kl_divergence(mixtures, MIX_PRIOR),
                    ]
                    yield pa.record_batch(
                        block.columns + outputs,
                        [*block.schema.names, "start", "mix", "bound"],
                    )

    schema = f"{metadata.schema.toDDL()}, start long, mix array<double>, bound double"
    return map_batches(
        passages.select(*metadata.columns, F.unwrap_udt("features").alias("bag")),
        infer_batches,
        schema,
    )


def _iter_padded_blocks(
    vectors: pa.StructArray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (row indices, features, counts) for blocks of similar-length sparse vectors, padded with zero counts."""
    features, counts = (
        vectors.field(name).flatten().to_numpy() for name in ("indices", "values")
    )
    lengths = vectors.field("indices").value_lengths().to_numpy()
    offsets = np.cumsum(lengths) - lengths
    remaining = np.argsort(-lengths, kind="stable")
    while len(remaining):
        positions = np.arange(lengths[remaining[0]])
        row_indices, remaining = np.split(
            remaining, [max(1, _CELLS_PER_BLOCK // len(positions))]
        )
        mask = positions < lengths[row_indices, None]
        flat_indices = offsets[row_indices, None] + positions * mask
        yield row_indices, features[flat_indices].astype(np.intp), counts[
            flat_indices
        ] * mask


def _solve_topic_mixtures(
    weights: np.ndarray, features: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Dirichlet parameters of each passage's topic mixture and its unnormalized feature likelihoods.

    The solution is a fixed point of the variational update. Passages that do not converge with single-precision
    Newton steps fall back to double-precision fixed-point iteration, which is slow but always converges.
    """
    n_topics = weights.shape[1]
    word_weights = np.ascontiguousarray(weights.take(features, axis=0).swapaxes(1, 2))
    mixtures = np.repeat(
        MIX_PRIOR + counts.sum(axis=1, keepdims=True) / n_topics, n_topics, axis=1
    )
    final_mixtures = np.empty_like(mixtures)
    final_likelihoods = np.empty_like(counts)
    indices = np.arange(len(mixtures))
    counts = counts.astype(word_weights.dtype)
    step = 0
    while len(indices):
        step += 1
        topic_weights = np.exp(_digamma(mixtures)).astype(
            word_weights.dtype if step < _NEWTON_STEPS else np.float64
        )[:, None]
        likelihoods = (topic_weights @ word_weights)[:, 0]
        overlaps = (
            word_weights * (counts / likelihoods / likelihoods)[:, None]
        ) @ word_weights.swapaxes(1, 2)
        overlaps *= topic_weights * topic_weights.swapaxes(1, 2)
        updated = MIX_PRIOR + overlaps.sum(axis=2, dtype=np.float64)
        active = np.abs(updated - mixtures).mean(axis=1) > TOLERANCE
        mixtures[active] = (
            _newton_step(mixtures, updated, overlaps)
            if step < _NEWTON_STEPS
            else updated
        )[active]
        # Dropping converged passages copies the remaining ones, so wait until at least half have converged.
        if active.mean() <= 0.5:
            final_mixtures[indices], final_likelihoods[indices] = mixtures, likelihoods
            indices = indices[active]
            mixtures = mixtures[active]
            word_weights = word_weights[active]
            counts = counts[active]
    return final_mixtures, final_likelihoods


def _newton_step(
    mixtures: np.ndarray, updated: np.ndarray, overlaps: np.ndarray
) -> np.ndarray:
    """Return the mixtures after one damped Newton step.

    ``updated`` is the fixed-point update of ``mixtures``, and ``overlaps`` sums the count-weighted products of word
    responsibilities for each pair of topics. The prior's curvature is approximate, which affects the convergence
    path but not the solution.
    """
    curvature = MIX_PRIOR - 0.5 + 0.1 / mixtures
    gradient = updated - mixtures
    damping = (curvature + np.maximum(-gradient, 0))[:, None] * np.eye(
        mixtures.shape[1]
    )
    relative_step = np.linalg.solve(overlaps + damping, gradient[..., None])[..., 0]
    proposed = mixtures + np.maximum(relative_step, -_MAX_SHRINKAGE) * (
        mixtures - MIX_PRIOR + curvature
    )
    return np.maximum(
        proposed * (updated.sum(axis=1) / proposed.sum(axis=1))[:, None], MIX_PRIOR
    )


def _feature_weights(models: np.ndarray) -> np.ndarray:
    """Return the geometric mean of each feature's probability, with shape (models, features, topics)."""
    return np.ascontiguousarray(
        np.exp(_dirichlet_expectation(models)).swapaxes(1, 2) + _MIN_WEIGHT, np.float32
    )


def _dirichlet_expectation(alpha: np.ndarray) -> np.ndarray:
    return _digamma(alpha) - _digamma(alpha.sum(axis=-1, keepdims=True))


def _dirichlet_kl_divergence(alpha: np.ndarray, prior: float) -> np.ndarray:
    """Compute the Kullback-Leibler divergence of each Dirichlet distribution from a symmetric prior."""
    size = alpha.shape[-1]
    log_gamma = np.vectorize(math.lgamma, otypes=[float])
    terms = (
        (alpha - prior) * _dirichlet_expectation(alpha)
        - log_gamma(alpha)
        + math.lgamma(prior)
    )
    return (
        terms.sum(axis=-1) + log_gamma(alpha.sum(axis=-1)) - math.lgamma(size * prior)
    )


def _digamma(x: np.ndarray) -> np.ndarray:
    """Approximate digamma to eight decimals for x > 0: the asymptotic series at x + 6 minus six recurrence terms."""
    shifted, product = x + 6, x * (x + 5)
    correction = (2 * x + 5) * (1 / product + 1 / (product + 4) + 1 / (product + 6))
    inv_sq = 1 / (shifted * shifted)
    return (
        np.log(shifted)
        - 0.5 / shifted
        - inv_sq * (1 / 12 - inv_sq * (1 / 120 - inv_sq / 252))
        - correction
    )
