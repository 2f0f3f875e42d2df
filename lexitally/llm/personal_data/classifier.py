"""Gradient-boosted span classifier, trained with MLlib and scored as a column expression to avoid a shuffle."""

from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexitally.llm.columns import constant, let, or_empty
from lexitally.llm.personal_data.candidates import LOOSE_GENERATORS, features, propose
from lexitally.workspace import materialize

_TREE_DEPTH = 6
_TREES_SCHEMA = "array<array<struct<feature: int, limit: double, left: int, right: int, value: double>>>"
_CALIBRATION_ONE_IN = 4


@dataclass(frozen=True)
class SpanClassifier:
    """A tree ensemble with per-kind score thresholds that candidates must exceed. Trees are node lists, root last."""

    trees: list[list[dict]]
    thresholds: dict[str, float]

    def accepts(self, candidate: Column) -> Column:
        """Return whether a candidate should be redacted. Always false for a kind with no threshold."""
        threshold = F.try_element_at(
            constant(self.thresholds, "map<string, double>"), candidate["kind"]
        )
        return F.coalesce(
            let(features(candidate), lambda vector: _score(self.trees, vector))
            > threshold,
            F.lit(False),
        )


def fit_span_classifier(
    labelled_docs: DataFrame,
    *,
    max_rows: int = 50_000,
    n_trees: int = 12,
    miss_cost: float = 2.0,
) -> SpanClassifier:
    """Train on rows of ``text`` and ground-truth ``spans`` (structs of ``kind``, ``start`` and ``end``).

    Samples at most ``max_rows`` rows by text hash. A quarter of the sample is held out to calibrate the thresholds,
    with each false negative weighted as ``miss_cost`` false positives. Null spans are treated as empty, and null
    texts produce no examples. If there are no training candidates, the classifier rejects everything.
    """
    hashed = labelled_docs.select(
        or_empty("text").alias("text"), "spans", F.xxhash64("text").alias("draw")
    )
    sample = materialize(hashed.orderBy("draw").limit(max_rows))
    candidate = F.col("candidate")

    def matches_candidate(span: Column) -> Column:
        return (
            (span.kind == candidate.kind)
            & (span.start == candidate.start)
            & (span.end == candidate.end)
        )

    examples = materialize(
        sample.withColumn(
            "candidate", F.explode(propose(LOOSE_GENERATORS, F.col("text")))
        ).select(
            "candidate.kind",
            let(candidate, features).alias("features"),
            F.coalesce(F.exists("spans", matches_candidate), F.lit(False))
            .cast("double")
            .alias("label"),
            (F.col("draw") % _CALIBRATION_ONE_IN == 0).alias("held_out"),
        )
    )
    training = examples.filter("NOT held_out").withColumn(
        "features", array_to_vector(F.col("features"))
    )
    if training.isEmpty():
        return SpanClassifier([], {})
    gbt = GBTClassifier(
        maxIter=n_trees,
        maxDepth=_TREE_DEPTH,
        stepSize=0.3,
        minInstancesPerNode=5,
        seed=0,
    )
    model = gbt.fit(training)
    trees = [
        _flatten_tree(tree._java_obj.rootNode(), weight, [])
        for tree, weight in zip(model.trees, model.treeWeights)
    ]
    scored = examples.filter("held_out").withColumn(
        "score", _score(trees, F.col("features"))
    )
    return SpanClassifier(trees, calibrate(scored, miss_cost))


def calibrate(scored: DataFrame, miss_cost: float) -> dict[str, float]:
    """Return the ``score`` threshold per ``kind`` that minimizes misclassification cost against ``label``.

    Each threshold is the midpoint of two adjacent scores, where an isotonic regression of the labels on the scores
    reaches a probability of 1 / (1 + miss_cost).
    """
    window = Window.partitionBy("kind").orderBy(F.desc("score"))
    gains = scored.groupBy("kind", "score").agg(
        F.sum(F.col("label") * (1 + miss_cost) - 1).alias("gain")
    )
    next_score = F.coalesce(
        F.lead("score").over(window), F.least("score", F.lit(0.0)) - 1
    )
    thresholds = gains.select(
        "kind",
        F.sum("gain").over(window).alias("gain"),
        ((F.col("score") + next_score) / 2).alias("cut"),
    )
    return dict(
        thresholds.filter("gain > 0")
        .groupBy("kind")
        .agg(F.max(F.struct("gain", "cut"))["cut"])
        .collect()
    )


def _score(trees: list[list[dict]], feature_vector: Column) -> Column:
    def predict_tree(tree: Column) -> Column:
        def descend(node_index: Column, _: Column) -> Column:
            node = tree[node_index]
            return F.when(
                feature_vector[node["feature"]] <= node["limit"], node["left"]
            ).otherwise(node["right"])

        return tree[
            F.aggregate(
                F.array_repeat(F.lit(0), _TREE_DEPTH), F.size(tree) - 1, descend
            )
        ]["value"]

    return F.aggregate(
        constant(trees, _TREES_SCHEMA),
        F.lit(0.0),
        lambda acc, tree: acc + predict_tree(tree),
    )


def _flatten_tree(node: JavaObject, weight: float, nodes: list[dict]) -> list[dict]:
    """Append an MLlib subtree to ``nodes`` in post-order. A leaf's child indices point to the leaf itself."""
    if node.numDescendants() == 0:
        feature = 0
        threshold = 0.0
        left = len(nodes)
        right = len(nodes)
    else:
        feature = node.split().featureIndex()
        threshold = node.split().threshold()
        left, right = (
            len(_flatten_tree(child, weight, nodes)) - 1
            for child in (node.leftChild(), node.rightChild())
        )
    value = weight * node.prediction()
    nodes.append(
        {
            "feature": feature,
            "limit": threshold,
            "left": left,
            "right": right,
            "value": value,
        }
    )
    return nodes
