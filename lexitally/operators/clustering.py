"""Cluster files by the relative frequencies of common words."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.functions.vectors import distances_to, sparse_vector
from lexitally.operators.counting import report_order
from lexitally.operators.ordering import top_rows
from lexitally.workspace import materialize

_MAX_ITERATIONS = 100
_CONVERGENCE_FRACTION = 0.995
_DISTANCE_EPSILON = 1e-12


def feature_counts(counts: DataFrame, features: DataFrame) -> DataFrame:
    """Collect each file's feature words into ``entries``, an array of ``index`` and ``count`` sorted by index.

    ``features`` must come from ``top_rows``, whose limit bounds the size of both the broadcast and each array.
    """
    indexed_features = F.broadcast(
        features.select("word", (F.col("position") - 1).alias("index"))
    )
    entries = F.sort_array(F.collect_list(F.struct("index", "count")))
    return (
        counts.join(indexed_features, "word")
        .groupBy("file_id")
        .agg(F.sum("count").alias("feature_words"), entries.alias("entries"))
    )


def cluster_files(
    counts: DataFrame, *, n_clusters: int = 6, n_features: int = 500, seed: int = 0
) -> DataFrame:
    """Run k-means on ``file_id``, ``word``, ``count`` rows; return each file's ``cluster`` and centroid ``distance``.

    Features are the square roots of a file's relative frequencies of the corpus's top words, so Euclidean
    distance corresponds to Hellinger distance. Files with no feature words are dropped.

    The input need not be aggregated. It is scanned twice, to select the feature words and then to aggregate
    only those per file, which shuffles far less data than aggregating every file and word.
    """
    total = F.sum("count").alias("count")
    features = materialize(
        top_rows(counts.groupBy("word").agg(total), report_order(), n_features)
    )
    counts = (
        counts.join(F.broadcast(features.select("word")), "word", "semi")
        .groupBy("file_id", "word")
        .agg(total)
    )
    sqrt_frequencies = F.transform(
        "entries.count", lambda count: F.sqrt(count / F.col("feature_words"))
    )
    vector = sparse_vector(n_features, F.col("entries.index"), sqrt_frequencies)
    files = materialize(
        feature_counts(counts, features).select(
            "file_id", "feature_words", vector.alias("features")
        )
    )
    k = files.select(F.xxhash64("features")).distinct().limit(n_clusters).count()
    if k < 2:
        return files.select(
            "file_id",
            "feature_words",
            F.lit(0).alias("cluster"),
            F.lit(0.0).alias("distance"),
        )
    # MLlib fails if initialization finds fewer than k points, and with many duplicates a step may find only one.
    kmeans = KMeans(
        k=k, initSteps=k, seed=seed, maxIter=_MAX_ITERATIONS, predictionCol="cluster"
    )
    assignments = refine_clusters(kmeans.fit(files).transform(files), k)
    return assignments.select("file_id", "feature_words", "cluster", "distance")


def refine_clusters(assignments: DataFrame, n_clusters: int) -> DataFrame:
    """Continue Lloyd's algorithm until no cluster is empty and nearly all assignments are stable.

    MLlib can terminate with empty clusters, and its centroids lag one iteration behind its assignments. This
    recomputes centroids as the true means and reseeds an empty cluster with the point farthest from all
    centroids. A good initial fit passes the first convergence check.
    """
    points = assignments.drop("cluster")
    coordinates = vector_to_array(F.col("features"))
    min_distance = F.array_min("distances")
    for _ in range(_MAX_ITERATIONS):
        means = (
            assignments.groupBy("cluster")
            .agg(Summarizer.mean(F.col("features")).alias("mean"))
            .collect()
        )
        means.sort(key=lambda row: row.cluster)
        centroids = [row.mean.toArray().tolist() for row in means]
        scored = materialize(
            assignments.withColumn(
                "cluster",
                _index_in(F.lit([row.cluster for row in means]), F.col("cluster")),
            )
            .withColumn("distances", distances_to(coordinates, centroids))
            .withColumn("distance", F.col("distances")[F.col("cluster")])
        )
        stats = scored.agg(
            F.avg(
                (F.col("distance") <= min_distance + _DISTANCE_EPSILON).cast("int")
            ).alias("settled"),
            F.max(min_distance).alias("widest_gap"),
        ).first()
        if len(centroids) < n_clusters and stats.widest_gap > _DISTANCE_EPSILON:
            centroids.append(
                scored.orderBy(min_distance.desc()).select(coordinates).first()[0]
            )
        elif stats.settled >= _CONVERGENCE_FRACTION:
            return scored.drop("distances")
        rescored = points.withColumn("distances", distances_to(coordinates, centroids))
        assignments = materialize(
            rescored.withColumn("cluster", _index_in(F.col("distances"), min_distance))
        )
    raise RuntimeError(f"the clusters did not settle in {_MAX_ITERATIONS} steps")


def _index_in(values: Column, value: Column) -> Column:
    return (F.array_position(values, value) - 1).cast("int")
