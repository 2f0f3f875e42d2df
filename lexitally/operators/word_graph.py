"""Rank words by their centrality in the co-occurrence graph of adjacent words (weighted PageRank)."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.functions.text import DEFAULT_TOKENIZER, Tokenizer
from lexitally.operators.sequences import PAIR, pairs_within_lines
from lexitally.session import session_defaults, shuffle_partitions
from lexitally.workspace import cached, materialize, store

# Size bounds for a slice (edge partition): smaller ones are not worth a task, and larger ones may not fit in one.
EDGES_PER_SLICE = 100_000
_MOST_EDGES_PER_SLICE = 8_000_000
_ITERATIONS_PER_CHECKPOINT = 5
# Every iteration has the same query plan, so skip adaptive replanning and reuse the generated code.
_ROUND_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.codegen.useIdInClassName": "false",
}


def build_cooccurrence_edges(
    lines: DataFrame, tokenizer: Tokenizer = DEFAULT_TOKENIZER
) -> DataFrame:
    """Return one undirected edge per pair of distinct words adjacent in a line, with its frequency as ``weight``."""
    pairs = pairs_within_lines(lines, tokenizer).filter(
        F.col("first_word") != F.col("second_word")
    )
    return pairs.groupBy(F.least(*PAIR).alias("a"), F.greatest(*PAIR).alias("b")).agg(
        F.count("*").alias("weight")
    )


def rank_words(
    edges: DataFrame, *, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return ``n_neighbours``, ``strength`` and PageRank ``score`` for each word in the graph; scores sum to 1.

    Words are hashed into a few buckets, and the edges between two buckets form a partition (``slice``) that is
    shuffled only once. In each iteration, a word sends one value to every slice containing its edges and receives one
    partial sum. Even a hub such as "the" thus costs two rows per bucket, with its edges spread over one task per bucket.
    """
    edges = store(edges)
    nodes = materialize(
        edges.select(F.explode(F.array("a", "b")).alias("word"), "weight")
        .groupBy("word")
        .agg(F.count("*").alias("n_neighbours"), F.sum("weight").alias("strength"))
        .sortWithinPartitions("word")
        .withColumn("id", F.monotonically_increasing_id())
    )
    uniform_score = 1 / max(nodes.count(), 1)
    n_buckets = _choose_num_buckets(edges)
    scores = nodes.select("id", F.lit(uniform_score).alias("score"))
    score = (1 - damping) * uniform_score + damping * F.sum(
        F.col("weight") * F.col("share")
    )
    with session_defaults(edges.sparkSession, _ROUND_SETTINGS), cached(
        _build_directed_edges(edges, nodes, n_buckets)
    ) as directed_edges:
        directed_edges.count()
        with cached(_build_routing_table(directed_edges, nodes)) as routes:
            routes.count()
            for iteration in range(1, iterations + 1):
                messages = _join_copartitioned(
                    directed_edges,
                    _compute_contributions(scores, routes),
                    "source",
                    n_buckets,
                )
                scores = messages.groupBy(F.col("target").alias("id")).agg(
                    score.alias("score")
                )
                if (
                    iteration % _ITERATIONS_PER_CHECKPOINT == 0
                    or iteration == iterations
                ):
                    scores = store(scores)
    return nodes.join(scores, "id").drop("id")


def _choose_num_buckets(edges: DataFrame) -> int:
    """Choose the fewest buckets whose slices use all cores and fit in a task, as each bucket adds shuffle volume."""
    n_edges = 2 * edges.count()
    n_cores = edges.sparkSession.sparkContext.defaultParallelism
    n_slices = max(
        1, min(n_cores, n_edges / EDGES_PER_SLICE), n_edges / _MOST_EDGES_PER_SLICE
    )
    return math.ceil((math.sqrt(8 * n_slices + 1) - 1) / 2)


def _hash_bucket(word_col: str, n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(word_col), F.lit(n_buckets))


def _slice_id(bucket: Column, other_bucket: Column) -> Column:
    """Map an unordered pair of buckets to a zero-based slice ID."""
    high = F.greatest(bucket, other_bucket)
    return (high * (high + 1) / 2 + F.least(bucket, other_bucket)).cast("int")


def _repartition_by_slice(rows: DataFrame, n_buckets: int) -> DataFrame:
    return rows.repartitionById(n_buckets * (n_buckets + 1) // 2, "slice")


def _join_copartitioned(
    partitioned: DataFrame, lookup: DataFrame, key: str, n_buckets: int
) -> DataFrame:
    """Join a lookup table to rows already partitioned by ``slice``, shuffling only the lookup side."""
    return partitioned.join(
        _repartition_by_slice(lookup, n_buckets).hint("shuffle_hash"), ["slice", key]
    )


def _build_directed_edges(
    edges: DataFrame, nodes: DataFrame, n_buckets: int
) -> DataFrame:
    """Expand each undirected edge into two directed edges between node IDs, with one partition per ``slice``."""
    partitioned = _repartition_by_slice(
        edges.withColumn(
            "slice",
            _slice_id(_hash_bucket("a", n_buckets), _hash_bucket("b", n_buckets)),
        ),
        n_buckets,
    )
    replicas = nodes.withColumn(
        "other_band", F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))
    )
    replicas = replicas.select(
        _slice_id(_hash_bucket("word", n_buckets), F.col("other_band")), "word", "id"
    )
    for endpoint in ("a", "b"):
        partitioned = _join_copartitioned(
            partitioned,
            replicas.toDF("slice", endpoint, f"id_{endpoint}"),
            endpoint,
            n_buckets,
        )
    directions = [
        F.struct(F.col(source).alias("source"), F.col(target).alias("target"))
        for source, target in (("id_a", "id_b"), ("id_b", "id_a"))
    ]
    return partitioned.select("slice", F.inline(F.array(*directions)), "weight")


def _build_routing_table(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Map each node to every ``slice`` containing its edges, co-partitioned with each iteration's scores."""
    routes = edges.select("slice", F.col("source").alias("id")).distinct()
    routes_by_node = routes.repartition(shuffle_partitions(edges.sparkSession), "id")
    return routes_by_node.join(
        nodes.select("id", "strength").hint("shuffle_hash"), "id"
    )


def _compute_contributions(scores: DataFrame, routes: DataFrame) -> DataFrame:
    """Compute the score contribution per unit of edge weight (``share``) for each ``slice`` and ``source``."""
    routed = routes.join(scores.hint("shuffle_hash"), "id")
    return routed.select(
        "slice",
        F.col("id").alias("source"),
        (F.col("score") / F.col("strength")).alias("share"),
    )
