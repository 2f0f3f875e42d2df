"""Connected components by repeated hooking and pointer jumping (Liu and Tarjan, SOSA 2019)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.operators.skew import lookup_join
from lexitally.workspace import materialize, store


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in a two-column edge list to its ``component``, the smallest id connected to it.

    Each node's parent is its smallest neighbor. Every iteration moves parent pointers to the grandparent and
    reconnects all other edges to their endpoints' parents, so the iteration count is logarithmic in component
    size. The loop converges when every component is a star. No task ever holds a node's full adjacency list.
    """
    edges = store(_canonicalize_edges(edge_list))
    while True:
        parents = materialize(
            edges.groupBy("high").agg(F.min("low").alias("high_target"))
        )
        joined = edges
        for endpoint in ("high", "low"):
            joined = lookup_join(
                joined, parents.toDF(endpoint, f"{endpoint}_target"), [endpoint], "left"
            )
        is_parent_edge = F.col("low") == F.col("high_target")
        if not joined.filter(~is_parent_edge | F.col("low_target").isNotNull()).count():
            return edges.toDF("node", "component")
        new_high = F.when(is_parent_edge, F.col("high")).otherwise(F.col("high_target"))
        edges = store(
            _canonicalize_edges(
                joined.select(new_high, F.coalesce("low_target", "low"))
            )
        )


def _canonicalize_edges(edge_list: DataFrame) -> DataFrame:
    edges = edge_list.toDF("one", "other").filter("one != other")
    return edges.select(
        F.greatest("one", "other").alias("high"), F.least("one", "other").alias("low")
    ).distinct()
