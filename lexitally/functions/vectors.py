"""Build MLlib vectors and compute distances entirely in the JVM."""

import json
from collections.abc import Sequence

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

_SPARSE_TAG = 0


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse MLlib vector from ascending indices and their values.

    Spark SQL has no constructor for sparse vectors, but its JSON reader can parse their serialized form.
    """
    vector_struct = F.struct(
        F.lit(_SPARSE_TAG).alias("type"),
        F.lit(size).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    schema = StructType([StructField("vector", VectorUDT())])
    return F.from_json(F.to_json(F.struct(vector_struct.alias("vector"))), schema)[
        "vector"
    ]


def distances_to(point: Column, centroids: Sequence[Sequence[float]]) -> Column:
    """Compute the Euclidean distance from an array of doubles to each of a small set of centroids."""

    def euclidean_distance(centroid: Column) -> Column:
        squared_diffs = F.zip_with(point, centroid, lambda x, y: (x - y) * (x - y))
        return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))

    return F.transform(
        F.from_json(F.lit(json.dumps(centroids)), "ARRAY<ARRAY<DOUBLE>>"),
        euclidean_distance,
    )
