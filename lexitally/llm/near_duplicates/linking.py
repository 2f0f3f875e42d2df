"""Find verified links within Hamming index neighbourhoods without materializing a row per pair.

Each neighbourhood's probes are compared with all its members. The comparison matrix is split into tiles of bounded
size to spread skewed neighbourhoods across tasks. Tiles are processed in two passes: the first uses only signatures
to find candidates within the radius, and the second joins in those candidates' texts to compare full shingle sets.
"""

from collections.abc import Callable, Iterator
from functools import cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lexitally.llm.near_duplicates.shingles import Similarity
from lexitally.llm.tasks import Batches, map_batches
from lexitally.operators.skew import lookup_join
from lexitally.session import shuffle_partitions
from lexitally.workspace import materialize

Tile = dict[str, np.ndarray]

# Average size of one side of a tile. A document's size is its shingle count plus a fixed overhead.
TILE_SHINGLES = 150_000
_DOCUMENT_CHARGE = 100
_TILE_KEY = ("pivot", "tile")
_ROWS_PER_BATCH = 10_000


def find_verified_links(
    members: DataFrame, texts: DataFrame, radius: int, similarity: Similarity
) -> DataFrame:
    """Return ``(node, other)`` links between components, connecting each probe to all members similar to it.

    ``members`` must have ``pivot``, ``doc_id``, ``n_shingles``, ``signature``, ``component`` and ``is_probe``, and is
    read several times. Members of the same component are not compared, and each tile emits only a spanning forest.
    """

    def filter_candidates(tile: Tile) -> list[tuple]:
        is_candidate = np.zeros(len(tile["doc_id"]), bool)
        for probe, neighbours in _find_candidate_pairs(tile, radius):
            is_candidate[probe] = is_candidate[neighbours] = True
        return list(zip(*(tile[name][is_candidate] for name in tile)))

    def build_spanning_forest(tile: Tile) -> list[tuple]:
        get_shingles = cache(lambda member: similarity.shingles(tile["text"][member]))
        components = tile["component"].tolist()
        forest = _UnionFind()
        for probe, neighbours in _find_candidate_pairs(tile, radius):
            for neighbour in neighbours.tolist():
                roots = forest.root(components[probe]), forest.root(
                    components[neighbour]
                )
                if roots[0] != roots[1] and similarity.links(
                    get_shingles(probe), get_shingles(neighbour)
                ):
                    forest.parents[max(roots)] = min(roots)
        return [(node, forest.root(node)) for node in forest.parents]

    tiled = _assign_tiles(members)
    candidates = _map_tiles(tiled, filter_candidates, tiled.schema.toDDL())
    return _map_tiles(
        candidates.join(texts, "doc_id"), build_spanning_forest, "node long, other long"
    )


class _UnionFind:
    """Disjoint-set forest with path compression. Each set is identified by its root."""

    def __init__(self):
        self.parents: dict[int, int] = {}

    def root(self, node: int) -> int:
        path = []
        while node in self.parents:
            path.append(node)
            node = self.parents[node]
        for descendant in path[:-1]:
            self.parents[descendant] = node
        return node


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Replicate each member across its grid column, and each probe across its row too. Tile ids are row-major."""
    weight = F.least(F.col("n_shingles") + _DOCUMENT_CHARGE, F.lit(TILE_SHINGLES))
    grids = members.groupBy("pivot").agg(
        F.ceil(F.sum(F.when(F.col("is_probe"), weight)) / TILE_SHINGLES).alias(
            "n_rows"
        ),
        F.ceil(F.sum(weight) / TILE_SHINGLES).alias("n_columns"),
    )
    grid_row = F.when(F.col("is_probe"), F.pmod(F.xxhash64("doc_id"), "n_rows"))
    grid_col = F.pmod(F.xxhash64("doc_id"), "n_columns")
    width = F.col("n_columns")
    col_tiles = F.sequence(grid_col, F.col("n_rows") * width - 1, width)
    row_tiles = F.sequence(grid_row * width, (grid_row + 1) * width - 1)
    with_grid = lookup_join(
        members, materialize(grids.where(F.col("n_rows") > 0)), ["pivot"]
    )
    return with_grid.withColumn(
        "tile", F.explode(F.coalesce(F.array_union(col_tiles, row_tiles), col_tiles))
    ).select(
        *_TILE_KEY,
        grid_row.eqNullSafe(F.expr("tile div n_columns")).alias("asks"),
        (grid_col == F.col("tile") % width).alias("answers"),
        "doc_id",
        "component",
        "is_probe",
        "signature",
    )


def _find_candidate_pairs(tile: Tile, radius: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probe with the targets from other components within the radius. Probe-probe pairs appear once."""
    targets = np.flatnonzero(tile["answers"])
    ids, components, signatures = (
        tile[name][targets] for name in ("doc_id", "component", "signature")
    )
    is_non_probe = ~tile["is_probe"][targets]
    for probe in np.flatnonzero(tile["asks"]).tolist():
        within_radius = (signatures != tile["signature"][probe]).sum(
            axis=1, dtype=np.int16
        ) <= radius
        needs_check = (components != tile["component"][probe]) & (
            is_non_probe | (ids > tile["doc_id"][probe])
        )
        if len(neighbours := targets[within_radius & needs_check]):
            yield probe, neighbours


def _map_tiles(
    rows: DataFrame, func: Callable[[Tile], list[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` per tile. Most tiles have two rows, so slicing sorted batches avoids per-group overhead."""
    spark = rows.sparkSession
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Batches) -> Batches:
        buffer = []
        for tile in _iter_tiles(batches):
            buffer += func(tile)
            if len(buffer) >= _ROWS_PER_BATCH:
                yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)
                buffer = []
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)

    partitioned = rows.repartition(
        shuffle_partitions(spark), *_TILE_KEY
    ).sortWithinPartitions(*_TILE_KEY)
    return map_batches(partitioned, process_batches, schema)


def _iter_tiles(batches: Batches) -> Iterator[Tile]:
    for _, group in groupby(_iter_tile_parts(batches), key=itemgetter(0)):
        parts = [part for _, part in group]
        yield {
            name: np.concatenate([part[name] for part in parts]) for name in parts[0]
        }


def _iter_tile_parts(batches: Batches) -> Iterator[tuple[list[int], Tile]]:
    for batch in batches:
        columns = {name: _as_numpy(batch[name]) for name in batch.schema.names}
        keys = np.column_stack([columns[name] for name in _TILE_KEY])
        boundaries = (np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist()
        for start, stop in zip([0, *boundaries], [*boundaries, len(keys)]):
            yield keys[start].tolist(), {
                name: values[start:stop] for name, values in columns.items()
            }


def _as_numpy(values: pa.Array) -> np.ndarray:
    if pa.types.is_list(values.type):
        return values.flatten().to_numpy().reshape(len(values), -1)
    return values.to_numpy(zero_copy_only=False)
