"""Pairwise comparison of text groups by vocabulary overlap and cosine similarity of word counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.operators.ordering import with_positions
from lexitally.operators.skew import lookup_join
from lexitally.workspace import materialize

TILE_WIDTH = 32


def compare_groups(counts: DataFrame, by: str) -> DataFrame:
    """Return ``shared_words``, ``only_a``, ``only_b`` and ``cosine`` for each pair where ``group_a < group_b``.

    Multiplies the group-by-word matrix by its transpose in tiles. A word's counts for up to 32 groups
    are pivoted into one row, and products are partially aggregated within each task, which avoids
    an intermediate row per word and group pair. Only the result has one row per pair.
    """
    counts = materialize(counts.withColumn("count", F.col("count").cast("double")))
    stats = counts.groupBy(by).agg(
        F.count("*").alias("n_words"), F.sqrt(F.sum(F.pow("count", 2))).alias("norm")
    )
    groups = materialize(
        with_positions(stats, [], [by]).withColumn("index", F.col("position") - 1)
    )
    n_groups = max(groups.count(), 1)
    width = min(n_groups, TILE_WIDTH)
    cells = lookup_join(counts, groups.select(by, "index"), [by]).select(
        "word", "index", "count"
    )

    upper_tile_ids = F.explode(
        F.sequence(F.floor(F.col("index") / width), F.lit((n_groups - 1) // width))
    )
    upper_tiles = groups.select(
        F.struct(*groups.columns).alias("a"), "index", upper_tile_ids.alias("tile")
    )
    no_overlap = F.array_repeat(
        F.struct(F.lit(0).cast("long").alias("shared_words"), F.lit(0.0).alias("dot")),
        width,
    )
    entries = (
        upper_tiles.join(
            _tile_products(cells, width, upper_tile_ids), ["index", "tile"], "left"
        )
        .select(
            "a",
            "tile",
            F.posexplode(F.coalesce("products", no_overlap)).alias("slot", "product"),
        )
        .select(
            "a", (F.col("tile") * width + F.col("slot")).alias("index"), "product.*"
        )
        .filter(F.col("index") > F.col("a.index"))
    )
    return entries.join(groups, "index").select(
        F.col("a")[by].alias("group_a"),
        F.col(by).alias("group_b"),
        "shared_words",
        (F.col("a.n_words") - F.col("shared_words")).alias("only_a"),
        (F.col("n_words") - F.col("shared_words")).alias("only_b"),
        (F.col("dot") / (F.col("a.norm") * F.col("norm"))).alias("cosine"),
    )


def _tile_products(cells: DataFrame, width: int, upper_tile_ids: Column) -> DataFrame:
    """Compute each group's shared word count and dot product with every slot in its own and later tiles."""
    tile = F.floor(F.col("index") / width)
    slots = [f"slot_{slot}" for slot in range(width)]
    tiles = cells.groupBy("word", tile.alias("tile")).agg(
        *[
            F.sum(F.when(F.col("index") % width == slot, F.col("count"))).alias(name)
            for slot, name in enumerate(slots)
        ]
    )
    products = [
        F.struct(
            F.count(name).alias("shared_words"),
            F.sum(F.col("count") * F.zeroifnull(name)).alias("dot"),
        )
        for name in slots
    ]
    return (
        cells.withColumn("tile", upper_tile_ids)
        .join(tiles, ["word", "tile"])
        .groupBy("index", "tile")
        .agg(F.array(*products).alias("products"))
    )
