"""Multi-index hashing to find all pairs of signatures within a Hamming radius.

Each signature is split into ``m`` chunks. If two signatures differ in fewer than ``m * (e + 1)`` symbols, then by the
pigeonhole principle some chunk has at most ``e`` mismatches. Indexing each chunk once per combination of ``e`` masked
positions therefore guarantees that such a pair shares a key. (Norouzi, Punjani and Fleet, CVPR 2012.)
"""

import math
from dataclasses import dataclass
from itertools import combinations, count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.operators.skew import find_hot_keys, salted_join
from lexitally.workspace import materialize

_MAX_CHUNK_WIDTH = 8


@dataclass(frozen=True)
class HammingIndex:
    """Index layout with ``chunks`` chunks of ``chunk_symbols`` symbols, each allowing ``chunk_errors`` mismatches."""

    chunks: int
    chunk_symbols: int
    chunk_errors: int = 1

    @classmethod
    def for_similarity(cls, min_percent: int, miss_rate: float) -> "HammingIndex":
        """Return the smallest layout with a false negative rate of at most ``miss_rate`` at the threshold.

        Uses the widest chunks that keep the radius at about twice the expected distance of a pair at the threshold.
        """
        if not 0 < miss_rate < 1:
            raise ValueError("miss_rate must lie between 0 and 1")
        width = min(_MAX_CHUNK_WIDTH, 100 // max(1, 100 - min_percent))
        layouts = (cls(chunks, width) for chunks in count(1))
        return next(
            layout
            for layout in layouts
            if layout.miss_rate(min_percent / 100) <= miss_rate
        )

    @property
    def n_symbols(self) -> int:
        """The length of a signature."""
        return self.chunks * self.chunk_symbols

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which two signatures are guaranteed to share a key."""
        return self.chunks * (self.chunk_errors + 1) - 1

    def miss_rate(self, similarity: float) -> float:
        """Return the probability that the MinHash signature distance exceeds the radius at this Jaccard similarity."""
        size = self.n_symbols
        missed_distances = range(self.radius + 1, size + 1)
        return sum(
            math.comb(size, n) * (1 - similarity) ** n * similarity ** (size - n)
            for n in missed_distances
        )

    def neighbourhoods(self, signatures: DataFrame) -> DataFrame:
        """Return ``(pivot, doc_id)`` rows such that any two signatures within the radius share a pivot.

        The pivot is the smallest id in a key's bucket. Near duplicates share most of their keys, so they appear once
        per pivot instead of once per key. ``signatures`` is read twice and should be materialized.
        """
        postings = self._postings(signatures)
        buckets = postings.groupBy("key").agg(
            F.min("doc_id").alias("pivot"), F.count("*").alias("size")
        )
        shared = materialize(buckets.filter(F.col("size") > 1))
        members = salted_join(
            postings,
            shared.drop("size"),
            ["key"],
            find_hot_keys(shared, ["key"], weight="size"),
        )
        return members.select("pivot", "doc_id").distinct()

    def _postings(self, signatures: DataFrame) -> DataFrame:
        starts = F.sequence(
            F.lit(0), F.lit(self.n_symbols - 1), F.lit(self.chunk_symbols)
        )
        chunks = signatures.select(
            "doc_id", "signature", F.explode(starts).alias("start")
        )
        symbols = [
            F.col("signature")[F.col("start") + offset]
            for offset in range(self.chunk_symbols)
        ]
        subsets = combinations(symbols, self.chunk_symbols - self.chunk_errors)
        keys = [
            F.xxhash64("start", F.lit(subset_id), *subset)
            for subset_id, subset in enumerate(subsets)
        ]
        return chunks.select("doc_id", F.explode(F.array(*keys)).alias("key"))
