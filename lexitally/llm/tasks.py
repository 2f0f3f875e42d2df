"""Support for the steps that run Python inside tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lexitally.tasks import Batches, map_batches, ship_library

__all__ = [
    "SLICE_BYTES",
    "Batches",
    "bounded_ranges",
    "map_batches",
    "offsets_of",
    "ship_library",
    "small_batches",
]

SLICE_BYTES = 2 << 20


def bounded_ranges(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive ranges of rows whose sizes add up to at most ``limit``. A larger row is a range of its own."""
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(
                np.searchsorted(ends, ends[start] - sizes[start] + limit, side="right")
            ),
        )
        yield slice(start, stop)
        start = stop


def small_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Batches:
    """Cut batches by the bytes of a non-null text column, so that working memory does not follow the batch size."""
    for batch in batches:
        for rows in bounded_ranges(pc.binary_length(batch[column]).to_numpy(), limit):
            yield batch[rows]


def offsets_of(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
