"""Word shingling and b-bit MinHash signatures."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from lexitally.llm.columns import or_empty
from lexitally.llm.tasks import Batches, map_batches, small_batches

# Signatures store the low 16 bits of each MinHash value.
SYMBOL_TYPE = np.int16

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_BATCH = 2048


@dataclass(frozen=True)
class Similarity:
    """Match criterion: texts are linked if their shingle sets have a Jaccard similarity of at least ``min_percent``.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than ``shingle_words``
    words has a single shingle. A text with no words has no shingles and never matches.
    """

    min_percent: int = 80
    shingle_words: int = 5

    def __post_init__(self):
        if not 50 <= self.min_percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "min_percent must be from 50 to 100, and shingle_words positive"
            )

    def shingles(self, text: bytes) -> set[bytes]:
        """Return the full set of unhashed shingles in ``text``."""
        words = _extract_words(text)
        return set(
            map(
                b" ".join,
                zip(
                    *(
                        words[offset:]
                        for offset in range(min(self.shingle_words, len(words)))
                    )
                ),
            )
        )

    def links(self, left: set[bytes], right: set[bytes]) -> bool:
        """Return whether two shingle sets meet the Jaccard similarity threshold."""
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= self.min_percent * (
            len(left) + len(right) - overlap
        )


def sketch(docs: DataFrame, shingle_words: int, n_symbols: int) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, 128-bit shingle set ``digest`` and MinHash ``signature``."""
    seeds = np.array(
        [xxhash.xxh32_intdigest(b"", seed) for seed in range(2 * n_symbols)], np.uint32
    )
    multipliers = seeds[:n_symbols] | 1
    increments = seeds[n_symbols:]

    def sketch_batches(batches: Batches) -> Batches:
        for batch in small_batches(batches, "text"):
            shingle_sets = [
                _shingle_hashes(text, shingle_words)
                for text in batch["text"].to_pylist()
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(hashes) for hashes in shingle_sets],
                    "digest": [
                        xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets
                    ],
                    "signature": [
                        _minhash_signature(hashes, multipliers, increments)
                        for hashes in shingle_sets
                    ],
                }
            )

    texts = docs.select(
        docs["doc_id"].cast("long"), or_empty("text").cast("binary").alias("text")
    )
    return map_batches(
        texts,
        sketch_batches,
        "doc_id long, n_shingles long, digest binary, signature array<short>",
    )


def _extract_words(text: bytes) -> list[bytes]:
    """Lowercase and split into words. ``bytes`` methods recognize only ASCII letters and whitespace."""
    return text.lower().split()


def _shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the distinct 64-bit hashes of the text's shingles in ascending order."""
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, _extract_words(text)), np.uint64
    )
    if not len(word_hashes):
        return word_hashes
    width = min(shingle_words, len(word_hashes))
    hashes = np.zeros(len(word_hashes) - width + 1, np.uint64)
    for offset in range(width):
        hashes = (
            hashes ^ word_hashes[offset : offset + len(hashes)]
        ) * _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    hashes.sort()
    return hashes[np.append(True, hashes[1:] != hashes[:-1])]


def _minhash_signature(
    hashes: np.ndarray, multipliers: np.ndarray, increments: np.ndarray
) -> np.ndarray:
    """Compute a MinHash signature. Each odd multiplier and its increment define a permutation of 32-bit integers."""
    min_hashes = np.full(len(multipliers), np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        permuted = multipliers[:, None] * hashes[
            start : start + _SHINGLES_PER_BATCH
        ].astype(np.uint32)
        permuted += increments[:, None]
        np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
    return min_hashes.astype(SYMBOL_TYPE)
