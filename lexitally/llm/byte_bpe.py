"""Byte-level BPE encoding and decoding by tree reduction.

Encodings form a monoid: ``join`` combines the encodings of two byte strings into that of their concatenation. This
works because a token sequence is the encoding of its bytes if and only if every adjacent pair is the encoding of its
bytes (Berglund and van der Merwe, NCMA 2023). Only a window around the boundary is re-encoded: once its first and last
tokens each form a valid pair with the adjacent outside token, all pairs are valid and nothing outside can change.

Encoding therefore takes roughly linear time for any pre-token length, and repeated halves and windows are memoized.
Letter and digit classification follows the Unicode version of the ``regex`` package.
"""

import heapq
import re
from array import array
from collections.abc import Callable, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast, SparkContext
from pyspark.sql import DataFrame

from lexitally.llm.columns import or_empty
from lexitally.llm.tables import read_ranks
from lexitally.llm.tasks import Batches, map_batches, offsets_of, small_batches

Tokens = tuple[int, ...]

# Matches contractions, then runs of letters, digits or other symbols with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

LEAF_BYTES = 6
_LEAF_TOKENS = 512
_MAX_CACHE_ENTRIES = 690_000
_MAX_CACHE_KEY_LENGTH = 48


class _BoundedCache(dict):
    """Memoization cache for short keys. Evicts the newest entries when full, since frequent keys appear early."""

    def __init__(self, function: Callable):
        super().__init__()
        self._function = function

    def __missing__(self, key):
        value = self._function(key)
        if len(key) <= _MAX_CACHE_KEY_LENGTH:
            if len(self) >= _MAX_CACHE_ENTRIES:
                for _ in range(_MAX_CACHE_ENTRIES // 8):
                    self.popitem()
            self[key] = value
        return value


def _build_pre_tokenizer(pattern: str) -> Callable[[str], list[str]]:
    """Return a ``findall`` function for the pattern.

    The default pattern runs over twice as fast in ``re``, with its character classes expanded up to U+FFFF.
    """
    regex_findall = regex.compile(pattern).findall
    if pattern != SPLIT_PATTERN:
        return regex_findall
    bmp_chars = "".join(map(chr, range(0x10000)))
    letters, digits, spaces = (
        "".join(regex.findall(category, bmp_chars))
        for category in (r"\p{L}", r"\p{N}", r"\s")
    )
    expanded = pattern.replace(r"\s\p{L}\p{N}", spaces + letters + digits).replace(
        r"\S", f"[^{spaces}]"
    )
    for category, chars in ((r"\p{L}", letters), (r"\p{N}", digits), (r"\s", spaces)):
        expanded = expanded.replace(category, f"[{chars}]")
    fast_findall = re.compile(expanded).findall
    return lambda text: (
        fast_findall(text)
        if len(text.encode("utf-16-le")) == 2 * len(text)
        else regex_findall(text)
    )


class TreeCodec:
    """BPE encoder and decoder backed by a rank table, which must include all 256 single-byte tokens."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self._ranks = ranks
        self._bytes_of = {rank: token for token, rank in ranks.items()}
        self._split = _build_pre_tokenizer(pattern)
        self._pieces = _BoundedCache(self._encode_piece)
        self._leaves = _BoundedCache(self._merge)
        self._windows = _BoundedCache(lambda tokens: self._merge(self.decode(tokens)))

    def encode(self, text: str) -> array:
        """Encode text as token IDs. Merges never cross pre-token boundaries."""
        return array("i", b"".join(map(self._pieces.__getitem__, self._split(text))))

    def decode(self, ids: Sequence[int]) -> bytes:
        """Decode token IDs to bytes by balanced tree reduction. Raise ``KeyError`` for an unknown ID."""
        if len(ids) <= _LEAF_TOKENS:
            return b"".join(map(self._bytes_of.__getitem__, ids))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])

    def reduce(self, data: bytes) -> Tokens:
        """Encode a byte string by recursively encoding and joining its halves."""
        if len(data) <= LEAF_BYTES:
            return self._leaves[data]
        middle = len(data) // 2
        return self.join(self.reduce(data[:middle]), self.reduce(data[middle:]))

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Combine adjacent encodings, doubling the boundary window on each side where the next token would change."""
        cache, n_left, n_right = self._windows, 1, 1
        while True:
            window = left[-n_left:] + right[:n_right]
            merged = cache[window]
            if merged == window:
                return left + right
            left_stable = (
                n_left >= len(left)
                or cache[pair := (left[-n_left - 1], merged[0])] == pair
            )
            right_stable = (
                n_right >= len(right)
                or cache[pair := (merged[-1], right[n_right])] == pair
            )
            if left_stable and right_stable:
                return left[:-n_left] + merged + right[n_right:]
            n_left *= 1 if left_stable else 2
            n_right *= 1 if right_stable else 2

    def _encode_piece(self, piece: str) -> bytes:
        """Encode a pre-token as packed IDs, which are much cheaper to store and concatenate than Python integers."""
        data = piece.encode()
        return array(
            "i", (self._ranks[data],) if data in self._ranks else self.reduce(data)
        ).tobytes()

    def _merge(self, data: bytes) -> Tokens:
        """Run standard BPE on a leaf or window: repeatedly merge the lowest-rank adjacent pair, leftmost first."""
        ranks, size = self._ranks, len(data)
        # Segments are indexed by start offset. An end offset of 0 marks a segment merged into its predecessor.
        ends = list(range(1, size + 2))
        prev_starts = list(range(-1, size))
        heap = [
            (ranks[pair], i, i + 1, i + 2)
            for i in range(size - 1)
            if (pair := data[i : i + 2]) in ranks
        ]
        heapq.heapify(heap)
        while heap:
            _, start, boundary, end = heapq.heappop(heap)
            if ends[start] == boundary and ends[boundary] == end:
                ends[start], ends[boundary], prev_starts[end] = end, 0, start
                if start and (pair := data[prev_starts[start] : end]) in ranks:
                    heapq.heappush(heap, (ranks[pair], prev_starts[start], start, end))
                if end < size and (pair := data[start : ends[end]]) in ranks:
                    heapq.heappush(heap, (ranks[pair], start, end, ends[end]))
        return tuple(
            [ranks[data[start : ends[start]]] for start in range(size) if ends[start]]
        )


def encode_documents(
    docs: DataFrame,
    rank_file: str,
    pattern: str = SPLIT_PATTERN,
    *,
    round_trip: bool = False,
) -> DataFrame:
    """Return ``doc_id``, token ``ids`` (no special tokens) and ``n_tokens`` for each row, without a shuffle.

    ``round_trip`` adds a ``decoded`` column with the decoded bytes. Null and empty texts produce no tokens.
    Rows are encoded independently, regardless of ``doc_id``. Empty input produces an empty result.
    """
    ranks = _broadcast_ranks(docs.sparkSession.sparkContext, rank_file)

    def encode_batches(batches: Batches) -> Batches:
        codec = _get_cached_codec(ranks, pattern)
        for batch in small_batches(batches, "text"):
            ids = [
                codec.encode(text.decode(errors="replace"))
                for text in batch["text"].to_pylist()
            ]
            lengths = [len(tokens) for tokens in ids]
            ids_array = pa.ListArray.from_arrays(
                offsets_of(lengths), np.frombuffer(b"".join(ids), np.int32)
            )
            columns = {"doc_id": batch["doc_id"], "ids": ids_array, "n_tokens": lengths}
            if round_trip:
                columns["decoded"] = [codec.decode(tokens) for tokens in ids]
            yield pa.record_batch(columns)

    input_df = docs.select(
        docs["doc_id"].cast("long"), or_empty("text").cast("binary").alias("text")
    )
    schema = "doc_id long, ids array<int>, n_tokens long" + (
        ", decoded binary" if round_trip else ""
    )
    return map_batches(input_df, encode_batches, schema)


def decode_documents(encoded_df: DataFrame, rank_file: str) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and the ``decoded`` bytes.

    A null ``ids`` array decodes to empty bytes. An array containing an unknown ID decodes to null.
    """
    ranks = _broadcast_ranks(encoded_df.sparkSession.sparkContext, rank_file)

    def decode_batches(batches: Batches) -> Batches:
        codec = _get_cached_codec(ranks, SPLIT_PATTERN)

        def try_decode(ids: pa.ListScalar) -> bytes | None:
            try:
                return codec.decode(
                    ids.values.to_numpy(zero_copy_only=False).tolist()
                    if ids.is_valid
                    else []
                )
            except KeyError:
                return None

        for batch in batches:
            decoded = pa.array(map(try_decode, batch["ids"]), pa.binary())
            yield pa.record_batch({"doc_id": batch["doc_id"], "decoded": decoded})

    input_df = encoded_df.select(encoded_df["doc_id"].cast("long"), "ids")
    return map_batches(input_df, decode_batches, "doc_id long, decoded binary")


def _broadcast_ranks(sc: SparkContext, rank_file: str) -> Broadcast:
    ranks = read_ranks(rank_file)
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{rank_file} does not rank every single byte")
    return sc.broadcast(ranks)


@lru_cache(maxsize=1)
def _get_cached_codec(ranks: Broadcast, pattern: str) -> TreeCodec:
    """Return this Python worker's codec, reusing it and its caches across tasks."""
    return TreeCodec(ranks.value, pattern)
