"""File format that stores token IDs as directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Each file assigns codes to its token IDs by descending frequency and splits the codes into bytes. Level 0 holds the
low byte of every token, level 1 the next byte of those that need one, and so on. A bitmap marks the tokens that
continue. A token's index in the next level is the number of set bits before it, which a rank directory gives in O(1).

All numbers are little-endian. Sections are contiguous, with no padding::

    magic        8 bytes
    counts       7 x int64: document count, distinct token ID count, and the byte count of each of the 4 levels
    doc_ids      int64 per document
    has_id       1 byte per document, 0 for a null ID
    doc_offsets  int64 starting token offset per document, plus a final end offset
    ids          uint32 per code
    for each non-empty level:
        chunks   1 byte per token that reaches the level
        bitmap   1 bit per chunk, least significant bit first; omitted in the last level
        ranks    int64 per 512 chunks, the number of preceding set bits; omitted in the last level
"""

from functools import cached_property
from typing import BinaryIO

import numpy as np
import pyarrow as pa

from lexitally.llm.tasks import offsets_of

MAGIC = b"LXTDAC1\n"
ID_TYPE = np.dtype("<u4")

_NUMBER, _BYTE = np.dtype("<i8"), np.dtype("u1")
_LEVELS = ID_TYPE.itemsize
_RANK_BLOCK_BITS = 512


def write_token_file(
    output: BinaryIO,
    doc_ids: pa.Array,
    lengths: np.ndarray,
    token_chunks: list[np.ndarray],
) -> None:
    """Write documents of the given lengths from consecutive ``token_chunks``, without concatenating the raw IDs."""
    vocab_size = max(int(chunk.max(initial=0)) for chunk in token_chunks) + 1
    frequencies = sum(
        np.bincount(chunk, minlength=vocab_size) for chunk in token_chunks
    )
    token_ids = np.argsort(-frequencies, kind="stable")[: np.count_nonzero(frequencies)]
    id_to_code = np.zeros(vocab_size, np.min_scalar_type(len(token_ids)))
    id_to_code[token_ids] = np.arange(len(token_ids))

    codes = np.concatenate([id_to_code[chunk] for chunk in token_chunks])
    level_sizes = [0] * _LEVELS
    levels = []
    for level in range(_LEVELS):
        level_sizes[level] = len(codes)
        levels.append(codes.astype(_BYTE))
        continuation_mask = codes > 0xFF
        if not continuation_mask.any():
            break
        bitmap = np.packbits(continuation_mask, bitorder="little")
        block_offsets = np.arange(0, len(bitmap), _RANK_BLOCK_BITS // 8)
        ranks = offsets_of(
            np.add.reduceat(np.bitwise_count(bitmap), block_offsets, dtype=np.int64)
        )[:-1]
        levels += [bitmap, ranks.astype(_NUMBER)]
        codes = np.compress(continuation_mask, codes) >> 8

    output.write(MAGIC)
    output.write(np.array([len(doc_ids), len(token_ids), *level_sizes], _NUMBER))
    output.write(doc_ids.fill_null(0).to_numpy().astype(_NUMBER))
    output.write(doc_ids.is_valid().to_numpy(zero_copy_only=False).astype(_BYTE))
    for section in (
        offsets_of(lengths).astype(_NUMBER),
        token_ids.astype(ID_TYPE),
        *levels,
    ):
        output.write(section)


class TokenFile:
    """Random-access reader for an open token file. Reads only the bytes each request needs."""

    def __init__(self, source: pa.NativeFile):
        if source.read_at(len(MAGIC), 0) != MAGIC:
            raise ValueError("not a token file")
        self._source = source
        self._sections = {}
        self._end = len(MAGIC)
        self._declare("counts", _NUMBER, 2 + _LEVELS)
        self.n_docs, self._n_ids, *level_sizes = self._read(
            "counts", 0, 2 + _LEVELS
        ).tolist()
        self.n_tokens = level_sizes[0]
        self._n_levels = np.count_nonzero(level_sizes)
        self._declare("doc_ids", _NUMBER, self.n_docs)
        self._declare("has_id", _BYTE, self.n_docs)
        self._declare("doc_offsets", _NUMBER, self.n_docs + 1)
        self._declare("ids", ID_TYPE, self._n_ids)
        for level, size in enumerate(level_sizes):
            self._declare(f"chunks{level}", _BYTE, size)
            self._declare(f"bitmap{level}", _BYTE, -(-size // 8))
            self._declare(f"ranks{level}", _NUMBER, -(-size // _RANK_BLOCK_BITS))

    def doc_ids(self) -> pa.Array:
        """Return the document IDs in file order."""
        return pa.array(
            self._read("doc_ids", 0, self.n_docs),
            mask=self._read("has_id", 0, self.n_docs) == 0,
        )

    def doc_offsets(self) -> np.ndarray:
        """Return each document's starting token offset, followed by the last document's end offset."""
        return self._read("doc_offsets", 0, self.n_docs + 1)

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token IDs at positions ``[start, stop)``, decoding only that range."""
        if not 0 <= start <= stop <= self.n_tokens:
            raise IndexError(
                f"positions {start} to {stop} are not among {self.n_tokens} tokens"
            )
        return self._ids.take(self._codes(0, start, stop))

    @cached_property
    def _ids(self) -> np.ndarray:
        return self._read("ids", 0, self._n_ids)

    def _codes(self, level: int, start: int, stop: int) -> np.ndarray:
        """Decode entries ``[start, stop)`` of ``level``, including their continuation bytes from higher levels."""
        codes = self._read(f"chunks{level}", start, stop).astype(
            np.min_scalar_type(self._n_ids)
        )
        if level + 1 < self._n_levels and start < stop:
            block, bit_offset = divmod(start, _RANK_BLOCK_BITS)
            bitmap = self._read(
                f"bitmap{level}", block * _RANK_BLOCK_BITS // 8, -(-stop // 8)
            )
            bits = np.unpackbits(bitmap, bitorder="little").view(bool)
            rank = int(
                self._read(f"ranks{level}", block, block + 1)[0]
                + np.count_nonzero(bits[:bit_offset])
            )
            continuation_indices = np.flatnonzero(
                bits[bit_offset : bit_offset + len(codes)]
            )
            high_bytes = np.zeros_like(codes)
            high_bytes[continuation_indices] = self._codes(
                level + 1, rank, rank + len(continuation_indices)
            )
            codes |= high_bytes << 8
        return codes

    def _declare(self, section: str, dtype: np.dtype, length: int) -> None:
        self._sections[section] = self._end, dtype
        self._end += dtype.itemsize * length

    def _read(self, section: str, start: int, stop: int) -> np.ndarray:
        offset, dtype = self._sections[section]
        data = self._source.read_at(
            (stop - start) * dtype.itemsize, offset + start * dtype.itemsize
        )
        return np.frombuffer(data, dtype, count=stop - start)
