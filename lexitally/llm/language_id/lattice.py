"""Subword segmentation lattice and forward-backward algorithm for a batch of words.

All words are processed together one byte at a time, so each step is a few vectorized operations over the batch.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lexitally.llm.tasks import offsets_of


class PieceTrie:
    """Array-backed trie over a byte-string vocabulary. All single bytes are added so that any word can be segmented."""

    def __init__(self, pieces: Iterable[bytes]):
        self.pieces = sorted(
            {*filter(None, pieces), *(bytes([byte]) for byte in range(256))}
        )
        prefixes = {
            piece[:length] for piece in self.pieces for length in range(len(piece) + 1)
        }
        # Number nodes breadth-first so that the branches are sorted and branch n leads to node n + 1.
        nodes = {
            prefix: node
            for node, prefix in enumerate(
                sorted(prefixes, key=lambda path: (len(path), path))
            )
        }
        self._branches = np.array(
            [nodes[prefix[:-1]] * 256 + prefix[-1] for prefix in nodes if prefix]
        )
        self.piece_at = np.full(len(nodes), -1, np.int32)
        self.piece_at[[nodes[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )

    def follow(self, nodes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return each node's child for the corresponding byte, or 0 if there is none."""
        branch_keys = nodes * 256 + next_bytes
        children = np.searchsorted(self._branches, branch_keys, side="right")
        return np.where(self._branches[children - 1] == branch_keys, children, 0)


class _LatticeEdges(NamedTuple):
    """Edges ending at one byte offset, as parallel arrays of word rank, source state and piece id."""

    words: np.ndarray
    sources: np.ndarray
    pieces: np.ndarray


class Lattice:
    """Segmentation lattice for a batch of words. Each word is prefixed with a space, as in running text.

    A state is a (word, byte offset) pair. Words are ranked longest first and states are numbered by
    offset, so the states at each offset form a contiguous range that starts with the longest word.
    """

    def __init__(self, trie: PieceTrie, words: pa.Array):
        prefixed = pc.binary_replace_slice(words.cast(pa.binary()), 0, 0, b" ")
        data = np.frombuffer(prefixed.buffers()[2], np.uint8)
        lengths = pc.binary_length(prefixed).to_numpy()
        order = np.argsort(-lengths, kind="stable")
        word_offsets = offsets_of(lengths)[order]
        self._n_pieces = len(trie.pieces)
        self._reach = np.cumsum(np.bincount(lengths)[::-1])[::-1]
        self._first_state = offsets_of(self._reach)
        self._final_states = self._first_state[lengths] + np.argsort(order)
        self._steps: list[_LatticeEdges] = []

        ranks = sources = nodes = np.zeros(0, np.int64)
        for offset, n_words in enumerate(self._reach[1:]):
            next_bytes = data[word_offsets[:n_words] + offset].astype(np.int64)
            active = np.flatnonzero(ranks < n_words)
            children = trie.follow(nodes[active], next_bytes[ranks[active]])
            active = active[children > 0]
            new_ranks = np.arange(n_words)
            ranks = np.concatenate([ranks[active], new_ranks])
            sources = np.concatenate(
                [sources[active], self._first_state[offset] + new_ranks]
            )
            nodes = np.concatenate([children[children > 0], next_bytes + 1])
            piece_ids = trie.piece_at[nodes]
            terminal = np.flatnonzero(piece_ids >= 0)
            self._steps.append(
                _LatticeEdges(ranks[terminal], sources[terminal], piece_ids[terminal])
            )

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalized over all its segmentations."""
        return self._forward(log_probs)[self._final_states]

    def expected_counts(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece over all segmentations, weighted by ``word_counts``."""
        forward = self._forward(log_probs)
        state_counts = np.zeros_like(forward)
        piece_counts = np.zeros(self._n_pieces)
        state_counts[self._final_states] = word_counts
        for offset, edges in reversed(list(enumerate(self._steps, 1))):
            targets = self._first_state[offset] + edges.words
            counts = state_counts[targets] * np.exp(
                forward[edges.sources] + log_probs[edges.pieces] - forward[targets]
            )
            state_counts[edges.sources] += counts
            np.add.at(piece_counts, edges.pieces, counts)
        return piece_counts

    def _forward(self, log_probs: np.ndarray) -> np.ndarray:
        """Compute the forward log probability of each state."""
        forward = np.zeros(self._first_state[-1])
        for offset, edges in enumerate(self._steps, 1):
            scores = forward[edges.sources] + log_probs[edges.pieces]
            max_scores = np.full(self._reach[offset], -np.inf)
            np.maximum.at(max_scores, edges.words, scores)
            sum_exp = np.bincount(edges.words, np.exp(scores - max_scores[edges.words]))
            forward[self._first_state[offset] : self._first_state[offset + 1]] = (
                max_scores + np.log(sum_exp)
            )
        return forward
