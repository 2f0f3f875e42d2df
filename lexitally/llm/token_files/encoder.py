"""Batch text encoding with the ``tokenizers`` library, using a word-level cache to avoid repeated work."""

import json
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, normalizers

# Preprocessing for BPE with end-of-word suffixes. Tokens never span whitespace or a letter-to-punctuation boundary.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Latin letters that normalization only lowercases, and punctuation it never composes with the preceding character.
_LETTER = "[A-Za-zÀ-ÖØ-öø-ÿ]"
_LETTER_THEN_PUNCTUATION = rf"""({_LETTER})([!"#$%&()*+,./:;?])"""

_MAX_CACHED_WORDS = 400_000
_MAX_CACHED_WORD_LENGTH = 64


class BatchEncoder:
    """Produces the same token IDs as ``Tokenizer.encode`` on full texts, without adding special tokens.

    Most tokenization time is spent on repeated words. If the tokenizer treats words independently, each distinct
    word is encoded once, and words containing only Latin letters are passed directly to the BPE model.
    Other tokenizers fall back to encoding full texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._wordwise = _treats_words_independently(json.loads(definition))
        self._known_words, self._known_ids = pa.array(
            [], pa.string()
        ), self._ask_library([])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, returning the concatenated token IDs and the token count per text."""
        if self._wordwise:
            words = _split_words(texts)
            encoded = self._look_up(words.flatten())
            text_offsets = encoded.offsets.take(words.offsets)
        else:
            encoded = self._ask_library(texts.to_pylist())
            text_offsets = encoded.offsets
        return encoded.flatten().to_numpy(), np.diff(text_offsets.to_numpy())

    def _look_up(self, words: pa.Array) -> pa.LargeListArray:
        """Return token IDs per word. Cached words come first in the dictionary, so later entries are cache misses."""
        n_cached = len(self._known_words)
        dict_array = pa.concat_arrays(
            [self._known_words, words.cast(pa.string())]
        ).dictionary_encode()
        token_ids = pa.concat_arrays(
            [self._known_ids, self._encode_words(dict_array.dictionary[n_cached:])]
        )
        if n_cached < _MAX_CACHED_WORDS:
            # Frequent words tend to appear early, so cache the first words seen.
            cacheable = np.flatnonzero(
                pc.binary_length(dict_array.dictionary).to_numpy()
                <= _MAX_CACHED_WORD_LENGTH
            )
            self._known_words, self._known_ids = dict_array.dictionary.take(
                cacheable
            ), token_ids.take(cacheable)
        return token_ids.take(dict_array.indices[n_cached:])

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        is_alpha = pc.match_substring_regex(words, f"^{_LETTER}+$").to_numpy(
            zero_copy_only=False
        )
        alpha_ids = self._merge(pc.utf8_lower(words.filter(is_alpha)))
        other_ids = self._ask_library(words.filter(~is_alpha).to_pylist())
        indices = (
            np.where(
                is_alpha, np.cumsum(is_alpha), len(alpha_ids) + np.cumsum(~is_alpha)
            )
            - 1
        )
        return pa.concat_arrays([alpha_ids, other_ids]).take(indices)

    def _merge(self, words: pa.Array) -> pa.LargeListArray:
        """Apply BPE merges directly to lowercase words that need no further normalization or splitting."""
        tokenize = self._tokenizer.model.tokenize
        to_byte_level = normalizers.ByteLevel().normalize_str
        token_ids, offsets = array("I"), [0]
        for word in words.to_numpy(zero_copy_only=False):
            for token in tokenize(word if word.isascii() else to_byte_level(word)):
                token_ids.append(token.id)
            offsets.append(len(token_ids))
        return pa.LargeListArray.from_arrays(offsets, np.asarray(token_ids))

    def _ask_library(self, texts: list[str]) -> pa.LargeListArray:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False) for text in texts
        )
        return pa.array(
            (encoding.ids for encoding in encodings), pa.large_list(pa.uint32())
        )


def _split_words(texts: pa.Array) -> pa.ListArray:
    return pc.ascii_split_whitespace(
        pc.replace_substring_regex(texts, _LETTER_THEN_PUNCTUATION, r"\1 \2")
    )


def _treats_words_independently(config: dict) -> bool:
    added_tokens = config["added_tokens"]
    model = config["model"]
    added_words = _split_words(
        pa.array([token["content"] for token in added_tokens], pa.string())
    ).flatten()
    return (
        config["normalizer"]
        == {"type": "Sequence", "normalizers": _WORDWISE_NORMALIZERS}
        and config["pre_tokenizer"]
        == {"type": "Sequence", "pretokenizers": _WORDWISE_SPLITTERS}
        and not model.get("dropout")
        and len(added_words) == len(added_tokens)
        and not any(
            token["single_word"] or token["normalized"] for token in added_tokens
        )
    )
