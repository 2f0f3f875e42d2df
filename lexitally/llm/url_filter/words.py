"""URL parsing and tokenization. Concatenated words in hostnames are segmented with the Viterbi algorithm."""

import json
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from lexitally.llm.columns import ascii_lower
from lexitally.llm.tasks import ship_library

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_WORD_END = "</w>"
_UNKNOWN_LETTER_COST = 20.0
_NAME_CACHE_SIZE = 100_000


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host between the first ``://`` and the next ``/?#`` delimiter. Empty if absent."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 1))


def extract_path(url: Column) -> Column:
    """Extract the path, excluding the query string and fragment. Empty if there is no host."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 2)


@dataclass(frozen=True, eq=False)
class Segmenter:
    """Unigram word segmenter. ``costs`` maps each word in a fixed vocabulary to its negative log probability."""

    costs: dict[str, float]

    @classmethod
    def from_ranked_words(cls, words: Iterable[str]) -> "Segmenter":
        """Build a segmenter from words in descending frequency order, estimating probabilities with Zipf's law."""
        ranked_words = list(dict.fromkeys(words))
        norm = sum(1 / rank for rank in range(1, len(ranked_words) + 1))
        return cls(
            {word: math.log(rank * norm) for rank, word in enumerate(ranked_words, 1)}
        )

    @classmethod
    def from_vocabulary(
        cls, tokenizer_file: str, extra_words: Iterable[str] = ()
    ) -> "Segmenter":
        """Build a segmenter from a BPE file's word-final tokens in ID (frequency) order, then rarer ``extra_words``."""
        vocab = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))["model"][
            "vocab"
        ]
        words = [
            token.removesuffix(_WORD_END)
            for token in sorted(vocab, key=vocab.get)
            if token.endswith(_WORD_END)
        ]
        return cls.from_ranked_words(
            [
                *(word for word in words if word.isascii() and word.isalpha()),
                *extra_words,
            ]
        )

    def split(self, text: str) -> list[str]:
        """Return the most probable segmentation of ``text``. Consecutive unmatched letters form one segment."""
        best_paths = [(0.0, 0)]
        for end in range(1, len(text) + 1):
            candidates = [(best_paths[-1][0] + _UNKNOWN_LETTER_COST, end - 1)]
            for start in range(max(0, end - self._longest), end):
                if (cost := self.costs.get(text[start:end])) is not None:
                    candidates.append((best_paths[start][0] + cost, start))
            best_paths.append(min(candidates))
        boundaries = [len(text)]
        end = len(text)
        prev_is_unknown = False
        while end:
            start = best_paths[end][1]
            is_unknown = text[start:end] not in self.costs
            if is_unknown and prev_is_unknown:
                boundaries.pop()
            boundaries.append(start)
            end, prev_is_unknown = start, is_unknown
        return [
            text[start:stop]
            for start, stop in zip(boundaries[::-1], boundaries[-2::-1])
        ]

    def words(self, spark: SparkSession, url: Column) -> Column:
        """Return a URL's segmented host words followed by the alphabetic tokens of its decoded path, all lowercased."""
        ship_library(spark)
        broadcast_segmenter = spark.sparkContext.broadcast(self)

        @F.arrow_udf("array<string>")
        def segment_hosts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            cached_split = lru_cache(_NAME_CACHE_SIZE)(broadcast_segmenter.value.split)
            for hosts in batches:
                words = [
                    [word for token in tokens for word in cached_split(token)]
                    for tokens in hosts.to_pylist()
                ]
                yield pa.array(words, pa.list_(pa.string()))

        path = F.coalesce(F.try_url_decode(extract_path(url)), extract_path(url))
        return F.concat(
            segment_hosts(_extract_alpha_tokens(extract_host(url))),
            _extract_alpha_tokens(path),
        )

    @cached_property
    def _longest(self) -> int:
        return max(map(len, self.costs), default=0)


def _extract_alpha_tokens(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)
