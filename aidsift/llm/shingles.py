"""Hashed word-shingle sets and the prefix-filter bounds implied by a Jaccard threshold."""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import ceil, floor, least

from aidsift.llm.text_bytes import (
    extend_hash,
    lag_within_runs,
    mix64,
    lengths_to_offsets,
    positions_in_runs,
    is_run_start,
    sum_runs,
    split_words,
)

# Signatures extend the minimum safe prefix by _SPARE_SHINGLES + set size // _SPARE_DIVISOR hashes.
_SPARE_SHINGLES, _SPARE_DIVISOR = 32, 16


class ShingleSets(NamedTuple):
    """Flattened shingle sets: set ``i`` is ``hashes[bounds[i]:bounds[i + 1]]``, sorted ascending."""

    hashes: np.ndarray
    bounds: np.ndarray

    def digest(self, seed: int) -> np.ndarray:
        """Return one 64-bit hash per set."""
        mixed = mix64(self.hashes.view(np.uint64) + np.uint64(seed))
        return sum_runs(mixed, self.bounds).view(np.int64)


@dataclass(frozen=True)
class SimilaritySettings:
    """Shingle length (``words``) and minimum Jaccard similarity (``min_percent``) for a match."""

    words: int = 5
    min_percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "Shingles need a word, and the threshold must be 1 to 100 percent."
            )

    def sets_of(self, texts: pa.Array) -> ShingleSets:
        """Return the distinct shingle hashes of each text.

        A text with fewer than ``words`` words yields one shingle; an empty text yields none.
        """
        words = split_words(texts, lower=True)
        word_hashes = words.hashes()
        word_counts = np.diff(words.bounds)
        positions = positions_in_runs(word_counts)
        hashes = np.zeros_like(word_hashes)
        for lag in reversed(range(self.words)):
            hashes = extend_hash(hashes, lag_within_runs(word_hashes, positions, lag))
        is_complete = positions >= np.repeat(
            np.minimum(word_counts, self.words) - 1, word_counts
        )
        hashes = hashes[is_complete].view(np.int64)
        bounds = lengths_to_offsets(sum_runs(is_complete, words.bounds))
        for start, end in pairwise(bounds.tolist()):
            hashes[start:end].sort()
        is_distinct = is_run_start(hashes)
        is_distinct[bounds[:-1][word_counts > 0]] = True
        return ShingleSets(
            hashes[is_distinct], lengths_to_offsets(sum_runs(is_distinct, bounds))
        )

    def signature_size(self, set_size: np.ndarray) -> np.ndarray:
        """Return how many of a set's lowest hashes form its signature.

        This is the most hashes a matching set can be missing, plus one, plus a margin. The
        signatures of two matching sets share more hashes than the smaller of their margins.
        """
        max_missing = set_size * (100 - self.min_percent) // 100
        return np.minimum(
            max_missing + 1 + _SPARE_SHINGLES + set_size // _SPARE_DIVISOR, set_size
        )

    def ignorable(self, set_size: Column) -> Column:
        """Return how many signature hashes a set may skip: its smallest possible match's margin.

        If every set skips its most frequent hashes, matching sets still join on their rarest
        shared hash.
        """
        min_overlap = ceil(set_size * self.min_percent / 100)
        return least(
            _SPARE_SHINGLES + floor(min_overlap / _SPARE_DIVISOR), min_overlap - 1
        )
