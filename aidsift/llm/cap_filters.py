"""Locality-sensitive spherical-cap filters built from random product codes.

A filter is a direction, and a unit vector passes it if it lies in the cap around that direction.
A code's filters are all concatenations of one random codeword per block of coordinates. This gives
millions of filters, but the ones a vector passes can be enumerated from a few hundred dot products.
See Becker, Ducas, Gama and Laarhoven, "New directions in nearest neighbor searching".
"""

import math

import numpy as np

from aidsift.llm.text_bytes import (
    extend_hash,
    mix64,
    lengths_to_offsets,
    positions_in_runs,
)

_NUM_BLOCKS = 4
_MIN_BLOCK_WIDTH = 8
_PASSES_PER_CODE = 3
# Filters per code per input vector; high enough that unrelated vectors rarely collide.
_FILTERS_PER_VECTOR = 1000
_TRIAL_PAIRS = 500


class SphericalCapFilters:
    """Filters for ``num_vectors`` vectors; a pair at ``min_cosine`` collides with rate ``recall``.

    Each code applies a random rotation first, so the cap size and number of codes can be calibrated
    on random vectors and remain valid for any data. The same arguments produce the same filters.
    """

    def __init__(
        self,
        dimension: int,
        num_vectors: int,
        min_cosine: float,
        recall: float,
        seed: int,
    ):
        self._random = np.random.default_rng([seed, dimension])
        self._width = _NUM_BLOCKS * max(
            math.ceil(dimension / _NUM_BLOCKS), _MIN_BLOCK_WIDTH
        )
        num_codewords = math.ceil(
            (_FILTERS_PER_VECTOR * max(num_vectors, 1)) ** (1 / _NUM_BLOCKS)
        )
        self._codebooks = self._unit_vectors(
            _NUM_BLOCKS, num_codewords, self._width // _NUM_BLOCKS
        )

        trial_code = self._new_code()
        left_scores, right_scores = (
            self._scores(side, trial_code) for side in self._trial_pairs(min_cosine)
        )
        self.threshold = self._threshold_for(left_scores)
        matches = [
            set(zip(*(v.tolist() for v in self._decode(side))))
            for side in (left_scores, right_scores)
        ]
        miss_rate = 1 - len({row for row, _ in matches[0] & matches[1]}) / _TRIAL_PAIRS
        miss_rate = min(max(miss_rate, 0.01), 1 - 1 / _TRIAL_PAIRS)
        self.codes = [
            self._new_code() for _ in range(math.ceil(math.log(1 - recall, miss_rate)))
        ]

    def passed_by(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and 64-bit filter id of every (vector, filter) match.

        A vector always passes its nearest filter.
        """
        padded = np.pad(vectors, ((0, 0), (0, self._width - vectors.shape[1])))
        rows, filter_ids = [], []
        for code_idx, code in enumerate(self.codes):
            code_rows, hashes = self._decode(self._scores(padded, code))
            rows.append(code_rows)
            filter_ids.append(
                mix64(extend_hash(hashes, np.uint64(vectors.shape[1] << 32 | code_idx)))
            )
        return np.concatenate(rows), np.concatenate(filter_ids).view(np.int64)

    def _scores(self, vectors: np.ndarray, code: np.ndarray) -> np.ndarray:
        """Return each codeword's contribution to the cosine, indexed by (block, row, codeword)."""
        vectors = vectors.astype(np.float32)
        codebooks = self._codebooks.astype(np.float32)
        for signs in code:
            spectrum = np.fft.fft(vectors * signs, norm="ortho")
            vectors = spectrum.real - spectrum.imag
        blocks = vectors.reshape(len(vectors), _NUM_BLOCKS, -1).transpose(1, 0, 2)
        return blocks @ (codebooks.transpose(0, 2, 1) / math.sqrt(_NUM_BLOCKS))

    def _decode(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return list_decode(scores, self.threshold)

    def _threshold_for(self, scores: np.ndarray) -> float:
        """Lower the threshold until vectors pass the target number of filters on average."""
        for threshold in np.quantile(
            scores.max(axis=2).sum(axis=0), np.linspace(0.95, 0, 20)
        ):
            if (
                len(list_decode(scores, threshold)[0])
                >= _PASSES_PER_CODE * _TRIAL_PAIRS
            ):
                break
        return round(float(threshold), 6)

    def _new_code(self) -> np.ndarray:
        """Sample signs for three Hartley transform rounds, which act as a random rotation."""
        return self._random.choice(np.float32([-1, 1]), (3, self._width))

    def _trial_pairs(self, cosine: float) -> tuple[np.ndarray, np.ndarray]:
        base, orthogonal = self._unit_vectors(2, _TRIAL_PAIRS, self._width)
        orthogonal -= base * (base * orthogonal).sum(axis=1, keepdims=True)
        orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
        return base, cosine * base + math.sqrt(1 - cosine**2) * orthogonal

    def _unit_vectors(self, *shape: int) -> np.ndarray:
        vectors = self._random.standard_normal(shape)
        return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def list_decode(scores: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of each codeword combination scoring at least ``threshold``.

    A row with no such combination falls back to its best one. Candidates are extended block by
    block and pruned once even the best remaining codewords cannot reach the threshold.
    """
    max_scores = scores.max(axis=2)
    slack = np.maximum(max_scores.sum(axis=0) - threshold, 0)
    rows = np.arange(len(slack))
    hashes = np.zeros(len(slack), np.uint64)
    budget = slack
    for score_gaps in max_scores[:, :, None] - scores:
        option_rows, codewords = np.nonzero(score_gaps <= slack[:, None])
        num_options = np.bincount(option_rows, minlength=len(slack))
        prefix_idx = np.repeat(np.arange(len(rows)), num_options[rows])
        codewords = codewords[
            lengths_to_offsets(num_options)[rows[prefix_idx]]
            + positions_in_runs(num_options[rows])
        ]
        rows = rows[prefix_idx]
        hashes = extend_hash(hashes[prefix_idx], codewords.astype(np.uint64))
        budget = budget[prefix_idx] - score_gaps[rows, codewords]
        rows = rows[budget >= 0]
        hashes = hashes[budget >= 0]
        budget = budget[budget >= 0]
    return rows, hashes
