"""NumPy implementation of a hashed maximum-entropy language model with a class-factored softmax.

A token is predicted hierarchically: class, then subclass, then slot. At each level, every n-gram
and skip-gram context adds one row of a hashed weight table to the unigram log probabilities of the
outcomes. Frequent words have a dedicated slot. Rare words share slots and split a slot's
probability in proportion to their counts.
See Mikolov et al., "Strategies for Training Large Scale Neural Network Language Models".
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from aidsift.llm.text_bytes import (
    extend_hash,
    lag_within_runs,
    mix64,
    positions_in_runs,
    split_words,
)

END_TOKEN = np.uint64(1)
_BATCH_TOKENS = 512
_MAX_LOGIT = 60


@dataclass(frozen=True)
class MaxEntSettings:
    """Model hyperparameters.

    ``contexts`` lists, for each feature, the distances to the preceding tokens it uses. Each weight
    row's learning rate starts at ``rate`` and decays to half of that after ``patience`` examples.
    """

    contexts: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,), (1, 3))
    table_bits: int = 18
    width: int = 16
    levels: int = 3
    rate: float = 0.1
    patience: float = 20.0
    rounds: int = 3

    @property
    def slots(self) -> int:
        """Number of leaves in the hierarchical softmax."""
        return self.width**self.levels

    @property
    def shared_slots(self) -> int:
        """Number of trailing slots shared by rare words."""
        return self.slots // 4


class Tokens(NamedTuple):
    """Word hashes for a batch of texts, with ``END_TOKEN`` after each text, and text offsets."""

    hashes: np.ndarray
    bounds: np.ndarray


def tokenize(texts: pa.Array) -> Tokens:
    """Lowercase A-Z, split on ASCII whitespace and hash the words."""
    words = split_words(texts, lower=True)
    hashes = np.insert(words.hashes(), words.bounds[1:], END_TOKEN)
    return Tokens(hashes, words.bounds + np.arange(len(words.bounds)))


class MaxEntModel:
    """Holds copies of ``weights`` (a row per hash bucket) and ``seen`` (examples per row)."""

    def __init__(
        self,
        settings: MaxEntSettings,
        slot_counts: np.ndarray,
        weights: np.ndarray,
        seen: np.ndarray,
    ):
        self._settings = settings
        # A plain copy would keep the unpickled dtype, which makes ufunc.at 30x slower.
        self.weights = weights.astype(np.float32)
        self.seen = seen.astype(np.float32)
        width = settings.width
        depths = np.arange(settings.levels)[:, None]
        totals = [
            slot_counts.reshape(width**depth, width, -1).sum(axis=2)
            for depth in depths.flat
        ]
        totals = np.concatenate(totals)
        self._log_odds = np.log(totals / totals.sum(axis=1, keepdims=True)).astype(
            np.float32
        )
        parent, self._choices = np.divmod(
            np.arange(settings.slots) // width ** depths[::-1], width
        )
        self._classes = parent + (width**depths - 1) // (width - 1)
        self._running_sum = np.tril(np.ones((width, width), np.float32))

    def log10_probabilities(self, tokens: Tokens, slots: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token's slot given the preceding tokens."""
        log_probs = []
        for _, targets, odds in self._predictions(tokens, slots):
            target_odds = odds.take(
                np.arange(0, odds.size, self._settings.width) + targets
            )
            level_probs = target_odds.astype(np.float64) / (
                odds @ self._running_sum[-1]
            )
            log_probs.append(
                np.log10(level_probs.reshape(self._settings.levels, -1).prod(axis=0))
            )
        return np.concatenate(log_probs)

    def learn(self, tokens: Tokens, slots: np.ndarray) -> None:
        """Take one stochastic gradient step per mini-batch of tokens.

        The gradient is the one-hot target minus the predicted distribution. A sample from the model
        is an unbiased estimate of the latter, so each example updates only two weights per row.
        """
        settings = self._settings
        rng = np.random.default_rng(tokens.hashes[:4])
        flat_weights = self.weights.ravel()
        for rows, targets, odds in self._predictions(tokens, slots):
            cumulative_odds = self._running_sum @ odds.T
            thresholds = cumulative_odds[-1] * rng.random(len(targets), np.float32)
            samples = (cumulative_odds[:-1] < thresholds).sum(axis=0, dtype=np.uint16)
            np.add.at(self.seen, rows.ravel(), np.float32(1))
            learning_rates = settings.rate / (
                1 + self.seen.take(rows.ravel()) / settings.patience
            )
            rows *= settings.width
            np.add.at(flat_weights, (rows + targets).ravel(), learning_rates)
            np.subtract.at(flat_weights, (rows + samples).ravel(), learning_rates)

    def _predictions(
        self, tokens: Tokens, slots: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each mini-batch's table rows by feature, targets and outcome odds, for all levels."""
        features = self._features(tokens)
        for start in range(0, len(slots), _BATCH_TOKENS):
            batch = slice(start, start + _BATCH_TOKENS)
            classes = self._classes.take(slots[batch], axis=1)
            rows = (features[:, None, batch] + classes).reshape(len(features), -1)
            rows &= len(self.seen) - 1
            logits = self._log_odds.take(classes.ravel(), axis=0)
            for feature_rows in rows:
                logits += self.weights.take(feature_rows, axis=0)
            odds = np.exp(logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits), out=logits)
            yield rows, self._choices.take(slots[batch], axis=1).ravel(), odds

    def _features(self, tokens: Tokens) -> np.ndarray:
        """Hash each context of each token to the table row where its class weights start."""
        positions = positions_in_runs(np.diff(tokens.bounds))
        contexts = self._settings.contexts
        lagged_hashes = {
            d: lag_within_runs(tokens.hashes, positions, d)
            for d in set().union(*contexts)
        }
        features = np.empty((len(contexts), len(positions)), np.int64)
        for i, distances in enumerate(contexts):
            hashes = np.full(len(positions), i + 1, np.uint64)
            for distance in distances:
                hashes = extend_hash(hashes, lagged_hashes[distance])
            features[i] = mix64(hashes) >> np.uint64(64 - self._settings.table_bits)
        return features
