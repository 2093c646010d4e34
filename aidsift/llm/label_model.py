"""Weak-supervision label model that estimates rule accuracies from agreement, without labels.

Each rule votes good (1), bad (-1) or abstains (0). Votes are assumed conditionally independent
given a row's true class, and abstentions carry no information. Spark counts each combination of
votes over the whole table; expectation-maximisation (EM) then runs on those counts, of which there
are at most ``3 ** n_rules``.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, lit

GOOD, ABSTAIN, BAD = 1, 0, -1
MAX_RULES = 12
# Weak prior, weighted as a few rows: a rule rarely rejects a good row, but detects only one of many
# kinds of bad row. With a symmetric initialisation, the bad class converges to just one kind.
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ACCURACY = {GOOD: 0.98, BAD: 0.3}
_PRIOR_ROWS = 20.0
_MAX_STEPS, _TOLERANCE = 200, 1e-6

Votes = Sequence[int]


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good rows and each rule's accuracy on good and on bad rows."""

    good_share: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_bad: tuple[float, ...]

    @classmethod
    def fit(cls, df: DataFrame, votes: Sequence[Column]) -> "LabelModel":
        """Fit the model to the votes on all rows. Empty input returns the prior."""
        if len(votes) > MAX_RULES:
            raise ValueError(f"At most {MAX_RULES} rules are supported.")
        vote_cols = [vote.alias(f"vote_{i}") for i, vote in enumerate(votes)]
        counts = sorted(
            (row[:-1], row[-1]) for row in df.groupBy(*vote_cols).count().collect()
        )
        model = cls(
            _PRIOR_GOOD_SHARE,
            *((_PRIOR_ACCURACY[label],) * len(votes) for label in (GOOD, BAD)),
        )
        for _ in range(_MAX_STEPS):
            previous, model = model, model._improved(counts)
            if math.dist(previous._estimates(), model._estimates()) < _TOLERANCE:
                break
        return model

    def posterior(self, votes: Sequence[Column]) -> Column:
        """Return the posterior probability that a row is good, given its votes."""
        log_odds = lit(_logit(self.good_share))
        for vote, log_ratios in zip(votes, self._evidence()):
            log_odds += lit([log_ratios[BAD], log_ratios[ABSTAIN], log_ratios[GOOD]])[
                vote + 1
            ]
        return 1 / (1 + exp(-log_odds))

    def _estimates(self) -> tuple[float, ...]:
        return (self.good_share, *self.accuracy_on_good, *self.accuracy_on_bad)

    def _evidence(self) -> list[dict[int, float]]:
        """Return each rule's log-likelihood ratio per vote. Rules worse than chance are ignored."""
        return [
            {
                GOOD: max(math.log(good_accuracy / (1 - bad_accuracy)), 0.0),
                ABSTAIN: 0.0,
                BAD: min(math.log((1 - good_accuracy) / bad_accuracy), 0.0),
            }
            for good_accuracy, bad_accuracy in zip(
                self.accuracy_on_good, self.accuracy_on_bad
            )
        ]

    def _improved(self, counts: list[tuple[Votes, int]]) -> "LabelModel":
        """Run one EM iteration: compute expected class counts, then re-estimate the parameters."""
        log_ratios = self._evidence()
        good_counts = []
        bad_counts = []
        for votes, count in counts:
            log_odds = _logit(self.good_share) + sum(
                ratios[vote] for ratios, vote in zip(log_ratios, votes)
            )
            good_counts.append((votes, count / (1 + math.exp(-log_odds))))
            bad_counts.append((votes, count / (1 + math.exp(log_odds))))
        return LabelModel(
            _smoothed_rate(
                sum(n for _, n in good_counts),
                sum(n for _, n in counts),
                _PRIOR_GOOD_SHARE,
            ),
            tuple(
                _estimate_accuracy(good_counts, rule, GOOD)
                for rule in range(len(log_ratios))
            ),
            tuple(
                _estimate_accuracy(bad_counts, rule, BAD)
                for rule in range(len(log_ratios))
            ),
        )


def _estimate_accuracy(
    class_counts: list[tuple[Votes, float]], rule: int, true_label: int
) -> float:
    n_correct = sum(count for votes, count in class_counts if votes[rule] == true_label)
    n_votes = sum(count for votes, count in class_counts if votes[rule] != ABSTAIN)
    return _smoothed_rate(n_correct, n_votes, _PRIOR_ACCURACY[true_label])


def _smoothed_rate(successes: float, trials: float, prior: float) -> float:
    return (successes + prior * _PRIOR_ROWS) / (trials + _PRIOR_ROWS)


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))
