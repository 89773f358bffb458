"""Label model that estimates each rule's accuracy from the votes alone (Dawid and Skene, 1979)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

GOOD, ABSTAIN, BAD = 1, 0, -1

# Priors, and their weight as a pseudo-count of documents. Each rule detects only some kinds of low-quality
# text, so its prior accuracy is lower on bad documents than on good ones.
_ASSUMED_GOOD_SHARE = 0.8
_ASSUMED_ON_GOOD = 0.99
_ASSUMED_ON_BAD = 0.3
_PRIOR_WEIGHT = 10

# Anchors the two latent classes to good and bad text, even when the corpus contains only one of them.
_MIN_ACCURACY_ON_GOOD = 0.95

_MAX_STEPS = 10_000


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents, and each rule's accuracy on good and bad documents when it does not abstain.

    Rules are assumed conditionally independent given the true label, and abstentions carry no information.
    """

    good_share: float
    on_good: np.ndarray
    on_bad: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, doc_counts: np.ndarray, tolerance: float = 1e-7
    ) -> LabelModel:
        """Fit the model by expectation-maximisation, weighting each row of ``votes`` by ``doc_counts``."""
        num_rules = votes.shape[1]
        model = cls(
            _ASSUMED_GOOD_SHARE,
            np.full(num_rules, _ASSUMED_ON_GOOD),
            np.full(num_rules, _ASSUMED_ON_BAD),
        )
        posterior = model.probability(votes)
        for _ in range(_MAX_STEPS):
            good_counts = doc_counts * posterior
            bad_counts = doc_counts * (1 - posterior)
            on_good = _smoothed_ratio(
                good_counts @ (votes == GOOD),
                good_counts @ (votes != ABSTAIN),
                _ASSUMED_ON_GOOD,
            )
            on_good = np.maximum(on_good, _MIN_ACCURACY_ON_GOOD)
            on_bad = np.maximum(
                _smoothed_ratio(
                    bad_counts @ (votes == BAD),
                    bad_counts @ (votes != ABSTAIN),
                    _ASSUMED_ON_BAD,
                ),
                1 - on_good,
            )
            model = cls(
                _smoothed_ratio(
                    good_counts.sum(), doc_counts.sum(), _ASSUMED_GOOD_SHARE
                ),
                on_good,
                on_bad,
            )
            prev_posterior = posterior
            posterior = model.probability(votes)
            if (
                doc_counts @ np.abs(posterior - prev_posterior)
                <= tolerance * doc_counts.sum()
            ):
                return model
        raise RuntimeError(
            f"the rules' accuracies did not settle in {_MAX_STEPS} steps"
        )

    @property
    def prior_odds(self) -> float:
        """The prior log-odds that a document is good."""
        return float(np.log(self.good_share / (1 - self.good_share)))

    def weights(self, vote: int) -> np.ndarray:
        """Return each rule's contribution to the log-odds when it casts ``vote``."""
        if vote == GOOD:
            return np.log(self.on_good / (1 - self.on_bad))
        return np.log((1 - self.on_good) / self.on_bad)

    def probability(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that a document is good, for each row of ``votes``."""
        log_odds = (
            self.prior_odds
            + (votes == GOOD) @ self.weights(GOOD)
            + (votes == BAD) @ self.weights(BAD)
        )
        return 1 / (1 + np.exp(-log_odds))


def _smoothed_ratio(count: np.ndarray, total: np.ndarray, prior: float) -> np.ndarray:
    return (count + prior * _PRIOR_WEIGHT) / (total + _PRIOR_WEIGHT)
