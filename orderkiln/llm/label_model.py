"""Estimate the accuracy of noisy labelers from their agreement, without ground truth.

Implements the generative model of data programming (Ratner et al., 2016), fitted by
expectation-maximisation: each labeler has its own probability of being correct when it does not abstain.
"""

from typing import NamedTuple

import numpy as np

from orderkiln.llm.training import sigmoid

# Prior pseudo-count and accuracy for each labeler, which stabilise the estimates for those that rarely vote.
_PRIOR_VOTES, _PRIOR_ACCURACY = 10, 0.8
# Clip accuracies to be no worse than chance and below 1, and class priors so that votes can outweigh them.
_ACCURACY_RANGE = (0.5, 0.99)
_SHARE_RANGE = (0.25, 0.75)
_MAX_STEPS, _TOLERANCE = 500, 1e-9


def _logit(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


class LabelModel(NamedTuple):
    """The accuracy of each labeler and the positive class prior for each candidate type."""

    accuracies: np.ndarray
    shares: np.ndarray

    def posterior(self, type_ids: np.ndarray, votes: np.ndarray) -> np.ndarray:
        """Return the probability that each candidate is positive, given its row of votes (1, -1, or 0 to abstain)."""
        return sigmoid(_logit(self.shares)[type_ids] + votes @ _logit(self.accuracies))


def fit_label_model(
    type_ids: np.ndarray, votes: np.ndarray, counts: np.ndarray, n_types: int
) -> LabelModel:
    """Fit the model to distinct (type id, votes) patterns, each weighted by its candidate count."""
    model = LabelModel(np.full(votes.shape[1], _PRIOR_ACCURACY), np.full(n_types, 0.5))
    for _ in range(_MAX_STEPS):
        expected_positives = counts * model.posterior(type_ids, votes)
        expected_correct = expected_positives @ (votes > 0) + (
            counts - expected_positives
        ) @ (votes < 0)
        accuracies = (expected_correct + _PRIOR_VOTES * _PRIOR_ACCURACY) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
        priors = (np.bincount(type_ids, expected_positives, n_types) + 1) / (
            np.bincount(type_ids, counts, n_types) + 2
        )
        previous_model = model
        model = LabelModel(
            accuracies.clip(*_ACCURACY_RANGE), priors.clip(*_SHARE_RANGE)
        )
        if (
            np.abs(np.concatenate(model) - np.concatenate(previous_model)).max()
            < _TOLERANCE
        ):
            break
    return model
