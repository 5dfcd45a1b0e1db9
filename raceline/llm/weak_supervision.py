"""Weak supervision: estimate labeling function accuracies with EM, then train a classifier on the soft labels.

Both fits need only the count of each distinct combination of votes and features, which Spark aggregates over all
rows. The number of combinations is bounded by the number of labeling functions and features, not by the data size.
"""

import numpy as np

# Prior accuracy of a labeling function, and the weight of that prior as a pseudo-count of votes.
PRIOR_ACCURACY, PRIOR_VOTES = 0.8, 10.0
# Labeling functions are assumed to be better than chance, which also breaks the symmetry between the classes.
ACCURACY_RANGE = (0.55, 0.99)
L2_PENALTY = 0.001
TOLERANCE = 1e-6


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeling function's accuracy when it does not abstain.

    Each row of `votes` is a vote pattern (1 positive, -1 negative, 0 abstain), and `counts` holds its frequency.
    """
    accuracies = np.full(votes.shape[1], PRIOR_ACCURACY)
    while True:
        probs = posterior(votes, accuracies)
        expected_correct = (counts * probs) @ (votes > 0) + (counts * (1 - probs)) @ (
            votes < 0
        )
        estimates = (expected_correct + PRIOR_ACCURACY * PRIOR_VOTES) / (
            counts @ (votes != 0) + PRIOR_VOTES
        )
        previous = accuracies
        accuracies = np.clip(estimates, *ACCURACY_RANGE)
        if np.abs(accuracies - previous).max() < TOLERANCE:
            return accuracies


def posterior(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    """Return the positive-class probability of each row of votes, assuming independent errors and a uniform prior."""
    return _sigmoid(votes @ np.log(accuracies / (1 - accuracies)))


def fit_classifier(
    features: np.ndarray, soft_labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit logistic regression weights to soft labels using Newton's method with step halving."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            counts @ (np.logaddexp(0, logits) - soft_labels * logits)
            + L2_PENALTY / 2 * weights @ weights
        )

    weights = np.zeros(features.shape[1])
    while True:
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - soft_labels)) + L2_PENALTY * weights
        hessian = (features.T * (counts * probs * (1 - probs))) @ features
        step = np.linalg.solve(hessian + L2_PENALTY * np.eye(len(weights)), gradient)
        while np.abs(step).max() >= TOLERANCE and loss(weights - step) >= loss(weights):
            step /= 2
        if np.abs(step).max() < TOLERANCE:
            return weights
        weights = weights - step


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
