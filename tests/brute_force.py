"""Brute-force reference implementations used to verify the distributed code."""

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd

from raceline.learning.features import NUMERIC_FEATURES, INDEX_COLUMNS


def podium(
    entries: Sequence[Mapping], tiebreak_cols: Sequence[str]
) -> list[tuple[int, bool]]:
    """Return each entry's predicted podium place and whether it tied with another entry on that place's probability."""

    def get_probability(idx: int, place: int) -> float:
        value = entries[idx][f"proba_{place}"]
        return value if value is not None and math.isfinite(value) else -math.inf

    assignments = [(0, False)] * len(entries)
    unassigned = sorted(
        range(len(entries)),
        key=lambda idx: [entries[idx][name] for name in tiebreak_cols],
    )
    for place in (1, 2, 3)[: len(entries)]:
        max_proba = max(get_probability(idx, place) for idx in unassigned)
        winner, *tied = [
            idx for idx in unassigned if get_probability(idx, place) == max_proba
        ]
        assignments[winner] = (place, bool(tied))
        unassigned.remove(winner)
    return assignments


def weighted_precision(actual: Sequence[int], predicted: Sequence[int]) -> float:
    actual, predicted = np.asarray(actual), np.asarray(predicted)
    return sum(
        np.mean(actual == label) * np.mean(actual[predicted == label] == label)
        for label in set(predicted)
    )


def reference_season_score(predictions_pdf: pd.DataFrame) -> float:
    races = predictions_pdf.fillna({"actual": 0}).groupby("race_id")
    total = sum(
        weighted_precision(race["actual"], race["predicted"]) for _, race in races
    )
    return total / predictions_pdf.groupby("series_id")["round_no"].max().sum()


def to_dense_features(
    encoded_pdf: pd.DataFrame, feature_names: Sequence[str]
) -> pd.DataFrame:
    """Expand encoded rows to one column per numeric feature and one-hot indicator."""
    indicators = {
        name: (encoded_pdf[list(INDEX_COLUMNS)] == idx).any(axis=1)
        for idx, name in enumerate(feature_names)
        if idx >= len(NUMERIC_FEATURES)
    }
    return pd.concat(
        [encoded_pdf[list(NUMERIC_FEATURES)], pd.DataFrame(indicators)], axis=1
    ).astype(float)


def build_design_matrix(
    features_pdf: pd.DataFrame, train_pdf: pd.DataFrame
) -> np.ndarray:
    """Return an intercept column plus z-scores based on `train_pdf`, with 0 for missing values and constant columns."""
    z_scores = (features_pdf - train_pdf.mean()) / train_pdf.std(ddof=0).where(
        train_pdf.nunique() > 1
    )
    return np.column_stack([np.ones(len(features_pdf)), z_scores.fillna(0)])


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_ridge_multinomial(
    design: np.ndarray, labels: np.ndarray, c: float, num_steps: int = 1_500
) -> np.ndarray:
    """Minimize L2-regularized log loss by accelerated gradient descent and return the weights, one column per class."""
    one_hot = np.eye(4)[labels.astype(int)]
    penalty_mask = (np.arange(design.shape[1]) > 0)[:, None]
    step_size = 1 / (c * np.linalg.norm(design, 2) ** 2 / 2 + 1)
    weights = lookahead = np.zeros((design.shape[1], 4))
    for step in range(num_steps):
        gradient = (
            c * design.T @ (softmax(design @ lookahead) - one_hot)
            + penalty_mask * lookahead
        )
        weights, prev_weights = lookahead - step_size * gradient, weights
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights
