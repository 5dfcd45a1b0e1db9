"""Document quality classifier: Gaussian kernel ridge regression on text statistics, calibrated to probabilities.

Random Fourier features approximate the kernel, so training needs only the normal equations: fixed-size sums that are
accumulated per partition. Isotonic regression then maps ridge scores to the fraction of high-quality documents.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raceline.llm.arrays import iter_chunks, to_list_array
from raceline.llm.frames import limit_arrow_batch_size, map_texts, workspace
from raceline.llm.text_statistics import STATISTIC_NAMES, text_statistics

THRESHOLD = 0.7
N_FEATURES = 256
RIDGE_PENALTY = 0.1
SEED = 17
# Fourier features just oscillate far from the training data, so z-scores are clipped to this magnitude.
MAX_STANDARD_SCORE = 4.0
MIN_STD = 0.01
# Bins per unit of ridge score. Scores are clipped to [-1, 2] and binned before the isotonic fit.
CALIBRATION_BINS = 1000
TASK_ROWS = 50_000


class FourierFeatures(NamedTuple):
    """Maps statistics to features whose inner products approximate a Gaussian kernel, plus an intercept term."""

    means: np.ndarray
    deviations: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, means: np.ndarray, stds: np.ndarray, count: int, seed: int
    ) -> "FourierFeatures":
        """Sample `count` random features. The bandwidth is sqrt(dimension), the typical norm of a standardised row."""
        rng = np.random.default_rng(seed)
        frequencies = rng.normal(size=(len(means), count)) / math.sqrt(len(means))
        return cls(
            means,
            np.maximum(stds, MIN_STD),
            frequencies,
            rng.uniform(0, math.tau, count),
        )

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        z_scores = np.clip(
            (statistics - self.means) / self.deviations,
            -MAX_STANDARD_SCORE,
            MAX_STANDARD_SCORE,
        )
        cosine_features = np.cos(z_scores @ self.frequencies + self.phases) * math.sqrt(
            2 / len(self.phases)
        )
        return np.column_stack([cosine_features, np.ones(len(cosine_features))])


class QualityModel(NamedTuple):
    """Ridge regression `weights` and a calibration curve that maps scores (`knots`) to probabilities (`chances`)."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    chances: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability that a text is high quality. Null is treated as empty; text is never truncated."""

        def predict_proba(texts: pa.Array) -> pa.Array:
            chunk_stats = [
                text_statistics(chunk["text"])
                for chunk in iter_chunks([pa.record_batch({"text": texts})])
            ]
            # Round so that identical texts get identical scores, regardless of their position in a batch.
            ridge_scores = [
                np.round(self.features(statistics) @ self.weights, 9)
                for statistics in chunk_stats
            ]
            return pa.array(
                np.interp(np.concatenate([[], *ridge_scores]), self.knots, self.chances)
            )

        return F.arrow_udf(predict_proba, "double")(text)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    n_features: int = N_FEATURES,
    l2_penalty: float = RIDGE_PENALTY,
    seed: int = SEED,
) -> QualityModel:
    """Train on every row of `docs` that has a `quality` (0 or 1) in `labels`. Features come from the text only.

    Calibration uses leave-one-out scores, which have a closed form for ridge regression, so no holdout set is needed.
    Null ids and labels are skipped, multiple labels for an id are averaged, and duplicate documents each count as a
    training row. Other columns are ignored. If there are no labelled rows, the model scores every text as 1.
    """
    doc_labels = (
        labels.where(F.col("quality").isNotNull())
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    doc_stats = map_texts(
        docs.select("doc_id", "text"),
        _compute_statistics_column,
        "statistics array<double>",
    )
    with workspace(docs.sparkSession, "quality") as save:
        labelled_df = save(
            doc_stats.join(doc_labels, "doc_id").drop("doc_id"), "training"
        )
        stat_cols = [F.col("statistics")[i] for i in range(len(STATISTIC_NAMES))]
        moment_exprs = [
            F.array(*map(agg_fn, stat_cols)) for agg_fn in (F.avg, F.stddev_pop)
        ]
        n_rows, *moments = labelled_df.select(F.count("*"), *moment_exprs).first()
        features = FourierFeatures.draw(
            *np.nan_to_num(np.array(moments, float)), n_features, seed
        )
        if not n_rows:
            return QualityModel(
                features, np.zeros(n_features + 1), np.zeros(1), np.ones(1)
            )

        train_df = labelled_df.coalesce(math.ceil(n_rows / TASK_ROWS))
        equations = _compute_normal_equations(train_df, features)
        # Invert by eigendecomposition: the threaded LU routine of some OpenBLAS builds hangs after a fork.
        inverse = np.linalg.pinv(
            equations[:, :-1] + l2_penalty * np.eye(n_features + 1), hermitian=True
        )
        weights = inverse @ equations[:, -1]
        return QualityModel(
            features,
            weights,
            *_fit_calibration_curve(
                train_df, partial(_leave_one_out_scores, features, weights, inverse)
            ),
        )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add `score` and `predicted` (1 if score >= threshold, else 0), replacing any existing columns of those names."""
    limit_arrow_batch_size(docs.sparkSession)
    scored_df = docs.withColumn("score", model.score(F.col("text")))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score at or above the threshold, with their columns unchanged."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.where(model.score(F.col("text")) >= threshold)


def _compute_normal_equations(
    train_df: DataFrame, features: FourierFeatures
) -> np.ndarray:
    """Return the augmented matrix [Z'Z | Z'y] for design matrix Z and labels y."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_weights = len(features.phases) + 1
        partial_sums = np.zeros((n_weights, n_weights + 1))
        for batch in batches:
            design, labels = _build_design_matrix(features, batch)
            partial_sums += design.T @ np.column_stack([design, labels])
        yield pa.record_batch(
            {"cell": np.arange(partial_sums.size), "part": partial_sums.ravel()}
        )

    sums_df = (
        train_df.mapInArrow(sum_partition, "cell long, part double")
        .groupBy("cell")
        .agg(F.sum("part").alias("total"))
    )
    return (
        sums_df.toArrow()
        .sort_by("cell")["total"]
        .to_numpy()
        .reshape(len(features.phases) + 1, -1)
    )


def _fit_calibration_curve(
    train_df: DataFrame, leave_one_out_fn
) -> tuple[np.ndarray, np.ndarray]:
    scores = train_df.mapInArrow(leave_one_out_fn, "ridge_score double, label double")
    bins = scores.groupBy("ridge_score").agg(
        F.avg("label").alias("label"), F.count("*").cast("double").alias("rows")
    )
    calibrator = IsotonicRegression(featuresCol="ridge_score", weightCol="rows").fit(
        bins.repartition(1)
    )
    return calibrator.boundaries.toArray(), np.clip(
        calibrator.predictions.toArray(), 0, 1
    )


def _leave_one_out_scores(
    features: FourierFeatures,
    weights: np.ndarray,
    inverse: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each row's binned leave-one-out score and its label."""
    for batch in batches:
        design, labels = _build_design_matrix(features, batch)
        leverage = np.einsum("ij,ij->i", design @ inverse, design)
        scores = np.clip((design @ weights - leverage * labels) / (1 - leverage), -1, 2)
        yield pa.record_batch(
            {
                "ridge_score": np.round(scores * CALIBRATION_BINS) / CALIBRATION_BINS,
                "label": labels,
            }
        )


def _build_design_matrix(
    features: FourierFeatures, batch: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    statistics = (
        batch["statistics"].flatten().to_numpy().reshape(-1, len(STATISTIC_NAMES))
    )
    return features(statistics), batch["label"].to_numpy()


def _compute_statistics_column(texts: pa.Array) -> dict:
    return {
        "statistics": to_list_array(
            len(STATISTIC_NAMES) * np.arange(len(texts) + 1),
            text_statistics(texts).ravel(),
        )
    }
