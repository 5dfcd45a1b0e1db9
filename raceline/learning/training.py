"""Cache training data in executor memory and fit its feature scaling."""

import contextlib
import math
import threading
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raceline.functions.moments import summary_stats
from raceline.learning.features import (
    NUMERIC_FEATURES,
    INDEX_COLUMNS,
    FeatureSpace,
    Scaling,
)
from raceline.operators.quantiles import exact_quantiles
from raceline.settings import PODIUM_CLASSES
from raceline.sources.storage import cached

# Up to this many rows use one task. Beyond that, task count and rows per task both grow as sqrt(row count).
MIN_TASK_ROWS = 6_000
# Capped because tree learners use several hundred bytes of memory per row.
MAX_TASK_ROWS = 1_000_000


@dataclass(frozen=True)
class Cohorts:
    """Subsets of a training set, each with its own scaling and models.

    Cohort n trains on the rows whose `key`, a SQL expression, is in the inclusive range `learns_from[n]`, and
    predicts the rows whose key is n. Ranges can overlap without duplicating rows. If `learns_from` is None, each
    distinct key is its own cohort.
    """

    key: str
    learns_from: Mapping[int, tuple[int, int]] | None = None

    def span(self, cohort: int) -> tuple[int, int]:
        """Return the inclusive key range that a cohort trains on."""
        return (
            (cohort, cohort) if self.learns_from is None else self.learns_from[cohort]
        )


SINGLE_COHORT = Cohorts("0")


@dataclass(frozen=True)
class TrainingSet:
    """Labelled rows cached in `tasks` partitions, with their feature space and each non-empty cohort's scaling."""

    rows: DataFrame
    tasks: int
    space: FeatureSpace
    cohorts: Cohorts
    scalings: Mapping[int, Scaling]
    _quantiles: dict = field(
        default_factory=dict, init=False, repr=False, compare=False
    )
    _lock: threading.Lock = field(
        default_factory=threading.Lock, init=False, repr=False, compare=False
    )

    @property
    def scaling(self) -> Scaling:
        """The scaling of a single-cohort training set."""
        (scaling,) = self.scalings.values()
        return scaling

    @property
    def busy_tasks(self) -> int:
        """The task count capped at the default parallelism, for passes with large, order-independent partial sums."""
        return min(self.tasks, self.rows.sparkSession.sparkContext.defaultParallelism)

    def quantiles(self, num_bins: int) -> dict[str, list[float]]:
        """Return the numeric features' `exact_quantiles`, memoized across learners, including concurrent ones."""
        with self._lock:
            if num_bins not in self._quantiles:
                self._quantiles[num_bins] = exact_quantiles(
                    self.rows, NUMERIC_FEATURES, num_bins
                )
            return self._quantiles[num_bins]


@contextlib.contextmanager
def training_set(
    encoded: DataFrame, space: FeatureSpace, cohorts: Cohorts = SINGLE_COHORT
) -> Iterator[TrainingSet]:
    """Yield a `TrainingSet` of the labelled rows in `encoded`, cached until the context exits.

    Rows are hash-partitioned by result ID and sorted within partitions, and the partition count depends only on the
    row count. This keeps partitions balanced and makes seeded learners reproducible on any cluster. Categorical
    columns are kept only as feature indices.
    """
    labelled_df = encoded.where(F.col("label").isNotNull()).select(
        "result_id",
        "label",
        F.expr(cohorts.key).alias("cohort_key"),
        *NUMERIC_FEATURES,
        *INDEX_COLUMNS,
    )
    row_count = labelled_df.count()
    if not row_count:
        raise ValueError("there are no labelled rows to learn from")
    num_tasks = math.ceil(
        max(math.sqrt(row_count / MIN_TASK_ROWS), row_count / MAX_TASK_ROWS)
    )
    with cached(
        labelled_df.repartition(num_tasks, "result_id").sortWithinPartitions(
            "cohort_key", "result_id"
        )
    ) as train_df:
        yield TrainingSet(
            train_df,
            num_tasks,
            space,
            cohorts,
            _fit_cohort_scalings(train_df, space, cohorts),
        )


def fit_scaling(encoded: DataFrame, space: FeatureSpace) -> Scaling | None:
    """Fit feature scaling on all encoded rows, labelled or not. Returns None if the input is empty."""
    return _fit_cohort_scalings(
        encoded.withColumns({"cohort_key": F.lit(0), "label": F.lit(0)}),
        space,
        SINGLE_COHORT,
    ).get(0)


def _fit_cohort_scalings(
    df: DataFrame, space: FeatureSpace, cohorts: Cohorts
) -> dict[int, Scaling]:
    cohort_df = df.withColumn("cohort", F.col("cohort_key"))
    if cohorts.learns_from is not None:
        memberships = [
            F.when(F.col("cohort_key").between(*key_range), cohort)
            for cohort, key_range in cohorts.learns_from.items()
        ]
        cohort_df = df.withColumn("cohort", F.explode(F.array(*memberships))).where(
            F.col("cohort").isNotNull()
        )
    class_counts_expr = F.array(
        *(F.count_if(F.col("label") == label) for label in PODIUM_CLASSES)
    )
    summaries = (
        cohort_df.groupBy("cohort")
        .agg(class_counts_expr, summary_stats(NUMERIC_FEATURES))
        .collect()
    )

    one_hot_counts = {summary.cohort: np.zeros(space.size) for summary in summaries}
    indices_df = cohort_df.select(
        "cohort", F.explode(F.array(*INDEX_COLUMNS)).alias("slot")
    ).dropna()
    for cohort, feature_index, count in (
        indices_df.groupBy("cohort", "slot").count().collect()
    ):
        one_hot_counts[cohort][feature_index] = count
    return {
        cohort: Scaling.of(
            class_counts,
            [s.mean for s in stats],
            [s.std for s in stats],
            one_hot_counts[cohort][len(NUMERIC_FEATURES) :],
        )
        for cohort, class_counts, stats in sorted(summaries)
    }
