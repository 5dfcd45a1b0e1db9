"""Model features for a race entry: twelve numeric features followed by one-hot features, all standardized."""

import sys
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NUMERIC_FEATURES = (
    "grid",
    "q1_ms",
    "q2_ms",
    "q3_ms",
    "season",
    "round_no",
    "temp",
    "pressure",
    "humidity",
    "wind_speed",
    "clouds",
    "age",
)
# Maps each categorical column to its feature index column, in one-hot encoding order.
CATEGORY_INDEX_COLUMNS = {
    "constructor_name": "constructor_slot",
    "race_name": "race_slot",
    "weather_desc": "weather_slot",
}
INDEX_COLUMNS = tuple(CATEGORY_INDEX_COLUMNS.values())

# Capped because a model keeps the name and weights of every feature in memory.
MAX_ONE_HOT_FEATURES = 1_000_000


def one_hot_feature_name(source_column: Column, category: Column) -> Column:
    """Build the one-hot feature name for a category. Returns null if the category is null."""
    return F.concat(source_column, F.lit("_"), category)


@dataclass(frozen=True)
class FeatureSpace:
    """The source column and name of each one-hot feature, ordered by feature index."""

    indicators: tuple[tuple[str, str], ...]

    @classmethod
    def of(cls, vocabulary_df: DataFrame) -> "FeatureSpace":
        """Load a vocabulary table. Raises ValueError if it has more than `MAX_ONE_HOT_FEATURES` rows."""
        rows = vocabulary_df.select("slot", "source_column", "feature").take(
            MAX_ONE_HOT_FEATURES + 1
        )
        if len(rows) > MAX_ONE_HOT_FEATURES:
            raise ValueError(
                f"more than {MAX_ONE_HOT_FEATURES:,} categories are too many to one-hot encode in a model"
            )
        return cls(tuple((column, name) for _, column, name in sorted(rows)))

    @property
    def names(self) -> list[str]:
        """All feature names, ordered by feature index."""
        return [*NUMERIC_FEATURES, *(name for _, name in self.indicators)]

    @property
    def size(self) -> int:
        """The number of features."""
        return len(NUMERIC_FEATURES) + len(self.indicators)

    def slots_of(self, source_column: str) -> range:
        """Return the contiguous index range of a column's one-hot features."""
        indices = [
            index
            for index, (column, _) in enumerate(self.indicators, len(NUMERIC_FEATURES))
            if column == source_column
        ]
        return range(indices[0], indices[-1] + 1) if indices else range(0)


@dataclass(frozen=True)
class Scaling:
    """A training set's class counts, and each feature's mean and 1/std (0 for constant or all-null features)."""

    class_rows: np.ndarray
    means: np.ndarray
    scales: np.ndarray

    @classmethod
    def of(cls, class_counts, numeric_means, numeric_stds, one_hot_counts) -> "Scaling":
        """Build a scaling from class counts, numeric feature statistics and the row count of each category."""
        frequencies = np.asarray(one_hot_counts) / np.sum(class_counts)
        means = np.nan_to_num(np.array([*numeric_means, *frequencies], dtype=float))
        stds = np.nan_to_num(
            np.array(
                [*numeric_stds, *np.sqrt(frequencies * (1 - frequencies))], dtype=float
            )
        )
        return cls(
            np.asarray(class_counts),
            means,
            np.divide(1, stds, out=np.zeros_like(stds), where=stds > 0),
        )

    @property
    def rows(self) -> int:
        """The number of training rows."""
        return int(self.class_rows.sum())

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the z-scores of a numeric feature matrix, with 0 for missing values."""
        return np.nan_to_num(
            (features - self.means[: len(NUMERIC_FEATURES)])
            * self.scales[: len(NUMERIC_FEATURES)]
        )

    def score_sql(self) -> list[str]:
        """Return SQL expressions equivalent to `scores`, one per numeric feature."""
        feature_stats = zip(
            NUMERIC_FEATURES, self.means.tolist(), self.scales.tolist(), strict=False
        )
        return [
            f"coalesce(({name} - {mean}D) * {scale}D, 0D)"
            for name, mean, scale in feature_stats
        ]
