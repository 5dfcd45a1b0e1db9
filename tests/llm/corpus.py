"""Synthetic text and small DataFrames for testing the corpus operators."""

import random
import string
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raceline.session import create_local_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "node",
    "size",
    "count",
    "block",
    "token",
    "row",
    "positions",
    "label",
    "end",
    "matches",
)

_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a multi-partition (doc_id, text) DataFrame with extra columns that collide with internal names."""
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "doc_id long, text string")
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(f"own {name}") for name in CONFLICTING_COLUMN_NAMES}
    )


def words(seed: Hashable, count: int) -> list[str]:
    """Generate `count` random words, nearly all of them distinct."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(string.ascii_lowercase + "éß", k=rng.randint(3, 9)))
        for _ in range(count)
    ]


def prose(seed: Hashable, count: int) -> str:
    return " ".join(words(seed, count))


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER_ASCII)


def components(count: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """Label each of `count` nodes with the smallest node ID in its connected component."""
    labels = list(range(count))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels
