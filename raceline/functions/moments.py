"""Summary statistics and z-scores."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def summary_stats(columns: Sequence[str]) -> Column:
    """Aggregate each column into a struct of `feature`, `present` (non-null count), `mean` and population `std`.

    Constant columns get a `std` of exactly 0, since merging partial aggregates could introduce rounding error.
    Each column uses seven aggregation buffers, and Spark's whole-stage codegen supports at most 100.
    """
    struct_exprs = (
        f"named_struct('feature', '{name}', 'present', count({name}), "
        f"'mean', try_divide(sum(double({name})), count({name})), "
        f"'std', if(min({name}) = max({name}), 0D, stddev_pop({name})))"
        for name in columns
    )
    return F.expr(f"array({', '.join(struct_exprs)})")


def standard_score(value: Column, mean: float | None, std: float | None) -> Column:
    """Return the z-score (value - mean) / std, or 0 if `std` is 0 or None. Nulls are preserved."""
    return (value - mean) / std if std else F.when(value.isNotNull(), 0.0)
