"""Nearest-in-time join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from raceline.operators.keyed import first_per_key


def join_nearest(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tolerance: int,
    tie: str,
) -> DataFrame:
    """Left join each row to the right row with the same keys and the nearest `time_col`, within `tolerance`.

    `time_col` is an integer column on both sides, and `offset` is the right time minus the left time. Ties are broken
    by the earlier time, then the lowest `tie`. Nulls never match, and unmatched left rows are kept.

    To avoid generating candidate pairs, both sides are deduplicated by key and time and grouped into time buckets,
    where a window finds each row's neighbours. A bucket holds at most six rows per unit of tolerance.
    """
    join_keys = [*keys, time_col]
    bucket_width = 2 * tolerance
    value_cols = [name for name in right.columns if name not in join_keys]
    ts = F.col(time_col)
    bucket = F.floor(ts / bucket_width)
    # Replicate each right row to the adjacent bucket whose boundary is within the tolerance.
    adjacent_bucket = bucket + F.when(
        F.pmod(ts, F.lit(bucket_width)) < tolerance, -1
    ).otherwise(1)
    candidates_df = first_per_key(
        right.dropna(subset=join_keys), join_keys, [tie]
    ).select(
        *join_keys,
        F.explode(F.array(bucket, adjacent_bucket)).alias("_bucket"),
        F.struct(time_col, *value_cols).alias("_offer"),
    )
    left_keys_df = (
        left.select(*join_keys).dropna().distinct().withColumn("_bucket", bucket)
    )

    def find_nearest_candidate(sort_order):
        window = Window.partitionBy(*keys, "_bucket").orderBy(
            sort_order, F.isnull("_offer")
        )
        return F.last("_offer", ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    before, after = F.col("_before"), F.col("_after")
    after_is_nearer = before.isNull() | (after[time_col] - ts < ts - before[time_col])
    matches_df = (
        candidates_df.unionByName(left_keys_df, allowMissingColumns=True)
        .withColumns(
            {
                "_before": find_nearest_candidate(ts.asc()),
                "_after": find_nearest_candidate(ts.desc()),
            }
        )
        .where(F.isnull("_offer"))
        .withColumn("_best", F.when(after_is_nearer, after).otherwise(before))
        .select(
            *join_keys,
            (F.col("_best")[time_col] - ts).alias("offset"),
            *(f"_best.{name}" for name in value_cols),
        )
        .where(F.abs("offset") <= tolerance)
    )
    return left.join(matches_df, join_keys, "left")
