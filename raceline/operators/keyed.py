"""Skew-resistant per-key aggregations and joins.

Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly from a shuffle and
nothing downstream relies on the join's partitioning. An adjacent aggregation or join on the same keys silently
prevents that. `aggregate_per_key` and `join_isolated` therefore add a hash of the keys as an extra key, which leaves
the result unchanged but gives them a distinct partitioning.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A key with more rows than this is considered hot and is spread across multiple tasks.
HOT_KEY_THRESHOLD = 100_000
MAX_COLLECTED_KEYS = 10_000
# A task can sort this many narrow rows in a few hundred megabytes. More would spill to disk.
MAX_SORTED_ROWS = 2_000_000
# Maximum number of 64-bit words in the bitmap that `sift` broadcasts.
HOT_KEY_FILTER_BUCKETS = 2**19


def build_hot_key_predicate(
    df: DataFrame, key: str, threshold: int = HOT_KEY_THRESHOLD
) -> Column:
    """Eagerly count rows per key and return a predicate that is true for hot keys and false otherwise.

    If there are too many hot keys to collect, the predicate is true for all rows. When it is constant, Spark prunes
    the unused branch.
    """
    hot_key_counts = (
        df.groupBy(key)
        .count()
        .where(F.col("count") > threshold)
        .take(MAX_COLLECTED_KEYS + 1)
    )
    if len(hot_key_counts) > MAX_COLLECTED_KEYS:
        return F.lit(True)
    hot_keys = [row[key] for row in hot_key_counts]
    is_hot = F.col(key).isin([value for value in hot_keys if value is not None])
    return F.isnull(key) | is_hot if None in hot_keys else F.isnotnull(key) & is_hot


def aggregate_per_key(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Run `groupBy(keys).agg(...)` without blocking AQE skew handling in a later join to a large table on `keys`."""
    return (
        df.groupBy(*keys, F.hash(*keys).alias("_key_hash"))
        .agg(*aggregates)
        .drop("_key_hash")
    )


def join_isolated(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run `left.join(right, keys, how)` without sharing a partitioning with adjacent operations on the same keys."""
    if any(left.schema[key].dataType != right.schema[key].dataType for key in keys):
        raise TypeError(
            f"{list(keys)} must have the same types on both sides, or equal keys would hash differently"
        )
    left, right = (
        side.withColumn("_key_hash", F.hash(*keys)) for side in (left, right)
    )
    return left.join(right, [*keys, "_key_hash"], how).drop("_key_hash")


def sift(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Prefilter `df` to rows whose integer key occurs in `keys_df`, plus some false positives, without shuffling it.

    Keys are looked up in a size-bounded, single-hash Bloom filter. The fuller it gets, the more false positives
    remain for a later join to drop.
    """
    hash_expr = f"xxhash64(bigint({key}))"
    word_index = F.expr(f"pmod(shiftright({hash_expr}, 6), {HOT_KEY_FILTER_BUCKETS})")
    bit_mask = F.expr(f"shiftleft(1L, int({hash_expr} & 63))")
    bitmap = keys_df.groupBy(word_index.alias("_cell")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    return df.join(
        F.broadcast(bitmap),
        (word_index == F.col("_cell")) & (bit_mask.bitwiseAND(F.col("_bits")) != 0),
        "left_semi",
    )


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct keys, for use in a semi or anti join."""
    return aggregate_per_key(df, keys, F.count("*")).select(*keys)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the entire first row per key, nulls included, plus any extra aggregates. Uses map-side aggregation."""
    return _select_one_per_key(F.min_by, df, keys, order_by, aggregates)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Like `first_per_key`, but return the last row."""
    return _select_one_per_key(F.max_by, df, keys, order_by, aggregates)


def join_first_match(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    right_id: str,
    total_rows: int = 0,
) -> DataFrame:
    """Left join each row to its match with the smallest `right_id`. Assumes the first key is not skewed.

    Both sides are shuffled once, by the first key only, so a later join on that key does not reshuffle them. The
    partition count is raised if the session has too few shuffle partitions to sort `total_rows` in memory.
    """
    candidates = right.dropna(subset=[*keys, right_id])
    tagged_left = left.withColumn("_asking", F.lit(True))
    combined = tagged_left.unionByName(candidates, allowMissingColumns=True)
    n_partitions = math.ceil(total_rows / MAX_SORTED_ROWS)
    needs_more_partitions = n_partitions > int(
        left.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    combined = (
        combined.repartition(n_partitions, keys[0])
        if needs_more_partitions
        else combined.repartition(keys[0])
    )
    right_first_window = Window.partitionBy(*keys).orderBy(F.asc_nulls_last(right_id))
    running_window = right_first_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    match_cols = {
        name: F.first(name).over(running_window)
        for name in right.columns
        if name not in keys
    }
    return combined.withColumns(match_cols).where("_asking").drop("_asking")


def join_all_matches(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    right_id: str,
    rows_per_bucket: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Left join and add a `matches` column with the number of right rows that each left row matched.

    AQE can split only the left side of a left join, so keys with many right rows are salted: their right rows are
    hashed into salt buckets by `right_id`, and their left rows are replicated to every bucket. All other keys use a
    single bucket.
    """
    keys = list(keys)
    duplicate_keys = aggregate_per_key(right, keys, F.count("*").alias("_rows")).where(
        F.col("_rows") > 1
    )
    n_buckets = F.coalesce(F.ceil(F.col("_rows") / rows_per_bucket), F.lit(1))
    salted_right = right.join(duplicate_keys, keys, "left").select(
        *right.columns,
        F.pmod(F.xxhash64(right_id), n_buckets).alias("_lane"),
        F.lit(1).alias("_found"),
    )
    replicated_left = left.join(duplicate_keys, keys, "left").withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), n_buckets - 1))
    )
    return (
        replicated_left.join(salted_right, [*keys, "_lane"], "left")
        # Drop the spurious unmatched rows that an empty salt bucket produces for a key known to have matches.
        .where(F.col("_found").isNotNull() | F.col("_rows").isNull())
        .withColumn("matches", F.coalesce("_rows", "_found", F.lit(0)))
        .drop("_rows", "_lane", "_found")
    )


def _select_one_per_key(
    agg_fn, df: DataFrame, keys: Sequence[str], order_by: Sequence[str], aggregates
) -> DataFrame:
    non_key_cols = [name for name in df.columns if name not in keys]
    selected_df = aggregate_per_key(
        df,
        keys,
        agg_fn(F.struct(*non_key_cols), F.struct(*order_by)).alias("_row"),
        *aggregates,
    )
    return selected_df.select(*keys, "_row.*", *selected_df.columns[len(keys) + 1 :])
