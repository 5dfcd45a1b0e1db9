"""Bootstrap confidence intervals for a mean, without duplicating rows for each resample."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raceline.operators.keyed import aggregate_per_key
from raceline.sources.storage import materialize


def bootstrap_mean(
    df: DataFrame,
    group_col: str,
    value_col: str,
    n_resamples: int = 1_000,
    confidence_level: float = 0.95,
    seed: int = 0,
    n_shards: int = 16,
) -> DataFrame:
    """Compute each group's `size`, `mean`, `standard_error` and percentile confidence interval (`low`, `high`).

    Sampling with replacement depends only on value frequencies, so rows are counted by value and the distinct values
    are hash-partitioned into shards. Every shard repeats the same seeded multinomial draw to allocate samples across
    shards, then distributes its own allocation over its values. The result is an exact resample of the whole group.
    """
    value_counts = materialize(
        df.groupBy(group_col, F.col(value_col).alias("value"))
        .agg(F.count("*").alias("times"))
        .withColumn("shard", F.pmod(F.hash("value"), F.lit(n_shards))),
        "bootstrap",
    )
    freq = F.col("times")
    group_stats = aggregate_per_key(
        value_counts,
        [group_col],
        F.sum(freq).alias("size"),
        (F.sum(freq * F.col("value")) / F.sum(freq)).alias("mean"),
        F.array(
            *(
                F.sum(F.when(F.col("shard") == i, freq).otherwise(0))
                for i in range(n_shards)
            )
        ).alias("shard_sizes"),
    )
    counts_with_stats = value_counts.join(group_stats, group_col)

    def resample_shard(key: tuple, shard_pdf: pd.DataFrame) -> pd.DataFrame:
        group_key, group_seed, shard_id = key
        group_seed = int(group_seed) + 2**63
        sizes = np.asarray(shard_pdf["shard_sizes"].iloc[0])
        shard_draws = np.random.default_rng([seed, group_seed]).multinomial(
            sizes.sum(), sizes / sizes.sum(), n_resamples
        )
        rng = np.random.default_rng([seed, group_seed, shard_id + 1])
        remaining_draws = shard_draws[:, shard_id]
        remaining_rows = sizes[shard_id]
        totals = np.zeros(n_resamples)
        for value, count in sorted(
            zip(shard_pdf["value"], shard_pdf["times"], strict=True)
        ):
            draws = rng.binomial(remaining_draws, count / remaining_rows)
            totals += draws * value
            remaining_draws = remaining_draws - draws
            remaining_rows = remaining_rows - count
        return pd.DataFrame(
            {
                group_col: group_key,
                "resample": np.arange(n_resamples),
                "part": totals / sizes.sum(),
            }
        )

    tail_prob = (1 - confidence_level) / 2
    intervals = (
        counts_with_stats.withColumn("stream", F.xxhash64(group_col))
        .groupBy(group_col, "stream", "shard")
        .applyInPandas(
            resample_shard,
            f"{df.select(group_col).schema.toDDL()}, resample bigint, part double",
        )
        .groupBy(group_col, "resample")
        .agg(F.sum("part").alias("resampled"))
        .groupBy(group_col)
        .agg(F.percentile("resampled", [tail_prob, 1 - tail_prob]).alias("interval"))
    )

    def clip_to_observed_range(estimate):
        return F.least(F.greatest(estimate, "smallest"), "largest")

    return (
        counts_with_stats.groupBy(group_col)
        .agg(
            F.max("size").alias("size"),
            F.max("mean").alias("mean"),
            F.sum(freq * (F.col("value") - F.col("mean")) ** 2).alias("squares"),
            F.min("value").alias("smallest"),
            F.max("value").alias("largest"),
        )
        .join(intervals, group_col)
        .select(
            group_col,
            "size",
            clip_to_observed_range(F.col("mean")).alias("mean"),
            (F.sqrt("squares") / F.col("size")).alias("standard_error"),
            clip_to_observed_range(F.col("interval")[0]).alias("low"),
            clip_to_observed_range(F.col("interval")[1]).alias("high"),
        )
    )
