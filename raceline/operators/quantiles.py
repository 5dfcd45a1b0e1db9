"""Exact quantiles without loading a whole column into a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from raceline.sources.storage import scratch_folder, store


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], num_bins: int
) -> dict[str, list[float]]:
    """Return each column's distinct k / `num_bins` quantiles for k from 1 to `num_bins` - 1, ignoring nulls.

    Value counts are range-partitioned and cumulatively summed within each partition, then offset by the column's total
    in the preceding partitions. The partition boundaries do not affect the result.
    """
    values_df = df.select(
        F.posexplode(F.array(*(F.col(name).cast("double") for name in columns))).alias(
            "no", "value"
        )
    )
    counts_df = values_df.dropna().groupBy("no", "value").count()
    with scratch_folder(df.sparkSession, "quantiles") as scratch_dir:
        partitioned_df = store(
            counts_df.repartitionByRange("no", "value").withColumn(
                "range", F.spark_partition_id()
            ),
            scratch_dir,
        )
        column_window = Window.partitionBy("no")
        range_window = Window.partitionBy("no", "range").orderBy("value")
        sizes_df = partitioned_df.groupBy("no", "range").agg(
            F.sum("count").alias("size")
        )
        offset = F.sum("size").over(column_window.orderBy("range")) - F.col("size")
        offsets_df = sizes_df.select(
            "no",
            "range",
            offset.alias("before"),
            F.sum("size").over(column_window).alias("total"),
        )
        cumulative_count = F.col("before") + F.sum("count").over(range_window)
        cumulative_df = partitioned_df.join(offsets_df, ["no", "range"]).withColumn(
            "upto", cumulative_count
        )
        is_quantile = f"least(upto * {num_bins} div total, {num_bins - 1}) > (upto - count) * {num_bins} div total"
        quantiles = cumulative_df.where(is_quantile).select("no", "value").collect()
    return {
        name: sorted(value for column_no, value in quantiles if column_no == i)
        for i, name in enumerate(columns)
    }
