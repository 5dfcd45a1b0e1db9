"""Profiles of the training data: class balance, quantiles and distinct counts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from raceline.functions.cells import position
from raceline.functions.labels import podium_label, split_of
from raceline.learning.features import NUMERIC_FEATURES, CATEGORY_INDEX_COLUMNS
from raceline.plans.features.entries import (
    ENTRY_ORDER,
    build_entry_ordering,
    get_era_results,
)
from raceline.plans.features.fills import impute_positions
from raceline.plans.features.table import IDENTIFIER_COLUMNS, feature_rows
from raceline.sources.tables import Tables

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14


def split_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the podium class distribution per split, and count the labels derived from an imputed position."""
    tables = Tables(spark, data_dir)
    entries = get_era_results(tables.race_results, tables.races).select(
        *ENTRY_ORDER, position(F.col("finish")).alias("raw_position")
    )
    return (
        impute_positions(entries, build_entry_ordering(tables))
        .groupBy(
            split_of(F.col("season")).alias("split"),
            podium_label(F.col("final_position")).alias("label"),
        )
        .agg(
            F.count("*").alias("entries"),
            F.count_distinct("race_id").alias("races"),
            F.count_if(F.isnull("raw_position")).alias("filled_entries"),
        )
        .withColumn(
            "share",
            F.col("entries") / F.sum("entries").over(Window.partitionBy("split")),
        )
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate seven quantiles of each measured feature per season, to spot outliers and drift before training."""
    probabilities = F.lit([percentile / 100 for percentile in PERCENTILES])
    feature_aggregates = [
        F.struct(
            F.lit(name).alias("feature"),
            F.count(name).alias("value_count"),
            F.percentile_approx(
                F.col(name).cast("double"), probabilities, QUANTILE_ACCURACY
            ).alias("estimates"),
        )
        for name in NUMERIC_FEATURES
        if name not in ("season", "round_no")
    ]
    exploded_estimates = F.explode(
        F.map_from_arrays(F.lit(list(PERCENTILES)), "estimates")
    ).alias("pct", "estimate")
    return (
        feature_rows(
            Tables(spark, data_dir),
            unread=[*IDENTIFIER_COLUMNS, *CATEGORY_INDEX_COLUMNS],
        )
        .groupBy("season")
        .agg(F.array(*feature_aggregates).alias("features"))
        .select("season", F.inline("features"))
        .select("season", "feature", "value_count", exploded_estimates)
        .select("season", "feature", "pct", "value_count", "estimate")
    )


def approx_distinct_entrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each constructor's distinct driver and race counts, per season and overall (null season).

    The overall rows merge the per-season HyperLogLog sketches, so the results are scanned only once.
    """
    tables = Tables(spark, data_dir)
    sketch_columns = {"drivers": "driver_id", "races": "race_id"}
    return (
        get_era_results(tables.race_results, tables.races)
        .groupBy("constructor_id", "season")
        .agg(
            F.count("*").alias("entries"),
            *(
                F.hll_sketch_agg(column, SKETCH_BITS).alias(name)
                for name, column in sketch_columns.items()
            ),
        )
        .withColumn("season", F.explode(F.array("season", F.lit(None))))
        .groupBy("constructor_id", "season")
        .agg(
            F.sum("entries").alias("entries"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in sketch_columns
            ),
        )
    )
