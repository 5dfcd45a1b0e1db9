"""Race outcomes by grid position, weather, driver age and car."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raceline.functions.cells import calendar_date, position
from raceline.functions.clock import age_in_years
from raceline.functions.labels import podium_finish
from raceline.operators.keyed import join_isolated, aggregate_per_key
from raceline.plans.features.entries import (
    ENTRY_KEY,
    get_era_results,
    get_first_qualifying_laps,
)
from raceline.plans.weather.matching import join_weather
from raceline.settings import PODIUM_PLACES
from raceline.sources.storage import materialize
from raceline.sources.tables import Tables


def podium_rate_by_grid_and_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate wins, podiums and unclassified finishes by grid position and weather."""
    tables = Tables(spark, data_dir)
    finish_position = F.col("position")
    return (
        get_era_results(
            tables.race_results, join_weather(tables.races, tables.weather_files)
        )
        .withColumn("position", position(F.col("finish")))
        .groupBy("grid", "weather_desc")
        .agg(
            F.count("*").alias("entries"),
            F.count_if(finish_position == 1).alias("wins"),
            F.count_if(finish_position.isin(*PODIUM_PLACES)).alias("podiums"),
            F.count_if(finish_position.isNull()).alias("unclassified"),
        )
        .withColumns(
            {
                "podium_rate": F.col("podiums") / F.col("entries"),
                "unclassified_rate": F.col("unclassified") / F.col("entries"),
            }
        )
    )


def podium_rate_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute podium rate and mean grid position by age on race day, to check whether younger drivers do better."""
    tables = Tables(spark, data_dir)
    birth_dates = tables.drivers.select(
        "driver_id", calendar_date(F.col("dob")).alias("born")
    )
    podium_count = F.count_if(podium_finish(F.col("finish")) > 0)
    return (
        join_isolated(
            get_era_results(tables.race_results, tables.races),
            birth_dates,
            ["driver_id"],
            "left",
        )
        .groupBy(age_in_years(F.col("born"), F.col("race_date")).alias("age"))
        .agg(
            F.count("*").alias("entries"),
            F.count_distinct("driver_id").alias("drivers"),
            podium_count.alias("podiums"),
            (podium_count / F.count("*")).alias("podium_rate"),
            F.avg(F.when(F.col("grid") > 0, F.col("grid"))).alias("mean_grid"),
        )
    )


def constructor_season_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each constructor's podium count and median gap to the race's fastest Q1 lap, per season.

    The median is exact and is computed from a frequency count per gap. Gaps are whole milliseconds under
    100 minutes, so memory use is bounded regardless of a constructor's number of entries.
    """
    tables = Tables(spark, data_dir)
    entries = materialize(
        get_era_results(tables.race_results, tables.races)
        .join(get_first_qualifying_laps(tables.qualifying), ENTRY_KEY, "left")
        .select(
            "race_id",
            "constructor_id",
            "season",
            "q1_ms",
            (podium_finish(F.col("finish")) > 0).alias("podium"),
        ),
        "timed-entries",
    )
    gap_counts = (
        entries.join(
            aggregate_per_key(entries, ["race_id"], F.min("q1_ms").alias("best_lap")),
            "race_id",
        )
        .groupBy(
            "constructor_id",
            "season",
            (F.col("q1_ms") - F.col("best_lap")).alias("gap"),
        )
        .agg(F.count("*").alias("cars"), F.count_if("podium").alias("podiums"))
    )
    return (
        gap_counts.groupBy("constructor_id", "season")
        .agg(
            F.sum("cars").alias("entries"),
            F.sum(F.when(F.isnull("gap"), 0).otherwise(F.col("cars"))).alias(
                "timed_entries"
            ),
            F.sum("podiums").alias("podiums"),
            F.percentile("gap", 0.5, F.col("cars")).alias("median_gap_ms"),
        )
        .join(tables.constructors, "constructor_id", "left")
        .select(
            "constructor_id",
            "season",
            "constructor_name",
            "entries",
            "timed_entries",
            "podiums",
            "median_gap_ms",
        )
    )
