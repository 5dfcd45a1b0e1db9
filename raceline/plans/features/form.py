"""Point-in-time driver and constructor form features, computed from earlier race days only."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from raceline.functions.cells import position
from raceline.settings import FIRST_SEASON, PODIUM_PLACES
from raceline.sources.storage import materialize
from raceline.sources.tables import Tables

RECENT_RESULTS_WINDOW = 5
CONSTRUCTOR_LOOKBACK_DAYS = 365


def pre_race_form_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute driver and constructor form for every entry since 2006, as a proxy for car data that teams do not share.

    Driver form is career starts and podiums, plus the mean classified position over the last five results.
    Constructor form is starts in the last 365 days, plus the podium and unclassified rates over that period. All
    series and seasons are included, but only strictly earlier days, to prevent target leakage.

    Results are aggregated to one row per day before the rolling windows, so the number of race days bounds their size.
    """
    tables = Tables(spark, data_dir)
    races = tables.races.select(
        "race_id", "season", F.unix_date("race_date").alias("day")
    )
    id_columns = ["result_id", "race_id", "driver_id", "constructor_id"]
    positions = tables.race_results.select(
        *id_columns, position(F.col("finish")).alias("position")
    )
    results = materialize(positions.join(races, "race_id"), "dated-results")
    driver_form = compute_driver_form(results)
    constructor_form = compute_constructor_form(results)
    return (
        results.where(F.col("season") >= FIRST_SEASON)
        .join(driver_form, ["driver_id", "day"])
        .join(constructor_form, ["constructor_id", "day"])
        .select(*id_columns, *driver_form.columns[2:], *constructor_form.columns[2:])
    )


def compute_driver_form(results: DataFrame) -> DataFrame:
    """Compute each driver's form as of the start of each `day` on which they race."""
    daily_counts = results.groupBy("driver_id", "day").agg(*_result_count_aggregates())
    latest_first_window = Window.partitionBy("driver_id", "day").orderBy(
        F.desc("result_id")
    )
    latest_daily_results = (
        results.withColumn("age", F.row_number().over(latest_first_window))
        .where(F.col("age") <= RECENT_RESULTS_WINDOW)
        .groupBy("driver_id", "day")
        .agg(F.collect_list(F.struct("day", "result_id", "position")).alias("closing"))
    )
    driver_window = Window.partitionBy("driver_id").orderBy("day")
    career_window = driver_window.rowsBetween(Window.unboundedPreceding, -1)
    recent_results = F.flatten(
        F.collect_list("closing").over(
            driver_window.rowsBetween(-RECENT_RESULTS_WINDOW, -1)
        )
    )
    positions = F.array_compact(
        F.slice(F.sort_array(recent_results, asc=False), 1, RECENT_RESULTS_WINDOW)[
            "position"
        ]
    )
    mean_position = F.try_divide(
        F.aggregate(positions, F.lit(0.0), lambda acc, x: acc + x), F.size(positions)
    )
    return daily_counts.join(latest_daily_results, ["driver_id", "day"]).select(
        "driver_id",
        "day",
        _window_sum("starts", career_window).alias("driver_starts"),
        _window_sum("podiums", career_window).alias("driver_podiums"),
        mean_position.alias("driver_recent_position"),
    )


def compute_constructor_form(results: DataFrame) -> DataFrame:
    """Compute each constructor's form as of the start of each `day` on which it races."""
    lookback_window = (
        Window.partitionBy("constructor_id")
        .orderBy("day")
        .rangeBetween(-CONSTRUCTOR_LOOKBACK_DAYS, -1)
    )
    daily_counts = results.groupBy("constructor_id", "day").agg(
        *_result_count_aggregates()
    )
    starts = _window_sum("starts", lookback_window)
    return daily_counts.select(
        "constructor_id",
        "day",
        starts.alias("constructor_starts"),
        F.try_divide(_window_sum("podiums", lookback_window), starts).alias(
            "constructor_podium_rate"
        ),
        F.try_divide(_window_sum("unclassified", lookback_window), starts).alias(
            "constructor_unclassified_rate"
        ),
    )


def _result_count_aggregates() -> list[Column]:
    return [
        F.count("*").alias("starts"),
        F.count_if(F.col("position").isin(*PODIUM_PLACES)).alias("podiums"),
        F.count_if(F.isnull("position")).alias("unclassified"),
    ]


def _window_sum(column_name: str, window: WindowSpec) -> Column:
    return F.coalesce(F.sum(column_name).over(window), F.lit(0))
