"""The feature table: one clean, numeric row per race entry."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raceline.functions.cells import calendar_date, finite, position
from raceline.functions.clock import age_in_years
from raceline.plans.features.entries import (
    ENTRY_KEY,
    LAP_TIME_COLUMNS,
    get_era_results,
    timed_entries,
)
from raceline.plans.features.fills import carry_in_race, impute_across_races
from raceline.plans.ingest.calendar import filter_supported_seasons
from raceline.plans.weather.matching import join_stored_weather, join_weather
from raceline.sources.storage import resolve_output_dir, store
from raceline.sources.tables import Tables
from raceline.sources.weather_json import MEASUREMENT_COLUMNS, WEATHER_COLUMNS

FEATURE_TABLE_COLUMNS = (
    "result_id",
    *ENTRY_KEY,
    "series_id",
    "season",
    "round_no",
    "race_name",
    "constructor_name",
    "driver_code",
    "grid",
    "final_position",
    *LAP_TIME_COLUMNS,
    "age",
    *WEATHER_COLUMNS,
)
# Columns that only identify a row. No features are derived from them.
IDENTIFIER_COLUMNS = ("result_id", *ENTRY_KEY, "series_id", "driver_code")


def clean_entries(entries: DataFrame) -> DataFrame:
    """Replace raw string columns with the parsed `raw_position` and `age`, and set infinite measurements to null."""
    return entries.withColumns(
        {
            "raw_position": position(F.col("finish")),
            "age": age_in_years(calendar_date(F.col("dob")), F.col("race_date")),
            **{name: finite(F.col(name)) for name in MEASUREMENT_COLUMNS},
        }
    ).drop("finish", "dob", "race_date", "qualify_id")


def feature_rows(
    tables: Tables,
    races: DataFrame | None = None,
    weather_dir: str | None = None,
    unread: Sequence[str] = (),
) -> DataFrame:
    """Build `FEATURE_TABLE_COLUMNS` plus the imputation flags of `impute_positions_and_laps`.

    `races` defaults to the supported seasons. Weather is read from the table under `weather_dir` if given, otherwise
    from the raw documents. The result is backed by a materialized table, so it is cheap to reuse. Spark cannot push
    column pruning through that table, so callers list the identifier and categorical columns they skip in `unread`.
    """
    races = filter_supported_seasons(tables.races) if races is None else races
    races_with_weather = (
        join_stored_weather(races, weather_dir)
        if weather_dir
        else join_weather(races, tables.weather_files)
    )
    entries = clean_entries(
        timed_entries(
            tables, races_with_weather, per_race=carry_in_race, calendar=races
        )
    )
    columns = (name for name in FEATURE_TABLE_COLUMNS if name not in unread)
    return impute_across_races(entries, unread).select(
        *columns, "position_filled", "lap_filled"
    )


def build_categorical_features(tables: Tables) -> DataFrame:
    """Build `result_id`, `season` and the categorical columns of `feature_rows`, skipping lap times and imputation."""
    return (
        get_era_results(
            tables.race_results, join_weather(tables.races, tables.weather_files)
        )
        .join(tables.constructors, "constructor_id", "left")
        .select("result_id", "season", "constructor_name", "race_name", "weather_desc")
    )


def write_feature_table(features: DataFrame, output_dir: str) -> DataFrame:
    """Write the table to `features`. Rows are clustered by season, so season filters benefit from data skipping."""
    return store(features.select(*FEATURE_TABLE_COLUMNS), f"{output_dir}/features")


def read_feature_table(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the table written by `write_feature_table` under `output_dir`."""
    return spark.read.parquet(f"{output_dir}/features")


def race_feature_table(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    weather_dir: str | None = None,
) -> DataFrame:
    """Build and write the feature table: lap times in milliseconds, driver age and weather, with missing values imputed.

    Imputation orders all entries by season, race name, race and result, so values may carry across races. Pass the
    output directory of `race_weather_table` as `weather_dir` to reuse its table instead of reparsing the documents.
    """
    features = feature_rows(Tables(spark, data_dir), weather_dir=weather_dir)
    return write_feature_table(features, resolve_output_dir(spark, output_dir))
