"""Join weather observations to races by date or location, and audit the match quality."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from raceline.functions.clock import unix_seconds
from raceline.functions.names import document_name
from raceline.functions.pages import celsius
from raceline.operators.keyed import (
    first_per_key,
    join_all_matches,
    join_isolated,
    aggregate_per_key,
)
from raceline.operators.nearest import join_nearest
from raceline.plans.ingest.calendar import filter_supported_seasons
from raceline.plans.reports.pages import get_reported_weather
from raceline.plans.weather.documents import flatten
from raceline.settings import SNAPSHOT_DATE
from raceline.sources.csv_files import read_csv, write_csv
from raceline.sources.landing import DOCUMENT_KEY
from raceline.sources.storage import materialize, resolve_output_dir
from raceline.sources.tables import Tables
from raceline.sources.weather_json import WEATHER_COLUMNS

# This join key assumes that a date uniquely identifies a race within a series.
DATE_KEY = ["series_id", "obs_date"]

WEATHER_TABLE_SCHEMA = (
    "file_id bigint, race_id bigint, circuit_id bigint, season int, obs_date date, race_name string, temp double, "
    "pressure double, humidity double, wind_speed double, clouds double, weather_desc string"
)
MAX_OFFSET_SECONDS = 12 * 3_600
ZERO_CELSIUS_IN_KELVIN = 273.15


def key_races_by_date(races_df: DataFrame, *columns: str) -> DataFrame:
    """Select the `DATE_KEY` join key, `race_id` and the given columns from the races."""
    return races_df.select(
        "series_id", F.col("race_date").alias("obs_date"), "race_id", *columns
    )


def join_weather(races_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Left join each race to the first weather file for its series and date, with the match count in `documents`.

    Files are deduplicated by series and date first, so duplicate keys cannot cause join fan-out.
    """
    observations_df = flatten(files_df).select(*DATE_KEY, "file_id", *WEATHER_COLUMNS)
    daily_weather_df = first_per_key(
        observations_df, DATE_KEY, ["file_id"], F.count("*").alias("documents")
    )
    return races_df.join(
        daily_weather_df.withColumnRenamed("obs_date", "race_date"),
        ["series_id", "race_date"],
        "left",
    )


def write_weather_table(
    files_df: DataFrame, races_df: DataFrame, output_dir: str, single_file: bool = False
) -> None:
    """Join each document to all races with its series and date, and write `weather` sorted by season and race name."""
    calendar_df = key_races_by_date(races_df, "circuit_id", "season", "race_name")
    joined_df = join_all_matches(
        flatten(files_df), calendar_df, DATE_KEY, "race_id"
    ).select(
        "file_id",
        "race_id",
        "circuit_id",
        "season",
        "obs_date",
        "race_name",
        *WEATHER_COLUMNS,
    )
    sort_columns = ["season", "race_name", "race_id", "file_id"]
    if single_file:
        sorted_df = joined_df.repartition(1).sortWithinPartitions(*sort_columns)
    else:
        # Range partitioning scans its input twice, so materialize first to parse the documents only once.
        sorted_df = materialize(joined_df, "weather").orderBy(*sort_columns)
    write_csv(sorted_df, f"{output_dir}/weather")


def read_weather_table(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the table that `write_weather_table` wrote under `output_dir`."""
    return read_csv(spark, f"{output_dir}/weather", WEATHER_TABLE_SCHEMA)


def join_stored_weather(races_df: DataFrame, output_dir: str) -> DataFrame:
    """Left join each race to its first row, by `file_id`, in the stored weather table."""
    weather_df = read_weather_table(races_df.sparkSession, output_dir).select(
        "race_id", "file_id", *WEATHER_COLUMNS
    )
    return join_isolated(
        races_df,
        first_per_key(weather_df, ["race_id"], ["file_id"]),
        ["race_id"],
        "left",
    )


def race_weather_table(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Flatten the weather documents, join them to races by date and write a CSV table for the feature job.

    No rows are deduplicated or dropped: two races on the same date produce two rows, and unmatched files are kept.
    """
    tables = Tables(spark, data_dir)
    resolved_dir = resolve_output_dir(spark, output_dir)
    write_weather_table(tables.weather_files, tables.races, resolved_dir, single_file)
    return read_weather_table(spark, resolved_dir)


def weather_refetch_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List races whose landed file has a missing or wrong date. These would otherwise never be refetched."""
    tables = Tables(spark, data_dir)
    files_df = flatten(tables.weather_files, "file_name").select(
        *DOCUMENT_KEY, "file_id", "obs_date"
    )
    reason = F.when(F.isnull("obs_date"), "undated").otherwise("wrong_date")
    return (
        _map_file_names_to_races(filter_supported_seasons(tables.races))
        .join(first_per_key(files_df, DOCUMENT_KEY, ["file_id"]), DOCUMENT_KEY)
        .where(~F.col("obs_date").eqNullSafe(F.col("race_date")))
        .select(
            "race_id",
            "file_id",
            "file_name",
            "race_date",
            "obs_date",
            reason.alias("reason"),
        )
    )


def weather_date_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the date join key by comparing the race in each file's name with the races that match its date."""
    tables = Tables(spark, data_dir)
    race_counts_df = aggregate_per_key(
        key_races_by_date(tables.races), DATE_KEY, F.count("*").alias("races")
    )
    match_count = F.coalesce("races", F.lit(0))
    match_status = (
        F.when(F.isnull("obs_date"), "undated")
        .when(match_count == 0, "no_race")
        .when(F.col("obs_date") != F.col("race_date"), "wrong_race")
        .when(match_count > 1, "shared_date")
        .otherwise("ok")
    )
    return (
        flatten(tables.weather_files, "file_name")
        .join(_map_file_names_to_races(tables.races), DOCUMENT_KEY)
        .join(race_counts_df, DATE_KEY, "left")
        .select(
            "file_id",
            F.col("race_id").alias("named_race_id"),
            "obs_date",
            match_count.alias("date_matches"),
            match_status.alias("verdict"),
        )
    )


def race_weather_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each race to the observation at its circuit that is nearest to its start time, within twelve hours.

    Unlike the date join, this handles races that share a date and requests made in local time.
    """
    tables = Tables(spark, data_dir)
    start_time = unix_seconds(F.col("race_date"), F.col("race_time")).alias("time_unix")
    race_starts_df = (
        filter_supported_seasons(tables.races)
        .join(tables.circuits, "circuit_id", "left")
        .select("race_id", "lat", "lng", start_time)
    )
    observations_df = flatten(tables.weather_files).select(
        "lat", "lng", "time_unix", "file_id", *WEATHER_COLUMNS
    )
    nearest_df = join_nearest(
        race_starts_df,
        observations_df,
        ["lat", "lng"],
        "time_unix",
        MAX_OFFSET_SECONDS,
        tie="file_id",
    )
    return nearest_df.select(
        "race_id", "file_id", F.col("offset").alias("offset_seconds"), *WEATHER_COLUMNS
    )


def race_weather_with_fallback(
    spark: SparkSession, data_dir: str, *, run_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Get each past race's description and temperature from its report page, falling back to the weather service."""
    tables = Tables(spark, data_dir)
    past_races_df = filter_supported_seasons(tables.races).where(
        F.col("race_date") < run_date
    )
    source_columns = {
        "description": (F.col("weather"), F.col("weather_desc")),
        "temp": (celsius(F.col("air_temp")), F.col("temp") - ZERO_CELSIUS_IN_KELVIN),
    }

    def get_source_label(field: str) -> Column:
        page_value, service_value = source_columns[field]
        return (
            F.when(page_value.isNotNull(), "page")
            .when(service_value.isNotNull(), "service")
            .otherwise("none")
        )

    return (
        get_reported_weather(past_races_df, tables.report_pages)
        .join(join_weather(past_races_df, tables.weather_files), "race_id")
        .select(
            "race_id",
            F.coalesce(*source_columns["description"]).alias("description"),
            get_source_label("description").alias("description_source"),
            F.coalesce(*source_columns["temp"]).alias("temp_c"),
            get_source_label("temp").alias("temp_source"),
        )
    )


def _map_file_names_to_races(races_df: DataFrame) -> DataFrame:
    """Map each series and expected file name to the matching race with the lowest `race_id`."""
    file_name = document_name(F.col("season"), F.col("race_name")).alias("file_name")
    return first_per_key(
        races_df.select("series_id", file_name, "race_id", "race_date"),
        DOCUMENT_KEY,
        ["race_id"],
    )
