"""Build race entries by joining each result with its race, constructor, driver, qualifying laps and weather."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raceline.functions.cells import lap_millis, position, unmarked
from raceline.operators.keyed import (
    HOT_KEY_THRESHOLD,
    first_per_key,
    build_hot_key_predicate,
    join_all_matches,
    join_first_match,
    aggregate_per_key,
    sift,
)
from raceline.operators.ordered import Ordering, add_row_numbers
from raceline.plans.ingest.calendar import filter_supported_seasons
from raceline.plans.weather.matching import (
    join_stored_weather,
    join_weather,
    write_weather_table,
)
from raceline.sources.csv_files import read_csv, write_csv
from raceline.sources.storage import resolve_output_dir
from raceline.sources.tables import Tables
from raceline.sources.weather_json import WEATHER_COLUMNS

# Composite join key between results and qualifying rows.
ENTRY_KEY = ["race_id", "driver_id", "constructor_id"]
# Sort order for exporting entries and for forward-filling missing values.
ENTRY_ORDER = ["season", "race_name", "race_id", "result_id"]

QUALIFYING_SESSIONS = ("q1", "q2", "q3")
LAP_TIME_COLUMNS = tuple(f"{session}_ms" for session in QUALIFYING_SESSIONS)
RESULT_COLUMNS = ("result_id", *ENTRY_KEY, "grid", "finish")
RACE_COLUMNS = ("series_id", "season", "round_no", "race_name", "race_date")


def get_era_results(results_df: DataFrame, races_df: DataFrame) -> DataFrame:
    """Join results with their races, keeping only the supported seasons."""
    return results_df.join(filter_supported_seasons(races_df), "race_id")


def build_entry_ordering(tables: Tables) -> Ordering:
    """Build an ordering on `ENTRY_ORDER` whose slices evenly divide the results of the supported seasons."""
    races_df = filter_supported_seasons(tables.races)
    return Ordering.balanced(
        tables.race_results,
        ENTRY_ORDER,
        lambda sample_df: sample_df.join(races_df, "race_id"),
    )


def with_lap_times(qualifying_df: DataFrame) -> DataFrame:
    """Parse qualifying lap times into `LAP_TIME_COLUMNS`, in milliseconds. Also supports streaming DataFrames."""
    lap_times = (
        lap_millis(F.col(session)).alias(lap_col)
        for session, lap_col in zip(QUALIFYING_SESSIONS, LAP_TIME_COLUMNS, strict=True)
    )
    return qualifying_df.select(*ENTRY_KEY, "qualify_id", *lap_times)


def get_first_timed_qualifying(lap_times_df: DataFrame) -> DataFrame:
    """Return the first `with_lap_times` row per entry, aggregating per column to allow hash aggregation and pruning."""
    first_lap_times = (
        F.min_by(lap_col, "qualify_id").alias(lap_col) for lap_col in LAP_TIME_COLUMNS
    )
    return aggregate_per_key(
        lap_times_df,
        ENTRY_KEY,
        F.min("qualify_id").alias("qualify_id"),
        *first_lap_times,
    )


def get_first_qualifying_laps(qualifying_df: DataFrame) -> DataFrame:
    """Return the `qualify_id` and `LAP_TIME_COLUMNS` of each entry's first qualifying row."""
    return get_first_timed_qualifying(with_lap_times(qualifying_df))


def join_entries(tables: Tables, races_df: DataFrame, laps_df: DataFrame) -> DataFrame:
    """Return one joined row per result of the races in `races_df`. `laps_df` must be unique on `ENTRY_KEY`.

    `races_df` already includes the weather columns, so the largest table is shuffled by race only once. It is joined
    last to keep rows narrow in the other joins.
    """
    results_with_laps_df = tables.race_results.select(*RESULT_COLUMNS).join(
        laps_df, ENTRY_KEY, "left"
    )
    return _join_races(
        _join_drivers_and_constructors(results_with_laps_df, tables), races_df
    )


def timed_entries(
    tables: Tables,
    races_df: DataFrame,
    hot_key_threshold: int = HOT_KEY_THRESHOLD,
    per_race: Callable[[DataFrame], DataFrame] = lambda df: df,
    calendar: DataFrame | None = None,
) -> DataFrame:
    """Return the `join_entries` rows with lap times from `get_first_qualifying_laps`, handling skewed races separately.

    A non-skewed race is joined with its results and qualifying rows in one shuffle. Only a race too large for a single
    task needs one shuffle per lookup, which lets Spark split it.

    `per_race` may add columns while each non-skewed race is in a single partition. They are null for skewed races.
    If given, `calendar` is a cheap-to-read table of the same races, used to drop most other races' rows pre-shuffle.
    """
    results_df, qualifying_df = tables.race_results, tables.qualifying
    race_ids_df = results_df.select("race_id").union(qualifying_df.select("race_id"))
    is_hot_key = build_hot_key_predicate(race_ids_df, "race_id", hot_key_threshold)
    if calendar is not None:
        results_df, qualifying_df = (
            sift(df, calendar, "race_id") for df in (results_df, qualifying_df)
        )
    enriched_df = _join_drivers_and_constructors(
        results_df.where(~is_hot_key).select(*RESULT_COLUMNS), tables
    )
    non_skewed_df = join_first_match(
        enriched_df,
        with_lap_times(qualifying_df.where(~is_hot_key)),
        ENTRY_KEY,
        "qualify_id",
        race_ids_df.count(),
    )
    skewed_df = join_entries(
        tables.replacing(race_results=results_df.where(is_hot_key)),
        races_df,
        get_first_qualifying_laps(qualifying_df.where(is_hot_key)),
    )
    return skewed_df.unionByName(
        per_race(_join_races(non_skewed_df, races_df)), allowMissingColumns=True
    )


def race_entry_table(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Join each result since 2006 with its constructor, driver, qualifying laps, race and weather. Text stays unparsed.

    Runs the weather job first and reads its output table. Qualifying and weather rows are deduplicated to the first
    row per key, so no join duplicates or drops a result.
    """
    tables = Tables(spark, data_dir)
    resolved_dir = resolve_output_dir(spark, output_dir)
    write_weather_table(tables.weather_files, tables.races, resolved_dir)
    laps_df = first_per_key(
        tables.qualifying.select(*ENTRY_KEY, "qualify_id", *QUALIFYING_SESSIONS),
        ENTRY_KEY,
        ["qualify_id"],
    )
    return join_entries(
        tables,
        join_stored_weather(filter_supported_seasons(tables.races), resolved_dir),
        laps_df,
    ).select(
        "result_id",
        *ENTRY_KEY,
        *RACE_COLUMNS,
        "grid",
        "finish",
        "constructor_name",
        "driver_code",
        "dob",
        *(unmarked(F.col(session)).alias(session) for session in QUALIFYING_SESSIONS),
        *WEATHER_COLUMNS,
    )


def results_qualifying_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each result with all of its qualifying rows, with lap times in milliseconds."""
    tables = Tables(spark, data_dir)
    lap_times_df = with_lap_times(tables.qualifying)
    joined_df = join_all_matches(
        tables.race_results.select("result_id", *ENTRY_KEY),
        lap_times_df,
        ENTRY_KEY,
        "qualify_id",
    )
    return joined_df.select(
        "result_id", "qualify_id", *ENTRY_KEY, "matches", *LAP_TIME_COLUMNS
    )


def ordered_entry_export(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Export all entries since 2006 to `entries` as CSV with global row numbers, and read them back.

    Reading the files in name order gives ascending `row_no`. `single_file` writes just one file, for small exports.
    """
    tables = Tables(spark, data_dir)
    path = f"{resolve_output_dir(spark, output_dir)}/entries"
    detail_cols = [
        "season",
        "race_name",
        "race_id",
        "driver_id",
        "grid",
        "raw_position",
    ]
    entries_df = get_era_results(tables.race_results, tables.races).withColumn(
        "raw_position", position(F.col("finish"))
    )
    numbered_df = add_row_numbers(
        entries_df.select("result_id", *detail_cols), build_entry_ordering(tables)
    )
    export_df = numbered_df.select("result_id", "row_no", *detail_cols)
    write_csv(
        (
            export_df.repartition(1).sortWithinPartitions("row_no")
            if single_file
            else export_df
        ),
        path,
    )
    return read_csv(spark, path, export_df.schema)


def join_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per season and feature job lookup, the results that have no match or would fan out unless deduplicated."""
    tables = Tables(spark, data_dir)
    races_df = join_weather(tables.races, tables.weather_files)
    qualifying_count = F.coalesce("sessions", F.lit(0))
    weather_count = F.coalesce("documents", F.lit(0))
    qualifying_counts_df = aggregate_per_key(
        tables.qualifying, ENTRY_KEY, F.count("*").alias("sessions")
    )
    return (
        tables.race_results.join(qualifying_counts_df, ENTRY_KEY, "left")
        .join(
            tables.drivers.select("driver_id", F.lit(True).alias("has_driver")),
            "driver_id",
            "left",
        )
        .join(
            tables.constructors.select("constructor_id", F.lit(True).alias("has_car")),
            "constructor_id",
            "left",
        )
        .join(races_df, "race_id", "left")
        .groupBy("season")
        .agg(
            F.count("*").alias("result_rows"),
            F.count_if(F.isnull("has_driver")).alias("no_driver"),
            F.count_if(F.isnull("has_car")).alias("no_constructor"),
            F.count_if(qualifying_count == 0).alias("no_qualifying"),
            F.count_if(qualifying_count > 1).alias("many_qualifying"),
            F.count_if(weather_count == 0).alias("no_weather"),
            F.count_if(weather_count > 1).alias("many_weather"),
            F.sum(
                F.greatest(qualifying_count, F.lit(1))
                * F.greatest(weather_count, F.lit(1))
            ).alias("unguarded_rows"),
        )
    )


def _join_drivers_and_constructors(results_df: DataFrame, tables: Tables) -> DataFrame:
    drivers_df = tables.drivers.select("driver_id", "driver_code", "dob")
    return results_df.join(drivers_df, "driver_id", "left").join(
        tables.constructors, "constructor_id", "left"
    )


def _join_races(entries_df: DataFrame, races_df: DataFrame) -> DataFrame:
    joined_df = entries_df.join(
        races_df.select("race_id", *RACE_COLUMNS, *WEATHER_COLUMNS), "race_id"
    )
    return joined_df.withColumns(
        {name: unmarked(F.col(name)) for name in ("finish", "driver_code", "dob")}
    )
