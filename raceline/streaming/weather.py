"""Streaming jobs that update the weather tables from the landing directories."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raceline.plans.ingest.calendar import filter_supported_seasons
from raceline.plans.weather.documents import flatten
from raceline.plans.weather.matching import DATE_KEY, key_races_by_date
from raceline.session import run_concurrently
from raceline.settings import SNAPSHOT_DATE
from raceline.sources.storage import resolve_output_dir
from raceline.sources.tables import Tables
from raceline.sources.versioned import KeyedTable
from raceline.sources.weather_json import WEATHER_COLUMNS
from raceline.streaming.runner import (
    append_to_table,
    run_available_now,
    read_table_stream,
    upsert_aggregate,
)

LOCATION_DATE_KEY = ["lat", "lng", "obs_date"]
WEATHER_COVERAGE_SCHEMA = (
    "race_id bigint, documents bigint, file_id bigint, temp double, pressure double, humidity double, "
    "wind_speed double, clouds double, weather_desc string"
)


def stream_weather_ingest(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Flatten new weather documents as they arrive and append each exactly once to the output table."""
    job_dir = f"{resolve_output_dir(spark, output_dir)}/weather_ingest"
    observations_df = flatten(
        read_table_stream(Tables(spark, data_dir), "weather_files", job_dir)
    ).drop("time_unix")
    return append_to_table(observations_df, f"{job_dir}/table", f"{job_dir}/checkpoint")


def stream_weather_upsert(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest observation for each location and date, by `landed_at` rather than processing order.

    Documents with a null location or date are written to the job's `quarantine` table.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir)}/weather_upsert"
    observations_df = flatten(
        read_table_stream(Tables(spark, data_dir), "weather_files", job_dir),
        "landed_at",
        "file_name",
        "body",
    )
    null_key_df = observations_df.where(
        "lat IS NULL OR lng IS NULL OR obs_date IS NULL"
    )
    latest_obs = F.max_by(
        F.struct("file_id", "obs_time", *WEATHER_COLUMNS),
        F.struct("landed_at", "file_id"),
    )
    latest_df = (
        observations_df.dropna(subset=LOCATION_DATE_KEY)
        .groupBy(*LOCATION_DATE_KEY)
        .agg(latest_obs.alias("newest"), F.count("*").alias("versions"))
        .select(*LOCATION_DATE_KEY, "newest.*", "versions")
    )
    quarantine_df = null_key_df.select("file_id", "series_id", "file_name", "body")
    write_quarantine = partial(
        append_to_table,
        quarantine_df,
        f"{job_dir}/quarantine",
        f"{job_dir}/quarantine_checkpoint",
    )
    result_df, _ = run_concurrently(
        spark,
        [
            partial(upsert_aggregate, latest_df, LOCATION_DATE_KEY, job_dir),
            write_quarantine,
        ],
    )
    return result_df


def stream_race_weather(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Update each race's weather as documents arrive, and report which races are still missing weather data.

    The output table stores only races with weather data. Whether any other race is `waiting` or `not_run` depends on
    the run date, so the status is derived at read time.
    """
    tables = Tables(spark, data_dir)
    job_dir = f"{resolve_output_dir(spark, output_dir)}/race_weather"
    races_df = filter_supported_seasons(tables.races)
    coverage_table = KeyedTable(
        spark, f"{job_dir}/table", WEATHER_COVERAGE_SCHEMA, ["race_id"]
    )
    daily_weather_df = (
        flatten(read_table_stream(tables, "weather_files", job_dir))
        .where(F.col("obs_date").isNotNull())
        .groupBy(*DATE_KEY)
        .agg(
            F.count("*").alias("documents"),
            F.min(F.struct("file_id", *WEATHER_COLUMNS)).alias("first"),
        )
        .select(*DATE_KEY, "documents", "first.*")
    )

    def upsert_batch(changed_dates_df: DataFrame, batch_id: int) -> None:
        coverage_table.upsert(
            key_races_by_date(races_df).join(changed_dates_df, DATE_KEY), batch_id
        )

    run_available_now(
        daily_weather_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        f"{job_dir}/checkpoint",
    )
    status = (
        F.when(F.col("documents") > 0, "covered")
        .when(F.col("race_date") < run_date, "waiting")
        .otherwise("not_run")
    )
    return (
        races_df.join(coverage_table.read(), "race_id", "left")
        .fillna({"documents": 0})
        .select(
            "race_id", status.alias("status"), "documents", "file_id", *WEATHER_COLUMNS
        )
    )
