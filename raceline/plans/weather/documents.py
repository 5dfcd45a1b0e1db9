"""Process landed weather documents: file name parsing, flattening, validation and archiving."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raceline.functions.names import (
    parse_document_name,
    is_weather_document,
    extract_season_prefix,
)
from raceline.operators.keyed import aggregate_per_key
from raceline.plans.ingest.calendar import RACE_NAME_KEY
from raceline.sources.storage import (
    materialize,
    resolve_output_dir,
    create_partition_overwrite_writer,
    store,
)
from raceline.sources.tables import Tables
from raceline.sources.weather_json import WEATHER_COLUMNS, parse_documents

ARCHIVE_SCHEMA = (
    "file_id bigint, series_id bigint, file_name string, body string, season int"
)


def flatten(files_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one observation per document, followed by any `extra_columns`. Also supports streaming DataFrames."""
    return parse_documents(files_df).select(
        "file_id",
        "series_id",
        "lat",
        "lng",
        "time_unix",
        "obs_date",
        "obs_time",
        *WEATHER_COLUMNS,
        *extra_columns,
    )


def weather_documents_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each weather document to its location, timestamp and measurements. Unparseable documents yield nulls."""
    return flatten(Tables(spark, data_dir).weather_files)


def landed_file_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the season and race name from each landed file's name, and flag files that match no race."""
    tables = Tables(spark, data_dir)
    season, race_name = parse_document_name(F.col("file_name"))
    status = (
        F.when(~is_weather_document(F.col("file_name")), "ignored")
        .when(F.isnull("season"), "bad_name")
        .when(F.isnull("race_id"), "unknown_race")
        .otherwise("race")
    )
    return (
        tables.weather_files.withColumns({"season": season, "race_name": race_name})
        .join(
            aggregate_per_key(
                tables.races, RACE_NAME_KEY, F.min("race_id").alias("race_id")
            ),
            RACE_NAME_KEY,
            "left",
        )
        .select(
            "file_id",
            "series_id",
            "file_name",
            "season",
            "race_name",
            "race_id",
            status.alias("status"),
        )
    )


def validate_documents(files_df: DataFrame) -> DataFrame:
    """Parse and validate the documents, adding `verdict`, `observations`, `missing_values` and `usable` columns."""
    is_well_formed = F.col("well_formed")
    observation_count = F.col("observations")
    null_count = sum(F.isnull(name).cast("int") for name in WEATHER_COLUMNS)
    validation_status = (
        F.when(F.isnull("body") | (F.col("body") == ""), "empty")
        .when(~is_well_formed, "malformed")
        .when(observation_count == 0, "no_observation")
        .when(F.isnull("time_unix"), "no_time")
        .when(null_count > 0, "incomplete")
        .otherwise("ok")
    )
    return (
        parse_documents(files_df)
        .withColumn(
            "observations",
            F.when(is_well_formed, F.coalesce(observation_count, F.lit(0))),
        )
        .withColumns(
            {
                "verdict": validation_status,
                "missing_values": F.when(observation_count > 0, null_count),
            }
        )
        .withColumn("usable", F.col("verdict").isin("ok", "incomplete"))
    )


def weather_file_validation(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Give every weather document a verdict, and copy the unusable ones to `quarantine/weather_files`."""
    report_columns = ["file_id", "verdict", "observations", "missing_values", "usable"]
    rejected_struct = F.when(
        ~F.col("usable"), F.struct("series_id", "file_name", "body")
    ).alias("rejected")
    validated_df = materialize(
        validate_documents(Tables(spark, data_dir).weather_files).select(
            *report_columns, rejected_struct
        ),
        "verdicts",
    )
    store(
        validated_df.where(~F.col("usable")).select("file_id", "rejected.*", "verdict"),
        f"{resolve_output_dir(spark, output_dir)}/quarantine/weather_files",
    )
    return validated_df.select(*report_columns)


def archive_documents(files_df: DataFrame, path: str) -> DataFrame:
    """Write the documents as JSON Lines partitioned by season, and return the full archive.

    Only the season partitions present in the input are overwritten.
    """
    documents_df = files_df.where(is_weather_document(F.col("file_name"))).select(
        "file_id",
        "series_id",
        extract_season_prefix(F.col("file_name")).alias("season"),
        "file_name",
        "body",
    )
    create_partition_overwrite_writer(documents_df, "season").json(path)
    archive_df = (
        files_df.sparkSession.read.schema(ARCHIVE_SCHEMA)
        .option("mode", "FAILFAST")
        .json(path)
    )
    return archive_df.select(*documents_df.columns)


def weather_archive_by_season(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    season: int | None = None,
) -> DataFrame:
    """Compact the small weather files, including unparseable ones, into `weather_archive`, partitioned by season.

    If `season` is given, only that partition is overwritten.
    """
    files_df = Tables(spark, data_dir).weather_files
    if season is not None:
        files_df = files_df.where(extract_season_prefix(F.col("file_name")) == season)
    return archive_documents(
        files_df, f"{resolve_output_dir(spark, output_dir)}/weather_archive"
    )
