"""Candidate URL generation and weather extraction for race reports."""

from datetime import date
from http import HTTPStatus

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raceline.functions.names import legacy_slug, build_report_paths, slug
from raceline.functions.pages import (
    AIR_TEMP_LABEL,
    WEATHER_LABEL,
    has_response,
    celsius,
    extract_labelled_value,
)
from raceline.operators.keyed import last_per_key, aggregate_per_key
from raceline.plans.ingest.calendar import filter_supported_seasons
from raceline.settings import SNAPSHOT_DATE
from raceline.sources.tables import Tables

URL_KEY = ["series_id", "url_path"]
FETCH_ORDER = ["fetched_at", "fetch_id"]


def build_candidate_paths(races: DataFrame) -> DataFrame:
    """Return five candidate report URL paths per race, one per row, numbered in the order they are tried."""
    paths = F.posexplode(build_report_paths(F.col("season"), F.col("slug"))).alias(
        "index", "url_path"
    )
    return (
        races.withColumn("slug", slug(F.col("race_name")))
        .select("race_id", "series_id", paths)
        .select("race_id", (F.col("index") + 1).alias("template_no"), *URL_KEY)
    )


def extract_weather_fields(fetches: DataFrame) -> DataFrame:
    """Extract `weather` and `air_temp`, then drop the HTML to keep it out of shuffles. Supports streaming input."""
    html = F.when(has_response(F.col("http_status")), F.col("html"))
    fields = {
        "weather": extract_labelled_value(html, WEATHER_LABEL),
        "air_temp": extract_labelled_value(html, AIR_TEMP_LABEL),
    }
    return fetches.withColumns(fields).drop("html")


def get_reported_weather(races: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return each race's weather fields from the last candidate path whose latest fetch got a response."""
    latest_responses = last_per_key(
        extract_weather_fields(fetches), URL_KEY, FETCH_ORDER
    ).where(has_response(F.col("http_status")))
    page = F.when(
        F.col("fetch_id").isNotNull(),
        F.struct("template_no", "fetch_id", "weather", "air_temp"),
    )
    return (
        build_candidate_paths(races)
        .join(latest_responses, URL_KEY, "left")
        .groupBy("race_id")
        .agg(
            F.count("fetch_id").cast("int").alias("answering_pages"),
            F.max(page).alias("page"),
        )
        .select("race_id", "answering_pages", "page.*")
    )


def race_name_slugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every race name to its current and legacy URL slugs, and count slug collisions."""
    race_names = (
        Tables(spark, data_dir)
        .races.groupBy("race_name")
        .agg(F.count("*").alias("races"))
        .withColumns(
            {
                "slug": slug(F.col("race_name")),
                "legacy_slug": legacy_slug(F.col("race_name")),
            }
        )
    )
    slug_counts = aggregate_per_key(
        race_names, ["slug"], F.count("*").alias("names_with_slug")
    )
    return race_names.join(slug_counts, "slug", "left").select(
        "race_name", "slug", "legacy_slug", "races", "names_with_slug"
    )


def report_url_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the five candidate report URLs for each race, numbered in the order they are tried."""
    return build_candidate_paths(
        filter_supported_seasons(Tables(spark, data_dir).races)
    )


def report_page_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the weather and air temperature from every fetch that got a response, with one row per fetch."""
    return (
        extract_weather_fields(
            Tables(spark, data_dir).report_pages.where(
                has_response(F.col("http_status"))
            )
        )
        .select("fetch_id", "weather", "air_temp")
        .distinct()
        .withColumn("air_temp_c", celsius(F.col("air_temp")))
    )


def report_weather_scrape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Get each race's weather and air temperature from the last of its five candidate URLs that returned a response.

    The last response takes precedence even if it is an error page without values and an earlier page has them.
    """
    tables = Tables(spark, data_dir)
    return get_reported_weather(
        filter_supported_seasons(tables.races), tables.report_pages
    )


def report_fetch_worklist(
    spark: SparkSession, data_dir: str, *, run_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """List the report URLs of past races that were never fetched or whose latest fetch failed with a transient error.

    URLs whose latest fetch was refused or not found are not retried. URLs shared by several races are deduplicated.
    """
    tables = Tables(spark, data_dir)
    status = F.col("http_status")
    paths = build_candidate_paths(
        filter_supported_seasons(tables.races).where(F.col("race_date") < run_date)
    )
    reason = (
        F.when(F.isnull("fetch_id"), "never_fetched")
        .when(status.isNull(), "timed_out")
        .when(status == HTTPStatus.TOO_MANY_REQUESTS.value, "throttled")
        .when(status >= HTTPStatus.INTERNAL_SERVER_ERROR.value, "server_error")
    )
    return (
        aggregate_per_key(paths, URL_KEY, F.min("race_id").alias("race_id"))
        .join(
            last_per_key(tables.report_pages.drop("html"), URL_KEY, FETCH_ORDER),
            URL_KEY,
            "left",
        )
        .select(
            *URL_KEY,
            "race_id",
            F.col("fetch_id").alias("last_fetch_id"),
            reason.alias("reason")
        )
        .where(F.col("reason").isNotNull())
    )
