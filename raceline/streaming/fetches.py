"""Streaming jobs over the fetch logs of the weather service and the report sites."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raceline.operators.keyed import aggregate_per_key
from raceline.plans.reports.pages import URL_KEY, FETCH_ORDER, extract_weather_fields
from raceline.sources.storage import resolve_output_dir
from raceline.sources.tables import Tables
from raceline.sources.weather_service import OK, REQUEST_KEY, THROTTLED
from raceline.streaming.runner import (
    read_table_stream,
    recompute_groups,
    upsert_aggregate,
    deduplicate_stream,
)

REQUEST_STATUS_SCHEMA = (
    "lat double, lon double, dt bigint, attempts bigint, first_success_id bigint, failures_before bigint, "
    "last_status int"
)


def request_status(replies: DataFrame) -> DataFrame:
    """Return each request's attempt count, first success, number of failures before it and latest HTTP status."""
    sort_key = F.struct("received_at", "reply_id")
    first_success_df = aggregate_per_key(
        replies.where(F.col("http_status") == OK),
        REQUEST_KEY,
        F.min(sort_key).alias("success"),
    )
    return (
        replies.join(first_success_df, REQUEST_KEY, "left")
        .distinct()
        .groupBy(*REQUEST_KEY)
        .agg(
            F.count("*").alias("attempts"),
            F.max("success.reply_id").alias("first_success_id"),
            F.count_if(F.isnull("success") | (sort_key < F.col("success"))).alias(
                "failures_before"
            ),
            F.max_by("http_status", sort_key).alias("last_status"),
        )
    )


def stream_request_status(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Track each weather request's status across retries, to show which have succeeded and which keep failing.

    A late-arriving success can predate failures that were already counted, so affected requests are fully recomputed.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir)}/request_status"
    replies_df = read_table_stream(
        Tables(spark, data_dir), "weather_replies", job_dir
    ).drop("body")
    return recompute_groups(
        replies_df,
        ["dt", "lat", "lon"],
        request_status,
        REQUEST_STATUS_SCHEMA,
        REQUEST_KEY,
        job_dir,
    )


def stream_daily_fetch_counts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Count daily weather service calls by outcome, including late replies, to monitor quota usage and outages."""
    job_dir = f"{resolve_output_dir(spark, output_dir)}/daily_fetch_counts"
    status = F.col("http_status")
    replies_df = read_table_stream(Tables(spark, data_dir), "weather_replies", job_dir)
    counts_df = (
        deduplicate_stream(
            replies_df.selectExpr(
                "reply_id", "date(received_at) AS fetch_day", "http_status"
            ),
            "reply_id",
        )
        .groupBy("fetch_day")
        .agg(
            F.count("*").alias("calls"),
            F.count_if(status == OK).alias("succeeded"),
            F.count_if(status == THROTTLED).alias("throttled"),
            F.count_if(status.isNull()).alias("timed_out"),
            F.count_if(~status.isin(OK, THROTTLED)).alias("failed"),
        )
    )
    return upsert_aggregate(counts_df, ["fetch_day"], job_dir)


def stream_latest_report_pages(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest HTTP status and weather values for each report URL. A later 404 clears earlier values."""
    job_dir = f"{resolve_output_dir(spark, output_dir)}/latest_report_pages"
    latest_fetch = F.max_by(
        F.struct("fetch_id", "http_status", "weather", "air_temp"),
        F.struct(*FETCH_ORDER),
    )
    pages_df = (
        deduplicate_stream(
            extract_weather_fields(
                read_table_stream(Tables(spark, data_dir), "report_pages", job_dir)
            ),
            "fetch_id",
        )
        .groupBy(*URL_KEY)
        .agg(F.count("*").alias("fetches"), latest_fetch.alias("latest"))
        .select(*URL_KEY, "fetches", "latest.*")
    )
    return upsert_aggregate(pages_df, URL_KEY, job_dir)
