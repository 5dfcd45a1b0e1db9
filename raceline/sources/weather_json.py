"""Parsing of the weather service's JSON documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raceline.functions.clock import utc_date, utc_time
from raceline.functions.names import is_weather_document

MEASUREMENT_COLUMNS = ("temp", "pressure", "humidity", "wind_speed", "clouds")
WEATHER_COLUMNS = (*MEASUREMENT_COLUMNS, "weather_desc")

# Leaf fields are read as variants so their JSON type can be validated: the string "21" is not a valid temperature.
DOCUMENT_SCHEMA = """struct<
    lat: variant,
    lon: variant,
    data: array<struct<
        dt: variant, temp: variant, pressure: variant, humidity: variant, wind_speed: variant, clouds: variant,
        weather: array<struct<main: variant>>
    >>
>"""

ALLOW_DUPLICATE_KEYS_CONFIG_KEY = "spark.sql.variant.allowDuplicateKeys"


def parse_documents(files_df: DataFrame) -> DataFrame:
    """Filter to weather documents and extract the location, timestamp and values of each one's first observation.

    Missing or mistyped fields become null, and a malformed body never fails the job. `well_formed` indicates whether
    the body is exactly one complete JSON object, and `observations` is the length of its `data` array. Also supports
    streaming DataFrames.

    JSON allows duplicate keys, in which case the last value is used. Spark only accepts them with a session config,
    which this function enables as a side effect.
    """
    files_df.sparkSession.conf.set(ALLOW_DUPLICATE_KEYS_CONFIG_KEY, "true")
    # Spark's parser stops after the first value, so wrap the body in an array with a sentinel to detect trailing data.
    # The sentinel is the body's own hash, which the body cannot contain.
    sentinel = F.md5("body")
    wrapped_json = F.try_parse_json(
        F.concat(F.lit("["), "body", F.lit(',"'), sentinel, F.lit('"]'))
    )
    is_complete = F.try_variant_get("_listed", "$[1]", "string") == sentinel
    parsed = F.when(is_complete, F.try_variant_get("_listed", "$[0]", DOCUMENT_SCHEMA))
    document = F.col("_document")
    first_obs = F.get(document["data"], 0)
    return (
        files_df.where(is_weather_document(F.col("file_name")))
        .withColumn("_listed", wrapped_json)
        # The generator blocks predicate pushdown, which would re-parse the JSON for each downstream filter.
        .withColumn("_document", F.explode_outer(F.array(parsed)))
        .withColumns(
            {
                "well_formed": document.isNotNull(),
                "observations": F.array_size(document["data"]),
                "lat": _cast_if_numeric(document["lat"]),
                "lng": _cast_if_numeric(document["lon"]),
                "time_unix": _cast_if_type_matches(first_obs["dt"], "BIGINT"),
                **{
                    name: _cast_if_numeric(first_obs[name])
                    for name in MEASUREMENT_COLUMNS
                },
                "weather_desc": _cast_if_type_matches(
                    F.get(first_obs["weather"], 0)["main"], "STRING"
                ),
            }
        )
        .withColumns(
            {
                "obs_date": utc_date(F.col("time_unix")),
                "obs_time": utc_time(F.col("time_unix")),
            }
        )
        .drop("_listed", "_document")
    )


def _cast_if_type_matches(value: Column, sql_type: str) -> Column:
    return F.when(F.schema_of_variant(value) == sql_type, value.try_cast(sql_type))


def _cast_if_numeric(value: Column) -> Column:
    return F.when(
        ~F.schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )
