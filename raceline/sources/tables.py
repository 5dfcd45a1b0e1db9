"""The stored race tables and their declared schemas."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

# The first column of each table is its row identifier.
SCHEMAS = {
    "circuits": "circuit_id bigint, circuit_name string, lat double, lng double",
    "constructors": "constructor_id bigint, constructor_name string",
    "drivers": "driver_id bigint, driver_code string, full_name string, dob string",
    "races": (
        "race_id bigint, series_id bigint, season int, round_no int, circuit_id bigint, race_name string, "
        "race_date date, race_time string"
    ),
    "qualifying": (
        "qualify_id bigint, race_id bigint, driver_id bigint, constructor_id bigint, q1 string, q2 string, "
        "q3 string, posted_at timestamp_ntz"
    ),
    "race_results": (
        "result_id bigint, race_id bigint, driver_id bigint, constructor_id bigint, grid int, finish string, "
        "laps int, elapsed_ms string, fastest_lap string, posted_at timestamp_ntz"
    ),
    "weather_files": "file_id bigint, series_id bigint, file_name string, landed_at timestamp_ntz, body string",
    "weather_replies": (
        "reply_id bigint, lat double, lon double, dt bigint, http_status int, received_at timestamp_ntz, body string"
    ),
    "report_pages": (
        "fetch_id bigint, series_id bigint, url_path string, http_status int, fetched_at timestamp_ntz, html string"
    ),
    "candidates": "candidate_id bigint, model_family string, params string",
    "forecasts": (
        "result_id bigint, candidate_id bigint, race_id bigint, proba_0 double, proba_1 double, proba_2 double, "
        "proba_3 double"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table under `data_dir`, which may be a Parquet file or a directory of them."""
    return f"{data_dir}/{name}.parquet"


class Tables:
    """Expose the tables in a data directory as attributes, e.g. `Tables(spark, data_dir).races`.

    Tables are loaded lazily on first access. Keyword arguments override stored tables with the given DataFrames.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        schemas: Mapping[str, str] = SCHEMAS,
        **overrides: DataFrame,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self._schemas = schemas
        self._frames = overrides

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(f"there is no table named {name!r}")
        if name not in self._frames:
            self._frames[name] = self.spark.read.schema(self._schemas[name]).parquet(
                table_path(self.data_dir, name)
            )
        return self._frames[name]

    def replacing(self, **overrides: DataFrame) -> "Tables":
        """Return a copy with the given tables overridden, for example by filtered versions."""
        return Tables(
            self.spark, self.data_dir, self._schemas, **{**self._frames, **overrides}
        )
