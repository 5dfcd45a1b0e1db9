"""Incremental refresh of the stored feature table as results, qualifying rows and weather arrive.

Each table version is stored with a manifest: a checksum of its input rows per source table and arrival date.
Comparing manifests detects new data regardless of its timestamp, and distinguishes a rerun from a new refresh.
"""

import math
from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from raceline.operators.keyed import distinct_keys, sift
from raceline.plans.features.entries import LAP_TIME_COLUMNS
from raceline.plans.features.table import FEATURE_TABLE_COLUMNS, feature_rows
from raceline.plans.ingest.calendar import filter_supported_seasons
from raceline.plans.weather.documents import flatten
from raceline.plans.weather.matching import DATE_KEY, key_races_by_date
from raceline.settings import FIRST_SEASON
from raceline.sources.storage import materialize, resolve_output_dir
from raceline.sources.tables import Tables
from raceline.sources.versioned import BatchLog, KeyedTable

DEFAULT_CUTOFF = datetime(2022, 7, 1)
ARRIVAL_COLUMNS = {
    "race_results": "posted_at",
    "qualifying": "posted_at",
    "weather_files": "landed_at",
}
# Maximum number of feature rows, plus their stored versions, that a task can sort in memory without spilling to disk.
MAX_COMPARED_ROWS = 500_000

MANIFEST_SCHEMA = "table_name string, day date, row_count bigint, digest bigint"
STORED_FEATURES_SCHEMA = (
    "result_id bigint, race_id bigint, driver_id bigint, constructor_id bigint, series_id bigint, season int, "
    "round_no int, race_name string, constructor_name string, driver_code string, grid int, final_position int, "
    "q1_ms double, q2_ms double, q3_ms double, age int, temp double, pressure double, humidity double, "
    "wind_speed double, clouds double, weather_desc string, position_filled boolean, lap_filled boolean"
)


def current_features(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the versioned feature table under `output_dir`. Version 0 is the initial load."""
    return KeyedTable(
        spark, f"{output_dir}/current_features", STORED_FEATURES_SCHEMA, ["result_id"]
    )


def filter_arrived_before(tables: Tables, cutoff: datetime) -> Tables:
    """Filter the tables to rows that arrived strictly before `cutoff`, a naive UTC datetime."""
    return tables.replacing(
        **{
            name: getattr(tables, name).where(~_arrived_since(name, cutoff))
            for name in ARRIVAL_COLUMNS
        }
    )


def upsert_features(
    table: KeyedTable, tables: Tables, changed_days: DataFrame, version: int
) -> DataFrame:
    """Upsert the features affected by `changed_days` of a manifest as `version`, and return them with a `change_kind`.

    Imputation only fills forward, so seasons before the first affected one cannot change. Recomputation starts at the
    nearest earlier season that covers both a non-imputed position and lap time, which is all the history it needs.
    Rows are compared with the table before `version`, so retrying an interrupted refresh is idempotent.
    """
    stored = table.read(version - 1)
    first_affected_season = _find_first_affected_season(tables, changed_days)
    if first_affected_season is None:
        table.upsert(stored.limit(0), version)
        return stored.limit(0).withColumn("change_kind", F.lit("update"))
    season = F.col("season")
    seed_seasons = stored.where(season < first_affected_season).agg(
        *(
            F.max(F.when(~F.col(flag), season))
            for flag in ("position_filled", "lap_filled")
        )
    )
    races = tables.races.where(
        season
        >= min(seed_season or FIRST_SEASON for seed_season in seed_seasons.first())
    )
    recent_tables = tables.replacing(
        race_results=sift(tables.race_results, races, "race_id"),
        qualifying=sift(tables.qualifying, races, "race_id"),
    )

    def to_struct(columns) -> Column:
        return F.struct(*columns)

    recomputed = feature_rows(recent_tables, races).where(
        season >= first_affected_season
    )
    previous = stored.where(season >= first_affected_season).select(
        "result_id", to_struct(stored.columns).alias("before")
    )
    num_partitions = math.ceil(recomputed.count() / MAX_COMPARED_ROWS)
    if num_partitions > int(tables.spark.conf.get("spark.sql.shuffle.partitions")):
        recomputed, previous = (
            df.repartition(num_partitions, "result_id") for df in (recomputed, previous)
        )
    previous_features = to_struct(
        F.col("before")[name].alias(name) for name in FEATURE_TABLE_COLUMNS
    )
    # Rows that differ only in their imputation flags are upserted but not reported as changes.
    change_kind = F.when(F.isnull("before"), "insert").when(
        previous_features != to_struct(FEATURE_TABLE_COLUMNS), "update"
    )
    changes = materialize(
        recomputed.join(previous, "result_id", "left")
        .where(~F.col("before").eqNullSafe(to_struct(stored.columns)))
        .select(*stored.columns, change_kind.alias("change_kind")),
        "feature-changes",
    )
    table.upsert(changes, version)
    return changes.where(F.col("change_kind").isNotNull())


def feature_table_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Merge data that arrived since the last refresh into the stored feature table, and return the inserts and updates.

    If the table does not exist yet, it is first built from the rows before the cutoff. Updates include existing rows
    whose imputed values change because a late-arriving row now precedes them. Rerunning on the same input returns
    the same report and leaves the table's rows unchanged.
    """
    tables = Tables(spark, data_dir)
    base_dir = resolve_output_dir(spark, output_dir)
    table = current_features(spark, base_dir)
    manifests = BatchLog(spark, f"{base_dir}/arrival_manifests", MANIFEST_SCHEMA)
    if not table.versions:
        manifests.append(_build_manifest(filter_arrived_before(tables, cutoff)), 0)
        table.upsert(feature_rows(filter_arrived_before(tables, cutoff)), 0)
    manifest = materialize(_build_manifest(tables), "manifest")
    last_version = table.versions[-1]
    version = (
        last_version
        if last_version and manifest.subtract(manifests.read([last_version])).isEmpty()
        else last_version + 1
    )
    # Write the manifest first: it takes effect only once the matching table version is also committed.
    manifests.append(manifest, version)
    return upsert_features(
        table, tables, manifest.subtract(manifests.read([version - 1])), version
    ).select(
        "result_id",
        "change_kind",
        "race_id",
        "season",
        "final_position",
        *LAP_TIME_COLUMNS,
        "temp",
        "weather_desc",
    )


def _build_manifest(tables: Tables) -> DataFrame:
    def compute_daily_checksums(table_name: str) -> DataFrame:
        df = getattr(tables, table_name)
        grouped = df.groupBy(
            F.lit(table_name).alias("table_name"), _arrival_day(table_name).alias("day")
        )
        return grouped.agg(
            F.count("*").alias("row_count"),
            F.bit_xor(F.xxhash64(*df.columns)).alias("digest"),
        )

    return reduce(DataFrame.union, map(compute_daily_checksums, ARRIVAL_COLUMNS))


def _arrival_day(table_name: str) -> Column:
    return F.coalesce(
        F.col(ARRIVAL_COLUMNS[table_name]).cast("date"), F.lit(date(1970, 1, 1))
    )


def _arrived_since(table_name: str, since: datetime) -> Column:
    return F.col(ARRIVAL_COLUMNS[table_name]) >= F.lit(since.isoformat()).cast(
        "timestamp_ntz"
    )


def _find_first_affected_season(tables: Tables, changed_days: DataFrame) -> int | None:
    def filter_to_changed_days(table_name: str) -> DataFrame:
        table_days = changed_days.where(F.col("table_name") == table_name)
        return getattr(tables, table_name).join(
            table_days, _arrival_day(table_name) == table_days["day"], "left_semi"
        )

    results, qualifying, weather_files = map(filter_to_changed_days, ARRIVAL_COLUMNS)
    races = key_races_by_date(filter_supported_seasons(tables.races), "season")
    race_ids = results.select("race_id").union(qualifying.select("race_id")).distinct()
    weather_keys = distinct_keys(flatten(weather_files), DATE_KEY)
    affected_races = races.join(race_ids, "race_id", "left_semi").unionByName(
        races.join(weather_keys, DATE_KEY, "left_semi")
    )
    return affected_races.agg(F.min("season")).first()[0]
