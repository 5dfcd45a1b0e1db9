"""Race calendar season filtering, deduplication and round coverage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raceline.operators.keyed import first_per_key, aggregate_per_key
from raceline.operators.ordered import Ordering, add_row_numbers
from raceline.settings import FIRST_SEASON
from raceline.sources.storage import materialize
from raceline.sources.tables import Tables

SEASON_KEY = ["series_id", "season"]
# A series' weather directory holds at most one file per value of this key.
RACE_NAME_KEY = [*SEASON_KEY, "race_name"]


def filter_supported_seasons(races: DataFrame) -> DataFrame:
    """Return the races from `FIRST_SEASON` onwards."""
    return races.where(F.col("season") >= FIRST_SEASON)


def deduplicate_races(races: DataFrame) -> DataFrame:
    """Deduplicate races in the supported seasons by series, season and name, keeping the lowest `race_id`."""
    return first_per_key(filter_supported_seasons(races), RACE_NAME_KEY, ["race_id"])


def get_last_completed_rounds(races: DataFrame, results: DataFrame) -> DataFrame:
    """Return the highest round with results as `last_round`, for each series and season that has results."""
    completed_races = races.join(
        results.select("race_id").distinct(), "race_id", "left_semi"
    )
    return aggregate_per_key(
        completed_races, SEASON_KEY, F.max("round_no").alias("last_round")
    )


def repeated_race_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate calendar rows dropped by `deduplicate_races`, with their result counts.

    No weather is fetched for a duplicate, so its results lack weather unless it has the same date as the retained race.
    """
    tables = Tables(spark, data_dir)
    races = tables.races.select("race_id", *RACE_NAME_KEY, "race_date", "circuit_id")
    deduplicated = deduplicate_races(races).select(
        *RACE_NAME_KEY, F.struct("race_id", "race_date", "circuit_id").alias("kept")
    )
    duplicates = materialize(
        races.join(deduplicated, RACE_NAME_KEY).where("race_id != kept.race_id"),
        "discarded-races",
    )
    return (
        add_row_numbers(
            duplicates,
            Ordering.balanced(duplicates, [*RACE_NAME_KEY, "race_id"]),
            within=RACE_NAME_KEY,
        )
        .join(tables.race_results.groupBy("race_id").count(), "race_id", "left")
        .select(
            "race_id",
            *RACE_NAME_KEY,
            F.col("kept.race_id").alias("kept_race_id"),
            (F.col("row_no") + 1).cast("int").alias("entry_no"),
            F.datediff("race_date", "kept.race_date").alias("days_after_kept"),
            (F.col("circuit_id") == F.col("kept.circuit_id")).alias("same_circuit"),
            F.coalesce("count", F.lit(0)).alias("result_rows"),
        )
    )


def season_round_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each season's planned and completed rounds, and list those skipped before the last completed round.

    The season score divides by the highest round, so every skipped round lowers it.
    """
    tables = Tables(spark, data_dir)
    completed_races = (
        tables.race_results.select("race_id")
        .distinct()
        .withColumn("raced", F.lit(True))
    )
    rounds = (
        tables.races.join(completed_races, "race_id", "left")
        .groupBy(*SEASON_KEY, "round_no")
        .agg((F.count("raced") > 0).alias("run"))
    )
    is_completed = F.col("run")
    round_no = F.col("round_no")
    seasons = rounds.groupBy(*SEASON_KEY).agg(
        F.count("*").alias("planned_rounds"),
        F.count_if(is_completed).alias("run_rounds"),
        F.max(F.when(is_completed, round_no)).alias("last_round"),
        F.sort_array(F.collect_list(F.when(~is_completed, round_no))).alias(
            "skipped_rounds"
        ),
    )
    return seasons.withColumn(
        "skipped_rounds", F.filter("skipped_rounds", lambda x: x < F.col("last_round"))
    )
