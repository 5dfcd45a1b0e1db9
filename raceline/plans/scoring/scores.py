"""Assign podium places from stored forecasts and score them by race and by season."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raceline.functions.labels import podium_finish
from raceline.operators.keyed import build_hot_key_predicate
from raceline.operators.podium import (
    PODIUM_PROBA_COLUMNS,
    assign_podium,
    race_precision,
    season_score,
)
from raceline.plans.ingest.calendar import (
    SEASON_KEY,
    filter_supported_seasons,
    get_last_completed_rounds,
)
from raceline.sources.tables import Tables

# race_id comes first because sorting is fastest when the leading column has high cardinality.
CANDIDATE_RACE_KEY = ["race_id", "candidate_id"]


def assign_podium_places(forecasts_df: DataFrame, flag_ties: bool = False) -> DataFrame:
    """Return the predicted place for each candidate and race entry, deduplicated on that pair."""
    df = forecasts_df.select(
        "candidate_id", "result_id", "race_id", *PODIUM_PROBA_COLUMNS
    )
    return assign_podium(
        df,
        CANDIDATE_RACE_KEY,
        flag_ties=flag_ties,
        large=build_hot_key_predicate(df, "race_id"),
        drop_copies=True,
    )


def join_actual_class(
    df: DataFrame, results_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join on `result_id` to add `actual`, the true podium class."""
    return df.join(
        results_df.select("result_id", podium_finish(F.col("finish")).alias("actual")),
        "result_id",
        how,
    )


def scored_races(tables: Tables) -> DataFrame:
    """Compute the counts and weighted precision for each candidate in each race it forecast."""
    return race_precision(
        join_actual_class(assign_podium_places(tables.forecasts), tables.race_results),
        CANDIDATE_RACE_KEY,
    )


def score_grid_baseline_races(results_df: DataFrame) -> DataFrame:
    """Compute per-race counts and weighted precision for the baseline that predicts cars finish in grid order."""
    # A lower grid position scores higher for every place. A pit-lane start gets a null score and ranks last.
    grid_score = F.when(F.col("grid") >= 1, -F.col("grid"))
    entries_df = results_df.select(
        "race_id",
        "driver_id",
        "result_id",
        podium_finish(F.col("finish")).alias("actual"),
        *(grid_score.alias(name) for name in PODIUM_PROBA_COLUMNS),
    )
    predictions_df = assign_podium(
        entries_df,
        ["race_id"],
        ["driver_id", "result_id"],
        large=build_hot_key_predicate(entries_df, "race_id"),
    )
    return race_precision(predictions_df, ["race_id"])


def aggregate_season_scores(
    race_scores_df: DataFrame, last_rounds_df: DataFrame
) -> DataFrame:
    """Aggregate race scores by candidate and `SEASON_KEY`, normalizing by each season's `last_round`."""
    precision_sum = F.col("precision_sum")
    race_count = F.col("scored_races")
    return (
        race_scores_df.groupBy("candidate_id", *SEASON_KEY)
        .agg(
            F.count("*").alias("scored_races"),
            F.sum("weighted_precision").alias("precision_sum"),
        )
        .join(last_rounds_df, SEASON_KEY, "left")
        .select(
            "candidate_id",
            *SEASON_KEY,
            race_count,
            "last_round",
            precision_sum,
            season_score(precision_sum, F.col("last_round")).alias("score"),
            (precision_sum / race_count).alias("mean_precision"),
        )
    )


def compute_candidate_season_scores(tables: Tables) -> DataFrame:
    """Compute each candidate's score for every series and season it forecast."""
    race_scores_df = scored_races(tables).join(
        tables.races.select("race_id", *SEASON_KEY), "race_id"
    )
    return aggregate_season_scores(
        race_scores_df, get_last_completed_rounds(tables.races, tables.race_results)
    )


def greedy_podium_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each candidate's class probabilities to a podium, assigning each place to exactly one car per race."""
    return assign_podium_places(Tables(spark, data_dir).forecasts).drop(
        *PODIUM_PROBA_COLUMNS
    )


def race_weighted_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's precision per race, averaged over the four classes and weighted by class support."""
    scores_df = scored_races(Tables(spark, data_dir))
    return scores_df.select(
        "candidate_id", "race_id", "entries", "exact_hits", "weighted_precision"
    )


def season_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each candidate per series and season: the sum of race precisions divided by the last completed round."""
    return compute_candidate_season_scores(Tables(spark, data_dir))


def grid_order_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the baseline that every model must beat: the first three cars on the grid finish in that order."""
    tables = Tables(spark, data_dir)
    return (
        score_grid_baseline_races(tables.race_results)
        .join(filter_supported_seasons(tables.races), "race_id")
        .groupBy(*SEASON_KEY)
        .agg(
            F.count("*").alias("scored_races"),
            F.max("round_no").alias("last_round"),
            season_score(F.sum("weighted_precision"), F.max("round_no")).alias("score"),
        )
    )
