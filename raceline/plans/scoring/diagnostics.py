"""Model diagnostics for candidate scores: confusion matrices, tie-breaks, calibration and sampling error."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raceline.operators.bootstrap import bootstrap_mean
from raceline.operators.keyed import distinct_keys, join_isolated
from raceline.operators.podium import PODIUM_PROBA_COLUMNS
from raceline.plans.scoring.scores import (
    score_grid_baseline_races,
    assign_podium_places,
    scored_races,
    join_actual_class,
)
from raceline.plans.scoring.selection import SCORE_TOLERANCE
from raceline.settings import PODIUM_CLASSES
from raceline.sources.tables import Tables

CALIBRATION_BINS = 10


def podium_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each candidate. On the diagonal, the share columns are recall and precision."""
    tables = Tables(spark, data_dir)
    cell_names = {
        (actual, predicted): f"cell_{actual}_{predicted}"
        for actual in PODIUM_CLASSES
        for predicted in PODIUM_CLASSES
    }
    counts_df = (
        join_actual_class(assign_podium_places(tables.forecasts), tables.race_results)
        .groupBy("candidate_id")
        .agg(
            *(
                F.expr(f"count_if(actual = {a} AND predicted = {p}) AS {name}")
                for (a, p), name in cell_names.items()
            )
        )
    )
    cell_structs = [
        F.struct(
            F.lit(actual).alias("actual"),
            F.lit(predicted).alias("predicted"),
            F.col(name).alias("entries"),
            F.try_divide(
                name, F.expr(" + ".join(cell_names[actual, p] for p in PODIUM_CLASSES))
            ).alias("share_of_actual"),
            F.try_divide(
                name,
                F.expr(" + ".join(cell_names[a, predicted] for a in PODIUM_CLASSES)),
            ).alias("share_of_predicted"),
        )
        for (actual, predicted), name in cell_names.items()
    ]
    return counts_df.select("candidate_id", F.inline(F.array(*cell_structs)))


def tie_decided_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the podium predictions decided by a row-order tie-break, and how many of them were correct.

    Rows are inserted in finishing order, so these tie-breaks inflate the score of a model with coarse probabilities.
    """
    tables = Tables(spark, data_dir)
    predictions_df = assign_podium_places(tables.forecasts, flag_ties=True).where(
        F.col("predicted") > 0
    )
    is_correct = F.col("actual") == F.col("predicted")
    is_tied = F.col("tied")
    return (
        join_actual_class(predictions_df, tables.race_results, "left")
        .groupBy("candidate_id", F.col("predicted").alias("place"))
        .agg(
            F.count("*").alias("picks"),
            F.count_if(is_correct).alias("hits"),
            F.count_if(is_tied).alias("tied_picks"),
            F.count_if(is_tied & is_correct).alias("tied_hits"),
        )
    )


def forecast_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each candidate's predicted place probabilities with the observed frequencies, in ten bins."""
    tables = Tables(spark, data_dir)
    probability = F.col("chance")
    outcome = (F.col("actual") == F.col("place")).cast("int")
    return (
        join_actual_class(
            tables.forecasts.dropDuplicates(["candidate_id", "result_id"]),
            tables.race_results,
        )
        .select(
            "candidate_id",
            "actual",
            F.posexplode(F.array(*PODIUM_PROBA_COLUMNS)).alias("index", "chance"),
        )
        .where(probability.between(0, 1))
        .withColumns(
            {
                "place": F.col("index") + 1,
                "bin": F.least(
                    F.floor(probability * CALIBRATION_BINS), F.lit(CALIBRATION_BINS - 1)
                ).cast("int"),
            }
        )
        .groupBy("candidate_id", "place", "bin")
        .agg(
            F.count("*").alias("cases"),
            F.avg(probability).alias("mean_probability"),
            F.avg(outcome).alias("observed_rate"),
            F.avg((probability - outcome) * (probability - outcome)).alias("brier"),
        )
    )


def score_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each candidate's mean race precision, to judge significance."""
    intervals_df = bootstrap_mean(
        scored_races(Tables(spark, data_dir)), "candidate_id", "weighted_precision"
    )
    return intervals_df.withColumnsRenamed(
        {"size": "scored_races", "mean": "mean_precision"}
    )


def candidate_gain_over_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each candidate's per-race precision gain over the grid-order baseline.

    A paired comparison controls for race difficulty, so it detects smaller gains than comparing separate means.
    """
    tables = Tables(spark, data_dir)
    gain = F.col("weighted_precision") - F.col("grid_precision")
    results_df = join_isolated(
        tables.race_results,
        distinct_keys(tables.forecasts, ["race_id"]),
        ["race_id"],
        "left_semi",
    )
    baseline_df = score_grid_baseline_races(results_df).select(
        "race_id", F.col("weighted_precision").alias("grid_precision")
    )
    return (
        scored_races(tables)
        .join(baseline_df, "race_id")
        .groupBy("candidate_id")
        .agg(
            F.count("*").alias("races"),
            F.count_if(gain > SCORE_TOLERANCE).alias("better_races"),
            F.count_if(gain < -SCORE_TOLERANCE).alias("worse_races"),
            F.avg(gain).alias("mean_gain"),
            (F.stddev_pop(gain) / F.sqrt(F.count("*"))).alias("standard_error"),
        )
    )
