"""Batch inference beyond the validation season: saved-model predictions and upcoming race forecasts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raceline.functions.labels import LATER
from raceline.learning.classifiers import Multinomial, PodiumModel, fit_classifiers
from raceline.learning.evaluation import PLACING_COLUMNS, place
from raceline.learning.training import training_set
from raceline.operators.keyed import join_isolated, sift
from raceline.operators.ordered import Ordering, add_row_numbers
from raceline.operators.podium import PODIUM_PROBA_COLUMNS, assign_podium
from raceline.plans.features.encoding import ModellingSets
from raceline.plans.features.entries import (
    ENTRY_KEY,
    LAP_TIME_COLUMNS,
    get_first_qualifying_laps,
)
from raceline.plans.features.table import feature_rows
from raceline.plans.models.validation import PREDICTION_COLUMNS
from raceline.plans.scoring.selection import ROUND_FOLDERS
from raceline.session import run_concurrently
from raceline.settings import SNAPSHOT_DATE
from raceline.sources.csv_files import read_csv, write_partitioned_csv
from raceline.sources.storage import materialize, resolve_output_dir
from raceline.sources.tables import Tables

# Sentinel larger than any lap time that m:ss.SSS can represent, so missing times sort last.
_MISSING_LAP_MS = 100 * 60_000


def fit_serving_model(datasets: ModellingSets, train_df: DataFrame) -> PodiumModel:
    """Fit the model used for new races on the encoded rows in `train_df`."""
    with training_set(train_df, datasets.space) as training:
        return fit_classifiers(training, [Multinomial()]).members[0]


def write_predictions_from_saved_model(
    model_dir: str, features: DataFrame, path: str
) -> DataFrame:
    """Predict podiums for labelled features using only the saved model, and write CSV partitioned by season and round."""
    forecasts = PodiumModel.load(model_dir).forecast(
        features, [*PLACING_COLUMNS, *ROUND_FOLDERS]
    )
    predictions = place(forecasts).select(*PREDICTION_COLUMNS, *ROUND_FOLDERS)
    write_partitioned_csv(predictions, path, ROUND_FOLDERS)
    return read_csv(features.sparkSession, path, predictions.schema).select(
        *PREDICTION_COLUMNS
    )


def saved_model_later_seasons(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Fit on the train and validation seasons, save to `model`, then reload the model and predict all later seasons."""
    datasets = ModellingSets.build(spark, data_dir, keep=PLACING_COLUMNS)
    base_dir = resolve_output_dir(spark, output_dir)
    is_later = F.col("split") == LATER
    fit_serving_model(datasets, datasets.rows.where(~is_later)).save(
        f"{base_dir}/model"
    )
    return write_predictions_from_saved_model(
        f"{base_dir}/model",
        datasets.features.where(is_later),
        f"{base_dir}/later_predictions",
    )


def build_upcoming_features(tables: Tables, run_date: date) -> DataFrame:
    """Build feature rows for entries that have qualified for an upcoming race. `result_id` holds the qualifying id.

    Grid positions follow the qualifying order: by Q3 lap time, then Q2, then Q1. The entries then go through the
    same feature pipeline as the training rows.
    """
    completed_races = tables.race_results.select("race_id").distinct()
    scheduled_races = tables.races.where(F.col("race_date") >= run_date)
    races = materialize(
        scheduled_races.join(completed_races, "race_id", "left_anti"), "upcoming"
    )
    prefiltered = sift(tables.qualifying, races, "race_id")
    qualifying = materialize(
        join_isolated(prefiltered, races, ["race_id"], "left_semi"), "upcoming-laps"
    )
    lap_sort_keys = {
        name: F.coalesce(F.col(name).cast("int"), F.lit(_MISSING_LAP_MS))
        for name in LAP_TIME_COLUMNS
    }
    qualifying_laps = materialize(
        get_first_qualifying_laps(qualifying).withColumns(lap_sort_keys), "qualified"
    )
    grid_order = Ordering.balanced(
        qualifying_laps, ["race_id", *reversed(LAP_TIME_COLUMNS), "qualify_id"]
    )
    placeholder_results = add_row_numbers(
        qualifying_laps, grid_order, within=["race_id"]
    ).selectExpr(
        "qualify_id AS result_id",
        *ENTRY_KEY,
        "int(row_no) AS grid",
        "string(NULL) AS finish",
    )
    return feature_rows(
        tables.replacing(race_results=placeholder_results, qualifying=qualifying), races
    )


def upcoming_race_forecast(
    spark: SparkSession, data_dir: str, *, run_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Forecast the podium of upcoming races that have qualifying data, using a model trained on all results so far."""
    tables = Tables(spark, data_dir)

    def train_model() -> PodiumModel:
        datasets = ModellingSets.encode(feature_rows(tables))
        return fit_serving_model(datasets, datasets.rows)

    model, features = run_concurrently(
        spark, [train_model, lambda: build_upcoming_features(tables, run_date)]
    )
    predictions = assign_podium(
        model.forecast(features, ["result_id", *ENTRY_KEY, "grid"]),
        ["race_id"],
        ties=["grid"],
    )
    return predictions.select(
        F.col("result_id").alias("qualify_id"),
        *ENTRY_KEY,
        "grid",
        "predicted",
        *PODIUM_PROBA_COLUMNS,
    )
