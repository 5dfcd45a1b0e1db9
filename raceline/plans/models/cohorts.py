"""Per-season backtesting and per-series models."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from raceline.functions.labels import TRAIN, VALIDATION
from raceline.learning.evaluation import PLACING_COLUMNS, SCORING_COLUMNS, place, score
from raceline.learning.logistic import fit_logistic, forecast_by_group
from raceline.learning.newton import Recipe
from raceline.learning.training import Cohorts, training_set
from raceline.operators.keyed import HOT_KEY_THRESHOLD, join_isolated, aggregate_per_key
from raceline.plans.features.encoding import ModellingSets
from raceline.plans.models.validation import PREDICTION_COLUMNS
from raceline.session import create_local_dataframe
from raceline.sources.storage import materialize

BACKTEST_SCHEMA = "season int, train_rows bigint, test_rows bigint, test_races bigint, no_podium_score double, score double"


def walk_forward_backtest(
    spark: SparkSession, data_dir: str, *, c: float = 0.05
) -> DataFrame:
    """Score each season with a logistic model trained on all earlier ones, to check if one validation season is typical.

    `no_podium_score` is the baseline of predicting 0 for every entry. All folds train in the same passes over the data.
    """
    datasets = ModellingSets.build(spark, data_dir)
    labelled = datasets.rows.where(F.col("label").isNotNull())
    prior_seasons_window = Window.orderBy("season").rowsBetween(
        Window.unboundedPreceding, -1
    )
    baseline = materialize(
        score(
            labelled.withColumns({"actual": F.col("label"), "predicted": F.lit(0)}),
            ["season"],
        ).select(
            "season",
            F.sum("entries").over(prior_seasons_window).alias("train_rows"),
            F.col("entries").alias("test_rows"),
            F.col("races").alias("test_races"),
            F.col("score").alias("no_podium_score"),
        ),
        "seasons",
    )
    seasons = sorted(row.season for row in baseline.select("season").collect())
    if len(seasons) < 2:
        return create_local_dataframe(spark, [], BACKTEST_SCHEMA)
    folds = Cohorts(
        "season", {season: (seasons[0], season - 1) for season in seasons[1:]}
    )
    with training_set(labelled, datasets.space, folds) as training:
        models = fit_logistic(training, [Recipe(c)])
    scores = score(place(models.forecast(labelled, SCORING_COLUMNS)), ["season"])
    return baseline.join(scores.select("season", "score"), "season")


def forecast_per_series(
    datasets: ModellingSets,
    hyperparams: Recipe,
    hot_key_threshold: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Fit one model per series and return the class probabilities for its validation rows.

    Most series are small enough to fit within a single task. Those with more than `hot_key_threshold` rows use
    distributed training, all in the same passes over the data.
    """
    is_train = (F.col("split") == TRAIN) & F.col("label").isNotNull()
    input_df = datasets.rows.where(
        is_train | (F.col("split") == VALIDATION)
    ).withColumn("learn", is_train)
    row_counts = aggregate_per_key(
        input_df,
        ["series_id"],
        F.count_if("learn").alias("train_rows"),
        F.count("*").alias("size"),
    )
    series = materialize(
        row_counts.where(F.col("train_rows") > 0).withColumn(
            "large", F.col("size") > hot_key_threshold
        ),
        "series",
    )
    passthrough_columns = [*PLACING_COLUMNS, "series_id", "train_rows"]

    small_series = series.where(~F.col("large"))
    total_rows = small_series.agg(F.sum("size")).first()[0] or 0
    forecasts = forecast_by_group(
        join_isolated(input_df, small_series, ["series_id"]),
        "series_id",
        hyperparams,
        passthrough_columns,
        total_rows,
    )
    if series.where("large").isEmpty():
        return forecasts
    large_series_rows = join_isolated(input_df, series.where("large"), ["series_id"])
    with training_set(
        large_series_rows.where("learn"), datasets.space, Cohorts("series_id")
    ) as training:
        models = fit_logistic(training, [hyperparams])
    return forecasts.unionByName(
        models.forecast(
            large_series_rows.where(~F.col("learn")), passthrough_columns
        ).drop("model_no")
    )


def per_series_podium_models(
    spark: SparkSession, data_dir: str, *, c: float = 0.05
) -> DataFrame:
    """Train an independent logistic model for each series and predict its validation rows."""
    forecasts = forecast_per_series(ModellingSets.build(spark, data_dir), Recipe(c))
    return place(forecasts).select(*PREDICTION_COLUMNS, "series_id", "train_rows")
