"""Feature ablation: measure each feature group's contribution by retraining without it."""

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from raceline.learning.evaluation import SCORING_COLUMNS, place, score
from raceline.learning.features import NUMERIC_FEATURES
from raceline.learning.logistic import fit_logistic
from raceline.learning.newton import Recipe
from raceline.learning.training import Cohorts, training_set
from raceline.operators.podium import CLASS_PROBA_COLUMNS
from raceline.plans.features.encoding import ModellingSets
from raceline.plans.features.entries import LAP_TIME_COLUMNS
from raceline.session import create_local_dataframe
from raceline.sources.storage import materialize
from raceline.sources.weather_json import WEATHER_COLUMNS

NO_ABLATION = "none"
# Source columns for each feature group.
FEATURE_GROUPS = {
    NO_ABLATION: (),
    "grid": ("grid",),
    "qualifying": LAP_TIME_COLUMNS,
    "age": ("age",),
    "constructor": ("constructor_name",),
    "calendar": ("season", "round_no", "race_name"),
    "weather": WEATHER_COLUMNS,
}


def feature_group_ablation(
    spark: SparkSession, data_dir: str, *, c: float = 0.05
) -> DataFrame:
    """Retrain the logistic model without each feature group in turn, to find which groups are worth collecting.

    `loss_increase` is the increase in validation log loss without the group, and may be negative. Features are
    masked by scaling them to 0, so all seven models are trained in the same passes over the data.
    """
    datasets = ModellingSets.build(spark, data_dir)
    source_columns = [
        *NUMERIC_FEATURES,
        *(column for column, _ in datasets.space.indicators),
    ]
    feature_masks = [
        np.array([column not in group for column in source_columns])
        for group in FEATURE_GROUPS.values()
    ]
    with training_set(datasets.train, datasets.space) as training:
        base_scaling = training.scaling
        scalings = {
            i: replace(base_scaling, scales=base_scaling.scales * mask)
            for i, mask in enumerate(feature_masks)
        }
        variants = Cohorts("variant", dict.fromkeys(scalings, training.cohorts.span(0)))
        models = fit_logistic(
            replace(training, cohorts=variants, scalings=scalings), [Recipe(c)]
        )

    train_metrics = [
        (i, name, feature_masks[i].sum(), models.fits[i][0].log_loss)
        for i, name in enumerate(FEATURE_GROUPS)
    ]
    report = create_local_dataframe(
        spark,
        train_metrics,
        "variant int, left_out string, feature_count int, train_log_loss double",
    )
    validation_df = datasets.validation.withColumn(
        "variant", F.explode(F.lit(list(scalings)))
    )
    forecasts = materialize(
        models.forecast(validation_df, [*SCORING_COLUMNS, "variant"]),
        "ablation-forecasts",
    )
    log_loss = F.avg(-F.log(F.get(F.array(*CLASS_PROBA_COLUMNS), "label"))).alias(
        "validation_log_loss"
    )
    baseline_loss = F.max(
        F.when(F.col("left_out") == NO_ABLATION, F.col("validation_log_loss"))
    ).over(Window.partitionBy())
    return (
        report.join(forecasts.groupBy("variant").agg(log_loss), "variant", "left")
        .withColumn("loss_increase", F.col("validation_log_loss") - baseline_loss)
        .join(
            score(place(forecasts, ["variant"]), ["variant"]).select(
                "variant", "score"
            ),
            "variant",
            "left",
        )
        .drop("variant")
    )
