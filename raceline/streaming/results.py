"""Streaming jobs over race results: qualifying laps, classification, season scores and podium forecasts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raceline.functions.cells import position
from raceline.functions.labels import TRAIN, podium_label
from raceline.learning.classifiers import PodiumModel
from raceline.learning.evaluation import PLACING_COLUMNS, place
from raceline.operators.keyed import join_isolated, last_per_key, aggregate_per_key
from raceline.operators.ordered import Ordering
from raceline.operators.podium import COUNT_COLUMNS, class_counts, with_precision
from raceline.plans.features.encoding import ModellingSets, with_split_and_label
from raceline.plans.features.entries import (
    ENTRY_KEY,
    LAP_TIME_COLUMNS,
    get_first_timed_qualifying,
    with_lap_times,
)
from raceline.plans.features.fills import RACE_ORDER, impute_positions
from raceline.plans.features.table import feature_rows
from raceline.plans.ingest.calendar import SEASON_KEY, get_last_completed_rounds
from raceline.plans.models.serving import fit_serving_model
from raceline.plans.scoring.scores import (
    CANDIDATE_RACE_KEY,
    assign_podium_places,
    aggregate_season_scores,
    join_actual_class,
)
from raceline.sources.storage import (
    is_committed,
    materialize,
    resolve_output_dir,
    store,
)
from raceline.sources.tables import Tables
from raceline.sources.versioned import build_range_filter
from raceline.streaming.runner import (
    stage_and_stream,
    read_table_stream,
    recompute_groups,
)

RESULTS_QUALIFYING_SCHEMA = (
    "result_id bigint, race_id bigint, driver_id bigint, constructor_id bigint, grid int, qualify_id bigint, "
    "q1_ms double, q2_ms double, q3_ms double"
)
CLASSIFICATION_SCHEMA = (
    "result_id bigint, race_id bigint, final_position int, filled boolean, label int"
)
SEASON_SCORE_SCHEMA = "candidate_id bigint, series_id bigint, season int, scored_races bigint, last_round int, score double"
PODIUM_SCHEMA = (
    "result_id bigint, race_id bigint, driver_id bigint, actual int, predicted int, proba_0 double, proba_1 double, "
    "proba_2 double, proba_3 double"
)


def stream_results_with_qualifying(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Left-join the results stream to the qualifying laps stream, regardless of which side arrives first.

    A result is written immediately and updated when its laps arrive. Spark's built-in stream-stream outer join cannot
    do this: it would buffer the result until the watermark passed, and then miss any later laps.
    """
    tables = Tables(spark, data_dir)
    job_dir = f"{resolve_output_dir(spark, output_dir)}/results_with_qualifying"
    results_df = read_table_stream(tables, "race_results", job_dir).select(
        "result_id", *ENTRY_KEY, "grid"
    )
    union_df = results_df.unionByName(
        with_lap_times(read_table_stream(tables, "qualifying", job_dir)),
        allowMissingColumns=True,
    )

    def join_qualifying(df: DataFrame) -> DataFrame:
        laps_df = get_first_timed_qualifying(df.where(F.isnull("result_id")))
        return (
            df.where(F.isnull("qualify_id"))
            .drop("qualify_id", *LAP_TIME_COLUMNS)
            .join(laps_df, ENTRY_KEY, "left")
        )

    return recompute_groups(
        union_df,
        ENTRY_KEY,
        join_qualifying,
        RESULTS_QUALIFYING_SCHEMA,
        ["result_id"],
        job_dir,
    )


def stream_race_classification(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Update each race's imputed finishing positions and podium labels as results arrive, including late ones."""
    job_dir = f"{resolve_output_dir(spark, output_dir)}/race_classification"
    results_df = read_table_stream(Tables(spark, data_dir), "race_results", job_dir)
    positions_df = results_df.select(
        *RACE_ORDER, position(F.col("finish")).alias("raw_position")
    )

    def impute_and_label(df: DataFrame) -> DataFrame:
        imputed_df = impute_positions(
            df, Ordering.balanced(df, RACE_ORDER), within=["race_id"]
        )
        return imputed_df.withColumns(
            {
                "filled": F.isnull("raw_position"),
                "label": podium_label(F.col("final_position")),
            }
        )

    return recompute_groups(
        positions_df,
        ["race_id"],
        impute_and_label,
        CLASSIFICATION_SCHEMA,
        ["result_id"],
        job_dir,
    )


def tally_results(places: DataFrame, races: DataFrame, results: DataFrame) -> DataFrame:
    """Aggregate a batch of results into partial class counts per candidate and race, plus each season's last round."""
    labeled_df = join_actual_class(
        places.where(build_range_filter(results, "result_id")), results
    )
    counts_df = labeled_df.groupBy(*CANDIDATE_RACE_KEY, *SEASON_KEY).agg(
        *class_counts()
    )
    last_rounds_df = get_last_completed_rounds(
        races.where(build_range_filter(results, "race_id")), results
    )
    return counts_df.unionByName(last_rounds_df, allowMissingColumns=True)


def stream_season_scores(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Update each candidate's season score as results arrive. A late result revises its race's precision.

    The first run assigns all predicted places and writes them sorted by result ID, so each batch reads only the ID
    range it needs. Batches are logged as per-race counts and the last round per season, and only the affected series
    are rescored.
    """
    tables = Tables(spark, data_dir)
    job_dir = f"{resolve_output_dir(spark, output_dir)}/season_scores"
    race_keys = [*CANDIDATE_RACE_KEY, *SEASON_KEY]
    if not is_committed(spark, f"{job_dir}/places"):
        predictions_df = assign_podium_places(tables.forecasts).join(
            tables.races, "race_id"
        )
        materialized_df = materialize(
            predictions_df.select(*race_keys, "result_id", "predicted"), "places"
        )
        store(materialized_df.orderBy("result_id"), f"{job_dir}/places")
    places_df = spark.read.parquet(f"{job_dir}/places")

    def recompute_scores(partials_df: DataFrame) -> DataFrame:
        counts_df = (
            partials_df.where(F.isnull("last_round"))
            .groupBy(*race_keys)
            .agg(*(F.sum(c).alias(c) for c in COUNT_COLUMNS))
        )
        last_rounds_df = aggregate_per_key(
            partials_df, SEASON_KEY, F.max("last_round").alias("last_round")
        )
        return aggregate_season_scores(with_precision(counts_df), last_rounds_df)

    results_df = read_table_stream(tables, "race_results", job_dir).select(
        "result_id", "race_id", "finish"
    )
    keys = ["candidate_id", *SEASON_KEY]
    pre_aggregate = partial(tally_results, places_df, tables.races)
    return recompute_groups(
        results_df,
        SEASON_KEY,
        recompute_scores,
        SEASON_SCORE_SCHEMA,
        keys,
        job_dir,
        pre_aggregate,
    )


def stream_podium_forecast(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Score incoming entries with a saved classifier and update each race's predicted podium.

    The first run fits and saves a model on the training seasons, and subsequent runs reuse it. Each run stages the
    entries from later seasons that are new, or whose features changed because laps, weather or a neighbouring row used
    for imputation arrived late. Only the latest `revision` of each entry is used.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir)}/podium_forecast"
    features_df = feature_rows(Tables(spark, data_dir))
    staging_dir = f"{job_dir}/inbox"
    entries_df = with_split_and_label(features_df).where(F.col("split") != TRAIN)
    revision = 0
    entries_df = entries_df.withColumn(
        "digest", F.xxhash64(F.to_json(F.struct(*entries_df.columns)))
    )
    if is_committed(spark, staging_dir):
        staged_df = spark.read.parquet(staging_dir).select(
            "result_id", "digest", "revision"
        )
        latest_df = last_per_key(staged_df, ["result_id"], ["revision"])
        entries_df = materialize(
            join_isolated(entries_df, latest_df, ["result_id", "digest"], "left_anti"),
            "new-entries",
        )
        revision = (staged_df.agg(F.max("revision")).first()[0] or 0) + 1
    else:
        datasets = ModellingSets.encode(features_df)
        fit_serving_model(datasets, datasets.train).save(f"{job_dir}/model")

    def assign_latest_places(df: DataFrame) -> DataFrame:
        return place(last_per_key(df, ["result_id"], ["revision"]))

    stream = stage_and_stream(
        entries_df.withColumn("revision", F.lit(revision)), staging_dir
    )
    forecasts_df = PodiumModel.load(f"{job_dir}/model").forecast(
        stream, [*PLACING_COLUMNS, "revision"]
    )
    return recompute_groups(
        forecasts_df,
        ["race_id"],
        assign_latest_places,
        PODIUM_SCHEMA,
        ["result_id"],
        job_dir,
    )
