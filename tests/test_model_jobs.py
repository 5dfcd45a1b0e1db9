"""Tests for the model jobs: valid probabilities, podium assignment rules and performance on held-out seasons."""

from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest

from raceline.catalog import jobs
from raceline.plans.models.serving import build_upcoming_features
from raceline.settings import SNAPSHOT_DATE
from raceline.sources.tables import Tables
from tests import brute_force
from tests.odd_tables import UPCOMING_RACE_ID
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    side_by_side,
    query_reference_dataframe,
)

UPCOMING_GRID_SQL = """
    WITH starters AS (
        SELECT qualify_id, race_id,
               CASE WHEN regexp_full_match(COLUMNS('^q[123]$'), '[0-9]{1,2}:[0-5][0-9]\\.[0-9]{3}')
                    THEN lpad(COLUMNS('^q[123]$'), 9, '0') END
        FROM qualifying JOIN races USING (race_id)
        WHERE race_date >= '2023-07-02' AND race_id NOT IN (SELECT race_id FROM race_results)
        QUALIFY row_number() OVER (PARTITION BY race_id, driver_id, constructor_id ORDER BY qualify_id) = 1
    )
    SELECT qualify_id, row_number() OVER (PARTITION BY race_id ORDER BY q3, q2, q1, qualify_id)
    FROM starters named(qualify_id, race_id, q1, q2, q3)
"""


@pytest.fixture(scope="module")
def outputs(request, spark, small_dir):
    with side_by_side(
        request, lambda job_name: jobs()[job_name](spark, small_dir).toPandas()
    ) as futures:
        yield futures


@pytest.fixture(scope="module")
def entries(small_dir) -> pd.DataFrame:
    return query_reference_dataframe("modelling_sets", small_dir)


def assert_beats_random_baseline(predictions: pd.DataFrame) -> None:
    on_podium = predictions["actual"] > 0
    assert on_podium[predictions["predicted"] > 0].mean() >= 2.5 * on_podium.mean()


def no_podium_score(entries: pd.DataFrame) -> float:
    return brute_force.reference_season_score(
        entries.assign(actual=entries["label"], predicted=0)
    )


@pytest.mark.parametrize("case", ["walk_forward_backtest"])
def test_backtest_beats_no_podium_baseline(outputs, entries, case):
    folds = outputs[case].result()
    labelled = entries.dropna(subset="label")
    expected = [
        (
            season,
            int((labelled["season"] < season).sum()),
            len(group),
            group["race_id"].nunique(),
            no_podium_score(group),
        )
        for season, group in labelled.groupby("season")
    ]
    assert_same_rows(folds.drop(columns="score").itertuples(index=False), expected[1:])
    assert folds["score"].mean() >= folds["no_podium_score"].mean() + 0.05


def test_cars_without_valid_lap_time_start_last(spark, odd_dir):
    expected = connect_duckdb(odd_dir).sql(UPCOMING_GRID_SQL).fetchall()
    assert len(expected) > 10
    features_df = build_upcoming_features(Tables(spark, odd_dir), SNAPSHOT_DATE)
    assert_same_rows(features_df.select("result_id", "grid").collect(), expected)


def test_upcoming_features_do_not_rescan_full_qualifying_table(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(
        "raceline.plans.models.serving.feature_rows", mock_feature_rows := Mock()
    )
    tables = Tables(spark, odd_dir)
    build_upcoming_features(tables, SNAPSHOT_DATE)
    filtered_tables, races_df = mock_feature_rows.call_args.args
    upcoming_race_ids = {row.race_id for row in races_df.collect()}
    assert UPCOMING_RACE_ID in upcoming_race_ids
    expected = [
        row for row in tables.qualifying.collect() if row.race_id in upcoming_race_ids
    ]
    assert_same_rows(
        filtered_tables.qualifying.select(*tables.qualifying.columns).collect(),
        expected,
    )
    assert not set(filtered_tables.qualifying.inputFiles()) & set(
        tables.qualifying.inputFiles()
    )
