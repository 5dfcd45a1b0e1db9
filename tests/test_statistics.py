"""Check correlations, feature groups, sketches and bootstrap intervals against pandas and exact results."""

import random
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from raceline.operators import components
from raceline.operators.bootstrap import bootstrap_mean
from raceline.operators.components import connected_components, to_undirected_edges
from raceline.operators.quantiles import exact_quantiles
from raceline.plans.insights.profiles import (
    approx_distinct_entrants,
    approx_feature_quantiles,
)
from raceline.plans.scoring.diagnostics import score_bootstrap_interval
from raceline.session import create_local_dataframe
from raceline.sources.storage import materialize
from tests.support import assert_same_rows, configured, query_reference_dataframe

CATEGORICAL_COLUMNS = ["constructor_name", "race_name", "weather_desc"]
NON_FEATURE_COLUMNS = [
    "result_id",
    "race_id",
    "driver_id",
    "constructor_id",
    "series_id",
    "driver_code",
]


def build_one_hot_features(data_dir: str) -> pd.DataFrame:
    features = query_reference_dataframe("race_feature_table", data_dir).drop(
        columns=NON_FEATURE_COLUMNS
    )
    return pd.get_dummies(features, columns=CATEGORICAL_COLUMNS).astype(float)


def compute_pairwise_correlations(features: pd.DataFrame) -> list[tuple]:
    non_null = features.notna().astype(int)
    pair_counts = non_null.T @ non_null
    corr = features.corr()
    return [
        (
            a,
            b,
            int(pair_counts.at[a, b]),
            None if np.isnan(corr.at[a, b]) else float(corr.at[a, b]),
        )
        for a, b in combinations(sorted(features.columns), 2)
    ]


def reference_connected_components(nodes: list, edges: list[tuple]) -> dict:
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def test_connected_components_handles_long_chains(spark):
    chain = random.Random(4).sample(range(24), 24)
    edges = [*zip(chain, chain[1:], strict=False), (30, 31), (31, 32), (32, 30)]
    edges_df = create_local_dataframe(
        spark, edges + [edge[::-1] for edge in edges], "node int, neighbour int"
    )
    expected = [
        (node, min(component))
        for node, component in reference_connected_components(
            [*chain, 30, 31, 32], edges
        ).items()
    ]
    assert_same_rows(connected_components(edges_df).collect(), expected)


def test_connected_components_iterations_are_logarithmic_in_chain_length(
    spark, monkeypatch
):
    materialize_calls = []
    monkeypatch.setattr(
        components,
        "materialize",
        lambda df, name: materialize_calls.append(name) or materialize(df, name),
    )
    chain = random.Random(5).sample(range(2_000), 2_000)
    edges_df = create_local_dataframe(
        spark, zip(chain, chain[1:], strict=False), "one int, other int"
    )
    assert (
        connected_components(to_undirected_edges(edges_df, "one", "other"))
        .where("component = 0")
        .count()
        == 2_000
    )
    assert len(materialize_calls) <= 22


def test_exact_quantiles_returns_distinct_values_at_quantile_ranks(spark):
    df = spark.range(1, 1_001).selectExpr(
        "id * id AS square", "if(id > 900, id, 7) AS tied", "int(NULL) AS unknown"
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        quantiles = exact_quantiles(df, df.columns, 4)
    assert quantiles == {"square": [250**2, 500**2, 750**2], "tied": [7], "unknown": []}


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, medium_dir):
    features_by_season = dict(
        list(
            query_reference_dataframe("race_feature_table", medium_dir).groupby(
                "season"
            )
        )
    )
    estimates = approx_feature_quantiles(spark, medium_dir).collect()
    assert len(estimates) == len(features_by_season) * 10 * 7
    for season, feature, percentile, count, estimate in estimates:
        values = features_by_season[season][feature].dropna()
        assert count == len(values)
        assert (values == estimate).any()
        assert (values < estimate).sum() <= (percentile + 0.5) / 100 * count + 1
        assert (values <= estimate).sum() >= (percentile - 0.5) / 100 * count - 1


def test_approx_distinct_counts_are_within_five_percent(spark, medium_dir):
    entries = query_reference_dataframe("race_feature_table", medium_dir)
    estimates = approx_distinct_entrants(spark, medium_dir).collect()
    assert (
        len(estimates)
        == entries.groupby(["constructor_id", "season"]).ngroups
        + entries["constructor_id"].nunique()
    )
    for constructor_id, season, count, driver_count, race_count in estimates:
        group = entries[
            (entries["constructor_id"] == constructor_id)
            & (season is None or entries["season"] == season)
        ]
        assert count == len(group)
        assert driver_count == pytest.approx(
            group["driver_id"].nunique(), rel=0.05, abs=2
        )
        assert race_count == pytest.approx(group["race_id"].nunique(), rel=0.05, abs=2)


def test_bootstrap_intervals_do_not_assume_normality(spark):
    groups = {"constant": [0.8] * 50, "single": [0.3], "lopsided": [0.0] * 99 + [1.0]}
    df = create_local_dataframe(
        spark,
        [(name, v) for name, values in groups.items() for v in values],
        "name string, v double",
    )
    intervals = {row["name"]: row for row in bootstrap_mean(df, "name", "v").collect()}
    assert intervals["constant"][1:] == pytest.approx((50, 0.8, 0, 0.8, 0.8))
    assert intervals["single"][1:] == pytest.approx((1, 0.3, 0, 0.3, 0.3))
    assert (intervals["lopsided"].low, intervals["lopsided"].high) == (
        0,
        pytest.approx(0.03, abs=0.011),
    )
    assert_same_rows(
        bootstrap_mean(df.repartition(3), "name", "v").collect(), intervals.values()
    )


def test_bootstrap_interval_matches_normal_approximation_for_large_samples(
    spark, medium_dir
):
    precisions = query_reference_dataframe(
        "race_weighted_precision", medium_dir
    ).groupby("candidate_id")["weighted_precision"]
    intervals = score_bootstrap_interval(spark, medium_dir).collect()
    assert len(intervals) == precisions.ngroups
    for candidate_id, race_count, mean, std_error, low, high in intervals:
        group = precisions.get_group(candidate_id)
        assert (race_count, mean, std_error) == pytest.approx(
            (len(group), group.mean(), group.std(ddof=0) / len(group) ** 0.5)
        )
        assert (low, high) == pytest.approx(
            (mean - 1.96 * std_error, mean + 1.96 * std_error), abs=0.5 * std_error
        )
