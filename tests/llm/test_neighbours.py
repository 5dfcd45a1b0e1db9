import math

import numpy as np
import pyarrow as pa

from raceline.llm import annuli, neighbours
from raceline.llm.annuli import NO_SCORE, search_shard
from raceline.llm.neighbours import PivotIndex, quantize
from raceline.session import create_local_dataframe
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows


def search(spark, rows, k=10):
    vectors = quantize(
        with_conflicting_columns(
            create_local_dataframe(spark, rows, "vec_id long, embedding array<double>")
        )
    )
    return (
        PivotIndex.build(vectors).search(vectors.where("vec_id % 10 = 0"), k).collect()
    )


def brute_force_knn(rows, k=10):
    vectors = [
        (vec_id, tuple(math.floor(1024 * x) for x in vector))
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(x is not None and abs(x) < 1e9 for x in vector)
    ]
    result = []
    for query_id, query in {row for row in vectors if row[0] % 10 == 0}:
        scores = sorted(
            (-math.sumprod(*zip(*zip(query, v), (0, 0))), i)
            for i, v in vectors
            if i != query_id
        )
        result += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)
        ]
    return result


def test_search_matches_brute_force_on_clusters_duplicates_and_edge_cases(
    spark, monkeypatch
):
    monkeypatch.setattr(annuli, "ANNULUS_ROWS", 8)
    monkeypatch.setattr(neighbours, "SHARD_VALUES", 300)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 4))
    points = centres[rng.integers(6, size=900)] + rng.normal(0, 0.2, (900, 4))
    points *= rng.uniform(0.5, 2, (900, 1))
    points[::3] = points[0]
    rows = list(enumerate(points.tolist(), -100))
    edge_cases = [
        None,
        [1.0, None],
        [math.nan] * 4,
        [math.inf, 0.0],
        [1e30],
        [],
        [0.0] * 4,
        [-0.0001],
        [0.1] * 5,
    ]
    edge_cases.append([0, 0, 0, 0, 1e6 + 0.001])
    rows += [(1000 + 10 * i, vector) for i, vector in enumerate(edge_cases)]
    rows += [
        rows[0],
        rows[1],
        (20, [1.0, 2.0]),
        (None, [9.0] * 4),
        (2000, [0, 0, 0, 0, 1e6 + 0.003]),
    ]
    assert_same_rows(search(spark, rows), brute_force_knn(rows))


def test_returns_all_candidates_when_fewer_than_k(spark):
    assert sorted(search(spark, [(0, [1.0]), (2, [-1.0]), (1, [-1.0])])) == [
        (0, 1, 1, -(2**20)),
        (0, 2, 2, -(2**20)),
    ]


def test_handles_empty_input(spark):
    assert search(spark, []) == []


def test_bounds_terminate_search_early():
    angles = np.linspace(0, math.pi, 20_000)
    points = np.round(1e6 * np.column_stack([np.cos(angles), np.sin(angles)])).astype(
        int
    )
    pivot = np.array([1e6, 0])
    columns = {
        "distance": np.linalg.norm(points - pivot, axis=1),
        "vec_id": range(20_000),
        "vector": points.tolist(),
    }
    query = pa.array(
        [{"query_id": 9_000, "vector": points[9_000].tolist(), "floor": NO_SCORE}]
    )
    _, scores, num_dot_products = search_shard(
        pivot, pa.record_batch(columns).to_struct_array(), query, k=3
    )
    assert (
        scores[0].tolist()
        == sorted(np.delete(points, 9_000, axis=0) @ points[9_000], reverse=True)[:3]
    )
    assert num_dot_products <= 3 * annuli.ANNULUS_ROWS
