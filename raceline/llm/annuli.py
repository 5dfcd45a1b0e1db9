"""Pivot index geometry: inner product upper bounds, query routing and top-k search over a shard's annuli."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from raceline.llm.arrays import (
    flatten_list_array,
    to_list_array,
    parent_indices,
    concat_ranges,
)

ANNULUS_ROWS = 256
QUERY_BLOCK_ROWS = 1024
NO_SCORE = np.iinfo(np.int64).min
ROUTES_SCHEMA = "pivot int, lanes int, queries array<struct<query_id long, tag long, vector array<long>, floor long>>"
HITS_SCHEMA = "query_id long, tag long, vec_id long, score long"
# Bounds are padded by this fraction of the squared norms, which far exceeds any floating-point rounding error.
_DISTANCE_TOLERANCE = 1e-6


class Annuli(NamedTuple):
    """Sets of vectors at a distance of `inner` to `outer` from a pivot, with squared norms of at most `squares`."""

    pivots: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    squares: np.ndarray

    def best_scores(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on the inner product for each (query, annulus) pair.

        Takes the tighter of two bounds for query q, vector x and pivot p. The first applies the triangle inequality,
        |q - x| >= abs(|q - p| - |x - p|), to 2 q.x = |q|^2 + |x|^2 - |q - x|^2. The second applies Cauchy-Schwarz:
        q.x = q.p + q.(x - p) <= q.p + |q| |x - p|.
        """
        query_sq_norms = squared_norms(queries)[:, None]
        pivot_distances = pairwise_distances(queries, self.pivots)
        min_distances = np.maximum(
            np.maximum(pivot_distances - self.outer, self.inner - pivot_distances), 0
        )
        bounds = np.minimum(
            (query_sq_norms + self.squares - min_distances**2) / 2,
            queries @ self.pivots.T + np.sqrt(query_sq_norms) * self.outer,
        )
        return bounds + _DISTANCE_TOLERANCE * (
            query_sq_norms + self.squares + squared_norms(self.pivots)
        )


def as_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Convert integer vectors to a matrix, zero-padding or truncating each one to `width`.

    Truncated components would only be multiplied by zero padding, so dropping them does not affect inner products.
    """
    values, offsets = flatten_list_array(vectors)
    col_indices = concat_ranges(0, np.diff(offsets))
    matrix = np.zeros((len(vectors), width), np.int64)
    in_bounds = col_indices < width
    matrix[parent_indices(offsets)[in_bounds], col_indices[in_bounds]] = values[
        in_bounds
    ]
    return matrix


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=float).sum(axis=1)


def pairwise_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from each vector to each pivot."""
    return np.sqrt(
        np.maximum(
            squared_norms(vectors)[:, None]
            - 2.0 * (vectors @ pivots.T)
            + squared_norms(pivots),
            0,
        )
    )


def route(
    cells: Annuli,
    numbers: np.ndarray,
    lanes: np.ndarray,
    home_only: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Route queries, in blocks, to each pivot whose upper bound meets their minimum score (`floor`).

    If `home_only` is set, route each query only to its nearest pivot instead.
    """
    for batch in batches:
        for start in range(0, len(batch), QUERY_BLOCK_ROWS):
            block = batch.slice(start, QUERY_BLOCK_ROWS)
            queries = as_matrix(block["vector"], cells.pivots.shape[1])
            if home_only:
                route_mask = pairwise_distances(queries, cells.pivots).argmin(axis=1)[
                    :, None
                ] == np.arange(len(numbers))
            else:
                route_mask = (
                    cells.best_scores(queries) >= block["floor"].to_numpy()[:, None]
                )
            for cell in np.flatnonzero(route_mask.any(axis=0)):
                routed_queries = block.filter(route_mask[:, cell]).to_struct_array()
                routing_columns = {
                    "pivot": np.int32([numbers[cell]]),
                    "lanes": np.int32([1 if home_only else lanes[cell]]),
                }
                yield pa.record_batch(
                    routing_columns
                    | {
                        "queries": to_list_array(
                            np.array([0, len(routed_queries)]), routed_queries
                        )
                    }
                )


def search_shards(
    pivots: np.ndarray, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each (query block, shard) pair, yield each query's top `k` hits that score at least its `floor`."""
    for batch in batches:
        for pivot, queries, members in zip(
            batch["pivot"].to_pylist(), batch["queries"], batch["members"], strict=True
        ):
            ids, scores, _ = search_shard(
                pivots[pivot], members.values, queries.values, k
            )
            rows, ranks = np.nonzero(scores != NO_SCORE)
            query_columns = {
                name: queries.values.field(name).take(rows)
                for name in ("query_id", "tag")
            }
            yield pa.record_batch(
                query_columns
                | {"vec_id": ids[rows, ranks], "score": scores[rows, ranks]}
            )


def search_shard(
    pivot: np.ndarray, members: pa.StructArray, block: pa.StructArray, k: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the IDs and scores of each query's top `k` members, and the number of inner products computed.

    `members` must be sorted by distance to the pivot. Each query scans the annuli in descending order of upper bound
    and stops at the first one whose bound is below its current k-th best score.
    """
    vectors, queries = (
        as_matrix(records.field("vector"), len(pivot)) for records in (members, block)
    )
    vec_ids = members.field("vec_id").to_numpy()
    query_ids = block.field("query_id").to_numpy()
    distances = members.field("distance").to_numpy()
    sq_norms = squared_norms(vectors)
    starts = np.arange(0, len(vectors), ANNULUS_ROWS)
    annuli = Annuli(
        pivot[None],
        distances[starts],
        np.maximum.reduceat(distances, starts),
        np.maximum.reduceat(sq_norms, starts),
    )
    bounds = annuli.best_scores(queries)
    # Floating-point matrix multiplication is much faster, and is exact as long as every partial sum is below 2^53.
    if sq_norms.max() * squared_norms(queries).max() < 2.0**104:
        vectors = vectors.astype(float)
        queries = queries.astype(float)

    best_ids = np.zeros((len(queries), k), np.int64)
    best_scores = np.full((len(queries), k), NO_SCORE)
    thresholds = block.field("floor").to_numpy().copy()
    num_products = 0
    for next_annuli in np.argsort(-bounds, axis=1).T:
        active = bounds[np.arange(len(queries)), next_annuli] >= thresholds
        if not active.any():
            break
        for annulus in np.unique(next_annuli[active]):
            rows = np.flatnonzero(active & (next_annuli == annulus))
            annulus_slice = slice(*starts[annulus] + [0, ANNULUS_ROWS])
            scores = (queries[rows] @ vectors[annulus_slice].T).astype(np.int64)
            num_products += scores.size
            scores[
                (scores < thresholds[rows, None])
                | (query_ids[rows, None] == vec_ids[annulus_slice])
            ] = NO_SCORE
            has_candidates = (scores != NO_SCORE).any(axis=1)
            rows, scores = rows[has_candidates], np.hstack(
                [best_scores[rows[has_candidates]], scores[has_candidates]]
            )
            ids = np.hstack(
                [best_ids[rows], np.tile(vec_ids[annulus_slice], (len(rows), 1))]
            )
            top_k = np.lexsort((ids, ~scores))[:, :k]
            best_ids[rows], best_scores[rows] = np.take_along_axis(
                ids, top_k, 1
            ), np.take_along_axis(scores, top_k, 1)
            thresholds[rows] = np.maximum(thresholds[rows], best_scores[rows, -1])
    return best_ids, best_scores, num_products
