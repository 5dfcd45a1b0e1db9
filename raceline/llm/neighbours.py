"""Exact top-k inner product search, indexing each vector by its nearest pivot and its distance from that pivot.

Each pivot's vectors are partitioned into shards of bounded size and sorted by distance, forming annuli. A query first
searches one shard of its own pivot, and the k-th score found becomes a lower bound. It then searches only the pivots,
and the annuli within them, whose triangle-inequality upper bound reaches that score. How well the vectors cluster
affects how much is pruned, but never the result.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from raceline.llm import annuli
from raceline.llm.annuli import (
    NO_SCORE,
    Annuli,
    as_matrix,
    pairwise_distances,
    squared_norms,
)
from raceline.llm.frames import materialize, limit_arrow_batch_size, workspace
from raceline.operators.keyed import aggregate_per_key

QUANTIZATION_SCALE = 1024
MAX_PIVOTS = 1024
# Number of training vectors per pivot, sampled by hash.
SAMPLE_PER_PIVOT = 16
KMEANS_ITERATIONS = 5
# Approximate maximum number of vector components per shard.
SHARD_VALUES = 1 << 19
# Below this squared norm, no inner product of two vectors overflows 64 bits.
MAX_SQUARED_NORM = 2.0**62


def quantize(embeddings: DataFrame, scale: int = QUANTIZATION_SCALE) -> DataFrame:
    """Return each `vec_id` with its `embedding` as the integer `vector` floor(scale * x), so that scores are exact.

    Rows are dropped if the id or the vector is null, a component is null or not finite, or the norm is so large that
    scores would overflow 64 bits. Other columns are ignored.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    # A null component makes the sum null, and NaN compares greater than every number.
    is_valid = (
        F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x) < MAX_SQUARED_NORM
    )
    valid_rows = embeddings.where(F.col("vec_id").isNotNull() & is_valid)
    return valid_rows.select(
        F.col("vec_id").cast("long"),
        F.transform(scaled, lambda x: F.floor(x)).alias("vector"),
    )


@dataclass(frozen=True)
class PivotIndex:
    """An index of materialized `shards`, with a `directory` row for each non-empty pivot."""

    pivots: np.ndarray
    directory: pa.Table
    shards: DataFrame

    @classmethod
    def build(cls, vectors: DataFrame) -> "PivotIndex":
        """Index the (`vec_id`, `vector`) rows returned by `quantize`. Shorter vectors are treated as zero-padded."""
        vectors = vectors.select("vec_id", "vector")
        limit_arrow_batch_size(vectors.sparkSession)
        count, width = vectors.select(
            F.count("*"), F.greatest(F.max(F.size("vector")), F.lit(1))
        ).first()
        pivots = _fit_pivots(
            vectors, min(MAX_PIVOTS, math.ceil(math.sqrt(count) / 4)), width
        )
        with workspace(vectors.sparkSession, "pivot-index") as checkpoint:
            schema = "vec_id long, vector array<long>, pivot int, distance double, square double"
            assigned_vectors = checkpoint(
                vectors.mapInArrow(partial(_assign_nearest_pivot, pivots), schema),
                "keyed",
            )
            directory = aggregate_per_key(
                assigned_vectors,
                ["pivot"],
                F.min("distance").alias("inner"),
                F.max("distance").alias("outer"),
                F.max("square").alias("squares"),
                F.ceil(F.count("*") * width / SHARD_VALUES).cast("int").alias("lanes"),
            ).toArrow()
            # Salt by the row's position in the checkpoint, so even identical rows spread evenly across shards.
            salt = F.xxhash64("_metadata.file_name", "_metadata.row_index")
            grouped_by_shard = (
                assigned_vectors.withColumn("place", salt)
                .join(
                    F.broadcast(
                        vectors.sparkSession.createDataFrame(
                            directory.select(["pivot", "lanes"])
                        )
                    ),
                    "pivot",
                )
                .groupBy("pivot", F.pmod("place", "lanes").cast("int").alias("lane"))
            )
            shards = grouped_by_shard.agg(
                F.sort_array(
                    F.collect_list(F.struct("distance", "vec_id", "vector"))
                ).alias("members")
            )
            return cls(pivots, directory, materialize(shards, "pivot-shards"))

    def search(self, queries: DataFrame, k: int = 10) -> DataFrame:
        """For each query (`vec_id`, `vector`), find the top `k` indexed rows by inner product, excluding its own id.

        Returns `query_id`, a 1-based `rank`, `vec_id` and `score`, with fewer rows if there are fewer candidates and
        none if the index or the queries are empty. Ties go to the smaller id. Duplicate indexed rows count separately,
        while duplicate queries count once. Different query vectors with the same id are ranked separately.
        """
        if k < 1:
            raise ValueError("k must be positive")
        hashed_queries = queries.select(
            F.col("vec_id").alias("query_id"),
            F.xxhash64("vector").alias("tag"),
            "vector",
        )
        unique_queries = materialize(
            hashed_queries.where(F.lit(len(self.directory) > 0)).distinct(), "queries"
        )
        query_key = ["query_id", "tag"]

        initial_hits = self._visit(
            unique_queries.withColumn("floor", F.lit(NO_SCORE)), k, home_only=True
        )
        lower_bounds = initial_hits.groupBy(query_key).agg(
            F.when(F.count("*") == k, F.min("score")).alias("floor")
        )
        bounded_queries = unique_queries.join(
            lower_bounds, query_key, "left"
        ).withColumn("floor", F.coalesce("floor", F.lit(NO_SCORE)))
        rank = F.row_number().over(
            Window.partitionBy(query_key).orderBy(F.desc("score"), "vec_id")
        )
        ranked = self._visit(bounded_queries, k, home_only=False).select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        )
        return ranked.where(F.col("rank") <= k)

    def _visit(self, queries: DataFrame, k: int, home_only: bool) -> DataFrame:
        pivot_ids, inner_radii, outer_radii, max_squared_norms, shard_counts = (
            column.to_numpy() for column in self.directory.columns
        )
        pivot_bounds = Annuli(
            self.pivots[pivot_ids], inner_radii, outer_radii, max_squared_norms
        )
        routes = queries.mapInArrow(
            partial(annuli.route, pivot_bounds, pivot_ids, shard_counts, home_only),
            annuli.ROUTES_SCHEMA,
        )
        shard_routes = routes.withColumn(
            "lane", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
        )
        shards_with_queries = shard_routes.join(self.shards, ["pivot", "lane"]).select(
            "pivot", "queries", "members"
        )
        return shards_with_queries.mapInArrow(
            partial(annuli.search_shards, self.pivots, k), annuli.HITS_SCHEMA
        )


def _fit_pivots(vectors: DataFrame, count: int, width: int) -> np.ndarray:
    """Fit the pivots with a few k-means iterations over a bounded sample."""
    sample_table = (
        vectors.orderBy(F.xxhash64("vec_id", "vector"))
        .limit(count * SAMPLE_PER_PIVOT)
        .toArrow()
    )
    sample = as_matrix(sample_table["vector"].combine_chunks(), width).astype(float)
    pivots = sample[:count].copy()
    for _ in range(KMEANS_ITERATIONS if count else 0):
        nearest = pairwise_distances(sample, pivots).argmin(axis=1)
        for pivot in np.unique(nearest):
            pivots[pivot] = sample[nearest == pivot].mean(axis=0)
    return pivots


def _assign_nearest_pivot(
    pivots: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = as_matrix(batch["vector"], pivots.shape[1])
        nearest = pairwise_distances(vectors, pivots).argmin(axis=1).astype(np.int32)
        distance = np.linalg.norm(vectors - pivots[nearest], axis=1)
        index_columns = {
            "pivot": nearest,
            "distance": distance,
            "square": squared_norms(vectors),
        }
        yield pa.record_batch(
            {"vec_id": batch["vec_id"], "vector": batch["vector"]} | index_columns
        )
