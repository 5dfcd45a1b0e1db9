"""Connected components of an undirected graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raceline.operators.keyed import aggregate_per_key
from raceline.sources.storage import materialize


def to_undirected_edges(pairs: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Expand each pair into two (`node`, `neighbour`) edges, one in each direction."""
    directions = [(src_col, dst_col), (dst_col, src_col)]
    edges = [
        F.struct(F.col(src).alias("node"), F.col(dst).alias("neighbour"))
        for src, dst in directions
    ]
    return pairs.select(F.inline(F.array(*edges)))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with the minimum node id in its `component`.

    `edges` (`node`, `neighbour`) must list every edge in both directions. In each round of label propagation, a node
    takes the minimum label among its neighbours and the node its own label points to (pointer jumping). When a node's
    label changes, the new label is also sent to the node that was its previous label (hooking). With both
    optimisations, a path graph converges in a number of rounds logarithmic in its length.
    """
    initial_label = F.least(F.col("node"), F.min("neighbour"))
    labels = aggregate_per_key(
        edges, ["node"], initial_label.alias("component"), initial_label.alias("was")
    )
    while True:
        changed_labels = labels.where(F.col("component") != F.col("was"))
        augmented_edges = (
            edges.select("node", "neighbour", F.lit(False).alias("own"))
            .union(labels.select("node", "component", F.lit(True)))
            .union(changed_labels.select("was", "component", F.lit(False)))
        )
        labels = materialize(
            augmented_edges.join(
                labels.select(F.col("node").alias("neighbour"), "component"),
                "neighbour",
            )
            .groupBy("node")
            .agg(
                F.min("component").alias("component"),
                F.min(F.when(F.col("own"), F.col("neighbour"))).alias("was"),
            ),
            "components",
        )
        if labels.where(F.col("component") != F.col("was")).isEmpty():
            return labels.drop("was")
