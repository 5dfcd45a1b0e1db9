"""Context-tree weighting (CTW) over byte n-gram counts, using bottom-up aggregations and top-down joins.

An n-gram is a byte and the `depth` bytes before it, packed into an integer with the oldest byte most significant.
Each byte is encoded as eight binary decisions. Each decision, identified by the bits before it, has a context tree:
the root has an empty context and every level adds one preceding byte. Every node holds a Krichevsky-Trofimov (KT)
estimate, which is weighted against its children according to which would encode the training text in fewer bits.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raceline.llm.frames import CheckpointFn

_STIRLING_SHIFT = 8


def gram_log_probabilities(
    grams: DataFrame, depth: int, save: CheckpointFn
) -> DataFrame:
    """Compute the log10 probability of each n-gram's last byte, returned as `value`.

    `grams` holds distinct n-grams (`key`, training `count`). Pass n-grams unseen in training with count 0: they are
    scored without affecting any estimate.
    """
    decisions = _expand_bit_decisions(grams)
    bit_counts = [
        F.sum(F.when(F.col("bit") == bit, F.col("count")).otherwise(0))
        for bit in (0, 1)
    ]
    leaves = decisions.groupBy("node").agg(
        bit_counts[0].alias("zeros"), bit_counts[1].alias("ones")
    )
    levels = {
        depth: save(
            leaves.withColumns(
                {"log_weighted": _kt_log_probability(), "trust": F.lit(1.0)}
            ),
            f"level-{depth}",
        )
    }
    for level in reversed(range(depth)):
        levels[level] = save(
            _aggregate_parent_nodes(levels[level + 1], level), f"level-{level}"
        )

    # Top-down pass: `mixed` accumulates the probability of a 1 bit, and `rest` is the weight left for longer contexts.
    kt_estimate = (F.col("ones") + 0.5) / (F.col("zeros") + F.col("ones") + 1)
    mixture_cols = [
        (F.col("mixed") + F.col("rest") * F.col("trust") * kt_estimate).alias("mixed"),
        (F.col("rest") * (1 - F.col("trust"))).alias("rest"),
    ]
    paths = (
        levels[0]
        .withColumns({"mixed": F.lit(0.0), "rest": F.lit(1.0)})
        .select("node", *mixture_cols)
    )
    for level in range(1, depth + 1):
        children = levels[level].withColumn("parent", _ancestor_key(level - 1))
        paths = children.join(
            paths.withColumnRenamed("node", "parent"), "parent"
        ).select("node", *mixture_cols)

    bit_probability = F.when(F.col("bit") == 1, F.col("mixed")).otherwise(
        1 - F.col("mixed")
    )
    return (
        decisions.join(paths, "node")
        .groupBy("key")
        .agg(F.sum(F.log10(bit_probability)).alias("value"))
    )


def _expand_bit_decisions(grams: DataFrame) -> DataFrame:
    """Explode each n-gram into eight rows, one per bit of its last byte.

    `node` is the n-gram key with its last byte replaced by a leading 1 followed by the bits decided so far.
    """
    return grams.withColumn("decided", F.explode(F.lit(list(range(8))))).selectExpr(
        "key",
        "count",
        "(key & ~255) | shiftright((key & 255) | 256, 8 - decided) AS node",
        "shiftright(key, 7 - decided) & 1 AS bit",
    )


def _ancestor_key(level: int) -> Column:
    return F.col("node").bitwiseAND(256 ** (level + 1) - 1)


def _aggregate_parent_nodes(children: DataFrame, level: int) -> DataFrame:
    """Aggregate child nodes into their parents at `level`.

    A node's weighted probability is the mean of its KT probability and the product of its children's weighted
    probabilities.
    """
    totals = children.groupBy(_ancestor_key(level).alias("node")).agg(
        F.sum("zeros").alias("zeros"),
        F.sum("ones").alias("ones"),
        F.sum("log_weighted").alias("log_children"),
    )
    log_own = F.col("log_own")
    log_children = F.col("log_children")
    log_sum = F.greatest(log_own, log_children) + F.log1p(
        F.exp(-F.abs(log_own - log_children))
    )
    return totals.withColumn("log_own", _kt_log_probability()).select(
        "node",
        "zeros",
        "ones",
        (log_sum - math.log(2)).alias("log_weighted"),
        F.exp(log_own - log_sum).alias("trust"),
    )


def _kt_log_probability() -> Column:
    """Return the Krichevsky-Trofimov log probability of a node's bits, which is independent of their order."""
    zeros, ones = F.col("zeros"), F.col("ones")
    return (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1.0)
        - math.log(math.pi)
    )


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma with Stirling's series, shifting the argument up to get nine digits of accuracy."""
    z = x + _STIRLING_SHIFT
    correction = (1 / 12 - (1 / 360 - 1 / 1260 / (z * z)) / (z * z)) / z
    rising_factorial = math.prod(x + i for i in range(_STIRLING_SHIFT))
    return (
        (z - 0.5) * F.log(z)
        - z
        + math.log(2 * math.pi) / 2
        + correction
        - F.log(rising_factorial)
    )
