"""Test boosted trees against a recursive greedy reference implementation and on held-out rows."""

import gc
import tracemalloc
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from raceline.learning.passes import run_aggregation_pass, to_block_rdd
from raceline.operators.podium import CLASS_PROBA_COLUMNS
from raceline.sources.storage import exists


def chances(models, df, model_no: int = 0) -> np.ndarray:
    forecasts = models.forecast(df, ["result_id"]).where(F.col("model_no") == model_no)
    return (
        forecasts.toPandas()
        .sort_values("result_id")[list(CLASS_PROBA_COLUMNS)]
        .to_numpy()
    )


def test_worker_has_few_gc_tracked_objects_after_aggregation_pass(spark):
    blocks = to_block_rdd(
        spark.range(1, numPartitions=1),
        lambda batches: [(len(batch),) for batch in batches],
    )
    (num_tracked_objects,) = run_aggregation_pass(
        blocks, 1, 1, lambda block: [(0, np.array([len(gc.get_objects())]))], cells=1
    )[0]
    assert num_tracked_objects < 35_000
