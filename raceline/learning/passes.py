"""Aggregate training data for many models in a single pass: tasks compute partial sums and Spark merges them."""

import gc
import math
import pickle
import sys
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from raceline.operators.podium import CLASS_PROBA_COLUMNS

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of upstream tasks whose partial sums are merged by one task.
FAN_IN = 64
# Partial sums with at most this many elements in total are collected to the driver without a final shuffle.
MAX_COLLECTED_CELLS = 8_000_000
# Target rows per block for tree learners, large enough to amortize the cost of setting up a histogram.
BLOCK_ROWS = 50_000

ModelSums = Iterable[tuple[int, np.ndarray]]

# Above the number of objects that a pass creates, but below the number created by importing the numeric libraries.
_GC_FREEZE_THRESHOLD = 30_000
_PARTIAL_SUM_SCHEMA = (
    StructType().add("task", "integer").add("model", "integer").add("value", "binary")
)


def run_aggregation_pass(
    data: DataFrame | RDD,
    num_tasks: int,
    num_models: int,
    measure: Callable[[Any], ModelSums],
    conclude: Callable[[int, np.ndarray], Any] | None = None,
    cells: float = math.inf,
) -> dict[int, Any]:
    """Sum the arrays that `measure` returns for each batch, and return the total for each model.

    At most `num_tasks` tasks read the data. Partial sums are merged by tree aggregation, so neither task memory nor
    the result grows with the row count. If given, `conclude` finalizes each model's total in the task that performs
    the last merge. `cells` is an optional upper bound on the number of elements in one array.

    If `data` is an RDD from `to_block_rdd`, `measure` receives its blocks and partial sums are merged in one step.
    """
    if isinstance(data, RDD):
        sums_rdd = data.coalesce(num_tasks).mapPartitions(
            partial(_aggregate_blocks, measure)
        )
        if conclude or num_tasks * num_models * cells > MAX_COLLECTED_CELLS:
            sums_rdd = sums_rdd.reduceByKey(np.add, min(num_models, num_tasks))
        return dict(
            _sum_by_model(
                sums_rdd.map(
                    lambda pair: (pair[0], conclude(*pair)) if conclude else pair
                ).collect()
            )
        )
    sums_df = data.coalesce(num_tasks).mapInArrow(
        partial(_aggregate_batches, measure), _PARTIAL_SUM_SCHEMA
    )
    while num_tasks > FAN_IN:
        num_tasks = math.ceil(num_tasks / FAN_IN)
        sums_df = sums_df.repartitionById(num_tasks, "task").mapInArrow(
            _merge, _PARTIAL_SUM_SCHEMA
        )
    if conclude or num_tasks * num_models * cells > MAX_COLLECTED_CELLS:
        by_model_df = sums_df.repartitionById(
            min(num_models, data.sparkSession.sparkContext.defaultParallelism), "model"
        )
        sums_df = by_model_df.mapInArrow(
            partial(_merge_and_finalize, conclude) if conclude else _merge,
            _PARTIAL_SUM_SCHEMA,
        )
    return dict(_sum_by_model(_deserialize_results(sums_df.toArrow().to_batches())))


def to_block_rdd(
    df: DataFrame, build_blocks: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple]]
) -> RDD:
    """Convert each partition to blocks (tuples of arrays) with `build_blocks`, for iterative learners.

    Cached blocks reach Python without conversion, whereas a DataFrame is copied into new Arrow batches on every pass.
    """

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"block": [zlib.compress(pickle.dumps(block), 1)]})
            for block in build_blocks(batches)
        )

    return df.mapInArrow(serialize_blocks, "block binary").rdd.map(
        lambda row: pickle.loads(zlib.decompress(row.block))
    )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int = BLOCK_ROWS
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches into batches of at least `min_rows` rows. The last one may be smaller."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= min_rows:
            yield pa.concat_batches(buffer) if len(buffer) > 1 else batch
            buffer = []
    if any(map(len, buffer)):
        yield pa.concat_batches(buffer)


def to_feature_matrix(
    batch: pa.RecordBatch | pa.Table, columns: Sequence[str]
) -> np.ndarray:
    """Stack the given columns into a float matrix, converting nulls to NaN."""
    return np.column_stack(
        [batch[name].to_numpy(zero_copy_only=False) for name in columns]
    ).astype(float)


def prediction_schema(df: DataFrame) -> str:
    """Return the DDL schema of `build_prediction_batch` output, which passes through the `kept` struct of `df`."""
    return ", ".join(
        [
            df.select("kept").schema.toDDL(),
            "model_no int",
            *(f"{c} double" for c in CLASS_PROBA_COLUMNS),
        ]
    )


def build_prediction_batch(
    passthrough: pa.Array, model_no: int, probabilities: np.ndarray
) -> pa.RecordBatch:
    """Build a batch of one model's predictions from a probability matrix with one row per class."""
    base_columns = {
        "kept": passthrough,
        "model_no": np.full(len(passthrough), model_no, np.int32),
    }
    return pa.record_batch(
        base_columns | dict(zip(CLASS_PROBA_COLUMNS, probabilities, strict=True))
    )


def _aggregate_blocks(measure: Callable, blocks: Iterator) -> ModelSums:
    _freeze_gc()
    return _sum_by_model(
        partial_sum for block in blocks for partial_sum in measure(block)
    )


def _freeze_gc() -> None:
    """Exclude long-lived objects from garbage collection.

    Workers run GC after every task, and scanning the imported libraries takes longer than a short pass.
    """
    if len(gc.get_objects()) > _GC_FREEZE_THRESHOLD:
        gc.collect()
        gc.freeze()


def _aggregate_batches(
    measure: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return _serialize_results(
        _sum_by_model(
            partial_sum
            for batch in batches
            if len(batch)
            for partial_sum in measure(batch)
        )
    )


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _serialize_results(_sum_by_model(_deserialize_results(batches)))


def _merge_and_finalize(
    conclude: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return _serialize_results(
        (model, conclude(model, total))
        for model, total in _sum_by_model(_deserialize_results(batches))
    )


def _sum_by_model(partial_sums: ModelSums) -> ModelSums:
    totals: dict[int, np.ndarray] = {}
    for model, sums in partial_sums:
        totals[model] = totals[model] + sums if model in totals else sums
    return totals.items()


def _serialize_results(results: Iterable[tuple[int, Any]]) -> Iterator[pa.RecordBatch]:
    partition_id = np.int32([TaskContext.get().partitionId()])
    for model, value in results:
        yield pa.record_batch(
            {
                "task": partition_id,
                "model": np.int32([model]),
                "value": [pickle.dumps(value)],
            }
        )


def _deserialize_results(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Any]]:
    for batch in batches:
        for model, value in zip(batch["model"], batch["value"], strict=True):
            yield model.as_py(), pickle.loads(value.as_buffer())
