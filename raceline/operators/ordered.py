"""Row numbers, running counts and forward fills over a global sort order, without a single-partition window.

The data is range-partitioned into slices of roughly equal size. Each slice is windowed in its own task, and one
summary row per slice propagates state to the next. Slice boundaries use the full sort key, which avoids skew: a
season or race that holds a third of the rows is spread over a third of the slices.
"""

import json
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from raceline.session import create_local_dataframe
from raceline.sources.storage import materialize

MIN_SLICE_ROWS = 5_000
# The sort and each window of a scan buffer a whole slice at the same time, and spill if it does not fit in memory.
MAX_SLICE_ROWS = 200_000
# Limits the number of boundaries embedded in the query plan and of summary rows that are broadcast.
MAX_SLICES = 16_384
SAMPLES_PER_SLICE = 32

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class Ordering:
    """An ascending, nulls-first sort order and its slice boundaries (`cuts`).

    Sort columns are integers or strings that together identify a row. Boundaries affect load balancing, not results.
    """

    columns: Sequence[str]
    cuts: Sequence[Sequence] = ()

    @classmethod
    def balanced(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        add_sort_keys: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> "Ordering":
        """Compute boundaries from a few sampled keys per slice, like a range partitioner, but only once.

        If some sort columns come from a join, `add_sort_keys` applies that join to the sample only.
        """
        row_count = df.count()
        num_tasks = min(
            df.sparkSession.sparkContext.defaultParallelism, row_count // MIN_SLICE_ROWS
        )
        num_slices = min(
            max(num_tasks, math.ceil(row_count / MAX_SLICE_ROWS)), MAX_SLICES
        )
        if num_slices < 2:
            return cls(columns)
        sample_df = add_sort_keys(
            df.sample(min(num_slices * SAMPLES_PER_SLICE / row_count, 1.0), seed=0)
        )
        keys = sorted(
            map(tuple, sample_df.select(*columns).collect()), key=_nulls_first_sort_key
        )
        return cls(
            columns,
            [keys[len(keys) * i // num_slices] for i in range(1, num_slices) if keys],
        )

    def label(self, df: DataFrame) -> DataFrame:
        """Add each row's slice ID (the number of boundaries at or before it) using an unrolled binary search."""
        boundaries_json = json.dumps(
            [dict(zip(self.columns, boundary, strict=True)) for boundary in self.cuts]
        )
        boundaries = F.from_json(
            F.lit(boundaries_json), ArrayType(df.select(*self.columns).schema)
        )
        df = df.withColumn(_SLICE_COLUMN, F.lit(0))
        for power in reversed(range(len(self.cuts).bit_length())):
            stride = 2**power
            boundary_reached = F.get(
                boundaries, F.col(_SLICE_COLUMN) + (stride - 1)
            ) <= F.struct(*self.columns)
            df = df.withColumn(
                _SLICE_COLUMN,
                F.col(_SLICE_COLUMN) + F.when(boundary_reached, stride).otherwise(0),
            )
        return df

    def distribute(self, sliced_df: DataFrame) -> DataFrame:
        """Repartition slice n to partition n, so that slices never collide and partitions follow the sort order."""
        return sliced_df.repartitionById(len(self.cuts) + 1, _SLICE_COLUMN)


def add_row_numbers(
    df: DataFrame, ordering: Ordering, within: Sequence[str] = ()
) -> DataFrame:
    """Add a consecutive, 1-based `row_no` that restarts for each group of the leading sort columns `within`.

    The data is shuffled once and the output is globally sorted. The input is read twice, the first time only to count
    the rows per slice, so it must be deterministic.
    """
    sliced_df = ordering.label(df)
    group_keys = [_SLICE_COLUMN, *within]
    numbered_df = ordering.distribute(sliced_df).withColumn(
        "row_no", F.row_number().over(_slice_window(ordering, within)).cast("bigint")
    )
    if not ordering.cuts:
        return numbered_df.drop(_SLICE_COLUMN)
    preceding_window = (
        Window.partitionBy(*within)
        .orderBy(_SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a group that spans a boundary has rows in earlier slices, so there is at most one offset per slice.
    offsets_df = (
        sliced_df.groupBy(*group_keys)
        .count()
        .select(*group_keys, F.sum("count").over(preceding_window).alias("_before"))
        .where(F.col("_before").isNotNull())
    )
    return numbered_df.join(F.broadcast(offsets_df), group_keys, "left").select(
        *df.columns, (F.col("row_no") + F.coalesce("_before", F.lit(0))).alias("row_no")
    )


def scan_in_order(
    df: DataFrame,
    ordering: Ordering,
    carry: Mapping[str, Column],
    count: Mapping[str, Column] | None = None,
    within: Sequence[str] = (),
) -> DataFrame:
    """Compute forward fills and running counts, restarting for each group of the leading sort columns `within`.

    For each name in `carry`, add the last non-null value at or before the row, and `<name>_gap`, the number of rows
    since that value (or since the start, if there is none). For each name in `count`, add the running count of rows
    that meet its condition. The data is shuffled once and materialized, so the result is cheap to read repeatedly.
    """
    count = count or {}
    window = _slice_window(ordering, within)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    row_number = F.col("_step")
    partial_df = materialize(
        ordering.distribute(ordering.label(df))
        .withColumns(
            {
                "_step": F.row_number().over(window).cast("bigint"),
                **{
                    name: F.last(value, ignorenulls=True).over(running_window)
                    for name, value in carry.items()
                },
                **{
                    name: F.count(F.when(condition, 1)).over(running_window)
                    for name, condition in count.items()
                },
            }
        )
        .withColumns(
            {
                "_closes_slice": F.lead(row_number)
                .over(_slice_window(ordering, ()))
                .isNull(),
                **{
                    f"{name}_gap": row_number
                    - F.max(F.when(value.isNotNull(), row_number).otherwise(0)).over(
                        running_window
                    )
                    for name, value in carry.items()
                },
            }
        ),
        "ordered-scan",
    )
    added_cols = [*carry, *(f"{name}_gap" for name in carry), *count]
    if not ordering.cuts:
        return partial_df.select(*df.columns, *added_cols)

    def add_offset(name: str) -> Column:
        return F.col(name) + F.coalesce(F.col("_earlier")[name], F.lit(0))

    # Collect the initial states once, or every consumer of the result would rescan the materialized rows for them.
    states_df = _compute_slice_initial_states(
        partial_df.where("_closes_slice"), list(carry), list(count), within
    )
    local_states_df = create_local_dataframe(
        df.sparkSession, states_df.collect(), states_df.schema
    )
    return (
        partial_df.join(F.broadcast(local_states_df), [_SLICE_COLUMN, *within], "left")
        .withColumns(
            {
                **{name: F.coalesce(name, F.col("_earlier")[name]) for name in carry},
                **{
                    f"{name}_gap": F.when(
                        F.isnull(name), add_offset(f"{name}_gap")
                    ).otherwise(F.col(f"{name}_gap"))
                    for name in carry
                },
                **{name: add_offset(name) for name in count},
            }
        )
        .select(*df.columns, *added_cols)
    )


def _nulls_first_sort_key(key: tuple) -> list[tuple]:
    return [(value is not None, value) for value in key]


def _slice_window(ordering: Ordering, within: Sequence[str]) -> WindowSpec:
    if list(ordering.columns[: len(within)]) != list(within):
        raise ValueError(
            f"{list(within)} must be the leading columns of the order {list(ordering.columns)}"
        )
    return Window.partitionBy(_SLICE_COLUMN, *within).orderBy(
        *ordering.columns[len(within) :]
    )


def _compute_slice_initial_states(
    last_rows_df: DataFrame,
    fill_cols: list[str],
    count_cols: list[str],
    within: Sequence[str],
) -> DataFrame:
    """Compute each slice's initial state from the last rows of earlier slices. Returns at most `MAX_SLICES` rows."""
    running_window = (
        Window.partitionBy(*within)
        .orderBy(_SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cumulative_rows = F.col("_steps")

    def compute_gap(name: str) -> Column:
        source_row_number = F.when(
            F.col(name).isNotNull(), cumulative_rows - F.col(f"{name}_gap")
        ).otherwise(0)
        return (cumulative_rows - F.max(source_row_number).over(running_window)).alias(
            f"{name}_gap"
        )

    state = F.struct(
        *(
            F.last(name, ignorenulls=True).over(running_window).alias(name)
            for name in fill_cols
        ),
        *(compute_gap(name) for name in fill_cols),
        *(F.sum(name).over(running_window).alias(name) for name in count_cols),
    )
    return (
        last_rows_df.withColumn(
            "_next", F.lead(_SLICE_COLUMN).over(Window.orderBy(_SLICE_COLUMN))
        )
        .withColumn("_steps", F.sum("_step").over(running_window))
        .withColumn("_earlier", state)
        .select(F.col("_next").alias(_SLICE_COLUMN), *within, "_earlier")
    )
