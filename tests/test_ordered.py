"""Check that ordered scans over range partitions match a sequential scan of all rows."""

import random

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from raceline.operators.ordered import Ordering, add_row_numbers, scan_in_order
from raceline.plans.features.fills import impute_positions_and_laps, impute_positions
from raceline.session import create_local_dataframe

SCHEMA = "team int, id int, value int"
ORDER_COLUMNS = ["team", "id"]

ROWS = st.lists(
    st.tuples(st.integers(0, 2), st.sampled_from([None, None, None, 1, 2])), max_size=40
)
PARTITION_BOUNDS_STRATEGY = st.lists(
    st.tuples(st.integers(0, 2), st.integers(0, 40)), max_size=7
).map(sorted)


def reference_forward_fill(rows: list[tuple], reset_per_team: bool) -> list[tuple]:
    """Extend each row with the last non-null value, the rows since that value, a running null count and a row number."""
    filled_rows = []
    state = (None, 0, 0, 0)
    current_team = None
    for team, row_id, value in sorted(rows):
        last_value, gap, null_count, row_no = (
            (None, 0, 0, 0) if reset_per_team and team != current_team else state
        )
        state = (
            (last_value, gap + 1, null_count + 1, row_no + 1)
            if value is None
            else (value, 0, null_count, row_no + 1)
        )
        current_team = team
        filled_rows.append((team, row_id, value, *state))
    return filled_rows


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(ROWS, PARTITION_BOUNDS_STRATEGY, st.booleans())
@example(
    [(0, 5)] + [(0, None)] * 9 + [(1, None)] * 3,
    [(0, 2), (0, 4), (0, 4), (0, 30), (1, 11)],
    False,
)
@example(
    [(0, 5)] + [(0, None)] * 9 + [(1, None)] * 3,
    [(0, 2), (0, 4), (0, 4), (0, 30), (1, 11)],
    True,
)
def test_scan_matches_sequential_reference_for_any_partition_bounds(
    spark, values, bounds, reset_per_team
):
    rows = [(team, row_id, value) for row_id, (team, value) in enumerate(values)]
    df = create_local_dataframe(spark, rows, SCHEMA)
    ordering = Ordering(ORDER_COLUMNS, bounds)
    group_columns = ["team"] if reset_per_team else []
    scanned_df = scan_in_order(
        df,
        ordering,
        {"last": F.col("value")},
        {"missing": F.isnull("value")},
        group_columns,
    )
    assert sorted(
        add_row_numbers(scanned_df, ordering, group_columns).collect()
    ) == reference_forward_fill(rows, reset_per_team)


def test_skewed_key_is_spread_across_partitions(spark):
    df = spark.range(30_000).select(
        F.when(F.col("id") % 3 > 0, "hot").otherwise(F.hex("id")).alias("team"), "id"
    )
    ordering = Ordering.balanced(df, ORDER_COLUMNS)
    numbered_df = add_row_numbers(df, ordering).select(
        "team", "id", "row_no", F.spark_partition_id().alias("task")
    )
    pdf = numbered_df.toPandas()
    assert pdf["row_no"].tolist() == list(range(1, 30_001))
    assert pdf.sort_values(ORDER_COLUMNS).index.tolist() == pdf.index.tolist()
    assert pdf["task"].value_counts().max() < 2 * len(pdf) / (len(ordering.cuts) + 1)
    assert pdf["task"].nunique() >= min(spark.sparkContext.defaultParallelism, 8)


def test_partition_size_is_bounded_with_low_parallelism(spark, monkeypatch):
    monkeypatch.setattr("pyspark.SparkContext.defaultParallelism", 2)
    df = spark.range(3_000_000)
    ordering = Ordering.balanced(df, ["id"])
    partition_sizes_df = (
        ordering.distribute(ordering.label(df)).groupBy(F.spark_partition_id()).count()
    )
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 400_000


def test_strings_sort_by_code_point_with_nulls_first(spark):
    teams = [None, "", "Z", "a", "a ", "é", "Ａ", "\U0001f3c1"]
    rows = [(team, row_id) for team in teams for row_id in range(100)]
    df = create_local_dataframe(
        spark, random.Random(0).sample(rows, len(rows)), "team string, id int"
    )
    assert add_row_numbers(df, Ordering.balanced(df, ORDER_COLUMNS)).collect() == [
        (*row, n) for n, row in enumerate(rows, 1)
    ]


def test_group_columns_must_be_prefix_of_sort_key(spark):
    with pytest.raises(ValueError, match="leading columns"):
        add_row_numbers(
            create_local_dataframe(spark, [], SCHEMA),
            Ordering(ORDER_COLUMNS),
            within=["id"],
        )


def test_missing_positions_increment_from_last_classified_position(spark):
    df = create_local_dataframe(
        spark,
        enumerate([None, 1, 2, 3, None, None, 1, None]),
        "id int, raw_position int",
    )
    ordering = Ordering(["id"], [(4,), (5,)])
    imputed_df = impute_positions(df, ordering).select(
        "id", F.col("final_position").alias("raw_position")
    )
    assert sorted(imputed_df.collect()) == list(enumerate([None, 1, 2, 3, 4, 5, 1, 2]))
    assert sorted(
        impute_positions(imputed_df, ordering).drop("raw_position").collect()
    ) == sorted(imputed_df.collect())


def test_missing_q2_and_q3_times_are_imputed_from_q1(spark):
    rows = [(1, 1, 91_471.0, 90_000.0, None), (2, 2, None, None, 89_000.0)]
    entries_df = create_local_dataframe(
        spark,
        rows,
        "id int, raw_position int, q1_ms double, q2_ms double, q3_ms double",
    )
    imputed_df = impute_positions_and_laps(entries_df, Ordering(["id"], [(2,)])).select(
        "id", "q1_ms", "q2_ms", "q3_ms", "lap_filled"
    )
    assert sorted(imputed_df.collect()) == [
        (1, 91_471, 90_000, 91_471, False),
        (2, 91_471, 91_471, 89_000, True),
    ]
