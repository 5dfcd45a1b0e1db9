"""Impute the positions of unclassified cars and missing qualifying lap times from preceding entries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from raceline.functions.cells import position
from raceline.operators.ordered import Ordering, scan_in_order
from raceline.plans.features.entries import (
    ENTRY_KEY,
    ENTRY_ORDER,
    LAP_TIME_COLUMNS,
    build_entry_ordering,
    get_era_results,
    get_first_qualifying_laps,
)
from raceline.sources.storage import materialize
from raceline.sources.tables import Tables

RACE_ORDER = ["race_id", "result_id"]


def impute_positions(
    entries: DataFrame,
    ordering: Ordering,
    within: Sequence[str] = (),
    **fill_cols: Column
) -> DataFrame:
    """Add `final_position`, imputed from `raw_position`, and forward-fill any `fill_cols` in the same pass.

    An unclassified car gets the last known position plus the number of rows since: 3, null, null becomes 3, 4, 5.
    """
    filled_df = scan_in_order(
        entries, ordering, {"given": F.col("raw_position"), **fill_cols}, within=within
    )
    final_position = (F.col("given") + F.col("given_gap")).cast("int")
    return filled_df.select(
        *entries.columns, *fill_cols, final_position.alias("final_position")
    )


def impute_positions_and_laps(
    entries: DataFrame, ordering: Ordering, within: Sequence[str] = ()
) -> DataFrame:
    """Impute positions and `LAP_TIME_COLUMNS`. Q1 times are forward-filled, and missing Q2 and Q3 times default to Q1.

    `position_filled` and `lap_filled` flag the rows whose original position or Q1 time was null.
    """
    return (
        impute_positions(entries, ordering, within, last_lap=F.col("q1_ms"))
        .withColumns(_imputation_flags() | _imputed_lap_columns(F.col("last_lap")))
        .drop("raw_position", "last_lap")
    )


def carry_in_race(entries: DataFrame) -> DataFrame:
    """Add row numbers within each race, along with the position and Q1 time imputed from that race's entries alone."""
    race_window = Window.partitionBy("season", "race_id", "race_name").orderBy(
        "result_id"
    )
    running_window = race_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    row_number = F.col("race_step")
    return entries.withColumn(
        "race_step", F.row_number().over(race_window)
    ).withColumns(
        {
            "next_step": F.lead(row_number).over(race_window),
            "race_position": F.last(
                position(F.col("finish")) - row_number, ignorenulls=True
            ).over(running_window)
            + row_number,
            "race_lap": F.last("q1_ms", ignorenulls=True).over(running_window),
        }
    )


def impute_across_races(
    entries: DataFrame, unused_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute `impute_positions_and_laps` over `ENTRY_ORDER`, reusing `carry_in_race` results for any complete races.

    Rows already resolved within their own race are not shuffled again. The ordered scan covers only the remaining
    rows and the last row of each race, which propagates its imputed values to the next race.

    `unused_cols` are dropped. Any that are sort keys are materialized only for the scanned rows.
    """
    is_resolved = (
        F.isnotnull("race_position")
        & F.isnotnull("race_lap")
        & F.isnotnull("next_step")
    )
    race_fills = {
        "raw_position": F.coalesce("race_position", "raw_position"),
        "q1_ms": F.coalesce("race_lap", "q1_ms"),
    }
    flagged_df = entries.withColumns(
        _imputation_flags() | race_fills | {"settled": is_resolved}
    )
    sort_cols = [*ENTRY_ORDER, "race_step"]
    drop_cols = [*unused_cols, "race_step", "race_position", "race_lap", "next_step"]
    scan_only_cols = {
        name: F.when(~F.col("settled"), F.col(name))
        for name in drop_cols
        if name in sort_cols
    }
    materialized_df = materialize(
        flagged_df.withColumns(scan_only_cols).drop(
            *(name for name in drop_cols if name not in sort_cols)
        ),
        "entries",
    )
    unresolved_df = materialized_df.where(~F.col("settled"))
    imputed_df = impute_positions(
        unresolved_df,
        Ordering.balanced(unresolved_df, sort_cols),
        last_lap=F.col("q1_ms"),
    )
    return (
        materialized_df.where("settled")
        .withColumns(
            {"last_lap": F.col("q1_ms"), "final_position": F.col("raw_position")}
        )
        .unionByName(imputed_df)
        .withColumns(_imputed_lap_columns(F.col("last_lap")))
        .drop("raw_position", "last_lap", "settled", *scan_only_cols)
    )


def finish_position_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign unclassified cars the positions after the last classified car, and record the source row of each fill.

    The fill runs over the whole ordered table, so `crossed_race` flags positions imputed from another race.
    """
    tables = Tables(spark, data_dir)
    entries = get_era_results(tables.race_results, tables.races).select(
        *ENTRY_ORDER, position(F.col("finish")).alias("raw_position")
    )
    filled_df = scan_in_order(
        entries,
        build_entry_ordering(tables),
        carry={"source": _source_row_struct("raw_position")},
        count={"missing_so_far": F.isnull("raw_position")},
    )
    return filled_df.select(
        "result_id",
        "race_id",
        "raw_position",
        "missing_so_far",
        F.col("source_gap").alias("run_index"),
        F.col("source.result_id").alias("source_result_id"),
        (F.col("source.raw_position") + F.col("source_gap"))
        .cast("int")
        .alias("final_position"),
        (F.col("source.race_id") != F.col("race_id")).alias("crossed_race"),
    )


def qualifying_time_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill the Q1 time over the whole ordered table and use it to fill missing Q2 and Q3 times.

    `crossed_race` flags lap times that leaked from another race, and therefore from another circuit.
    """
    tables = Tables(spark, data_dir)
    entries = get_era_results(tables.race_results, tables.races).join(
        get_first_qualifying_laps(tables.qualifying), ENTRY_KEY, "left"
    )
    laps_df = entries.select(*ENTRY_ORDER, *LAP_TIME_COLUMNS)
    filled_df = scan_in_order(
        laps_df, build_entry_ordering(tables), {"source": _source_row_struct("q1_ms")}
    )
    return filled_df.withColumns(_imputed_lap_columns(F.col("source.q1_ms"))).select(
        "result_id",
        "race_id",
        *LAP_TIME_COLUMNS,
        F.col("source.result_id").alias("source_result_id"),
        (F.col("source.race_id") != F.col("race_id")).alias("crossed_race"),
    )


def fills_within_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing positions and qualifying lap times for all seasons, using only values from the same race."""
    tables = Tables(spark, data_dir)
    entries = tables.race_results.join(
        get_first_qualifying_laps(tables.qualifying), ENTRY_KEY, "left"
    ).select(
        *RACE_ORDER, position(F.col("finish")).alias("raw_position"), *LAP_TIME_COLUMNS
    )
    imputed_df = impute_positions_and_laps(
        entries, Ordering.balanced(tables.race_results, RACE_ORDER), within=["race_id"]
    )
    return imputed_df.select(
        "result_id", "race_id", "final_position", *LAP_TIME_COLUMNS
    )


def _source_row_struct(value_col: str) -> Column:
    return F.when(
        F.col(value_col).isNotNull(), F.struct(value_col, "result_id", "race_id")
    )


def _imputation_flags() -> dict[str, Column]:
    return {
        "position_filled": F.isnull("raw_position"),
        "lap_filled": F.isnull("q1_ms"),
    }


def _imputed_lap_columns(q1_time: Column) -> dict[str, Column]:
    return {
        "q1_ms": q1_time,
        "q2_ms": F.coalesce("q2_ms", q1_time),
        "q3_ms": F.coalesce("q3_ms", q1_time),
    }
