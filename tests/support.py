"""Helpers for writing tables, comparing Spark results with DuckDB and inspecting query plans."""

import contextlib
import csv
import math
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raceline.catalog import load_job_sql
from raceline.learning.features import INDEX_COLUMNS
from raceline.plans.features.encoding import ModellingSets
from raceline.sources.tables import SCHEMAS

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "INTEGER[]": "array<int>"}
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_table(path: Path, name: str, rows: Sequence[tuple]) -> None:
    """Write rows of the named table as one Parquet file."""
    schema = pa.schema(
        (column, ARROW_TYPES[dtype])
        for column, dtype in map(str.split, SCHEMAS[name].split(", "))
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(directory: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write every table to a data directory and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_table(directory / f"{name}.parquet", name, tables.get(name, []))
    return str(directory)


def with_many_constructors(sets: ModellingSets, count: int = 600) -> ModellingSets:
    """Reassign entries to synthetic constructors by hash, to test models with unusually many features."""
    constructor_name = F.expr(f"concat('Make ', pmod(hash(result_id), {count}))")
    return ModellingSets.encode(
        sets.features.drop(*INDEX_COLUMNS).withColumn(
            "constructor_name", constructor_name
        )
    )


def connect_duckdb(data_dir: str, **filters: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with one optionally filtered view per table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{file_pattern}' WHERE {filters.get(name, 'true')}"
        )
    return connection


def query_reference_dataframe(name: str, data_dir: str, **filters: str) -> pd.DataFrame:
    return connect_duckdb(data_dir, **filters).sql(load_job_sql(name)).df()


def query_reference_rows(name: str, data_dir: str, **filters: str) -> list[dict]:
    return (
        connect_duckdb(data_dir, **filters)
        .sql(load_job_sql(name))
        .to_arrow_table()
        .to_pylist()
    )


def assert_matches_sql(
    result: DataFrame, name: str, data_dir: str, **filters: str
) -> None:
    connection = connect_duckdb(data_dir, **filters)
    expected = connection.sql(load_job_sql(name))
    spark_types = [
        SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    expected_dtypes = list(zip(expected.columns, spark_types, strict=True))
    assert result.dtypes == expected_dtypes, f"{result.dtypes} != {expected_dtypes}"
    assert_same_rows(result.collect(), expected.fetchall())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal, ignoring row order and floating-point rounding."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert actual_row == expected_row or all(
            _is_close(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def read_csv_rows(directory: Path) -> list[dict[str, str]]:
    """Read the rows of all CSV part files under a directory, in path order."""
    rows = []
    for path in sorted(directory.rglob("part-*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def list_data_files(directory: Path) -> set[Path]:
    """List the part files under a directory. Spark uses new names on every write, so equal sets mean no rewrite."""
    return set(directory.rglob("part-*"))


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan chosen by adaptive query execution."""
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextlib.contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


@contextlib.contextmanager
def side_by_side(
    request: pytest.FixtureRequest, run: Callable
) -> Iterator[dict[Hashable, Future]]:
    """Submit `run(case)` to a thread pool for the `case` of every selected test that uses the calling fixture.

    Query planning dominates jobs on small inputs, so running them concurrently is much faster than sequentially.
    """
    module_items = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = dict.fromkeys(
        item.callspec.params["case"]
        for item in module_items
        if request.fixturename in item.fixturenames
    )
    pool = ThreadPoolExecutor(6)
    try:
        yield {case: pool.submit(run, case) for case in cases}
    finally:
        pool.shutdown(cancel_futures=True)


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
