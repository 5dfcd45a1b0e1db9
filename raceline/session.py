"""SparkSession defaults and helpers."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

# Static settings that must be configured before the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # The jobs build wide plans, and capturing the Python call site of every column slows that down.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs share most of their stages, so a larger codegen cache lets them reuse generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds JARs to its session, and a per-session class loader slows down compiling generated code.
    "spark.sql.artifact.isolation.enabled": "false",
}
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The streaming jobs accept arbitrarily late data, so keep their state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session with the defaults above. `config` can override any of them, and spark-submit the SQL ones."""
    conf = (
        SparkConf()
        .setAppName("raceline")
        .setAll(list({**STARTUP_SETTINGS, **(config or {})}.items()))
    )
    spark = SparkSession.builder.config(
        conf=conf.setMaster(master) if master else conf
    ).getOrCreate()
    active_conf = spark.sparkContext.getConf()
    for key, value in SQL_DEFAULTS.items():
        if not active_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run independent Spark actions in a thread pool and return their results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame, such as settings or counts, as a local relation so the planner knows its size."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
