"""Helpers for reading tables as streams and incrementally updating output tables from them.

Each job processes the available data and stops. A rerun with the same output directory processes only new files.
No job sets a watermark, because results and documents can arrive months late and must not be dropped.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from raceline.operators.keyed import distinct_keys
from raceline.session import create_local_dataframe
from raceline.sources.storage import is_committed, is_directory, create_writer
from raceline.sources.tables import Tables, table_path
from raceline.sources.versioned import KeyedTable, SortedLog

# A backlog is processed in at least this many micro-batches, each with at most `MAX_BATCH_FILES` files.
BACKLOG_BATCHES = 3
MAX_BATCH_FILES = 10_000


def read_table_stream(tables: Tables, table_name: str, job_dir: str) -> DataFrame:
    """Read a table as a stream. A directory is streamed in place; a single file's new rows are staged first."""
    spark = tables.spark
    df = getattr(tables, table_name)
    path = table_path(tables.data_dir, table_name)
    if is_directory(spark, path):
        return read_parquet_stream(df, path)
    staging_dir = f"{job_dir}/inbox/{table_name}"
    return stage_and_stream(
        (
            df.exceptAll(spark.read.parquet(staging_dir))
            if is_committed(spark, staging_dir)
            else df
        ),
        staging_dir,
    )


def stage_and_stream(df: DataFrame, staging_dir: str) -> DataFrame:
    """Append rows to a staging directory, in enough files for several micro-batches, and read it as a stream."""
    spark, row_count = df.sparkSession, df.count()
    is_initialized = is_committed(spark, staging_dir)
    if row_count or not is_initialized:
        writer = create_writer(df).option(
            "maxRecordsPerFile", math.ceil(row_count / BACKLOG_BATCHES)
        )
        writer.mode("append" if is_initialized else "overwrite").parquet(staging_dir)
    return read_parquet_stream(
        spark.read.schema(df.schema).parquet(staging_dir), staging_dir
    )


def read_parquet_stream(backlog_df: DataFrame, source_dir: str) -> DataFrame:
    """Stream a Parquet directory, taking the schema and batch size from `backlog_df`, its current contents."""
    files_per_trigger = min(
        max(len(backlog_df.inputFiles()) // BACKLOG_BATCHES, 1), MAX_BATCH_FILES
    )
    reader = backlog_df.sparkSession.readStream.schema(backlog_df.schema)
    return reader.option("maxFilesPerTrigger", files_per_trigger).parquet(source_dir)


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by key, within and across micro-batches. Assumes rows with the same key are identical.

    Streaming `dropDuplicates` shuffles all duplicates of a key to one task, so each task deduplicates locally first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            batch.take(np.unique(batch[key].to_numpy(), return_index=True)[1])
            for batch in batches
        )

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


def run_available_now(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process all data available since the last checkpoint, then stop."""
    writer.option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    ).start().awaitTermination()


def append_to_table(stream: DataFrame, path: str, checkpoint: str) -> DataFrame:
    """Append each row exactly once to a Parquet table, and return the table."""
    run_available_now(
        stream.writeStream.format("parquet").option("path", path), checkpoint
    )
    return stream.sparkSession.read.schema(stream.schema).parquet(path)


def upsert_aggregate(
    aggregate: DataFrame, keys: Sequence[str], job_dir: str
) -> DataFrame:
    """Upsert a streaming aggregate into the job's output table and return it. Each batch writes only changed keys."""
    table = KeyedTable(
        aggregate.sparkSession, f"{job_dir}/table", aggregate.schema, keys
    )
    run_available_now(
        aggregate.writeStream.outputMode("update").foreachBatch(table.upsert),
        f"{job_dir}/checkpoint",
    )
    return table.read()


def recompute_groups(
    stream: DataFrame,
    group_keys: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    schema: str,
    keys: Sequence[str],
    job_dir: str,
    pre_aggregate: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> DataFrame:
    """Incrementally maintain the job's output table as `transform` over all rows seen so far, and return it.

    Use this for results that depend on a group's full history. Keeping that history in a state store would put a hot
    key in a single task. Instead, each micro-batch is passed through `pre_aggregate` and appended to a log, and
    `transform` runs as a regular batch query over the logged rows of the affected groups only. Rows are looked up by
    the first column in `group_keys`, which must be an integer with low cardinality within a batch.
    """
    spark = stream.sparkSession
    log = SortedLog(
        spark,
        f"{job_dir}/arrivals",
        pre_aggregate(create_local_dataframe(spark, [], stream.schema)).schema,
        group_keys[0],
    )
    table = KeyedTable(spark, f"{job_dir}/table", schema, keys)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        df = log.append(pre_aggregate(batch_df), batch_id)
        if batch_id > 0:
            history_df = log.near(df, batch_id - 1)
            df = df.unionByName(
                history_df.join(
                    distinct_keys(df, group_keys), list(group_keys), "left_semi"
                )
            )
        table.upsert(transform(df), batch_id)

    run_available_now(
        stream.writeStream.foreachBatch(process_batch), f"{job_dir}/checkpoint"
    )
    return table.read()
