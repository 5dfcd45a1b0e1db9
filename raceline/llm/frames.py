"""DataFrame helpers shared by the corpus operators."""

import contextlib
import string
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from raceline.llm.arrays import CHUNK_BYTES, iter_chunks
from raceline.sources.storage import new_temp_path, scratch_folder, store

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * CHUNK_BYTES
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Writes a DataFrame under the given name and returns the stored copy.
CheckpointFn = Callable[[DataFrame, str], DataFrame]


def document_key(docs: DataFrame) -> Column:
    """Build a composite key that identifies a document even when ids are null or duplicated.

    Keys sort by `doc_id`, nulls last. Rows with the same id and text share a key and are duplicates of one document.
    """
    doc_id = docs["doc_id"]
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        F.xxhash64(docs["text"]).alias("hash"),
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each row's `key` and `text`, replacing invalid UTF-8 bytes with the Unicode replacement character."""
    return docs.select(
        document_key(docs).alias("key"), F.make_valid_utf8("text").alias("text")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a helper column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if `func` references it for every array element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def ceil_fraction(count: Column, numerator: int, denominator: int) -> Column:
    """Compute `ceil(count * numerator / denominator)` in integer arithmetic to avoid floating-point error."""
    return F.call_function(
        "div", count.cast("long") * numerator + (denominator - 1), F.lit(denominator)
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python workers to a few megabytes, unless the session already sets a limit."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))


def map_texts(
    df: DataFrame, func: Callable[[pa.Array], dict], schema: str
) -> DataFrame:
    """Replace the `text` column with the columns in `schema`, computed by applying `func` to each chunk of texts."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            passthrough_cols = {
                name: chunk[name] for name in chunk.column_names if name != "text"
            }
            yield pa.record_batch(passthrough_cols | func(chunk["text"]))

    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(
        map_batches, StructType([*df.drop("text").schema, *StructType.fromDDL(schema)])
    )


@contextlib.contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[CheckpointFn]:
    """Yield a function that checkpoints intermediate tables to shared storage. The tables are deleted on exit."""
    with scratch_folder(spark, purpose) as folder:
        yield lambda df, name: _write_and_clean_shuffles(df, f"{folder}/{name}")


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` to shared storage for the rest of the run, so that a result can outlive its workspace."""
    return _write_and_clean_shuffles(df, new_temp_path(df.sparkSession, purpose))


def _write_and_clean_shuffles(df: DataFrame, path: str) -> DataFrame:
    """Write `df` with shuffle file cleanup enabled, unless the session already configures that setting.

    Shuffle files are not needed after the write and would otherwise remain until garbage collection.
    """
    conf = df.sparkSession.conf
    if conf.get(SHUFFLE_CLEANUP_SETTING, None) is not None:
        return store(df, path)
    conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return store(df, path)
    finally:
        conf.unset(SHUFFLE_CLEANUP_SETTING)
