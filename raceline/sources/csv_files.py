"""Readers and writers for CSV files with headers, configured so that strings round-trip losslessly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from raceline.sources.storage import create_partition_overwrite_writer, create_writer

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# Null is written as an empty field and the empty string as "". The reader distinguishes them only if
# nullValue is something else, so it is set to a sentinel that never appears in the data.
_CSV_READ_OPTIONS = {
    **_CSV_OPTIONS,
    "nullValue": "\ufffenull\ufffe",
    "enforceSchema": False,
    "mode": "FAILFAST",
}
# If more than this many files have embedded newlines, all files are read in multiLine mode.
MAX_LISTED_FILES = 10_000


class MissingColumnError(ValueError):
    """Raised when a CSV header is missing a required column."""


def write_csv(df: DataFrame, path: str, null_value: str = "") -> None:
    """Write one file per partition, overwriting existing output. File names follow partition order."""
    create_writer(df).mode("overwrite").options(
        **_CSV_OPTIONS, nullValue=null_value
    ).csv(path)


def write_partitioned_csv(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    dynamic_overwrite: bool = True,
) -> None:
    """Write CSV partitioned by `partition_by`. With `dynamic_overwrite`, partitions with no new rows are preserved."""
    writer = create_partition_overwrite_writer(df, *partition_by).options(
        **_CSV_OPTIONS
    )
    (
        writer
        if dynamic_overwrite
        else writer.option("partitionOverwriteMode", "static")
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files with the given schema, failing on a mismatched header or a malformed record.

    Files are split across tasks where possible. Those with embedded newlines need multiLine mode, which uses one task
    per file. A quick text scan detects them: a multiline field leaves an odd number of quotes on its first line.
    """

    def read_files(multiline: bool) -> DataFrame:
        return (
            spark.read.schema(schema)
            .options(**_CSV_READ_OPTIONS, multiLine=multiline)
            .csv(path)
        )

    file_path = F.col("_metadata.file_path")
    line = F.col("value")
    quote_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    # The parser would also strip a byte order mark from a field at the start of an input split.
    needs_multiline = (quote_count % 2 == 1) | line.startswith("\ufeff")
    unsplittable_files = (
        spark.read.text(path)
        .where(needs_multiline)
        .select(file_path)
        .distinct()
        .take(MAX_LISTED_FILES + 1)
    )
    if not 0 < len(unsplittable_files) <= MAX_LISTED_FILES:
        return read_files(multiline=bool(unsplittable_files))
    is_unsplittable = file_path.isin([name for (name,) in unsplittable_files])
    return (
        read_files(multiline=False)
        .where(~is_unsplittable)
        .union(read_files(multiline=True).where(is_unsplittable))
    )


def read_csv_as_strings(spark: SparkSession, path: str) -> DataFrame:
    """Read every column in the header as a raw string."""
    header = spark.read.options(**_CSV_OPTIONS).csv(path).columns
    return read_csv(
        spark, path, StructType([StructField(name, StringType()) for name in header])
    )


def select_required_columns(
    df: DataFrame, columns: Sequence[str], source: str
) -> DataFrame:
    """Select the required columns by name, tolerating extra or reordered columns."""
    missing_columns = [name for name in columns if name not in df.columns]
    if missing_columns:
        raise MissingColumnError(
            f"the header of {source} lacks {', '.join(missing_columns)}"
        )
    return df.select(*columns)
