"""Versioned Parquet tables with idempotent batch writes, for jobs that may be interrupted and replayed at any point.

Each write goes to its own directory and becomes visible once Spark commits it. Readers therefore ignore interrupted
writes, a retry supersedes the previous attempt, and stored files are immutable.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from raceline.session import create_local_dataframe
from raceline.sources.storage import list_committed_subdirs, create_writer

# Maximum number of range predicates in a SortedLog lookup.
MAX_RANGES = 32

_VERSION = "_version"


def build_range_filter(df: DataFrame, column: str) -> Column:
    """Build a range predicate covering the values of an integer column in `df`, for data skipping on a sorted table.

    The predicate may also match nearby values. It uses several narrow ranges instead of a single min/max range, so
    that one late-arriving record does not force a scan of everything since.
    """
    value = F.col(column)
    bounds = (F.min(column), F.max(column))
    min_value, max_value = df.agg(*bounds).first()
    if min_value is None:
        return F.lit(False)
    bucket = F.floor(
        (value.cast("double") - min_value) / (max_value - min_value + 1) * MAX_RANGES
    )
    ranges = df.where(value.isNotNull()).groupBy(bucket).agg(*bounds).collect()
    return F.expr(
        " OR ".join(f"{column} BETWEEN {start} AND {end}" for _, start, end in ranges)
    )


class BatchLog:
    """An append-only table with one batch per version."""

    def __init__(self, spark: SparkSession, table_dir: str, schema: StructType | str):
        self.spark = spark
        self.folder = table_dir
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._committed = {
            int(name.partition("-")[0]): f"{table_dir}/{name}"
            for name in list_committed_subdirs(spark, table_dir)
        }

    @property
    def versions(self) -> list[int]:
        """The committed batch versions in ascending order."""
        return sorted(self._committed)

    def between(self, after_versions: Sequence[int], max_version: int) -> list[int]:
        """Return the committed versions greater than all of `after_versions`, up to and including `max_version`."""
        lower_bound = max(after_versions, default=-1)
        return [
            version for version in self.versions if lower_bound < version <= max_version
        ]

    def append(self, df: DataFrame, version: int) -> None:
        """Write `df` as batch `version`, superseding any existing batch with that version."""
        previous_path = self._committed.get(version)
        attempt = int(previous_path.split("-")[-2]) + 1 if previous_path else 0
        # Names sort by version and attempt. The random suffix avoids collisions with output from interrupted writes.
        path = f"{self.folder}/{version:010d}-{attempt:06d}-{uuid.uuid4().hex[:12]}"
        create_writer(df.select(*self.schema.names)).parquet(path)
        self._committed[version] = path

    def read(self, versions: Sequence[int] | None = None) -> DataFrame:
        """Read the given batch versions, or all committed batches by default."""
        paths = [
            self._committed[version]
            for version in (self.versions if versions is None else versions)
        ]
        if not paths:
            return create_local_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)


class SortedLog:
    """An append-only table that supports lookups on an integer column without a full scan.

    Files are sorted by that column, so Parquet min/max statistics enable data skipping. Every `merge_every` batches
    are compacted into one segment, which keeps the file count low and reduces overlap between file ranges.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_dir: str,
        schema: StructType | str,
        sort_column: str,
        merge_every: int = 32,
    ):
        self.column = sort_column
        self._merge_every = merge_every
        self._batches = BatchLog(spark, f"{table_dir}/batches", schema)
        self._segments = BatchLog(spark, f"{table_dir}/segments", schema)

    def append(self, df: DataFrame, version: int) -> DataFrame:
        """Write `df` as batch `version` and return the stored batch. The latest version can be safely replayed."""
        self._batches.append(df.sortWithinPartitions(self.column), version)
        uncompacted_versions = self._batches.between(
            self._segments.between([], version - 1), version
        )
        if len(uncompacted_versions) >= self._merge_every:
            segment_df = self._batches.read(uncompacted_versions)
            # The row hash acts as a salt, so the sort can spread a hot key across several tasks.
            self._segments.append(
                segment_df.orderBy(self.column, F.xxhash64(*segment_df.columns)),
                version,
            )
        return self._batches.read([version])

    def near(self, lookup_df: DataFrame, max_version: int) -> DataFrame:
        """Return rows up to `max_version` whose sort key appears in `lookup_df`. May include rows with nearby keys."""
        segment_versions = self._segments.between([], max_version)
        log_df = self._segments.read(segment_versions).unionByName(
            self._batches.read(self._batches.between(segment_versions, max_version))
        )
        return log_df.where(build_range_filter(lookup_df, self.column))


class KeyedTable:
    """A merge-on-read table with one row per key, where an upsert writes only the incoming rows.

    Reads merge the latest snapshot with subsequent upserts. A new snapshot is written every `snapshot_every`
    upserts, which bounds the number of rows per key in the merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_dir: str,
        schema: StructType | str,
        keys: Sequence[str],
        snapshot_every: int = 32,
    ):
        base_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        versioned_schema = StructType(list(base_schema)).add(_VERSION, LongType())
        self.keys = list(keys)
        self._snapshot_every = snapshot_every
        self._changes = BatchLog(spark, f"{table_dir}/changes", versioned_schema)
        self._snapshots = BatchLog(spark, f"{table_dir}/snapshots", versioned_schema)

    @property
    def versions(self) -> list[int]:
        """The committed upsert versions in ascending order."""
        return self._changes.versions

    def upsert(self, df: DataFrame, version: int) -> None:
        """Upsert `df`, which must have at most one row per key. Replaying the latest version replaces its rows."""
        version_col = F.lit(version).cast("bigint")
        self._changes.append(df.withColumn(_VERSION, version_col), version)
        snapshot_versions = self._snapshots.between([], version - 1)[-1:]
        if (
            len(self._changes.between(snapshot_versions, version))
            >= self._snapshot_every
        ):
            self._snapshots.append(
                self._merge(snapshot_versions, version).withColumn(
                    _VERSION, version_col
                ),
                version,
            )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of `version`, defaulting to the latest version."""
        max_version = max(self.versions, default=0) if version is None else version
        return self._merge(self._snapshots.between([], max_version)[-1:], max_version)

    def _merge(self, snapshot_versions: Sequence[int], max_version: int) -> DataFrame:
        change_versions = self._changes.between(snapshot_versions, max_version)
        df = self._changes.read(change_versions)
        if snapshot_versions:
            df = df.unionByName(self._snapshots.read(snapshot_versions))
        if len(snapshot_versions) + len(change_versions) > 1:
            dedup_window = Window.partitionBy(*self.keys).orderBy(F.desc(_VERSION))
            df = df.withColumn("_age", F.row_number().over(dedup_window)).where(
                F.col("_age") == 1
            )
        return df.drop(_VERSION, "_age")
