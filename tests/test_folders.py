"""Tests for writing tables partitioned by a column."""

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from raceline.sources.storage import (
    MAX_FILE_WRITERS_CONFIG_KEY,
    is_committed,
    store_partitioned,
)


def test_partitioned_write_overwrites_existing_data(spark, tmp_path):
    df = spark.range(90, numPartitions=2).withColumn(
        "part", F.expr("concat('p', id % 3)")
    )
    store_partitioned(df.withColumn("part", F.lit("earlier")), str(tmp_path), "part", 1)
    stored_df = store_partitioned(df, str(tmp_path), "part", 3)
    assert sorted(stored_df.collect()) == df.collect() and is_committed(
        spark, str(tmp_path)
    )
    assert (
        len(stored_df.inputFiles()) == 6
        and spark.conf.get(MAX_FILE_WRITERS_CONFIG_KEY) == "0"
    )


def test_modelling_sets_write_allows_a_concurrent_writer_per_split(
    spark, odd_sets, tmp_path, monkeypatch
):
    def spy_write(writer, path):
        max_writers_by_path[path] = int(spark.conf.get(MAX_FILE_WRITERS_CONFIG_KEY))
        original_write(writer, path)

    max_writers_by_path = {}
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    odd_sets.write(str(tmp_path))
    assert max_writers_by_path[f"{tmp_path}/sets"] > 3
