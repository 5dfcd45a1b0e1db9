"""Tests for file and table I/O: lossless round trips, header validation and interrupted writes."""

import math
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from raceline.session import create_local_dataframe
from raceline.sources.csv_files import read_csv, write_csv
from raceline.sources.storage import materialize, scratch_folder, get_shared_dir, store
from raceline.sources.versioned import KeyedTable, SortedLog
from tests.support import (
    assert_same_rows,
    configured,
    list_data_files,
    get_executed_plan,
)

# Synthetic strings that CSV dialects tend to mangle.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " a ",
    '"',
    '""',
    'a,"b"',
    "\\",
    "\\N",
    '\\"',
    "#",
    "é\U0001f3c1",
    "null",
]
EDGE_CASE_STRINGS += ["a\nb", "a\rb", "a\r\nb", "\n", "\ta\0b", "\ufeffa"]


def test_csv_round_trip_preserves_strings_and_numeric_precision(spark, tmp_path):
    numbers = [None, 0.1 + 0.2, 1e-300, math.inf, -math.inf]
    rows = [
        (text, number, len(text or ""))
        for text in EDGE_CASE_STRINGS
        for number in numbers
    ]
    df = create_local_dataframe(spark, rows, "text string, number double, length int")
    write_csv(df, str(tmp_path / "table"))
    assert_same_rows(
        read_csv(spark, str(tmp_path / "table"), df.schema).collect(), rows
    )


def test_large_csv_is_split_unless_values_contain_newlines_or_bom(spark, tmp_path):
    splittable_strings = [
        text for text in EDGE_CASE_STRINGS if not set("\n\r\ufeff") & set(text or "")
    ]
    texts_per_file = (splittable_strings * 300, ["a\nb"] * 3_000, ["\ufeffa"] * 3_000)
    rows_per_file = [
        [(text, number) for number, text in enumerate(texts)]
        for texts in texts_per_file
    ]
    dfs = [
        create_local_dataframe(spark, rows, "text string, number int").coalesce(1)
        for rows in rows_per_file
    ]
    for name, df in zip("abc", dfs):
        write_csv(df, str(tmp_path / f"part={name}"))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        actual = (
            read_csv(spark, str(tmp_path), dfs[0].schema)
            .selectExpr("*", "spark_partition_id() AS task")
            .collect()
        )
    assert_same_rows([row[:2] for row in actual], sum(rows_per_file, []))
    split_task_count, *unsplit_task_counts = (
        len({row.task for row in actual if row.part == name}) for name in "abc"
    )
    assert split_task_count > 4 and unsplit_task_counts == [1, 1]


def test_keyed_table_upserts_are_idempotent_and_persist_on_reopen(spark, tmp_path):
    def open_table() -> KeyedTable:
        return KeyedTable(
            spark, str(tmp_path), "key int, value int", ["key"], snapshot_every=3
        )

    expected_states = [{}]
    for version in range(5):
        rows = [
            (version, version),
            (version // 2 + 10, None if version % 2 else version),
        ]
        for _ in range(1 + (version == 2)):
            open_table().upsert(
                create_local_dataframe(spark, rows, "key int, value int"), version
            )
        expected_states.append(expected_states[-1] | dict(rows))
    assert_same_rows(open_table().read().collect(), expected_states[-1].items())
    assert_same_rows(open_table().read(1).collect(), expected_states[2].items())
    assert any("snapshots" in path for path in open_table().read().inputFiles())
    assert not any(
        "changes/0000000001" in path for path in open_table().read().inputFiles()
    )


def test_last_write_of_a_version_wins_including_in_snapshots(spark, tmp_path):
    def open_table() -> KeyedTable:
        return KeyedTable(
            spark, str(tmp_path), "key int, value int", ["key"], snapshot_every=2
        )

    for version in (0, 1):
        for attempt in range(5):
            open_table().upsert(
                create_local_dataframe(
                    spark, [(version, attempt)], "key int, value int"
                ),
                version,
            )
            assert dict(open_table().read().collect()) == {0: 4} | {version: attempt}


def test_sorted_log_looks_up_late_keys_without_full_scan(spark, tmp_path):
    def open_log() -> SortedLog:
        return SortedLog(spark, str(tmp_path), "id bigint", "id", merge_every=2)

    for version in (0, 1, 1, 2, 3, 4):
        open_log().append(spark.range(100 * version, 100 * version + 100), version)
    keys_df = create_local_dataframe(
        spark, [(3,), (None,), (250,), (399,), (401,)], "id bigint"
    )
    assert sorted(open_log().near(keys_df, 4).collect()) == [
        (3,),
        (250,),
        (399,),
        (400,),
        (401,),
    ]
    assert sorted(open_log().near(keys_df, 2).collect()) == [(3,), (250,)]
    assert open_log().near(keys_df.limit(0), 4).isEmpty()
    assert "PushedFilters: [Or(" in get_executed_plan(open_log().near(keys_df, 4))
    assert not any(
        "batches/0000000003" in path
        for path in open_log().near(keys_df, 4).inputFiles()
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    files = [
        Path(urlparse(file).path)
        for file in materialize(spark.range(3), "example").inputFiles()
    ]
    assert files
    assert all(
        file.is_relative_to(spark.conf.get("spark.checkpoint.dir")) for file in files
    )


def test_scratch_folder_is_deleted_on_exit(spark):
    with scratch_folder(spark, "example") as scratch_dir:
        store(spark.range(3), f"{scratch_dir}/table")
        assert list_data_files(Path(scratch_dir))
    assert not Path(scratch_dir).exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
