"""Check that streaming jobs converge to the batch result regardless of arrival order or restarts."""

from pathlib import Path

import pytest

from raceline.catalog import jobs
from raceline.session import create_local_dataframe
from raceline.sources.tables import Tables
from raceline.streaming.results import stream_season_scores, tally_results
from raceline.streaming.weather import stream_weather_ingest, stream_weather_upsert
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    configured,
    list_data_files,
    get_executed_plan,
    side_by_side,
    query_reference_rows,
    write_table,
    write_tables,
)

STREAMED_TABLES = {
    "stream_season_scores": ["race_results"],
    "stream_race_classification": ["race_results"],
    "stream_results_with_qualifying": ["race_results", "qualifying"],
    "stream_request_status": ["weather_replies"],
    "stream_daily_fetch_counts": ["weather_replies"],
    "stream_latest_report_pages": ["report_pages"],
    "stream_weather_upsert": ["weather_files"],
    "stream_race_weather": ["weather_files"],
    "stream_weather_ingest": ["weather_files"],
}


def simulate_uncommitted_batch(output_dir: Path) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between writing and committing a micro-batch."""
    for commits_dir in output_dir.rglob("commits"):
        latest_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        latest_commit.unlink()
        latest_commit.with_name(f".{latest_commit.name}.crc").unlink(missing_ok=True)


@pytest.fixture(scope="module")
def histories(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")

    def run_scenario(job_name: str) -> None:
        tables = generate_edge_case_tables()
        data_dir = root / job_name / "tables"
        output_dir = root / job_name / "output"
        for table in tables.keys() - STREAMED_TABLES[job_name]:
            write_table(data_dir / f"{table}.parquet", table, tables[table])

        def write_input_half(half: int) -> None:
            for table in STREAMED_TABLES[job_name]:
                write_table(
                    data_dir / f"{table}.parquet" / f"{half}.parquet",
                    table,
                    tables[table][half::2],
                )

        def run_and_compare() -> None:
            assert_matches_sql(
                jobs()[job_name](spark, str(data_dir), output_dir=str(output_dir)),
                job_name,
                str(data_dir),
            )

        write_input_half(0)
        run_and_compare()
        simulate_uncommitted_batch(output_dir)
        write_input_half(1)
        run_and_compare()
        files_before = list_data_files(output_dir)
        run_and_compare()
        assert list_data_files(output_dir) == files_before

    with side_by_side(request, run_scenario) as futures:
        yield futures


@pytest.mark.parametrize("case", STREAMED_TABLES)
def test_stream_matches_batch_result_after_late_data_and_replay(histories, case):
    histories[case].result()


def test_backlog_spans_multiple_batches_and_null_keys_are_quarantined(
    spark, odd_dir, tmp_path
):
    stream_weather_upsert(spark, odd_dir, output_dir=str(tmp_path))
    assert (
        len(
            list(
                (tmp_path / "weather_upsert" / "checkpoint" / "commits").glob("[0-9]*")
            )
        )
        >= 3
    )
    flattened_rows = query_reference_rows("weather_documents_flat", odd_dir)
    null_key_file_ids = [
        (row["file_id"],)
        for row in flattened_rows
        if None in (row["lat"], row["lng"], row["obs_date"])
    ]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/weather_upsert/quarantine")
        .select("file_id")
        .collect(),
        null_key_file_ids,
    )


def test_rows_added_to_single_file_are_ingested_exactly_once(spark, tmp_path):
    weather_files = generate_edge_case_tables()["weather_files"]
    for input_rows in (weather_files[::2], weather_files, weather_files):
        data_dir = write_tables(tmp_path / "tables", {"weather_files": input_rows})
        ingested_df = stream_weather_ingest(
            spark, data_dir, output_dir=str(tmp_path / "output")
        )
        assert_matches_sql(ingested_df, "stream_weather_ingest", data_dir)


def test_results_batch_pushes_result_id_filters_down_to_places_scan(
    spark, odd_dir, tmp_path
):
    stream_season_scores(spark, odd_dir, output_dir=str(tmp_path))
    tables = Tables(spark, odd_dir)
    places_df = spark.read.parquet(f"{tmp_path}/season_scores/places")
    stored_ids = [
        row.result_id
        for row in places_df.orderBy(
            "_metadata.file_name", "_metadata.row_index"
        ).collect()
    ]
    assert stored_ids == sorted(stored_ids)
    boundary_rows = [(stored_ids[0], 1, "1"), (stored_ids[-1], 1, "2")]
    batch_df = create_local_dataframe(
        spark, boundary_rows, "result_id long, race_id long, finish string"
    )
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(tally_results(places_df, tables.races, batch_df))
    (scan,) = [
        line for line in plan.splitlines() if "FileScan" in line and "predicted" in line
    ]
    assert all(
        f"(result_id,{stored_ids[index]})" in scan.partition("PushedFilters")[2]
        for index in (0, -1)
    )
