"""Tests for the weather jobs' output and rerun behaviour."""

from datetime import date, datetime

import pytest
from raceline.plans.weather.documents import (
    weather_archive_by_season,
    weather_documents_flat,
    weather_file_validation,
)
from raceline.plans.weather.matching import race_weather_table
from raceline.sources.tables import Tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_csv_rows,
    list_data_files,
    query_reference_rows,
    write_tables,
)


def test_flatten_uses_first_observation_and_nulls_mistyped_fields(spark, tmp_path):
    # Synthetic documents; the second is deliberately truncated.
    valid_json = (
        '{"lat": 1, "lon": 2.5, "data": [{"dt": 86399, "temp": 280.5, "pressure": "1000", "clouds": 0, '
        '"weather": [{"main": "Rain"}, {"main": "Fog"}]}, {"dt": 5, "humidity": 50}]}'
    )
    files = [
        (n, 1, f"{n}.json", datetime(2020, 1, 1), body)
        for n, body in enumerate([valid_json, valid_json[:-1]])
    ]
    flattened_df = weather_documents_flat(
        spark, write_tables(tmp_path, {"weather_files": files})
    )
    expected_row = (
        0,
        1,
        1.0,
        2.5,
        86_399,
        date(1970, 1, 1),
        "23:59:59",
        280.5,
        None,
        None,
        None,
        0.0,
        "Rain",
    )
    assert_same_rows(flattened_df.collect(), [expected_row, (1, 1, *[None] * 11)])


def test_json_parsing_allows_duplicate_keys_but_rejects_trailing_content(
    spark, tmp_path
):
    # Synthetic documents; the last three have trailing content that mimics the end of a JSON array.
    bodies = [
        '{"lat": 1, "tz": "a", "tz": "a"}',
        '{"lat": 1, "lat": 2}',
        '{"lat": 1},"end of body"',
    ]
    bodies += ['{"lat": 1},"end of body"] and more', '{"lat": 1}]']
    files = [
        (n, 1, f"{n}.json", datetime(2020, 1, 1), body) for n, body in enumerate(bodies)
    ]
    flattened_df = weather_documents_flat(
        spark.newSession(), write_tables(tmp_path, {"weather_files": files})
    )
    assert [row.lat for row in flattened_df.orderBy("file_id").collect()] == [
        1.0,
        2.0,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize("single_file", [False, True])
def test_weather_table_is_sorted_and_overwrites_existing_output(
    spark, odd_dir, tmp_path, single_file
):
    (tmp_path / "weather").mkdir()
    (tmp_path / "weather" / "part-old.csv").write_text("season,race_name\n1900,Old\n")
    weather_df = race_weather_table(
        spark, odd_dir, output_dir=str(tmp_path), single_file=single_file
    )
    keys = [
        (row["season"], row["race_name"]) for row in read_csv_rows(tmp_path / "weather")
    ]
    assert keys == sorted(keys)
    assert (
        len(keys)
        == weather_df.count()
        == len(query_reference_rows("race_weather_table", odd_dir))
    )


def test_invalid_documents_are_quarantined_with_raw_body(spark, odd_dir, tmp_path):
    report_df = weather_file_validation(spark, odd_dir, output_dir=str(tmp_path))
    rejection_reasons = dict(
        report_df.where("NOT usable").select("file_id", "verdict").collect()
    )
    assert set(rejection_reasons.values()) == {
        "empty",
        "malformed",
        "no_observation",
        "no_time",
    }
    files = Tables(spark, odd_dir).weather_files.drop("landed_at").collect()
    expected = [
        (*row, rejection_reasons[row.file_id])
        for row in files
        if row.file_id in rejection_reasons
    ]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/quarantine/weather_files").collect(), expected
    )


def test_rearchiving_a_season_overwrites_only_its_partition(spark, odd_dir, tmp_path):
    weather_archive_by_season(spark, odd_dir, output_dir=str(tmp_path))
    files_before = list_data_files(tmp_path)
    archive_df = weather_archive_by_season(
        spark, odd_dir, output_dir=str(tmp_path), season=2021
    )
    assert {path.parent.name for path in files_before ^ list_data_files(tmp_path)} == {
        "season=2021"
    }
    assert_matches_sql(archive_df, "weather_archive_by_season", odd_dir)
