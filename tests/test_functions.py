"""Unit tests for column expressions. The malformed inputs are synthetic."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from raceline.functions import cells, clock, labels, names, pages
from raceline.functions.moments import summary_stats, standard_score
from raceline.session import create_local_dataframe


@pytest.fixture
def check(spark):
    def assert_outputs(column_fn, schema: str, expected: dict) -> None:
        df = create_local_dataframe(
            spark,
            [key if isinstance(key, tuple) else (key,) for key in expected],
            schema,
        )
        results = df.select(column_fn(*map(F.col, df.columns))).collect()
        assert {
            key: row[0] for key, row in zip(expected, results, strict=True)
        } == expected

    return assert_outputs


def test_null_marker_requires_exact_match(check):
    check(
        cells.unmarked, "cell string", {"\\N": None, "\\N ": "\\N ", "": "", None: None}
    )
    check(
        cells.is_missing, "cell string", {"\\N": True, "": True, None: True, " ": False}
    )


def test_position_requires_one_to_three_ascii_digits(check):
    check(
        cells.position,
        "cell string",
        {"1": 1, "007": 7, "1000": None, "1\n": None, "٣": None, "DSQ": None},
    )


def test_lap_times_parse_to_exact_milliseconds(check):
    valid_laps = {"1:31.471": 91_471.0, "1:02.345": 62_345.0, "99:59.999": 5_999_999.0}
    check(
        cells.lap_millis,
        "lap string",
        valid_laps | dict.fromkeys(["1:60.000", "1:31.47", " 1:31.471", "\\N", ""]),
    )


def test_calendar_date_requires_valid_iso_date(check):
    invalid_dates = dict.fromkeys(
        ["1993-02-29", "1990-1-1", "1990-01-01 00:00", "0000-01-01"]
    )
    check(
        cells.calendar_date,
        "cell string",
        {"1992-02-29": date(1992, 2, 29)} | invalid_dates,
    )


def test_non_finite_numbers_become_null(check):
    check(
        cells.finite,
        "number double",
        {1.5: 1.5, math.inf: None, -math.inf: None, math.nan: None},
    )


def test_unix_seconds_ignore_session_time_zone(check):
    day = date(2022, 3, 20)
    check(
        clock.unix_seconds,
        "day date, clock string",
        {(day, "15:00:00"): 1_647_788_400, (day, "24:00:00"): None},
    )
    check(
        clock.utc_date,
        "second bigint",
        {1_647_788_400: day, -1: date(1969, 12, 31), 2**62: None},
    )
    check(
        clock.utc_time,
        "second bigint",
        {1_647_788_400: "15:00:00", -1: "23:59:59", None: None},
    )


def test_age_is_floored_even_when_negative(check):
    ages = {
        (date(1981, 7, 29), date(2022, 3, 20)): 40,
        (date(2000, 3, 1), date(2000, 1, 1)): -1,
    }
    check(clock.age_in_years, "born date, day date", ages)


def test_podium_labels_and_dataset_splits(check):
    check(
        labels.podium_label, "position int", {1: 1, 3: 3, 4: 0, 20: 0, 0: 0, None: None}
    )
    check(labels.podium_finish, "finish string", {"2": 2, "02": 0, "DSQ": 0, None: 0})
    check(
        labels.split_of,
        "season int",
        {2006: "train", 2021: "train", 2022: "validation", 2023: "none"},
    )


def test_current_and_legacy_slug_formats(check):
    race_names = [
        "Port Zev Grand Prix",
        "QX Grand Prix",
        "Zev 400",
        "ÉVORA Grand Prix ",
    ]
    check(
        names.slug,
        "name string",
        dict(zip(race_names, ["port-zev", "qx", "zev", "évora-grand"], strict=True)),
    )
    legacy_slugs = ["port zev", "q-x", "zev", "évora grand"]
    check(
        names.legacy_slug,
        "name string",
        dict(zip(race_names, legacy_slugs, strict=True)),
    )


def test_slugs_ignore_jvm_locale(spark, check):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr"))
    try:
        check(names.slug, "name string", {"ÉVORA ISLAND Grand Prix": "évora-island"})
    finally:
        locale.setDefault(original_locale)


def test_document_name_round_trips_to_key(check):
    expected_keys = {
        "2020_A_b.json.json": (2020, "A_b.json"),
        "2020_.json": (None, None),
        "2020_A.JSON": (None, None),
    }
    check(
        lambda name: F.struct(*names.parse_document_name(name)),
        "name string",
        expected_keys,
    )
    check(
        names.document_name,
        "season int, name string",
        {(2020, "A_b.json"): "2020_A_b.json.json"},
    )


def test_extracts_first_labelled_paragraph_and_parses_celsius(check):
    expected = {
        '<p class="a">Weather:  Wet &amp; cold </p><p>Weather: Dry</p>': "Wet &amp; cold",
        "<p>Weather: </p><p>Weather: Dry</p>": None,
        "<pre>Weather: Dry</pre><p>weather: Dry</p>": None,
    }
    check(
        lambda html: pages.extract_labelled_value(html, pages.WEATHER_LABEL),
        "html string",
        expected,
    )
    check(
        pages.celsius,
        "text string",
        {"21.5°C": 21.5, "-3 °C": -3.0, "70°F": None, "21.°C": None},
    )


def test_standard_scores_use_population_stddev(spark):
    df = create_local_dataframe(
        spark, [(1.0, 0.1), (3.0, 0.1), (None, 0.1)], "varied double, constant double"
    )
    feature_stats = df.repartition(2).agg(summary_stats(df.columns)).first()[0]
    scores_df = df.select(
        *(
            standard_score(F.col(stats.feature), stats.mean, stats.std)
            for stats in feature_stats
        )
    )
    assert scores_df.collect() == [(-1, 0), (1, 0), (None, 0)]
