"""Small race tables covering edge cases. Every value, including the corrupted text, is synthetic test data.

The data is skewed: one race has a third of the results, one entry many qualifying rows, and one date many races and files.
"""

import json
import math
import random
from datetime import date, datetime, timedelta, timezone

HOT_RACE_ID = 1
# Sorts first among all entries and has no positions or lap times, so forward fills start with no previous value.
BLANK_RACE_ID = 121
UPCOMING_RACE_ID = 122
UNKNOWN_RACE_ID = 999

RACE_NAMES = [
    "Port Zev Grand Prix",
    "PORT ZEV Grand Prix",
    "Port Zev Grand Prix ",
    "Port-Zev Grand Prix",
    "QX Grand Prix",
    "Zev 400",
    "Zev",
    "Évora Grand Prix",
    'The "Ring", North Grand Prix',
    "Two\nLines Grand Prix",
    "Back\\slash 50% Grand Prix",
    "Ａ Grand Prix",
    "\U0001f3c1 Grand Prix",
]
MISSING_VALUES = [None, "", "\\N"]
EDGE_CASE_FINISHES = [
    *MISSING_VALUES,
    "DSQ",
    " 1",
    "1\n",
    "01",
    "0",
    "999",
    "1000",
    "-1",
    "٣",
]
EDGE_CASE_LAP_TIMES = [
    *MISSING_VALUES,
    "1:60.000",
    "1:31.47",
    " 1:31.471",
    "1:31.471\n",
    "100:00.000",
    "00:00.000",
    "99:59.999",
]
BIRTH_DATES = [
    "1981-07-29",
    "1992-02-29",
    "2000-01-01",
    "2030-03-01",
    "1993-02-29",
    "1990-1-1",
    "29/07/1981",
    *MISSING_VALUES,
]
START_TIMES = [
    "00:00:00",
    "13:00:00",
    "13:00:00",
    "14:10:00",
    "23:59:59",
    "24:00:00",
    "1:00:00",
    "13:00",
    *MISSING_VALUES,
]
EDGE_CASE_JSON_BODIES = [
    None,
    "",
    " ",
    "null",
    "[]",
    "7",
    "{}",
    '{"lat": 1, "lon": 2, "data": []}',
    '{"lat": "1", "lon": true, "data": null}',
    '{"lat": 1, "lon": 2, "data": {"dt": 5}}',
    '{"lat": 1, "lon": 2, "data": "[]"}',
    '{"lat": 1, "lon": 2, "data": [null, {"dt": 5}]}',
    '{"lat": 1, "lon": 2, "data": [7]}',
    '{"lat": [1], "lon": {"deg": 2}, "data": [{"dt": "5", "temp": 280}]}',
    '{"data": [{"dt": 5.5, "temp": "280", "weather": []}]}',
    '{"data": [{"dt": -1, "clouds": false, "weather": [{"main": 3}]}]}',
    '{"LAT": 1, "data": [{"dt": 5, "weather": {"main": "Rain"}}]}',
    '{"lat": 1, "lon": 2, "data": [{"dt": 5, "te',
    '{"lat": 1, "lon": 2, "data": []} trailing',
    '{"lat": 1}, {"lat": 2}',
    "{'lat': 1}",
    ' {"lat": 1,\n "lon": 2} ',
]
HTML_PAGES = [
    None,
    "",
    "<p>Weather: Wet</p><p>Air temp: 21.5°C</p>",
    '<p class="x">Weather:  Dry &amp; hot </p><p\t>Air temp: 1°C</p><p >Air temp: -3 °C',
    "<p>Weather: </p><p>Weather: Second</p><p>Air temp: 70°F</p>",
    "<pre>Weather: No</pre><p>weather: no</p><p>Air temp: 21.°C</p>",
    "<p>Weather: Two\nlines<b>bold</b></p><p>Air temp: 5°C\n</p>",
]
PAGE_PATH_TEMPLATES = [
    "/race-results-{}-{}-grand-prix/",
    "/race-result-{}-{}-gp/",
    "/{}-{}-grand-prix-results/",
    "/{}/{}/",
]
PROBABILITIES = [
    0.0,
    -0.0,
    0.1,
    0.1,
    0.25,
    0.3,
    0.5,
    0.7,
    1.0,
    1.5,
    -0.2,
    None,
    math.nan,
    math.inf,
    -math.inf,
]
HTTP_STATUSES = [200, 200, 200, 404, 403, 429, 500, None]
CIRCUIT_COORDINATES = {
    1: (10.5, -20.25),
    2: (0.0, 0.0),
    3: (-33.1, 151.0),
    4: (None, 7.0),
}


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate the rows of every table, with values in schema column order."""
    rng = random.Random(seed)
    races = _generate_races(rng)
    results = _generate_results(rng, races)
    tables = {
        "circuits": [
            (circuit_id, f' "Ring", é {circuit_id}', *coords)
            for circuit_id, coords in CIRCUIT_COORDINATES.items()
        ],
        "constructors": list(
            enumerate(["Arrow", "arrow", "Arrow", "Öl, Inc.", "a.b`c"], start=1)
        ),
        "drivers": [
            (n, rng.choice(["ABC", "abc", *MISSING_VALUES]), f"D {n}", dob)
            for n, dob in enumerate(BIRTH_DATES * 2, 1)
        ],
        "races": races,
        "race_results": results,
        "qualifying": _generate_qualifying(rng, races, results),
        "weather_files": _generate_weather_files(rng, races),
        "weather_replies": _add_duplicates(
            rng, _generate_weather_responses(rng, races)
        ),
        "report_pages": _add_duplicates(rng, _generate_report_pages(rng, races)),
        "candidates": [
            (1, "forest", 'depth=2, "a"'),
            (2, "forest", ""),
            (3, "Forest", "\\N"),
            (9, "unused", "x"),
        ],
        "forecasts": _add_duplicates(rng, _generate_forecasts(rng, results)),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _generate_races(rng: random.Random) -> list[tuple]:
    rows = [(HOT_RACE_ID, 1, 2021, 1, 1, RACE_NAMES[0], date(2021, 5, 1), "13:00:00")]
    for race_id in range(2, 121):
        season = rng.choice([2005, 2006, 2020, 2021, 2022, 2023])
        race_date = date(
            season,
            *rng.choice(
                [(5, 1), (5, 1), (5, 2), (7, 1), (7, 2), (9, rng.randint(1, 30))]
            ),
        )
        calendar_fields = (
            rng.randint(1, 3),
            season,
            rng.randint(0, 6),
            rng.randint(1, 5),
        )
        rows.append(
            (
                race_id,
                *calendar_fields,
                rng.choice(RACE_NAMES),
                race_date,
                rng.choice(START_TIMES),
            )
        )
    rows.append((BLANK_RACE_ID, 4, 2006, 0, 1, "AAA", date(2006, 1, 1), None))
    return [
        *rows,
        (
            UPCOMING_RACE_ID,
            1,
            2023,
            7,
            2,
            "Newly Built Grand Prix",
            date(2023, 7, 2),
            None,
        ),
    ]


def _generate_results(rng: random.Random, races: list[tuple]) -> list[tuple]:
    entry_counts = {race[0]: rng.choice([0, 0, 1, 2, 5, 7, 9]) for race in races}
    entry_counts |= {
        HOT_RACE_ID: 220,
        BLANK_RACE_ID: 3,
        UPCOMING_RACE_ID: 0,
        UNKNOWN_RACE_ID: 4,
    }
    rows = []
    for race_id, count in entry_counts.items():
        for position in range(1, count + 1):
            finish = (
                rng.choice(EDGE_CASE_FINISHES) if rng.random() < 0.3 else str(position)
            )
            finish = None if race_id == BLANK_RACE_ID else finish
            entry = (
                race_id,
                rng.randint(1, 22),
                rng.randint(1, 6),
                max(position + rng.randint(-2, 1), 0),
            )
            rows.append(
                (
                    37 * len(rows) - 500,
                    *entry,
                    finish,
                    50,
                    "\\N",
                    "1:30.000",
                    _random_timestamp(rng),
                )
            )
    return rows


def _generate_qualifying(
    rng: random.Random, races: list[tuple], results: list[tuple]
) -> list[tuple]:
    entry_keys = [result[1:4] for result in results if result[1] != BLANK_RACE_ID]
    entry_keys += [(UPCOMING_RACE_ID, driver_id, 1) for driver_id in range(1, 23)]
    entries = [
        entry for entry in entry_keys for _ in range(rng.choice([0, 1, 1, 1, 2]))
    ]
    entries += [results[0][1:4]] * 150
    entries += [
        (race[0], rng.randint(1, 6), 1)
        for race in races
        if race[2] == 2023
        for _ in range(5)
    ]
    rng.shuffle(entries)

    def random_lap_time() -> str | None:
        if rng.random() < 0.35:
            return rng.choice(EDGE_CASE_LAP_TIMES)
        return f"1:3{rng.randint(0, 4)}.{rng.randint(1, 9)}00"

    return [
        (
            row_id,
            *entry,
            random_lap_time(),
            random_lap_time(),
            random_lap_time(),
            _random_timestamp(rng),
        )
        for row_id, entry in enumerate(entries, start=1)
    ]


def _generate_weather_files(rng: random.Random, races: list[tuple]) -> list[tuple]:
    files = {(1, f"odd {i}.json"): body for i, body in enumerate(EDGE_CASE_JSON_BODIES)}
    files |= {
        (2, name): "{}"
        for name in [
            ".json",
            "2020_.json",
            "202_x.json",
            "٢٠٢٠_x.json",
            "2020_x.json\n",
        ]
    }
    for race in races * 2:
        suffix = rng.choice(
            [
                ".json",
                ".json",
                " (1).json",
                ".JSON",
                ".json.tmp",
                ".txt",
                ".txt",
                ".txt",
            ]
        )
        body = (
            rng.choice(EDGE_CASE_JSON_BODIES)
            if rng.random() < 0.15
            else _document(rng, race)
        )
        files[race[1], f"{race[2]}_{race[5]}{suffix}"] = body
    return [
        (row_id, *key, _random_timestamp(rng), body)
        for row_id, (key, body) in enumerate(files.items(), start=1)
    ]


def _document(rng: random.Random, race: tuple) -> str:
    lat, lon = CIRCUIT_COORDINATES.get(race[4], (1.0, 1.0))
    observation = {
        "dt": _race_start_epoch(race)
        + rng.choice([0, 0, 0, -600, 600, 43_200, -43_200, 43_201, -43_201]),
        "temp": rng.choice([280, 291.25, 303.5, None, "TOO_LARGE"]),
        "pressure": rng.randint(990, 1030),
        "humidity": rng.choice([40, 80, "high"]),
        "wind_speed": 2.5,
        "clouds": rng.randint(0, 100),
        "weather": [
            {
                "main": rng.choice(
                    ["Rain", "rain", "Clear", 'Haze, "light"', *MISSING_VALUES]
                )
            },
            {"main": "Second"},
        ],
    }
    return json.dumps(
        {"lat": lat, "lon": lon, "data": [observation, {"dt": 0}]}
    ).replace('"TOO_LARGE"', "1e999")


def _generate_weather_responses(rng: random.Random, races: list[tuple]) -> list[tuple]:
    requested_races = [
        race for race in races if race[4] <= 3 for _ in range(rng.choice([0, 1, 2, 4]))
    ] + races[:1] * 60
    return [
        (
            row_id,
            *CIRCUIT_COORDINATES[race[4]],
            _race_start_epoch(race),
            rng.choice(HTTP_STATUSES),
            _random_timestamp(rng),
            body,
        )
        for row_id, race in enumerate(requested_races, start=1)
        for body in [
            rng.choice([_document(rng, race), rng.choice(EDGE_CASE_JSON_BODIES)])
        ]
    ]


def _generate_report_pages(rng: random.Random, races: list[tuple]) -> list[tuple]:
    rows = []
    for row_id, race in enumerate(races * 3, start=1):
        path = rng.choice(PAGE_PATH_TEMPLATES).format(
            race[2], rng.choice(["port-zev", "qx", "zev", "évora"])
        )
        rows.append(
            (
                row_id,
                race[1],
                path,
                rng.choice(HTTP_STATUSES),
                _random_timestamp(rng),
                rng.choice(HTML_PAGES),
            )
        )
    return rows


def _generate_forecasts(rng: random.Random, results: list[tuple]) -> list[tuple]:
    rows = []
    for result_id, race_id, *_ in [*results, (10**12, 2)]:
        for candidate_ids in ([1, 2], [3], [4]):
            probabilities = [rng.choice(PROBABILITIES) for _ in range(4)]
            rows += [
                (result_id, candidate_id, race_id, *probabilities)
                for candidate_id in candidate_ids
                if (race_id + candidate_ids[0]) % 7
            ]
    return rows


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    return rows + rng.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 2)


def _race_start_epoch(race: tuple) -> int:
    start_time = race[7] if race[7] in START_TIMES[:5] else "12:00:00"
    return int(
        datetime.fromisoformat(f"{race[6]} {start_time}")
        .replace(tzinfo=timezone.utc)
        .timestamp()
    )


def _random_timestamp(rng: random.Random) -> datetime:
    return datetime(2022, 7, 1) + timedelta(
        hours=rng.choice([-900, -48, -25, -24, -1, -1, 0, 23])
    )
