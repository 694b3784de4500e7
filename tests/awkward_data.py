"""Small input tables covering edge cases. All data, including the corrupt records, is synthetic."""

import math
import random
import zipfile
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.support import (
    HEADER,
    append_parquet_file,
    csv_line,
    make_line_rows,
    make_report,
    make_station_csv,
    make_zip_bytes,
)
from thermatlas.schema import COLUMNS
from thermatlas.sources.tables import SCHEMAS

EDGE_CASE_CELLS = [
    *"12s 7V T * NaN inf 4d 4,5 4_0 ４２ 1e999".split(),
    " ",
    " -3",
    "+.5",
    "5.",
    "4e1",
    "-0",
]
INVALID_DATES = [
    None,
    "2022-02-30T00:00:00",
    "2022-01-01T24:00:00",
    "2022-01-01 00:00:00",
    "2022-01-01T00:00:00Z",
]
LOCATIONS = [
    ("40.0", "-75.0"),
    ("40.00", "-75.0"),
    ("40.03", "-75.0"),
    ("40.06", "-75.01"),
    ("40.9", "-75.0"),
    ("90", "10"),
    ("89.99", "-170"),
    ("-90", "0"),
    ("-24.45", "180"),
    ("-24.45", "-180"),
    ("-24.46", "179.98"),
    ("0", "0"),
    ("-0.0", "0.0"),
    ("10", "10"),
    ("15", "20"),
    ("12", "12"),
    ("99.9", "5"),
    (None, "5"),
    ("5", None),
    (None, None),
    ("nan", "it's \\n\\"),
]
TIME_STEPS_SECONDS = [
    0,
    1,
    600,
    3600,
    3600,
    3600,
    3 * 3600,
    3 * 3600 + 1,
    6 * 3600,
    6 * 3600 + 1,
    86399,
    86400,
    86401,
]
ARRIVAL_DELAYS_SECONDS = [-3600, 0, 60, 60, 60, 48 * 3600, 72 * 3600, 200 * 86400]


def _random_cell(rng: random.Random, *typical_values) -> str | None:
    draw = rng.random()
    return (
        None
        if draw < 0.1
        else (
            rng.choice(EDGE_CASE_CELLS)
            if draw < 0.2
            else str(rng.choice(typical_values))
        )
    )


def _generate_station_rows(
    rng: random.Random, station: str | None, location: tuple
) -> list[dict]:
    rows, name = [], 'FIELD, "A"'
    # The first period covers the hour skipped by daylight saving time; the second crosses a year boundary.
    for start in (
        datetime(2022, 3, 13, 2),
        datetime(2022, 12, 24),
        datetime(2023, 2, 25),
        datetime(2024, 2, 27),
    ):
        event_time, temperature = start, 50
        for _ in range(rng.choice([0, 1, 45, 70])):
            if rng.random() < 0.12:
                temperature = rng.choice([20, 34, 35, 50, 51, 66, 91, 140])
            if rng.random() < 0.03:
                name = rng.choice([None, "Ünïcode", 'FIELD, "A"'])
            lat, lon = rng.choice(LOCATIONS) if rng.random() < 0.03 else location
            cells = {
                "NAME": name,
                "REPORT_TYPE": rng.choice(["FM-15", "FM-15", "SOD  ", None]),
                "HourlyDewPointTemperature": _random_cell(rng, 10, 30, 50),
                "HourlyRelativeHumidity": _random_cell(rng, 0, 55, 90, 100, 101),
                "HourlyPrecipitation": _random_cell(
                    rng, "0.00", "0.005", "1.005", "0.004", "0.29", "T", "-0.1"
                ),
                "HourlyWindDirection": _random_cell(
                    rng, 0, 10, 22.5, 180, 337.5, 360, 361, "VRB"
                ),
                "HourlyWindSpeed": _random_cell(rng, 0, 4.9, 5, 12, 30, 99),
                "HourlyWindGustSpeed": _random_cell(rng, 5, 40),
                "HourlySkyConditions": _random_cell(
                    rng,
                    "CLR:00",
                    "FEW:02 7 BKN:07 15s",
                    "VV:09 2",
                    "OVC:08",
                    "AVV:03 1",
                ),
                "HourlyPresentWeatherType": _random_cell(
                    rng, "-RA:02 BR:1 |RA |RA", "+SN|+-FG", "ra |TSRA", "||"
                ),
                "DailyMaximumDryBulbTemperature": (
                    _random_cell(rng, 80, 90) if rng.random() < 0.1 else None
                ),
                "DailyMinimumDryBulbTemperature": (
                    _random_cell(rng, 10, 20) if rng.random() < 0.1 else None
                ),
                "REM": rng.choice([None, 'a "b", c\\', '","']),
                "received_at": event_time
                + timedelta(seconds=rng.choice(ARRIVAL_DELAYS_SECONDS)),
            }
            rows.append(
                make_report(
                    event_time,
                    _random_cell(rng, temperature),
                    station,
                    lat,
                    lon,
                    **cells,
                )
            )
            event_time += timedelta(seconds=rng.choice(TIME_STEPS_SECONDS))
    return rows


def generate_edge_case_observations() -> list[dict]:
    rng = random.Random(7)
    stations = [None, "a/b+c%2F", *(f"S{i}" for i in range(len(LOCATIONS)))]
    rows = [
        row
        for station, location in zip(stations, LOCATIONS * 2)
        for row in _generate_station_rows(rng, station, location)
    ]
    rows += rng.sample(rows, 60) + [rows[100]] * 40
    rows += [row | {"HourlyDryBulbTemperature": "61"} for row in rng.sample(rows, 30)]
    rows += [
        row | {column: "7"} for column in ("BackupName", "SOURCE") for row in rows[:3]
    ]
    rows += [make_report(date, 10) for date in INVALID_DATES] + [
        make_report(None) | dict(zip(COLUMNS, COLUMNS))
    ]
    rng.shuffle(rows)
    return rows


def _make_csv_lines(observations: list[dict]) -> list[dict]:
    valid = [csv_line(row) for row in observations[:400]]
    unquoted = valid[0].replace(',"",', ",,")
    malformed = [
        "",
        " \t",
        valid[1][:-3],
        valid[1] + ',""',
        valid[2].replace('"', "", 1),
        valid[3] + " ",
        "a,b,c",
    ]
    revised = [
        csv_line(row | {"HourlyDryBulbTemperature": None})
        for row in observations[300:450]
    ]
    added = [
        csv_line(make_report(datetime(2025, 1, 1, hour), hour, "NEW"))
        for hour in range(5)
    ]
    files = [
        [HEADER, *valid, HEADER, unquoted, *malformed],
        ["", HEADER.replace('"', ""), *revised, *added, *added],
        [
            HEADER.replace("NAME", "Name"),
            *(csv_line(make_report(date)) for date in INVALID_DATES),
        ],
        [HEADER.rsplit(",", 1)[0]],
        [HEADER + ',""'],
        [" "],
        [valid[5], HEADER],
    ]
    return [
        row
        for file_id, lines in enumerate(files)
        for row in make_line_rows(lines, file_id)
    ]


def _make_zip_archives(observations: list[dict]) -> list[dict]:
    a, b, c = (
        make_station_csv(*observations[start : start + 60]) for start in (0, 60, 120)
    )
    latin1_csv = make_station_csv(
        make_report("2022-05-01T00:00:00", 7, lat="1", lon="2", NAME="é")
    ).replace("é".encode(), b"\xe9")
    truncated_crlf_csv = b.replace(b"\n", b"\r\n") + b"cut,"
    files = [
        (
            "2022_0_9_data.zip",
            make_zip_bytes(("A.csv", a), ("B.csv", b), ("gone.csv", c)),
        ),
        ("2022_0_10_data.zip", make_zip_bytes(("A.csv", c))),
        (
            "2022_0_10_data.zip",
            make_zip_bytes(
                ("A.csv", c),
                ("A.csv", a),
                ("B.csv", c),
                ("empty.csv", b""),
                ("d/", b""),
            ),
        ),
        (
            "2022_0_11_data.zip",
            make_zip_bytes(("A.csv", a)).replace(b"FM-15", b"FM-16", 1),
        ),
        ("2022_0_12_data.zip", make_zip_bytes(("A.csv", a))[:-30]),
        ("2022_0_13_data.zip", b""),
        ("2022_0_14_data.zip.tmp", make_zip_bytes(("A.csv", c))),
        ("2022_0_2_data.zip", make_zip_bytes(("A.csv", b))),
        (
            "2022_01_1_data.zip",
            make_zip_bytes(("L.csv", latin1_csv), ("X.CSV", a), ("notes.txt", b"x")),
        ),
        (
            "2023_0_1_data.zip",
            make_zip_bytes(
                ("B.csv", truncated_crlf_csv), compression=zipfile.ZIP_DEFLATED
            ),
        ),
        ("2023_1_1_data.zip", make_zip_bytes(("C.csv", c[:-1]))),
        ("2023_1_2_data.zip", make_zip_bytes()),
        ("2023_2_1_data.zip", b"not a zip"),
        ("2023_1234567890_1_data.zip", make_zip_bytes(("A.csv", a))),
    ]
    return [
        {
            "archive_id": archive_id,
            "file_name": name,
            "arrived_at": datetime(2024, 1, 1),
            "content": content,
        }
        for archive_id, (name, content) in enumerate(files)
    ]


def _make_listing_responses() -> list[dict]:
    def make_page(*hrefs: str) -> str:
        return "".join(f'<a href="{href}">x</a>' for href in hrefs)

    bulk_hrefs = [f"M{i}.csv" for i in range(25)]
    fetches = [
        ("a/2022/", 1, 200, make_page("A.csv", "old.csv")),
        ("a/2022/", 2, 200, None),
        ("a/2022/", 3, 200, make_page("B.csv")),
        (
            "a/2022/",
            3,
            200,
            make_page(
                "A.csv",
                "x/A.csv",
                "y/A.csv",
                "B.csv",
                "B.csv",
                "C.csv",
                "D.csv",
                "E.csv",
                "F.CSV",
            ),
        ),
        ("a/2022/", 4, 503, make_page("error.csv")),
        ("a/2022/", 5, None, None),
        ("a/2022/x/", 1, 200, make_page("A.csv", "r&amp;d/é.csv", "never.csv")),
        ("a/2023/", 1, 200, make_page(*bulk_hrefs)),
        ("b/2023/", 1, 200, make_page("../")),
        ("c/2023/", 1, 404, make_page("A.csv")),
    ]
    return [
        dict(
            listing_id=n,
            year=int(url[2:6]),
            url=url,
            fetched_at=datetime(2024, 1, day),
            status=status,
            html=html,
        )
        for n, (url, day, status, html) in enumerate(fetches)
    ]


def _make_file_responses(observations: list[dict]) -> list[dict]:
    bodies = (
        make_station_csv(*observations[start : start + 20])
        for start in range(0, 2000, 20)
    )
    attempts = [
        ("a/2022/A.csv", 200, next(bodies)),
        ("a/2022/x/A.csv", None, None),
        ("a/2022/x/A.csv", 200, next(bodies)),
        ("a/2022/x/A.csv", 200, next(bodies)),
        ("a/2022/y/A.csv", 404, b"gone"),
        ("a/2022/y/A.csv", 200, next(bodies)),
        ("a/2022/B.csv", 200, None),
        ("a/2022/C.csv", None, None),
        ("a/2022/C.csv", None, None),
        ("a/2022/C.csv", 200, next(bodies)),
        ("a/2022/D.csv", None, None),
        ("a/2022/E.csv", 206, b'"STA'),
        ("a/2022/x/r&d/é.csv", 200, b"<html>"),
        *((f"a/2023/M{i}.csv", 200 if i % 4 else 500, next(bodies)) for i in range(25)),
    ]
    return [
        dict(
            response_id=response_id,
            file_url=url,
            requested_at=datetime(2024, 1, 1),
            status=status,
            content=body,
        )
        for response_id, (url, status, body) in enumerate(attempts)
    ]


def _make_land_outlines() -> list[dict]:
    rings = {
        (5, "square"): [(10, 10), (20, 10), (20, 20), (10, 20), (10, 10)],
        (3, None): [(11, 11), (11, 14), (14, 11), (11, 11)],
        (4, "notch"): [
            (-80, 35),
            (-70, 35),
            (-70, 45),
            (-75, 40.03),
            (-80, 45),
            (-80, 35),
        ],
        (1, "too short"): [(0, 0), (1, 1), (0, 0)],
        (2, "broken"): [(-5, -5), (5, -5), (None, 5), (-5, 5), (-5, -5)],
    }
    return [
        {
            "land_id": land_id,
            "land_name": name,
            "ring": [{"lon": x, "lat": y} for x, y in ring],
        }
        for (land_id, name), ring in rings.items()
    ]


def _make_monthly_records() -> list[dict]:
    rng = random.Random(6)
    rows = [
        ("steady", date(year, m, 1), 40, -75, m + year / 10)
        for year in range(1985, 2022)
        for m in (1, 7)
    ]
    # January has the minimum number of years for a climate normal; February is one year short.
    rows += [
        ("edge", date(1991 + n, m, 9), 91, 0, rng.randint(1, 4))
        for m in (1, 2)
        for n in range(25 - m)
    ]
    rows += [("edge", date(year, 2, 1), None, 0, 3.0) for year in (1990, 2021)]
    rows += [
        (name, date(2000, month, 1), 1, 1, 5.0)
        for name in ("one year", None)
        for month in (1, 2)
    ]
    revisions = [
        (41, -75, 99.0),
        (41, 181, None),
        (math.nan, 0, math.nan),
        (42, -76, math.inf),
    ]
    rows += [("steady", date(2000, 1, 31), *revision) for revision in revisions] + [
        (None, date(2001, 1, 1), 1, 1, 6.0)
    ]
    columns = "station", "month_start", "latitude", "longitude", "mean_temperature"
    return [
        dict(zip(columns, row), record_id=record_id)
        for record_id, row in enumerate(rows)
    ]


def write_edge_case_tables(folder: Path) -> str:
    observations = generate_edge_case_observations()
    tables = {
        "observations": observations,
        "csv_lines": _make_csv_lines(observations),
        "zip_archives": _make_zip_archives(observations),
        "listing_responses": _make_listing_responses(),
        "file_responses": _make_file_responses(observations),
        "land_outlines": _make_land_outlines(),
        "monthly_records": _make_monthly_records(),
    }
    for name, rows in tables.items():
        for part in range(2):
            append_parquet_file(folder, name, rows[part::2])
    return str(folder)


def write_empty_tables(folder: Path) -> str:
    for name in SCHEMAS:
        append_parquet_file(folder, name, [])
    return str(folder)
