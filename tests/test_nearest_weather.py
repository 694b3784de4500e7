import math
import random
from bisect import bisect_left, bisect_right
from datetime import datetime, timedelta

import pytest

from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_input_df,
    make_report,
    measure_shuffle_bytes,
    read_table_rows,
)
from thermatlas.operators import nearest_weather
from thermatlas.operators.reports import to_reports
from thermatlas.queries import neighbours
from thermatlas.schema import TEMPERATURE


def haversine_metres(first: dict, second: dict) -> float:
    coords = [
        brute_force.parse_number(row[name])
        for row in (first, second)
        for name in ("LATITUDE", "LONGITUDE")
    ]
    if None in coords or any(
        abs(coord) > limit for coord, limit in zip(coords, (90, 180, 90, 180))
    ):
        return math.inf
    lat1, lon1, lat2, lon2 = map(math.radians, coords)
    haversine = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    )
    return round(2 * 6_371_000 * math.asin(min(math.sqrt(haversine), 1)))


def make_reference_search(
    reports: list[dict], radius_metres: int = 100_000, lookback_hours: int = 3
):
    valid_reports = [
        row
        for row in reports
        if None not in (row["STATION"], brute_force.parse_number(row[TEMPERATURE]))
    ]
    valid_reports.sort(key=lambda row: row["DATE"])
    timestamps = [datetime.fromisoformat(row["DATE"]) for row in valid_reports]

    def search(request: dict) -> tuple:
        request_ts = datetime.fromisoformat(request["DATE"])
        window = slice(
            bisect_left(timestamps, request_ts - timedelta(hours=lookback_hours)),
            bisect_right(timestamps, request_ts),
        )
        candidates = [
            (
                -haversine_metres(request, row),
                ts,
                row["received_at"],
                brute_force.parse_number(row[TEMPERATURE]),
                row["STATION"],
            )
            for ts, row in zip(timestamps[window], valid_reports[window])
            if row["STATION"] != request["STATION"]
            and haversine_metres(request, row) <= radius_metres
        ]
        neg_distance, ts, _, temperature, station = max(candidates, default=[None] * 5)
        return request_ts, station, ts, neg_distance and -neg_distance, temperature

    return search


def test_nearest_weather_for_csv_reports_matches_brute_force(spark, tables):
    search = make_reference_search(brute_force.reports(tables))
    expected = []
    for line in read_table_rows(tables, "csv_lines"):
        kind, fields = brute_force.classify(line["line"])
        if kind == "report":
            expected.append((line["file_id"], line["line_no"], *search(fields)))
    assert_same_rows(neighbours.attach_nearest_weather(spark, tables), expected)


@pytest.mark.parametrize("sparse_sources", [200, 3])
def test_handles_colocated_stations_ties_pole_and_antimeridian(
    spark, monkeypatch, sparse_sources
):
    monkeypatch.setattr(nearest_weather, "SPARSE_SOURCES", sparse_sources)
    rng = random.Random(2)
    locations = [
        ("89.99", "0"),
        ("89.99", "180"),
        ("5", "179.99"),
        ("5", "-179.99"),
        ("5.0", "179.99"),
        ("x", None),
    ]
    locations += [(f"{40 + rng.random() ** 3:.5f}", "7") for _ in range(25)]

    def make_random_report() -> dict:
        ts = datetime(2022, 1, 1) + timedelta(minutes=30 * rng.randrange(40))
        return make_report(
            ts,
            rng.choice([1, 2, "3s"]),
            rng.choice(["A", "A", "B", "C", None]),
            *rng.choice(locations),
        )

    reports = [make_random_report() for _ in range(900)]
    requests = [make_random_report() for _ in range(300)]
    requests_df, reports_df = (
        to_reports(make_input_df(spark, "observations", rows))
        for rows in (requests, reports)
    )
    result_df = nearest_weather.attach_nearest_weather(
        requests_df.select("station", "lat", "lon", "ts"), reports_df, 20_000, 7200
    )
    assert_same_rows(
        result_df.drop("station", "lat", "lon"),
        map(make_reference_search(reports, 20_000, 2), requests),
    )


def test_skewed_requests_are_split_and_search_nearest_sources_first(spark, monkeypatch):
    rng = random.Random(3)
    group_sizes = []
    original_split = nearest_weather.split_crowded

    def spy_on_split(df, replicated_df, keys, *args):
        df, replicated_df = original_split(df, replicated_df, keys, *args)
        group_sizes.append(
            [
                size
                for (size,) in df.groupBy(*keys, "share")
                .count()
                .select("count")
                .collect()
            ]
        )
        return df, replicated_df

    def make_random_report(station: str, spread: float, minutes: int) -> dict:
        coords = (f"{centre + rng.uniform(0, spread):.6f}" for centre in (40, 7))
        return make_report(
            datetime(2022, 1, 1) + timedelta(minutes=rng.randrange(minutes)),
            rng.random(),
            station,
            *coords,
        )

    monkeypatch.setattr(nearest_weather, "REQUESTS_PER_TASK", 300)
    monkeypatch.setattr(nearest_weather, "split_crowded", spy_on_split)
    reports = [make_random_report(f"S{n % 30}", 0.3, 20) for n in range(60)]
    requests = [make_random_report(f"S{n % 40}", 0.01, 170) for n in range(3000)]
    requests_df, reports_df = (
        to_reports(make_input_df(spark, "observations", rows))
        for rows in (requests, reports)
    )
    result_df = nearest_weather.attach_nearest_weather(
        requests_df.select("station", "lat", "lon", "ts"), reports_df
    )
    assert_same_rows(
        result_df.drop("station", "lat", "lon"),
        map(make_reference_search(reports), requests),
    )
    assert len(group_sizes) == 3 and max(map(max, group_sizes)) < 400
    assert sum(map(sum, group_sizes[1:])) < 6 * len(requests)


def test_task_size_is_bounded_for_a_million_skewed_requests(spark, monkeypatch):
    rng = random.Random(4)
    max_group_sizes = []
    original_split = nearest_weather.split_crowded
    start = datetime(2022, 1, 1)

    def spy_on_split(df, replicated_df, keys, *args):
        df, replicated_df = original_split(df, replicated_df, keys, *args)
        max_group_sizes.append(
            df.groupBy(*keys, "share").count().selectExpr("max(count)").first()[0]
        )
        return df, replicated_df

    monkeypatch.setattr(nearest_weather, "split_crowded", spy_on_split)
    locations = [
        [f"{centre + rng.uniform(0, 0.1):.4f}" for centre in (40, 7)] for _ in range(3)
    ]
    reports = [
        make_report(start + timedelta(minutes=5 * n), n, f"S{n % 3}", *locations[n % 3])
        for n in range(1, 30)
    ]
    requests_df = spark.range(1_000_000).selectExpr(
        "id",
        "concat('40.', lpad(id % 1000, 4, '0')) AS lat",
        "concat('7.', lpad(id DIV 1000, 4, '0')) AS lon",
        f"TIMESTAMP_NTZ '{start}' + id % 10000 * INTERVAL 1 SECOND AS ts",
    )
    result_df = nearest_weather.attach_nearest_weather(
        requests_df, to_reports(make_input_df(spark, "observations", reports))
    )
    sample = result_df.filter("id % 997 = 0").collect()
    search = make_reference_search(reports)
    requests = (
        {
            "STATION": None,
            "LATITUDE": r.lat,
            "LONGITUDE": r.lon,
            "DATE": r.ts.isoformat(),
        }
        for r in sample
    )
    assert len(sample) == 1004
    assert_same_rows([tuple(row)[3:] for row in sample], map(search, requests))
    assert max(max_group_sizes) < 1.1 * nearest_weather.REQUESTS_PER_TASK


def test_irrelevant_readings_are_pruned_before_shuffle(spark):
    start, result_rows = datetime(2022, 1, 1), []
    reports = [
        make_report(start + timedelta(minutes=n), n % 70, f"S{n % 50}", str(n % 50))
        for n in range(20_000)
    ]
    requests = [make_report(start + timedelta(days=1), 0, "own", "3.1")]
    requests_df, reports_df = (
        to_reports(make_input_df(spark, "observations", rows))
        for rows in (requests, reports)
    )

    def run_query() -> None:
        result_rows.extend(
            nearest_weather.attach_nearest_weather(
                requests_df.select("lat", "lon", "ts"), reports_df
            ).collect()
        )

    assert measure_shuffle_bytes(spark, run_query) < 10 * len(reports)
    assert_same_rows(
        [row[2:] for row in result_rows], map(make_reference_search(reports), requests)
    )


@pytest.mark.parametrize("readings_per_source", [10_000, 20])
def test_matches_readings_across_time_blocks_and_from_skewed_sources(
    spark, monkeypatch, readings_per_source
):
    monkeypatch.setattr(nearest_weather, "READINGS_PER_SOURCE", readings_per_source)
    rng = random.Random(5)

    def make_random_report() -> dict:
        ts = datetime(1969, 12, 30) + timedelta(hours=rng.randrange(96))
        return make_report(
            ts,
            rng.randrange(3),
            rng.choice("AABC"),
            f"40.{max(rng.randrange(-9, 9), 0)}",
        )

    reports = [make_random_report() for _ in range(500)]
    requests = [make_random_report() for _ in range(300)]
    requests_df, reports_df = (
        to_reports(make_input_df(spark, "observations", rows))
        for rows in (requests, reports)
    )
    result_df = nearest_weather.attach_nearest_weather(
        requests_df.select("station", "lat", "lon", "ts"), reports_df
    )
    assert_same_rows(
        result_df.drop("station", "lat", "lon"),
        map(make_reference_search(reports), requests),
    )
