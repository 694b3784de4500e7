"""Time series results must not depend on time bucket boundaries."""

import random
import re
from datetime import datetime, timedelta

import pytest

from tests.support import (
    append_parquet_file,
    assert_same_rows,
    make_report,
    query_duckdb,
)
from thermatlas import skew
from thermatlas.operators import timeseries
from thermatlas.queries.catalog import all_queries
from thermatlas.queries.statements import sql_statements


@pytest.fixture(scope="module")
def busy_dir(spark, tmp_path_factory) -> str:
    rng, rows = random.Random(9), []
    for station, change_rate in (("steady", 0.01), ("restless", 0.5)):
        time, temperature = datetime(1969, 11, 1), 50
        for _ in range(1500):
            (step_seconds,) = rng.choices(
                [1, 1799, 3600, 10800, 21600, 86400, 86401], [20, 30, 30, 9, 9, 1, 1]
            )
            time += timedelta(seconds=step_seconds)
            temperature = (
                rng.choice([30, 45, 46, 70])
                if rng.random() < change_rate
                else temperature
            )
            fields = {
                "NAME": str(temperature),
                "HourlyPrecipitation": f"0.{rng.randrange(4)}",
            }
            rows.append(make_report(time, temperature, station, **fields))
    folder = tmp_path_factory.mktemp("busy")
    append_parquet_file(folder, "observations", rows)
    return str(folder)


@pytest.mark.parametrize("stretch", [timeseries.STRETCH_SECONDS, 7200])
@pytest.mark.parametrize(
    "name",
    [
        "temperature_spikes",
        "stuck_sensor_runs",
        "hourly_resample",
        "rolling_temperature",
        "station_history",
        "peak_rainfall_windows",
    ],
)
def test_time_bucketed_results_match_per_station_windows(
    spark, busy_dir, monkeypatch, name, stretch
):
    monkeypatch.setattr(timeseries, "STRETCH_SECONDS", stretch)
    expected = query_duckdb(busy_dir, sql_statements()[name])
    assert expected
    assert_same_rows(all_queries()[name](spark, busy_dir), expected)


def test_stuck_sensor_runs_plan_does_not_aggregate_by_segment(spark, busy_dir, capsys):
    all_queries()["stuck_sensor_runs"](spark, busy_dir).explain()
    assert not re.search(r"Aggregate\(keys?=\[[^]]*segment", capsys.readouterr().out)


def max_partition_load(df, weight_expr: str = "1") -> int:
    loads_df = (
        df.selectExpr("spark_partition_id() AS task", f"{weight_expr} AS weight")
        .groupBy("task")
        .sum("weight")
    )
    return max(load for _, load in loads_df.collect())


@pytest.fixture
def many_stations_dir(tmp_path, monkeypatch, spark_setting) -> str:
    """Write 4,000 reports, each a new station version, and configure 100 rows per task and one shuffle partition."""
    monkeypatch.setattr(skew, "TASK_ROWS", 100)
    spark_setting("spark.sql.shuffle.partitions", "1")
    times = [datetime(2022, 1, 1, hour) for hour in range(8)]
    rows = [
        make_report(time, 50, f"S{station_id}", NAME=str(time.hour % 2))
        for station_id in range(500)
        for time in times
    ]
    append_parquet_file(tmp_path, "observations", rows)
    return str(tmp_path)


@pytest.mark.parametrize(
    "name", ["station_history", "stuck_sensor_runs", "publish_clean_temperatures"]
)
def test_segment_detection_bounds_partition_size(
    spark, many_stations_dir, monkeypatch, name
):
    original_fn, captured = timeseries._segments, []
    monkeypatch.setattr(
        timeseries,
        "_segments",
        lambda *args: captured.append(original_fn(*args)) or captured[-1],
    )
    all_queries()[name](spark, many_stations_dir)
    (segments_df,) = captured
    assert max_partition_load(segments_df, "points") <= 200


def test_station_history_bounds_partition_size(spark, many_stations_dir):
    history_df = all_queries()["station_history"](spark, many_stations_dir)
    assert max_partition_load(history_df) <= 200
    assert_same_rows(
        history_df, query_duckdb(many_stations_dir, sql_statements()["station_history"])
    )


def test_skewed_duplicates_are_aggregated_before_repartitioning(
    spark, tmp_path, monkeypatch
):
    duplicate_rows = [
        make_report("2022-01-01T00:00:01", NAME=name) for name in ("a", "b", None)
    ] * 100
    other_rows = [
        make_report(f"2022-01-01T00:{time}", NAME="a")
        for time in ("00:00", "00:02", "05:00")
    ]
    append_parquet_file(tmp_path, "observations", duplicate_rows + other_rows)
    monkeypatch.setattr(timeseries, "STRETCH_SECONDS", 60)
    input_counts = []

    def record_input_count(df, *args):
        input_counts.append(df.count())
        return skew.in_bounded_tasks(df, *args)

    monkeypatch.setattr(timeseries, "in_bounded_tasks", record_input_count)
    history_df = all_queries()["station_history"](spark, str(tmp_path))
    assert [(row.name, row.report_times) for row in sorted(history_df.collect())] == [
        ("a", 1),
        ("b", 1),
        ("a", 2),
    ]
    assert max(input_counts) == 4
