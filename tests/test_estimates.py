import math
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import datetime
from statistics import fmean, stdev

import numpy as np
import pytest

from tests import brute_force
from tests.support import (
    append_parquet_file,
    assert_same_rows,
    make_input_df,
    make_report,
    measure_shuffle_bytes,
    query_duckdb,
)
from thermatlas.operators import coverage, estimates, homogenization
from thermatlas.operators.means import yearly_temperatures
from thermatlas.operators.reports import to_reports
from thermatlas.queries import estimates as queries
from thermatlas.queries.inputs import read_mappable_monthly_means, read_reports
from thermatlas.queries.neighbours import homogenize_station_series
from thermatlas.queries.statements import sql_statements
from thermatlas.schema import MEASURES, label


def test_approx_quantiles_are_within_rank_error(spark, tables):
    groups = defaultdict(list)
    for row in brute_force.reports(tables):
        for measure in MEASURES:
            if (value := brute_force.parse_number(row[measure])) is not None:
                groups[label(measure), row["DATE"][:7]].append(value)
    actual = queries.approx_measure_quantiles(spark, tables).collect()
    assert sorted(row[:3] for row in actual) == sorted(
        (*key, len(values)) for key, values in groups.items()
    )
    for field, month, count, *quantiles in actual:
        values = sorted(groups[field, month])
        for probability, value in zip((0.02, 0.5, 0.98), quantiles):
            assert value in values
            assert bisect_left(values, value) <= (probability + 0.001) * count + 1
            assert bisect_right(values, value) >= (probability - 0.001) * count - 1


def test_approx_distinct_counts_are_within_two_percent(spark, tables):
    rows_by_period = defaultdict(list)
    for row in brute_force.reports(tables):
        for period in (
            (row["DATE"][:7], row["DATE"][:4], "all")
            if row["STATION"] is not None
            else ()
        ):
            location = (row["LATITUDE"], row["LONGITUDE"])
            station_hour = (row["STATION"], row["DATE"][:13])
            rows_by_period[period].append((row["STATION"], location, station_hour))
    actual = queries.approx_distinct_coverage(spark, tables).collect()
    assert {row.period: row.reports for row in actual} == {
        period: len(rows) for period, rows in rows_by_period.items()
    }
    for period, _, *counts in actual:
        assert counts == pytest.approx(
            [len(set(column)) for column in zip(*rows_by_period[period])], rel=0.02
        )


def test_sample_mean_is_within_sampling_error(spark, tables):
    values_by_year = defaultdict(list)
    for row in yearly_temperatures(read_reports(spark, tables)).collect():
        values_by_year[row.year].append(row.value)
    actual = queries.sampled_location_estimate(spark, tables).collect()
    assert {row.year: row.locations for row in actual} == {
        year: len(values) for year, values in values_by_year.items()
    }
    for year, total, sample_size, estimate, _ in actual:
        assert sample_size == min(total, max(10, math.ceil(total / 10)))
        assert (
            abs(estimate - fmean(values_by_year[year]))
            <= 5 * stdev(values_by_year[year]) * math.sqrt(1 / sample_size - 1 / total)
            + 1e-9
        )


def test_sample_has_exact_size_and_expected_standard_error(spark):
    population_sizes = {2020: 1, 2021: 10, 2022: 11, 2023: 30_001}
    rows = [
        (year, str(n), None, float(n % 2))
        for year, size in population_sizes.items()
        for n in range(size)
    ]
    yearly_df = spark.createDataFrame(
        rows, "year int, lat string, lon string, value double"
    )
    actual = sorted(estimates.estimate_mean_from_sample(yearly_df).collect())
    assert [row.sampled for row in actual] == [1, 10, 10, 3001]
    assert [row.standard_error for row in actual[:2]] == [0, 0]
    # The values are binary, so their variance can be derived from the mean.
    _, total, sample_size, proportion, standard_error = actual[-1]
    assert standard_error == pytest.approx(
        math.sqrt(
            proportion
            * (1 - proportion)
            / (sample_size - 1)
            * (1 - sample_size / total)
        )
    )
    assert abs(proportion - 0.5) < 4 * standard_error
    assert_same_rows(
        estimates.estimate_mean_from_sample(yearly_df.repartition(3)), actual
    )


@pytest.mark.parametrize("max_bins", [10_000, 50], ids=["within rows", "by passes"])
def test_sigma_clipping_iterates_until_convergence(spark, tmp_path, max_bins):
    rng = random.Random(5)
    samples = {
        None: [rng.gauss(50, 3) for _ in range(200)]
        + [10.0**power for power in range(2, 7)],
        "constant": [7] * 30,
        "one spike": [1, 2] * 20 + [90],
    }
    rows = [
        make_report("2022-01-01T00:00:00", value, lat=lat)
        for lat, values in samples.items()
        for value in values
    ]
    append_parquet_file(tmp_path, "observations", rows)
    expected = query_duckdb(tmp_path, sql_statements()["clipped_monthly_means"])
    assert max(row[5] for row in expected) >= 5
    assert_same_rows(
        estimates.clipped_monthly_means(
            read_reports(spark, str(tmp_path)), max_bins=max_bins
        ),
        expected,
    )


def dense_fit(monthly_rows: list) -> list[tuple]:
    """Fit monthly levels by dense least squares. The minimum-norm offsets sum to zero in each connected component."""
    expected = []
    for hemisphere in ("north", "south"):
        rows = [row for row in monthly_rows if (row.y >= 0) == (hemisphere == "north")]
        months, month_idx = np.unique([row.month for row in rows], return_inverse=True)
        _, location_idx = np.unique(
            [f"{row.lat} {row.lon}" for row in rows], return_inverse=True
        )
        means = np.array([row.mean for row in rows])
        counts = np.bincount(month_idx)
        month_design = np.eye(len(months))[month_idx]
        location_design = np.eye(location_idx.max() + 1)[location_idx]
        demeaning_matrix = np.eye(len(rows)) - month_design @ (month_design / counts).T
        offsets = np.linalg.lstsq(
            demeaning_matrix @ location_design, demeaning_matrix @ means, rcond=1e-10
        )[0]
        levels = np.bincount(month_idx, means - offsets[location_idx]) / counts
        columns = (months, counts, np.bincount(month_idx, means) / counts, levels)
        expected += [
            (hemisphere, *row) for row in zip(*(column.tolist() for column in columns))
        ]
    return expected


def test_coverage_adjusted_series(spark, tables):
    assert_same_rows(
        queries.coverage_adjusted_series(spark, tables),
        dense_fit(read_mappable_monthly_means(spark, tables).collect()),
    )


def test_coverage_adjustment_handles_chained_and_disconnected_locations(
    spark, spark_setting
):
    spark_setting("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    rng = random.Random(2)
    spans = [(1.0, [month, month + 1]) for month in (*range(1, 20), 25, 26)] + [
        (1.0, [30]),
        (-1.0, [1]),
    ]
    rows = [
        (str(n), "0", y, f"m{m:02d}", rng.uniform(0, 90))
        for n, (y, months) in enumerate(spans)
        for m in months
    ]
    monthly_df = spark.createDataFrame(
        rows, "lat string, lon string, y double, month string, mean double"
    )
    assert_same_rows(
        coverage.coverage_adjusted_series(monthly_df), dense_fit(monthly_df.collect())
    )


def test_shift_is_attributed_to_the_correct_station_of_three(spark):
    rows = [
        make_report(
            datetime(2022, month, day),
            5 * day + 4 * (station == "moved" and month > 6),
            station,
            lat=f"40.{n}",
        )
        for n, station in enumerate(["moved", "steady", "patchy"])
        for month in range(1, 13)
        # Omitting the warm days for six months lowers the monthly means but must not be detected as a shift.
        for day in range(1, 3 if station == "patchy" and month > 6 else 9)
    ]
    homogenized_df = homogenization.homogenize_station_series(
        to_reports(make_input_df(spark, "observations", rows))
    )
    adjusted_df = homogenized_df.filter("adjustment != 0").select(
        "station", "month", "adjustment"
    )
    assert_same_rows(
        adjusted_df, [("moved", f"2022-0{month}", 4.0) for month in range(1, 7)]
    )


def test_homogenization_corrects_injected_shifts_without_adjusting_neighbours(spark):
    rng = random.Random(4)
    baseline = [
        50 - 20 * math.cos(month * math.pi / 6) + rng.gauss(0, 4) for month in range(36)
    ]
    injected_shifts = {
        "S0": [0] * 14 + [4] * 22,
        "S1": [0] * 10 + [-5] * 14 + [-2] * 12,
        "remote": [0] * 18 + [9] * 18,
    }
    rows = [
        make_report(
            datetime(2020 + month // 12, month % 12 + 1, 1),
            baseline[month]
            + 2 * n
            + injected_shifts.get(station, [0] * 36)[month]
            + rng.gauss(0, 0.3),
            station,
            lat="-60" if station == "remote" else f"40.{n}",
        )
        for n, station in enumerate([*(f"S{n}" for n in range(9)), "remote"])
        for month in range(36)
        if station in injected_shifts or rng.random() < 0.9
    ]
    actual = homogenization.homogenize_station_series(
        to_reports(make_input_df(spark, "observations", rows))
    ).collect()
    assert len(actual) == len(rows)
    for station in ("S0", "S1"):
        series = sorted(row for row in actual if row.station == station)
        expected_adjustments = [
            injected_shifts[station][-1] - shift for shift in injected_shifts[station]
        ]
        assert [row.adjustment for row in series] == pytest.approx(
            expected_adjustments, abs=0.5
        )
        assert series[-1].segment == len(set(injected_shifts[station]))
    assert {
        (row.segment, row.adjustment)
        for row in actual
        if row.station not in ("S0", "S1")
    } == {(1, 0)}


def test_homogenization_preserves_all_months_and_latest_level(spark, tables):
    values_by_station_month = defaultdict(list)
    for row in brute_force.reports(tables):
        if None not in (
            row["STATION"],
            value := brute_force.parse_number(row["HourlyDryBulbTemperature"]),
        ):
            values_by_station_month[row["STATION"], row["DATE"][:7]].append(value)
    actual = sorted(homogenize_station_series(spark, tables).collect())
    assert_same_rows(
        [row[:4] for row in actual],
        [
            (*key, len(values), fmean(values))
            for key, values in values_by_station_month.items()
        ],
    )
    assert all(
        row.adjusted_mean == row.mean
        for row in {row.station: row for row in actual}.values()
    )


def test_detects_all_shifts_when_nearest_stations_report_at_different_times(spark):
    rng = random.Random(5)
    levels = [level for level in (0, 5, 0, 5, 10, 5) for _ in range(6)]
    stations = [
        ("moved", "40", 0),
        *((f"near{n}", f"40.{n:03d}", 12) for n in range(1, 21)),
    ]
    rows = [
        make_report(
            datetime(2020 + month // 12, month % 12 + 1, 1, hour),
            rng.gauss(level, 0.3),
            station,
            lat=lat,
        )
        for station, lat, hour in [
            *stations,
            *((f"far{n}", f"41.{n}", 0) for n in range(3)),
        ]
        for month, level in enumerate(
            levels if station == "moved" else [0] * len(levels)
        )
    ]
    actual = sorted(
        homogenization.homogenize_station_series(
            to_reports(make_input_df(spark, "observations", rows))
        ).collect()
    )
    shifted_rows = [row for row in actual if row.station == "moved"]
    assert [row.segment for row in shifted_rows] == [
        month // 6 + 1 for month in range(36)
    ]
    assert [row.adjustment for row in shifted_rows] == pytest.approx(
        [5 - level for level in levels], abs=0.6
    )
    assert {
        (row.segment, row.adjustment) for row in actual if row.station != "moved"
    } == {(1, 0)}


def test_homogenizes_long_series_with_many_shifts_revisions_and_outliers(spark):
    rng = random.Random(6)
    levels = [3 * (month // 40 % 2) for month in range(520)]
    rows = []
    for station_idx in range(6):
        for month, level in enumerate(levels):
            seasonal_mean = (10 + station_idx) * math.cos(month * math.pi / 6)
            mean = (
                rng.gauss(seasonal_mean, 0.4)
                + level * (station_idx == 0)
                + 10 * (month % 97 == station_idx)
            )
            station_fields = {
                "station": f"S{station_idx}",
                "latitude": 10.0,
                "longitude": 179.9 if station_idx % 2 else -179.9,
            }
            for reported_mean in (-99.0, mean, math.nan):
                day = datetime(
                    1972 + month // 12, month % 12 + 1, 1 + len(rows) % 3
                ).date()
                rows.append(
                    station_fields
                    | {
                        "record_id": len(rows),
                        "month_start": day,
                        "mean_temperature": reported_mean,
                    }
                )
    actual = sorted(
        homogenization.homogenize_monthly_records(
            make_input_df(spark, "monthly_records", rows)
        ).collect()
    )
    assert [row.adjustment for row in actual[:520]] == pytest.approx(
        [-level for level in levels], abs=0.8
    )
    assert len(actual) == 6 * 520 and {row.segment for row in actual[520:]} == {1}


def test_whole_series_homogenization_matches_per_month_with_less_shuffle(spark):
    rng, records, reports, results = random.Random(7), [], [], []
    for station_idx, latitude in enumerate(
        [10 + n / 50 for n in range(20)] + [40, 40.1, 40.2, 60, 60.1, 80]
    ):
        start = rng.randrange(200 if station_idx < 20 else 40)
        for month in (
            month for month in range(start, start + 170) if rng.random() < 0.9
        ):
            day = datetime(1960 + month // 12, month % 12 + 1, 1)
            mean = round(rng.gauss(month % 12, 0.5), 1)
            mean += 4 * (station_idx % 5 == 0 and month > start + 80)
            station_fields = {
                "station": f"S{station_idx}",
                "latitude": float(latitude),
                "longitude": 7.0,
            }
            records.append(
                station_fields
                | {
                    "record_id": len(records),
                    "month_start": day.date(),
                    "mean_temperature": mean,
                }
            )
            reports.append(
                make_report(day, mean, f"S{station_idx}", str(latitude), "7")
            )

    def run_operator(operator, df) -> None:
        results.append(
            operator(df, test=homogenization.ShiftTest(months=12))
            .drop("readings")
            .collect()
        )

    records, reports = make_input_df(spark, "monthly_records", records), to_reports(
        make_input_df(spark, "observations", reports)
    )
    whole_series_bytes = measure_shuffle_bytes(
        spark, lambda: run_operator(homogenization.homogenize_monthly_records, records)
    )
    per_month_bytes = measure_shuffle_bytes(
        spark, lambda: run_operator(homogenization.homogenize_station_series, reports)
    )
    assert_same_rows(*results)
    assert whole_series_bytes < per_month_bytes / 2
