"""Edge cases with hand-computed results: ties, poles, the antimeridian, trace amounts and rounding."""

import math
from datetime import date, datetime

import pytest

from tests.support import (
    HEADER,
    append_parquet_file,
    assert_same_rows,
    csv_line,
    make_line_rows,
    make_report,
    collect_rows,
)
from thermatlas.queries import maps, neighbours, quality, weather

JANUARY = datetime(2022, 1, 1)
FEBRUARY = datetime(2022, 2, 1)
BASE_LOCATION = ("40.0", "-75.0")
KM_PER_DEGREE = 6371 * math.pi / 180


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, rows, table="observations"):
        append_parquet_file(tmp_path, table, rows)
        return query(spark, str(tmp_path))

    return run_query


def make_report_at(lat, lon, temperature, time=JANUARY, station="A") -> dict:
    return make_report(time, temperature, station, str(lat), str(lon))


def make_hourly_reports(
    field: str, readings: list[tuple[int, int, str | None]]
) -> list[dict]:
    """Build January reports from (day, hour, value) tuples."""
    return [
        make_report(datetime(2022, 1, day, hour), **{f"Hourly{field}": value})
        for day, hour, value in readings
    ]


def make_wind_reports(*readings: tuple, time=JANUARY) -> list[dict]:
    return [
        make_report(
            time, HourlyWindSpeed=str(speed), HourlyWindDirection=str(direction)
        )
        for speed, direction in readings
    ]


def test_extreme_locations_keeps_top_ten_and_breaks_ties_lexicographically(run):
    ranked_df = run(
        maps.extreme_locations,
        [
            *(make_report_at(lat, 0, 5) for lat in range(11)),
            make_report_at(50, 0, 9),
            make_report_at(91, 0, 99),
        ],
    )
    sorted_lats = ["0", "1", "10", "2", "3", "4", "5", "6", "7", "8"]
    expected = [("coldest", *entry) for entry in enumerate(sorted_lats, 1)]
    expected += [
        ("warmest", *entry) for entry in enumerate(["50", *sorted_lats[:9]], 1)
    ]
    assert_same_rows(ranked_df.select("side", "rank", "lat"), expected)


def test_latitude_bands_round_down_and_include_pole(run):
    rows = [
        make_report_at(90, 0, 0),
        make_report_at(90, 0, 2),
        make_report_at(80, 0, 3),
        make_report_at(80, 0, 8, FEBRUARY),
        make_report_at(-0.5, 0, 20),
    ]
    expected = [
        ("month", 80, 2022, "2022-01", 2, 2, 2.0, 1.0, 3.0),
        ("month", 80, 2022, "2022-02", 1, 1, 8.0, 8.0, 8.0),
        ("year", 80, 2022, None, 2, 3, 4.0, 1.0, 8.0),
        ("band", 80, None, None, 2, 3, 4.0, 1.0, 8.0),
        ("month", -10, 2022, "2022-01", 1, 1, 20.0, 20.0, 20.0),
        ("year", -10, 2022, None, 1, 1, 20.0, 20.0, 20.0),
        ("band", -10, None, None, 1, 1, 20.0, 20.0, 20.0),
        ("all", None, None, None, 3, 4, 8.0, 1.0, 20.0),
    ]
    assert_same_rows(run(maps.latitude_band_rollup, rows), expected)


def test_area_weights_apply_per_grid_cell_not_per_location(run):
    polar_weight = math.cos(math.radians(87.5))
    tropical_weight = math.cos(math.radians(2.5))
    means_df = run(
        maps.area_weighted_means,
        [
            make_report_at(90, 180, 0),
            make_report_at(85, -180, 10),
            make_report_at(0, 0, 80),
        ],
    )
    assert_same_rows(
        means_df,
        [
            (
                "2022-01",
                3,
                2,
                (5 * polar_weight + 80 * tropical_weight)
                / (polar_weight + tropical_weight),
                30.0,
            )
        ],
    )


def test_heatmap_frames_share_colour_scale(run):
    rows = [
        make_report_at(90, 180, 0),
        make_report_at(89.5, -179.5, 20),
        make_report_at(-0.5, 0.5, 20),
        make_report_at(-0.5, 0.5, 50, FEBRUARY),
    ]
    expected = [
        ("2022-01", 89, -180, 2, 10.0, 10.0, 50.0, 0.0),
        ("2022-01", -1, 0, 1, 20.0, 10.0, 50.0, 0.25),
        ("2022-02", -1, 0, 1, 50.0, 10.0, 50.0, 1.0),
    ]
    assert_same_rows(run(maps.monthly_heatmap_frames, rows), expected)


@pytest.mark.parametrize(
    "query, top",
    [
        (maps.heatmap_layer, 1),
        (maps.monthly_heatmap_frames, 1),
        (maps.heatmap_all_fields, 0),
    ],
)
def test_only_all_fields_heatmap_normalizes_tiny_range_to_zero(run, query, top):
    assert sorted(
        collect_rows(
            run(
                query, [make_report_at(1, 1, 1), make_report_at(2, 2, "1.0000000005")]
            ).select("norm")
        )
    ) == [(0,), (top,)]


def test_normalization_ignores_floating_point_error(run):
    assert collect_rows(
        run(
            maps.heatmap_layer,
            [*[make_report_at(1, 1, 0.1)] * 3, make_report_at(2, 2, 0.1)],
        ).select("norm")
    ) == [(0,), (0,)]


def test_legend_range_covers_only_rendered_points(run, tmp_path):
    append_parquet_file(tmp_path, "land_outlines", [])
    images_df = run(
        maps.render_heatmap_images,
        [make_report_at(1, 1, 10), make_report_at(2, 2, 20), make_report_at(95, 0, 99)],
    )
    assert collect_rows(images_df.select("locations", "vmin", "vmax")) == [(2, 10, 20)]


def test_gap_filling_wraps_across_antimeridian_but_not_pole(run):
    cells = {
        row[1:3]: row[3:]
        for row in collect_rows(
            run(
                maps.fill_grid_gaps,
                [make_report_at(90, 179, 10), make_report_at(89, -179, 40)],
            )
        )
    }
    assert len(cells) == 6 * 13 and max(lat for lat, _ in cells) == 89
    assert (cells[89, 179], cells[89, -180], cells[88, 179]) == (
        (0, 10),
        (1, 25),
        (1, 10),
    )
    assert (cells[87, 179], cells[84, 174]) == ((2, 15), (5, 10))


def test_tiles_average_locations_not_child_tiles(run):
    tiles_df = run(
        maps.heatmap_tile_pyramid,
        [
            make_report_at(-90, 180, 10),
            make_report_at(45, -90, 20),
            make_report_at(45, -89.9, 60),
        ],
    )
    expected = [
        (0, 0, 0, 3, 30.0, 10.0, 60.0),
        (8, 0, 255, 1, 10.0, 10.0, 10.0),
        (8, 128, 64, 2, 40.0, 20.0, 60.0),
    ]
    assert_same_rows(tiles_df.filter("zoom IN (0, 8)").drop("year"), expected)


def test_interpolation_wraps_around_pole_and_across_antimeridian(run):
    rows = [
        make_report_at(90, 0, -7),
        make_report_at(0.5, 179.5, 10),
        make_report_at(2.5, 179.5, 30),
    ]
    cells = {
        row[1:3]: row[3:] for row in collect_rows(run(maps.interpolated_surface, rows))
    }
    assert sum(lat > 80 for lat, _ in cells) == 2 * 360
    assert cells[88, -180] == pytest.approx((1, 1.5 * KM_PER_DEGREE, -7))
    assert cells[1, 179] == pytest.approx((2, KM_PER_DEGREE, 20)) and cells[-1, -180][
        ::2
    ] == pytest.approx((1, 10))
    far_weight = (2 * KM_PER_DEGREE) ** -2
    assert cells[0, 179] == pytest.approx(
        (2, 0, (10 + 30 * far_weight) / (1 + far_weight)), abs=1e-7
    )


def test_audit_classifies_matching_mismatched_and_missing_headers(run):
    line = csv_line(make_report(JANUARY))
    files = [
        [" ", HEADER, line],
        [HEADER.replace("DATE", "Date", 1)],
        ["STATION,DATE,LATITUDE"],
        [line, HEADER],
        [""],
    ]
    rows = [
        row
        for file_id, lines in enumerate(files)
        for row in make_line_rows(lines, file_id)
    ]
    expected = [
        (0, "match", 125, None, 1, 0),
        (1, "differs", 125, 1, 0, 0),
        (2, "differs", 3, 3, 0, 1),
    ]
    expected += [(3, "absent", None, None, 1, 0), (4, "absent", None, None, 0, 0)]
    assert_same_rows(run(quality.audit_file_headers, rows, "csv_lines"), expected)


def test_profile_assigns_each_value_to_one_category(run):
    values = [None, " -3", "4e1", "12s", "7V", "T", "t", "12S", "1ss", "NaN", " "]
    profile_df = run(
        quality.profile_measure_cells,
        [make_report(JANUARY, value, station=None) for value in values],
    )
    assert collect_rows(profile_df.filter("empty < 11")) == [
        (None, "DryBulbTemperature", 1, 2, 2, 1, 5, -3, 40)
    ]
    assert profile_df.count() == 16


def test_distinguishes_duplicates_from_corrections(run):
    rows = [
        make_report(JANUARY, 5),
        make_report(JANUARY, 5, received_at=FEBRUARY),
        make_report(JANUARY, "5.0"),
        make_report(JANUARY, "9s"),
    ]
    duplicates_df = run(
        quality.conflicting_reports,
        [*rows, make_report(JANUARY, 1, REPORT_TYPE="FM-15")],
    )
    assert collect_rows(duplicates_df) == [
        ("A", JANUARY, None, 4, 3, JANUARY, FEBRUARY, 5, 5)
    ]


def test_equivalent_coordinate_strings_are_key_conflicts(run):
    rows = [
        make_report_at("0", "5", 1),
        make_report_at("-0.0", "5", 1, station=None),
        make_report_at(7, 7, 1),
        make_report_at(7, 7, 1, station="B"),
        make_report_at(8, 8, 1),
    ]
    expected = [
        ("0", "5", 1, 1, 2, 1, "-0.0", "5"),
        ("-0.0", "5", 1, 0, 2, 1, "-0.0", "5"),
    ]
    assert_same_rows(
        run(quality.location_key_conflicts, rows),
        [*expected, ("7", "7", 2, 2, 1, 2, "7", "7")],
    )


def test_completeness_counts_empty_months_and_leap_days(run):
    rows = [
        make_report(datetime(2023, 12, 31), "M"),
        *(make_report(datetime(2024, 2, 29, *t), 1) for t in [(1,), (1, 30), (2,)]),
    ]
    expected = [
        ("2023-12", 1, 0, 0, 0.0),
        ("2024-01", 0, 0, 0, 0.0),
        ("2024-02", 3, 2, 1, 2 / 696),
    ]
    assert_same_rows(run(quality.monthly_completeness, rows).drop("station"), expected)


def test_plausibility_rules_accept_boundary_values(run):
    names = [
        "RelativeHumidity",
        "WindDirection",
        "WindSpeed",
        "DewPointTemperature",
        "WindGustSpeed",
    ]
    cases = [
        ("100", "360", "0", "50", "0"),
        ("101", "-1", "-2", "51", "-3"),
        ("101s", "VRB", None, "99s", "-3"),
    ]
    rows = [
        make_report(
            JANUARY,
            50,
            **{f"Hourly{name}": value for name, value in zip(names, values)},
        )
        for values in cases
    ]
    violations = sorted(
        collect_rows(run(quality.implausible_readings, rows).select("value", "rule"))
    )
    rules = [
        "gust_below_wind",
        "negative_wind",
        "direction_range",
        "dew_above_air",
        "humidity_range",
    ]
    assert violations == list(zip([-3, -2, -1, 51, 101], rules))


def test_reconciles_published_and_observed_daily_extremes(run):
    max_col = "DailyMaximumDryBulbTemperature"
    min_col = "DailyMinimumDryBulbTemperature"
    rows = [
        make_report(JANUARY, 70, **{max_col: "79"}),
        make_report(JANUARY, 78, **{max_col: "80", min_col: "60s"}),
    ]
    rows += [
        make_report(FEBRUARY, **{min_col: "3"}),
        make_report(datetime(2022, 3, 1), 1),
    ]
    reconciled_df = run(quality.reconcile_daily_summaries, rows)
    assert sorted(collect_rows(reconciled_df.drop("station"))) == [
        (date(2022, 1, 1), 80, None, 2, 78, 70, 2, None),
        (date(2022, 2, 1), None, 3, 0, None, None, None, None),
    ]


def test_heat_wave_ends_at_missing_day_and_reports_earliest_peak(run):
    highs = dict.fromkeys(range(1, 32), 50) | {
        3: 90,
        4: 95,
        5: 95,
        10: 90,
        11: 90,
        12: None,
        13: 90,
    }
    heat_waves_df = run(
        weather.heat_waves,
        [make_report(datetime(2022, 1, day), high) for day, high in highs.items()],
    )
    assert collect_rows(heat_waves_df) == [
        ("A", date(2022, 1, 3), date(2022, 1, 5), 3, 90, 95, date(2022, 1, 4))
    ]


def test_hot_and_frost_thresholds_are_exclusive_and_degree_days_are_unrounded(run):
    rows = [
        make_report(datetime(2022, 1, day), value)
        for day, value in [(1, 90), (1, 32), (2, 91), (2, 50), (3, 31)]
    ]
    expected = ("A", "2022-01", 3, 212 / 3, 113 / 3, 91.0, 31.0, 1, 1, 4.0 + 34, 5.5)
    assert_same_rows(run(weather.monthly_climate_summary, rows), [expected])


def test_winter_spans_year_boundary_and_hours_are_weighted_equally(run):
    rows = [
        make_report(datetime(2023, 12, 31), 10),
        make_report(FEBRUARY, 20),
        make_report(datetime(2022, 1, 1, 23, 59), 35),
    ]
    cycle_df = run(
        weather.diurnal_cycle, [*rows, make_report(datetime(2022, 3, 1), 7)]
    ).drop("lat", "lon")
    assert sorted(collect_rows(cycle_df)) == [
        ("DJF", 0, 2, 15, -10),
        ("DJF", 23, 1, 35, 10),
        ("MAM", 0, 1, 7, 0),
    ]


def test_year_over_year_compares_only_matching_months_of_consecutive_years(run):
    means = {
        (2020, 1): 0,
        (2022, 1): 10,
        (2022, 2): 20,
        (2022, 7): 90,
        (2023, 1): 13,
        (2023, 2): 19,
        (2023, 8): 99,
    }
    changes_df = run(
        weather.year_over_year_change,
        [make_report(datetime(*month, 1), mean) for month, mean in means.items()],
    )
    assert collect_rows(changes_df) == [(2023, *BASE_LOCATION, 2, 16, 15, 1)]


def test_seasonal_fit_recovers_coefficients_from_four_months(run):
    def seasonal_mean(month: int) -> float:
        return (
            50
            + 3 * math.cos(math.pi * (month - 0.5) / 6)
            - 4 * math.sin(math.pi * (month - 0.5) / 6)
        )

    samples = [
        (datetime(year, month, 1), error)
        for year, error in ((2022, 1), (2023, -1))
        for month in (1, 2, 6, 9)
    ]
    rows = [
        make_report(time, seasonal_mean(time.month) + error) for time, error in samples
    ]
    fits_df = run(
        weather.seasonal_cycle_fit,
        [
            *rows,
            *(make_report_at(1, 1, 5, time) for time, _ in samples if time.month < 9),
        ],
    )
    assert_same_rows(fits_df, [(*BASE_LOCATION, 8, 50.0, 3.0, -4.0, 5.0, 1.0)])


def test_precipitation_rounds_half_up_and_deduplicates_by_hour(run):
    readings = [
        (1, 0, "0.10"),
        (1, 0, "0.145"),
        (1, 0, "T"),
        (2, 0, "0.15"),
        (3, 0, "T"),
        (3, 0, "0"),
        (3, 1, "0.004"),
    ]
    readings += [(4, 0, "0.50s"), (4, 1, "-1")]
    rows = [
        *make_hourly_reports("Precipitation", readings),
        make_report(FEBRUARY, HourlyPrecipitation="T"),
    ]
    expected = [
        ("A", "2022-01", 4, 2, 1, 30, date(2022, 1, 1), 15),
        ("A", "2022-02", 1, 0, 1, 0, None, 0),
    ]
    assert_same_rows(run(weather.monthly_precipitation, rows), expected)


def test_wind_vector_mean_wraps_at_north_and_cancels_opposite_directions(run):
    rows = [
        *make_wind_reports((9, 350), (9, 10), (0, "VRB"), (5, "VRB"), (5, 361)),
        *make_wind_reports((4, 90), (4, 270), time=FEBRUARY),
    ]
    expected = [
        ("2022-01", 3, 6.0, 6 * math.cos(math.radians(10)), 0),
        ("2022-02", 2, 4.0, 0.0, None),
    ]
    assert_same_rows(run(weather.wind_vector_means, rows).drop("lat", "lon"), expected)


def test_wind_rose_breaks_ties_clockwise(run):
    wind_rose_df = run(
        weather.wind_rose,
        make_wind_reports(
            (0, 999), (4.9, "VRB"), (5, 22.5), (30, 337.5), (77, 360), (5, 361), (-1, 0)
        ),
    )
    expected = [
        ("CALM", 0, 1, 0.2),
        ("VRB", 0, 1, 0.2),
        ("NE", 5, 1, 0.2),
        ("N", 30, 2, 0.4),
    ]
    assert_same_rows(wind_rose_df.drop("station"), expected)


def test_weather_codes_count_distinct_hours(run):
    readings = [
        (1, 0, "-RA:02 BR:1 |RA |RA"),
        (1, 0, "+RASN"),
        (1, 1, "RA"),
        (2, 0, "|RA"),
    ]
    readings += [(3, 0, "ra --SN S"), (3, 1, None)]
    codes_df = run(
        weather.present_weather_days,
        make_hourly_reports("PresentWeatherType", readings),
    )
    assert_same_rows(
        codes_df.drop("station", "month"), [("RA", 3, 2, 1), ("BR", 1, 1, 0)]
    )


def test_cloud_cover_is_capped_and_ceiling_requires_broken_overcast_or_obscured_layer(
    run,
):
    values = ["FEW:02 7 BKN:07 78 OVC:08 90", "VV:09 2", "CLR:00", "BKN:05", "junk 12"]
    cloud_cover_df = run(
        weather.cloud_cover_and_ceiling,
        make_hourly_reports("SkyConditions", [(1, 0, value) for value in values]),
    )
    assert collect_rows(cloud_cover_df) == [
        ("A", "2022-01", 4, (8 + 8 + 0 + 5) / 4, 2, 200, 4000)
    ]


def test_landmass_includes_boundary_points_and_breaks_ties_by_lowest_id(run, tmp_path):
    def make_land_outline(land_id: int, *vertices: tuple) -> dict:
        ring = [{"lon": lon, "lat": lat} for lon, lat in (*vertices, vertices[0])]
        return {"land_id": land_id, "land_name": f"land {land_id}", "ring": ring}

    outlines = [
        make_land_outline(0, (0, 0), (9, 9)),
        make_land_outline(1, (0, 0), (4, 0), (0, 4)),
        make_land_outline(2, (0, 0), (0, 5), (5, 5), (5, 0)),
    ]
    append_parquet_file(tmp_path, "land_outlines", outlines)
    rows = [
        make_report_at(1, 1, 10),
        make_report_at(2, 2, 20),
        make_report_at(3, 3, 30),
        make_report_at(5, 5, 50),
        make_report_at(6, 6, 60),
    ]
    locations_df = run(maps.locations_by_landmass, rows).select(
        "value", "land_id", "land_locations", "land_mean"
    )
    expected_on_land = [(10, 1, 2, 15), (20, 1, 2, 15), (30, 2, 2, 40), (50, 2, 2, 40)]
    assert sorted(collect_rows(locations_df)) == [*expected_on_land, (60, None, 1, 60)]


def test_correlation_requires_three_days_and_nonzero_variance(run):
    series = {
        "179.9": [1, 2, 3],
        "-179.9": [3, 1, 2],
        "179": [5, 5, 5],
        "-178": [2, 4],
        "0": [1, 2, 3],
    }
    rows = [
        make_report_at(0, lon, value, datetime(2022, 1, day))
        for lon in series
        for day, value in enumerate(series[lon], 1)
    ]
    pairs_df = (
        run(neighbours.neighbour_correlation, rows)
        .filter("lon = '179.9'")
        .drop("lat", "lon", "neighbour_lat")
    )
    assert_same_rows(
        pairs_df,
        [("-179.9", 3, 0.0, -0.5), ("179", 3, -3.0, None), ("-178", 2, -1.5, None)],
    )
