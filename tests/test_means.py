"""Test the pipeline from station file to heatmap on a dataset small enough to verify by hand."""

from datetime import datetime, timedelta

import pytest

from tests.support import (
    HEADER,
    assert_same_rows,
    csv_line,
    make_input_df,
    make_line_rows,
    make_report,
    collect_rows,
)
from thermatlas.operators import series
from thermatlas.operators.heatmap import heatmap_layer
from thermatlas.operators.means import field_values, location_means, monthly_means
from thermatlas.operators.reports import to_reports
from thermatlas.schema import LOCATION, TEMPERATURE, WIND_SPEED
from thermatlas.sources.station_files import parse_observations
from thermatlas.workspace import checkpoint

MEASURES = [TEMPERATURE, WIND_SPEED]
ROWS = [
    make_report(
        date,
        temperature,
        station,
        lat,
        lon,
        HourlyWindSpeed=wind,
        NAME="TEST FIELD, XX US",
    )
    for station, date, lat, lon, temperature, wind in [
        ("A", "2022-01-01T00:00:00", "40.0", "-75.0", "10", "4"),
        ("A", "2022-01-15T12:00:00", "40.0", "-75.0", "20", None),
        ("B", "2022-01-31T23:59:59", "40.0", "-75.0", "30", "8"),
        ("A", "2022-02-01T00:00:00", "40.0", "-75.0", "50", "*"),
        ("A", "2022-02-02T00:00:00", "40.0", "-75.0", "99s", None),
        ("A", "2022-03-13T02:30:00", "40.0", "-75.0", None, "12"),
        ("C", "2022-01-01T00:00:00", "-33.5", "151.25", "70", "0"),
        ("C", "2022-01-01T00:00:00", "-33.5", "151.25", "70", "0"),
        ("C", "2022-01-02T00:00:00", "-33.5", "151.25", "85", "3"),
        ("D", "2022-01-01T00:00:00", "40.00", "-75.0", "-5", None),
        ("E", "2022-01-01T00:00:00", "0.0", "0.0", "*", None),
    ]
]


def compute_monthly_means(spark, rows):
    lines_df = make_input_df(
        spark, "csv_lines", make_line_rows([HEADER, *map(csv_line, rows), "", HEADER])
    )
    return monthly_means(to_reports(parse_observations(lines_df)), MEASURES)


def test_monthly_means_skip_missing_values_per_field(spark):
    assert_same_rows(
        compute_monthly_means(spark, ROWS).select(*LOCATION, "month", *MEASURES),
        [
            ("40.0", "-75.0", "2022-01", 20.0, 6.0),
            ("40.0", "-75.0", "2022-02", 50.0, None),
            ("40.0", "-75.0", "2022-03", None, 12.0),
            ("-33.5", "151.25", "2022-01", 75.0, 1.0),
            ("40.00", "-75.0", "2022-01", -5.0, None),
            ("0.0", "0.0", "2022-01", None, None),
        ],
    )


@pytest.mark.parametrize(
    "rows", [ROWS, ROWS + ROWS[:3] * 5], ids=["as given", "one month repeated"]
)
def test_location_means_weight_months_equally(spark, rows):
    assert_same_rows(
        location_means(compute_monthly_means(spark, rows), MEASURES, LOCATION),
        [
            ("40.0", "-75.0", 35.0, 9.0),
            ("-33.5", "151.25", 75.0, 1.0),
            ("40.00", "-75.0", -5.0, None),
            ("0.0", "0.0", None, None),
        ],
    )


def test_each_field_has_its_own_colour_scale(spark):
    null_lat_report = make_report("2022-01-01T00:00:00", 500, lat=None)
    layer_df = heatmap_layer(
        field_values(compute_monthly_means(spark, [*ROWS, null_lat_report]), MEASURES)
    )
    assert_same_rows(
        layer_df.select(
            "title", "x", "y", "value", "vmin", "vmax", "norm", "color_index"
        ),
        [
            ("DryBulbTemperature Heatmap", -75.0, 40.0, 35.0, -5.0, 75.0, 0.5, 128),
            ("DryBulbTemperature Heatmap", 151.25, -33.5, 75.0, -5.0, 75.0, 1.0, 255),
            ("DryBulbTemperature Heatmap", -75.0, 40.0, -5.0, -5.0, 75.0, 0.0, 0),
            ("WindSpeed Heatmap", -75.0, 40.0, 9.0, 1.0, 9.0, 1.0, 255),
            ("WindSpeed Heatmap", 151.25, -33.5, 1.0, 1.0, 9.0, 0.0, 0),
        ],
    )


def test_single_location_maps_to_first_colour(spark):
    layer_df = heatmap_layer(
        field_values(compute_monthly_means(spark, ROWS[:1]), MEASURES)
    )
    assert collect_rows(layer_df.select("norm", "color_index")) == [(0.0, 0)] * 2


def test_nest_splits_long_series_into_bounded_ordered_chunks(spark):
    start = datetime(2022, 1, 1)
    groups = {
        None: [
            (start + timedelta(hours=n % 70), str(n % 3) if n % 5 else None)
            for n in range(333)
        ],
        "copies": [(start, "1")] * 250,
        "just fits": [(start + timedelta(hours=n), "2") for n in range(20)],
    }
    rows = [
        (key, *item, origin)
        for key, items in groups.items()
        for origin, item in enumerate(items)
    ]
    readings_df = spark.createDataFrame(
        rows, "lat string, ts timestamp_ntz, cell string, origin int"
    )
    nested_df = checkpoint(
        series.nest(readings_df, ["lat"], ["ts", "cell"], "readings", piece_items=20)
    )

    assert max(record.length for record in nested_df.collect()) == 20
    assert nested_df.filter("lat = 'just fits'").count() == 1
    expected = [
        (key, seq, *item, len(items))
        for key, items in groups.items()
        for seq, item in enumerate(
            sorted(items, key=lambda item: (item[0], item[1] or "")), start=1
        )
    ]
    assert_same_rows(series.unnest(nested_df, ["lat"], "readings"), expected)
