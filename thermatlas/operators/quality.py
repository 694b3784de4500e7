"""Data quality checks for missing, duplicate and invalid values that would silently affect averages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when

from thermatlas.functions.cells import is_flagged, report_digest
from thermatlas.functions.clock import to_month_label
from thermatlas.functions.csv_text import parse_header_cells
from thermatlas.operators.heatmap import filter_mappable
from thermatlas.operators.reports import (
    filter_known_stations,
    unpivot_fields,
    with_numeric_columns,
)
from thermatlas.schema import (
    COLUMNS,
    DEW_POINT,
    HUMIDITY,
    LOCATION,
    MEASURES,
    TEMPERATURE,
    WIND_DIRECTION,
    WIND_SPEED,
)
from thermatlas.skew import with_group_totals
from thermatlas.sources.station_files import IS_BAD, IS_REPORT, classify_lines
from thermatlas.workspace import checkpoint

REPORT_KEY = ("station", "ts", "report_type")

# Rule name -> (column to report, SQL condition that identifies an impossible value).
PLAUSIBILITY_RULES = {
    "humidity_range": ("humidity", "humidity NOT BETWEEN 0 AND 100"),
    "direction_range": ("direction", "direction NOT BETWEEN 0 AND 360"),
    "negative_wind": ("speed", "speed < 0"),
    "dew_above_air": ("dew_point", "dew_point > temperature"),
    "gust_below_wind": ("gust", "gust < speed"),
}


def audit_file_headers(lines: DataFrame) -> DataFrame:
    """Validate each file's header against the 125 expected columns and report the first mismatch position."""
    expected_header = f"array({', '.join(map(repr, COLUMNS))})"
    mismatch_index = f"nullif(array_position(zip_with(header, {expected_header}, (a, b) -> a <=> b), false), 0) - 1"
    classified_lines = classify_lines(lines).withColumn(
        "header", parse_header_cells("line")
    )
    classified_lines = classified_lines.selectExpr(
        "file_id",
        "kind",
        "if(kind = 'blank', NULL, line_no) AS place",
        "array_size(header) AS width",
        f"int({mismatch_index}) AS difference",
    )
    file_stats = classified_lines.groupBy("file_id").agg(
        expr("min_by(width, place) AS header_cells"),
        expr("min_by(difference, place) AS first_difference"),
        expr(f"count_if({IS_REPORT}) AS reports"),
        expr(f"count_if({IS_BAD}) AS bad_lines"),
    )
    state_expr = """CASE WHEN header_cells IS NULL THEN 'absent'
                    WHEN first_difference IS NULL THEN 'match'
                    ELSE 'differs' END AS state"""
    return file_stats.selectExpr(
        "file_id",
        state_expr,
        "header_cells",
        "first_difference",
        "reports",
        "bad_lines",
    )


def profile_measure_cells(reports: DataFrame) -> DataFrame:
    """Count empty, numeric, flagged, trace and other cells per station and field."""
    cells = unpivot_fields(reports, ["station"], MEASURES, {"cell": "{}"})
    # Raw values have low cardinality per station, so aggregate first and parse each distinct value once.
    value_counts = cells.groupBy("station", "field", "cell").agg(
        expr("count(*) AS cells")
    )
    kind_expr = (
        when(expr("cell IS NULL"), "empty")
        .when(expr("value IS NOT NULL"), "numbers")
        .when(is_flagged("cell"), "flagged")
        .when(expr("cell = 'T'"), "trace")
        .otherwise("other")
    )
    kinds = ("empty", "numbers", "flagged", "trace", "other")
    return (
        with_numeric_columns(value_counts, value="cell")
        .withColumn("kind", kind_expr)
        .groupBy("station", "field")
        .agg(
            *[expr(f"sum(if(kind = '{kind}', cells, 0)) AS {kind}") for kind in kinds],
            expr("min(value) AS lowest"),
            expr("max(value) AS highest"),
        )
    )


def find_duplicate_reports(reports: DataFrame) -> DataFrame:
    """Find duplicate reports by ``REPORT_KEY``. ``versions > 1`` means the duplicates have conflicting values."""
    hashed_reports = with_numeric_columns(reports, temperature=TEMPERATURE).withColumn(
        "digest", report_digest()
    )
    key_stats = hashed_reports.groupBy(*REPORT_KEY).agg(
        expr("count(*) AS copies"),
        expr("count(DISTINCT digest) AS versions"),
        expr("min(received_at) AS first_received"),
        expr("max(received_at) AS last_received"),
        expr("min(temperature) AS lowest"),
        expr("max(temperature) AS highest"),
    )
    return key_stats.filter("copies > 1")


def find_location_key_conflicts(reports: DataFrame) -> DataFrame:
    """Return the location keys of points with multiple text variants or stations, with the most frequent variant."""
    station_counts = checkpoint(
        filter_mappable(
            reports.groupBy(*LOCATION, "station").agg(expr("count(*) AS reports"))
        )
    )
    key_variants = station_counts.groupBy("x", "y", *LOCATION).agg(
        expr("sum(reports) AS reports"), expr("count(station) AS stations")
    )
    # One row per key variant and one per station, so a single pass counts both for each point.
    variants_and_stations = key_variants.unionByName(
        station_counts.select("x", "y", "station").distinct(), allowMissingColumns=True
    )
    point_stats = with_group_totals(
        variants_and_stations,
        ["x", "y"],
        [*LOCATION, "station"],
        point_spellings=("sum", "int(lat IS NOT NULL)"),
        point_stations=("sum", "int(station IS NOT NULL)"),
        main=("min", "if(lat IS NULL, NULL, struct(-reports AS rarity, lat, lon))"),
    )
    return point_stats.filter(
        "lat IS NOT NULL AND (point_spellings > 1 OR point_stations > 1)"
    ).selectExpr(
        *LOCATION,
        "reports",
        "stations",
        "point_spellings",
        "point_stations",
        "main.lat AS main_lat",
        "main.lon AS main_lon",
    )


def monthly_completeness(reports: DataFrame) -> DataFrame:
    """Compute the fraction of hours with a temperature for every month from a station's first to its last."""
    readings = with_numeric_columns(
        filter_known_stations(reports), temperature=TEMPERATURE
    )
    daily_stats = readings.groupBy("station", "day").agg(
        expr("count(*) AS reports"),
        expr(
            "bit_or(if(temperature IS NULL, 0, shiftleft(1, hour_of_day))) AS hour_bits"
        ),
    )
    monthly_stats = daily_stats.groupBy(
        "station", expr("trunc(day, 'MONTH') AS start")
    ).agg(
        expr("sum(reports) AS reports"),
        expr("int(sum(bit_count(hour_bits))) AS hours_covered"),
        expr("int(count_if(hour_bits != 0)) AS days_covered"),
    )
    gap_end_expr = (
        "add_months(lead(start) OVER (PARTITION BY station ORDER BY start), -1)"
    )
    gap_filled = monthly_stats.selectExpr(
        "*", f"coalesce({gap_end_expr}, start) AS until"
    ).selectExpr(
        "*", "explode(sequence(0, int(months_between(until, start)))) AS ahead"
    )
    count_exprs = [
        f"if(ahead = 0, {name}, 0) AS {name}"
        for name in ("reports", "hours_covered", "days_covered")
    ]
    coverage_expr = (
        "if(ahead = 0, hours_covered / (24 * day(last_day(start))), 0) AS coverage"
    )
    return gap_filled.withColumn(
        "month", to_month_label("add_months(start, ahead)")
    ).selectExpr("station", "month", *count_exprs, coverage_expr)


def find_implausible_readings(reports: DataFrame) -> DataFrame:
    """Return one row per report and violated rule in :data:`PLAUSIBILITY_RULES`."""
    readings = with_numeric_columns(
        reports,
        humidity=HUMIDITY,
        direction=WIND_DIRECTION,
        speed=WIND_SPEED,
        gust="HourlyWindGustSpeed",
        dew_point=DEW_POINT,
        temperature=TEMPERATURE,
    )
    checks = [
        f"'{rule}', if({condition}, {column}, NULL)"
        for rule, (column, condition) in PLAUSIBILITY_RULES.items()
    ]
    check_results = readings.selectExpr(
        "station", "ts", f"stack({len(checks)}, {', '.join(checks)}) AS (rule, value)"
    )
    return check_results.filter("value IS NOT NULL")


def reconcile_daily_summaries(reports: DataFrame) -> DataFrame:
    """Compare each published daily high and low with that day's maximum and minimum hourly temperatures."""
    readings = with_numeric_columns(
        filter_known_stations(reports),
        temperature=TEMPERATURE,
        high="DailyMaximumDryBulbTemperature",
        low="DailyMinimumDryBulbTemperature",
    )
    daily_stats = readings.groupBy("station", "day").agg(
        expr("max(high) AS published_high"),
        expr("min(low) AS published_low"),
        expr("count(temperature) AS readings"),
        expr("max(temperature) AS observed_high"),
        expr("min(temperature) AS observed_low"),
    )
    return daily_stats.filter(
        "published_high IS NOT NULL OR published_low IS NOT NULL"
    ).selectExpr(
        "*",
        "published_high - observed_high AS high_gap",
        "published_low - observed_low AS low_gap",
    )
