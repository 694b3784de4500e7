"""Aggregations for precipitation, wind, present weather and clouds, which a simple average would distort or drop."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

from thermatlas.functions.cells import (
    parse_sky_ceiling,
    parse_sky_cover,
    parse_weather_codes,
)
from thermatlas.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    from_epoch_seconds,
    to_month_label,
)
from thermatlas.operators.reports import (
    filter_numeric_reports,
    filter_known_stations,
    with_numeric_columns,
)
from thermatlas.operators.timeseries import assign_overlapping_stretches
from thermatlas.schema import LOCATION, PRECIPITATION, WIND_DIRECTION, WIND_SPEED

SECTORS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")
SPEED_STEP = 5
TOP_SPEED_CLASS = 30
# Below this magnitude, the mean wind vector has no meaningful direction.
CALM_RESULTANT = 1e-6


def hourly_precipitation(reports: DataFrame) -> DataFrame:
    """Return ``station, day, hour_of_day, hundredths, is_trace`` for each hour with an amount or a trace.

    Reports within an hour are cumulative, so the maximum is used. Amounts are integer hundredths of an
    inch, which keeps sums exact.
    """
    readings = with_numeric_columns(
        filter_known_stations(reports).filter(f"{PRECIPITATION} IS NOT NULL"),
        amount=PRECIPITATION,
    )
    hourly_totals = readings.groupBy("station", "day", "hour_of_day").agg(
        expr("max(amount) AS inches"),
        expr(f"bool_or({PRECIPITATION} = 'T') AS has_trace"),
    )
    hundredths_expr = "if(inches > 0, try_cast(rint(round(inches, 2) * 100) AS bigint), 0) AS hundredths"
    return (
        hourly_totals.filter("inches >= 0 OR has_trace")
        .selectExpr("*", hundredths_expr)
        .selectExpr(
            "station",
            "day",
            "hour_of_day",
            "hundredths",
            "has_trace AND hundredths = 0 AS is_trace",
        )
    )


def monthly_precipitation(hourly_totals: DataFrame) -> DataFrame:
    """Compute total precipitation, wet and trace hour counts, and the wettest day per station and month."""
    daily_stats = hourly_totals.groupBy("station", "day").agg(
        expr("count(*) AS hours"),
        expr("count_if(hundredths > 0) AS wet_hours"),
        expr("count_if(is_trace) AS trace_hours"),
        expr("sum(hundredths) AS total"),
    )
    return daily_stats.groupBy("station", to_month_label("day").alias("month")).agg(
        *[
            expr(f"int(sum({name})) AS {name}")
            for name in ("hours", "wet_hours", "trace_hours")
        ],
        expr("sum(total) AS hundredths"),
        expr(
            "min_by(day, struct(-total, day)) FILTER (WHERE total > 0) AS wettest_day"
        ),
        expr("max(total) AS wettest_hundredths"),
    )


def peak_rainfall_windows(
    hourly_totals: DataFrame, window_hours: Sequence[int] = (1, 2, 3)
) -> DataFrame:
    """Find the maximum rolling total per station, month and window length, among windows ending in a wet hour."""
    wet_hours = hourly_totals.filter("hundredths > 0").selectExpr(
        "station",
        "day",
        "hundredths",
        f"unix_date(day) * {SECONDS_PER_DAY}L + hour_of_day * {SECONDS_PER_HOUR} AS second",
    )
    window_template = (
        "OVER (PARTITION BY station, stretch ORDER BY second RANGE {} PRECEDING)"
    )
    rolling_totals = assign_overlapping_stretches(
        wet_hours, look_back=(max(window_hours) - 1) * SECONDS_PER_HOUR
    ).selectExpr(
        "*",
        *[
            f"sum(hundredths) {window_template.format((hours - 1) * SECONDS_PER_HOUR)} AS over_{hours}"
            for hours in window_hours
        ],
    )
    stack_args = ", ".join(f"{60 * hours}, over_{hours}" for hours in window_hours)
    return (
        rolling_totals.filter("is_own")
        .selectExpr(
            "station",
            "day",
            "second",
            f"stack({len(window_hours)}, {stack_args}) AS (minutes, total)",
        )
        .groupBy("station", to_month_label("day").alias("month"), "minutes")
        .agg(
            expr("max(total) AS hundredths"),
            from_epoch_seconds("min_by(second, struct(-total, second))").alias(
                "last_hour"
            ),
        )
    )


def _extract_winds(reports: DataFrame) -> DataFrame:
    return with_numeric_columns(
        filter_numeric_reports(reports, speed=WIND_SPEED).filter("speed >= 0"),
        direction=WIND_DIRECTION,
    )


def wind_vector_means(reports: DataFrame) -> DataFrame:
    """Compute the monthly resultant wind per location. Calms count as zero vectors; variable winds are excluded."""
    monthly_stats = (
        _extract_winds(reports)
        .filter("speed = 0 OR direction BETWEEN 0 AND 360")
        .selectExpr(
            *LOCATION,
            "month",
            "speed",
            "radians(coalesce(direction, 0) % 360) AS angle",
        )
        .groupBy(*LOCATION, "month")
        .agg(
            expr("count(*) AS readings"),
            expr("avg(speed) AS mean_speed"),
            expr("avg(speed * sin(angle)) AS east"),
            expr("avg(speed * cos(angle)) AS north"),
        )
    )
    is_calm = f"hypot(east, north) < {CALM_RESULTANT}"
    bearing_expr = "int(pmod(floor(round(degrees(atan2(east, north)), 9) + 0.5), 360))"
    return monthly_stats.selectExpr(
        *LOCATION,
        "month",
        "readings",
        "mean_speed",
        f"if({is_calm}, 0, hypot(east, north)) AS resultant_speed",
        f"if({is_calm}, NULL, {bearing_expr}) AS resultant_direction",
    )


def wind_rose(reports: DataFrame) -> DataFrame:
    """Compute each station's wind frequency distribution by compass sector and speed class."""
    sector_width = 360 / len(SECTORS)
    sector_expr = f"get(array{SECTORS}, int(floor((direction + {sector_width / 2}) / {sector_width}) % {len(SECTORS)}))"
    binned_winds = _extract_winds(filter_known_stations(reports)).selectExpr(
        "station",
        f"""CASE WHEN speed = 0 THEN 'CALM'
                 WHEN {WIND_DIRECTION} = 'VRB' THEN 'VRB'
                 WHEN direction BETWEEN 0 AND 360 THEN {sector_expr} END AS sector""",
        f"int(floor(least(speed, {TOP_SPEED_CLASS}) / {SPEED_STEP}) * {SPEED_STEP}) AS speed_from",
    )
    bin_counts = binned_winds.groupBy("station", "sector", "speed_from").agg(
        expr("count(sector) AS readings")
    )
    return bin_counts.filter("readings > 0").selectExpr(
        "*", "readings / sum(readings) OVER (PARTITION BY station) AS share"
    )


def present_weather_days(reports: DataFrame) -> DataFrame:
    """Count the hours, days and heavy-intensity hours with each weather code per station and month."""
    coded_reports = filter_known_stations(reports).filter(
        "HourlyPresentWeatherType IS NOT NULL"
    )
    daily_bitmasks = (
        coded_reports.withColumn(
            "signed_code", explode(parse_weather_codes("HourlyPresentWeatherType"))
        )
        .groupBy("station", "day", expr("right(signed_code, 2) AS code"))
        .agg(
            expr("bit_or(shiftleft(1, hour_of_day)) AS hour_bits"),
            expr(
                "bit_or(shiftleft(int(startswith(signed_code, '+')), hour_of_day)) AS heavy_bits"
            ),
        )
    )
    return daily_bitmasks.groupBy(
        "station", to_month_label("day").alias("month"), "code"
    ).agg(
        expr("int(sum(bit_count(hour_bits))) AS hours"),
        expr("int(count(*)) AS days"),
        expr("int(sum(bit_count(heavy_bits))) AS heavy_hours"),
    )


def cloud_cover_and_ceiling(reports: DataFrame) -> DataFrame:
    """Compute mean cloud cover in oktas, and minimum and mean ceiling in feet, per station and month."""
    sky_column = "HourlySkyConditions"
    monthly_stats = (
        filter_known_stations(reports)
        .filter(f"{sky_column} IS NOT NULL")
        .withColumns(
            {
                "cover": parse_sky_cover(sky_column),
                "ceiling": parse_sky_ceiling(sky_column),
            }
        )
        .groupBy("station", "month")
        .agg(
            expr("count(cover) AS readings"),
            expr("avg(cover) AS mean_cover"),
            expr("count(ceiling) AS ceilings"),
            expr("min(ceiling) AS lowest_ceiling"),
            expr("avg(ceiling) AS mean_ceiling"),
        )
    )
    return monthly_stats.filter("readings > 0")
