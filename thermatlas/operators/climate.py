"""Temperature climatology. Readings are aggregated by period first, which bounds the size of every window."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from thermatlas.functions.clock import month_number, to_month_label
from thermatlas.operators.reports import filter_known_stations, extract_temperatures
from thermatlas.schema import LOCATION, YEAR_LOCATION

# Conventional thresholds, in degrees Fahrenheit.
HOT_DAY_THRESHOLD = 90
FROST_DAY_THRESHOLD = 32
DEGREE_DAY_BASE = 65


def daily_temperatures(reports: DataFrame) -> DataFrame:
    """Return ``station, day, readings, low, high, mean`` for each station and day with a temperature reading."""
    return (
        extract_temperatures(filter_known_stations(reports))
        .groupBy("station", "day")
        .agg(
            expr("count(*) AS readings"),
            expr("min(temperature) AS low"),
            expr("max(temperature) AS high"),
            expr("avg(temperature) AS mean"),
        )
    )


def monthly_climate_summary(daily: DataFrame) -> DataFrame:
    """Compute mean highs and lows, extremes, hot and frost days, and degree days per station and month."""
    degrees_above_base = f"((high + low) / 2 - {DEGREE_DAY_BASE})"
    return daily.groupBy("station", to_month_label("day").alias("month")).agg(
        expr("int(count(*)) AS days"),
        expr("avg(high) AS mean_high"),
        expr("avg(low) AS mean_low"),
        expr("max(high) AS highest"),
        expr("min(low) AS lowest"),
        expr(f"int(count_if(high > {HOT_DAY_THRESHOLD})) AS hot_days"),
        expr(f"int(count_if(low < {FROST_DAY_THRESHOLD})) AS frost_days"),
        expr(f"sum(greatest(-{degrees_above_base}, 0)) AS heating_degree_days"),
        expr(f"sum(greatest({degrees_above_base}, 0)) AS cooling_degree_days"),
    )


def heat_waves(daily: DataFrame, percentile: int = 90, min_days: int = 3) -> DataFrame:
    """Find runs of consecutive days whose high is at or above the given percentile of the station's daily highs."""
    ranked = daily.selectExpr(
        "station",
        "day",
        "high",
        "row_number() OVER (PARTITION BY station ORDER BY high) AS rank",
        f"({percentile} * count(*) OVER (PARTITION BY station) + 99) DIV 100 AS threshold_rank",
    )
    threshold = "max(if(rank = threshold_rank, high, NULL)) OVER (PARTITION BY station) AS threshold"
    hot_days = ranked.selectExpr("*", threshold).filter("high >= threshold")
    run_id = "unix_date(day) - row_number() OVER (PARTITION BY station ORDER BY day) AS spell"
    runs = (
        hot_days.selectExpr("*", run_id)
        .groupBy("station", "spell")
        .agg(
            expr("min(day) AS first_day"),
            expr("max(day) AS last_day"),
            expr("int(count(*)) AS days"),
            expr("max(threshold) AS threshold"),
            expr("max(high) AS peak"),
            expr("min_by(day, struct(-high, day)) AS peak_day"),
        )
    )
    return runs.filter(f"days >= {min_days}").drop("spell")


def diurnal_cycle(reports: DataFrame) -> DataFrame:
    """Compute mean temperature per location, season and hour, and its departure from the mean of the hourly means."""
    season = (
        "get(array('DJF', 'MAM', 'JJA', 'SON'), int(month_number % 12 DIV 3)) AS season"
    )
    hourly = (
        extract_temperatures(reports)
        .withColumn("month_number", month_number("month"))
        .groupBy(*LOCATION, expr(season), "hour_of_day")
        .agg(expr("count(*) AS readings"), expr("avg(temperature) AS mean"))
    )
    return hourly.selectExpr(
        "*", "mean - avg(mean) OVER (PARTITION BY lat, lon, season) AS departure"
    )


def year_over_year_change(monthly: DataFrame) -> DataFrame:
    """Compute each location's year-over-year change, using only the calendar months present in both years."""
    month_window = "OVER (PARTITION BY lat, lon, month_number ORDER BY year)"
    with_previous = (
        monthly.withColumn("month_number", month_number("month"))
        .repartition(*LOCATION)
        .selectExpr(
            "*",
            f"if(lag(year) {month_window} = year - 1, lag(mean) {month_window}, NULL) AS previous",
        )
    )
    yearly = (
        with_previous.filter("previous IS NOT NULL")
        .groupBy(*YEAR_LOCATION)
        .agg(
            expr("int(count(*)) AS months"),
            expr("avg(mean) AS mean"),
            expr("avg(previous) AS previous_mean"),
        )
    )
    return yearly.selectExpr("*", "mean - previous_mean AS change")


def fit_seasonal_cycle(monthly: DataFrame, min_months_of_year: int = 4) -> DataFrame:
    """Fit the annual harmonic ``level + a cos + b sin`` to each location's monthly means by least squares."""
    if min_months_of_year < 3:
        raise ValueError(
            "Three coefficients need at least three different months of the year"
        )
    angle = "2 * pi() * (month_number - 0.5D) / 12"
    terms = monthly.withColumn("month_number", month_number("month")).selectExpr(
        *LOCATION, "mean", "month_number", f"cos({angle}) AS c", f"sin({angle}) AS s"
    )
    location_window = "OVER (PARTITION BY lat, lon)"
    centred = terms.selectExpr(
        "*",
        f"bit_count(bit_or(shiftleft(1, month_number)) {location_window}) AS months_of_year",
        f"c - avg(c) {location_window} AS dc",
        f"s - avg(s) {location_window} AS ds",
        f"mean - avg(mean) {location_window} AS dm",
    ).filter(f"months_of_year >= {min_months_of_year}")
    moments = [
        f"sum(d{p} * d{q}) {location_window} AS {p}{q}"
        for p, q in ("cc", "ss", "cs", "cm", "sm")
    ]
    with_coefficients = centred.selectExpr("*", *moments).selectExpr(
        "*",
        "(cm * ss - sm * cs) / (cc * ss - cs * cs) AS cosine",
        "(sm * cc - cm * cs) / (cc * ss - cs * cs) AS sine",
    )
    return with_coefficients.groupBy(*LOCATION).agg(
        expr("int(count(*)) AS months"),
        expr("avg(mean - cosine * c - sine * s) AS level"),
        expr("max(cosine) AS a"),
        expr("max(sine) AS b"),
        expr("hypot(max(cosine), max(sine)) AS amplitude"),
        expr("sqrt(avg(pow(dm - cosine * dc - sine * ds, 2))) AS rmse"),
    )
