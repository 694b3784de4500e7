"""Monthly means, and the mean of monthly means that the maps show."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from thermatlas.functions.clock import extract_year
from thermatlas.operators.reports import (
    coerce_numeric,
    select_monthly_readings,
    unpivot_fields,
)
from thermatlas.schema import LOCATION, TEMPERATURE, YEAR_LOCATION


def monthly_means(
    reports: DataFrame, measures: Sequence[str], keys: Sequence[str] = LOCATION
) -> DataFrame:
    """Compute each measure's mean (``MEASURE``) and count (``MEASURE_readings``), grouped by ``keys`` and month.

    Missing values are ignored separately for each measure. Months with no numeric values are kept with a null mean.
    ``year`` is derived from the month unless it is already a grouping key.
    """
    numeric_readings = coerce_numeric(
        select_monthly_readings(reports, measures, keys), measures
    )
    monthly = numeric_readings.groupBy(*keys, "month").agg(
        *[expr(f"avg({measure}) AS {measure}") for measure in measures],
        *[expr(f"count({measure}) AS {measure}_readings") for measure in measures],
    )
    return (
        monthly if "year" in keys else monthly.withColumn("year", extract_year("month"))
    )


def location_means(
    monthly: DataFrame, measures: Sequence[str], keys: Sequence[str] = YEAR_LOCATION
) -> DataFrame:
    """Average the monthly means by ``keys``, weighting each month equally regardless of its reading count."""
    return monthly.groupBy(*keys).agg(
        *[expr(f"avg({measure}) AS {measure}") for measure in measures]
    )


def field_values(monthly: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Unpivot :func:`location_means` to long format: ``year, lat, lon, field, value``."""
    return unpivot_fields(location_means(monthly, measures), YEAR_LOCATION, measures)


def monthly_temperatures(
    reports: DataFrame, keys: Sequence[str] = LOCATION
) -> DataFrame:
    """Return the key columns and ``year, month, readings, mean`` for each month with a temperature reading."""
    monthly = monthly_means(reports, [TEMPERATURE], keys)
    renamed = monthly.selectExpr(
        *keys,
        "year",
        "month",
        f"{TEMPERATURE}_readings AS readings",
        f"{TEMPERATURE} AS mean",
    )
    return renamed.filter("readings > 0")


def yearly_temperatures(reports: DataFrame) -> DataFrame:
    """Return the mean of monthly mean temperatures as ``year, lat, lon, value``, omitting years without data."""
    return location_means(monthly_temperatures(reports), ["mean"]).withColumnRenamed(
        "mean", "value"
    )


def compare_with_pooled_mean(monthly: DataFrame, measure: str) -> DataFrame:
    """Return both the mean of monthly means and the pooled mean of all readings for each location and year."""
    count_col = f"{measure}_readings"
    return monthly.groupBy(*YEAR_LOCATION).agg(
        expr(f"sum({count_col}) AS readings"),
        expr(f"int(count({measure})) AS months"),
        expr(f"avg({measure}) AS value"),
        expr(
            f"try_divide(sum({measure} * {count_col}), sum({count_col})) AS pooled_mean"
        ),
    )
