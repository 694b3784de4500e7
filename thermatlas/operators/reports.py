"""Parse raw observation rows into reports and extract readings for downstream analyses.

A *report* is a non-header row with a valid ``DATE``. :func:`to_reports` adds all commonly needed columns
at once; column pruning ensures Spark reads and computes only those a job uses.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when

from thermatlas.functions.cells import parse_number
from thermatlas.functions.clock import calendar_parts, is_valid_time
from thermatlas.functions.evaluation import once
from thermatlas.schema import LOCATION, TEMPERATURE, label, match_measures


def drop_header_rows(observations: DataFrame) -> DataFrame:
    """Drop header rows wherever they occur. Rows with a null latitude are kept."""
    return observations.filter("NOT (LATITUDE <=> 'LATITUDE')")


def month_bucket(observations: DataFrame, on_error: str = "fail") -> DataFrame:
    """Add ``ts``, ``year``, ``month``, ``day`` and ``hour_of_day`` from ``DATE``.

    An invalid date fails the job by default. With ``on_error="drop"``, the row is dropped instead.
    """
    if on_error not in ("fail", "drop"):
        raise ValueError(f"on_error must be 'fail' or 'drop', not {on_error!r}")
    is_valid = is_valid_time("DATE")
    if on_error == "fail":
        is_valid = when(is_valid, True).otherwise(
            expr("raise_error('Bad DATE: ' || coalesce(DATE, '(empty)'))")
        )
    return observations.filter(is_valid).withColumns(calendar_parts("DATE"))


def with_location(df: DataFrame) -> DataFrame:
    """Add the raw coordinate strings as ``lat`` and ``lon``."""
    return df.selectExpr("*", "LATITUDE AS lat", "LONGITUDE AS lon")


def to_reports(observations: DataFrame, on_error: str = "drop") -> DataFrame:
    """Filter observations to reports and add calendar, location, ``station`` and ``report_type`` columns."""
    reports = with_location(month_bucket(drop_header_rows(observations), on_error))
    return reports.withColumns(
        {"station": expr("STATION"), "report_type": expr("REPORT_TYPE")}
    )


def filter_known_stations(reports: DataFrame) -> DataFrame:
    """Keep reports with a non-null ``station``."""
    return reports.filter("station IS NOT NULL")


def with_numeric_columns(reports: DataFrame, **cells: str) -> DataFrame:
    """Add a double column for each ``name=source_column`` argument. Non-numeric values become null."""
    return reports.withColumns(
        {name: parse_number(source_column) for name, source_column in cells.items()}
    )


def filter_numeric_reports(reports: DataFrame, **cells: str) -> DataFrame:
    """Like :func:`with_numeric_columns`, but keep only reports where every source value is numeric."""
    for name, source_column in cells.items():
        non_null_reports = reports.filter(f"{source_column} IS NOT NULL")
        reports = non_null_reports.withColumn(
            name, once(parse_number(source_column))
        ).filter(f"{name} IS NOT NULL")
    return reports


def extract_temperatures(reports: DataFrame) -> DataFrame:
    """Keep reports with a numeric dry-bulb value and add it as ``temperature``."""
    return filter_numeric_reports(reports, temperature=TEMPERATURE)


def coerce_numeric(df: DataFrame, measures: Iterable[str]) -> DataFrame:
    """Convert measure columns to doubles, keeping their names. Non-numeric values become null."""
    return with_numeric_columns(df, **{measure: measure for measure in measures})


def select_measures(
    df: DataFrame, patterns: Iterable[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns, then the hourly columns matching any pattern. Raise if none match."""
    return df.selectExpr(*keep, *match_measures(patterns))


def select_location_readings(
    reports: DataFrame, measures: Sequence[str], keys: Sequence[str] = LOCATION
) -> DataFrame:
    """Select the key, timestamp and raw measure columns."""
    return reports.selectExpr(*keys, "ts", *measures)


def select_monthly_readings(
    reports: DataFrame, measures: Sequence[str], keys: Sequence[str] = LOCATION
) -> DataFrame:
    """Select the key, month and raw measure columns."""
    return reports.selectExpr(*keys, "month", *measures)


def unpivot_fields(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    value_templates: Mapping[str, str] | None = None,
) -> DataFrame:
    """Unpivot to one row per input row and measure, with the keys, the measure label as ``field``, and ``value``.

    Nulls are preserved. ``value_templates`` overrides the value columns by mapping each output column to a
    template for its source column name, e.g. ``{"mean": "{}", "readings": "{}_readings"}``.
    """
    value_templates = value_templates or {"value": "{}"}
    stack_rows = [
        ", ".join(
            [
                f"'{label(measure)}'",
                *(template.format(measure) for template in value_templates.values()),
            ]
        )
        for measure in measures
    ]
    return df.selectExpr(
        *keys,
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (field, {', '.join(value_templates)})",
    )
