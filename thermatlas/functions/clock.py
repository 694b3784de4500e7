"""Date and time expressions in station-local time, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)


def is_valid_time(text: str) -> Column:
    """Check whether the string is a valid timestamp in exactly the ``yyyy-MM-ddTHH:mm:ss`` format."""
    return expr(
        f"{text} RLIKE r'{_TIMESTAMP_PATTERN}' AND try_cast(substr({text}, 1, 10) AS date) IS NOT NULL"
    )


def calendar_parts(text: str) -> dict[str, Column]:
    """Derive ``ts``, ``year``, ``month``, ``day`` and ``hour_of_day`` from a valid timestamp string.

    Each part is extracted directly from the string, so a job that only groups by month never parses a timestamp.
    """
    return {
        "ts": expr(f"try_cast({text} AS timestamp_ntz)"),
        "year": extract_year(text),
        "month": to_month_label(text),
        "day": expr(f"try_cast(substr({text}, 1, 10) AS date)"),
        "hour_of_day": expr(f"try_cast(substr({text}, 12, 2) AS int)"),
    }


def extract_year(text: str) -> Column:
    """Extract the year from a month label or timestamp string."""
    return expr(f"try_cast(substr({text}, 1, 4) AS int)")


def to_month_label(time: str) -> Column:
    """Format a date, ``timestamp_ntz`` or timestamp string as a ``yyyy-MM`` label."""
    return expr(f"substr(cast({time} AS string), 1, 7)")


def month_number(month_label: str) -> Column:
    """Extract the month number (1 to 12) from a month label."""
    return expr(f"try_cast(substr({month_label}, 6, 2) AS int)")


def to_epoch_seconds(ts: str) -> Column:
    """Convert a ``timestamp_ntz`` to seconds since 1970-01-01."""
    return expr(f"cast({ts} - {_EPOCH} AS bigint)")


def from_epoch_seconds(seconds: str) -> Column:
    """Convert epoch seconds to a ``timestamp_ntz``. Inverse of :func:`to_epoch_seconds`."""
    return expr(f"{_EPOCH} + cast({seconds} AS INTERVAL SECOND)")
