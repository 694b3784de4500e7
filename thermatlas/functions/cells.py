"""Column expressions for parsing cell values in station files."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from thermatlas.schema import COLUMNS

# Matches a decimal in ASCII digits. A plain cast is too permissive: it also accepts "4d", "NaN" and "0x1p3".
_NUMBER_PATTERN = (
    r"\A\s*+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\s*+\z"
)

# Sky layers look like "BKN:07 78": cover type, coverage in oktas (eighths), height in hundreds of feet.
_OKTAS_PATTERN = r"[A-Z]{2}:([0-9]{2})"
_CEILING_HEIGHT_PATTERN = r"(?:BKN|OVC|(?<![A-Z])VV):[0-9]{2} ([0-9]+)"

# Present weather looks like "-RA:02 BR:1 |RA |RA": each token starts with an optional intensity sign and a code.
_WEATHER_CODE_PATTERN = r"(?<![^ |])([+-]?[A-Z]{2})"


def _number_sql(cell: str) -> str:
    # Modulo infinity leaves finite values unchanged and turns an overflow like "1e999" into NaN.
    finite_sql = f"nanvl(try_cast({cell} AS double) % double('Infinity'), NULL)"
    return f"if({cell} RLIKE r'{_NUMBER_PATTERN}', {finite_sql}, NULL)"


def parse_number(cell: str) -> Column:
    """Parse the cell as a finite double. Return null for flagged values such as ``12s`` and any other text."""
    return expr(_number_sql(cell))


def is_flagged(cell: str) -> Column:
    """Check whether the cell is a number flagged as suspect (``s``) or variable (``V``)."""
    value_sql = _number_sql(f"left({cell}, length({cell}) - 1)")
    return expr(
        f"(endswith({cell}, 's') OR endswith({cell}, 'V')) AND {value_sql} IS NOT NULL"
    )


def parse_sky_cover(cell: str) -> Column:
    """Return the maximum layer coverage in oktas (8 for an obscured sky), or null if there are no layers."""
    max_oktas_sql = f"int(array_max(regexp_extract_all({cell}, '{_OKTAS_PATTERN}')))"
    return expr(f"nullif(least(coalesce({max_oktas_sql}, -1), 8), -1)")


def parse_sky_ceiling(cell: str) -> Column:
    """Return the height in feet of the lowest broken, overcast or obscuring layer, or null if there is none."""
    heights_sql = f"try_cast(regexp_extract_all({cell}, '{_CEILING_HEIGHT_PATTERN}') AS array<bigint>)"
    return expr(f"try_multiply(array_min({heights_sql}), 100)")


def parse_weather_codes(cell: str) -> Column:
    """Extract the two-letter present-weather codes, including any intensity signs."""
    return expr(f"regexp_extract_all({cell}, '{_WEATHER_CODE_PATTERN}')")


def count_non_empty_cells() -> Column:
    """Count the non-null values among a row's 125 cells."""
    return expr(f"size(array_compact(array({', '.join(COLUMNS)})))")


def report_digest() -> Column:
    """Hash all 125 cells with SHA-256 so reports can be compared without shuffling full rows."""
    return expr(f"unhex(sha2(to_json(array({', '.join(COLUMNS)})), 256))")
