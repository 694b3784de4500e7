"""Parse and format station CSV lines. Each cell is unquoted, or fully quoted with inner quotes doubled.

Spark's CSV reader tolerates stray quotes and skips the cell count check once columns are pruned. Each line
is therefore validated with a regular expression first, so only well-formed text reaches ``from_csv``.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import expr, from_csv, regexp_extract

from thermatlas.schema import COLUMNS, build_string_schema

HEADER_LINE = ",".join(f'"{name}"' for name in COLUMNS) + "\n"

_CELL_PATTERN = r'(?>(?:"[^"]*+")++|[^",]*+)'
_CELL_AND_COMMA_PATTERN = rf'(?>"[^"]*+",|{_CELL_PATTERN},)'
_CELL_CONTENT_PATTERN = r'\G"?+((?<=")(?:[^"]++|"")*+|[^",]*+)"?+,'
# Boundary indices of the column groups that are entirely empty in most lines.
_GROUP_STARTS = [
    COLUMNS.index(name)
    for name in ("Sunrise", "MonthlyAverageRH", "REM", "BackupDirection")
]


def _cells_pattern(start: int, stop: int) -> str:
    """Build a regex for the cells in ``[start, stop)``. An empty group matches as one literal, which is much faster."""
    bounds = [
        start,
        *(index for index in _GROUP_STARTS if start < index < stop - 1),
        stop - 1,
    ]
    sizes = [end - begin for begin, end in pairwise(bounds)]
    return (
        "".join(
            "(?>{}|{}{{{}}}+)".format('"",' * size, _CELL_AND_COMMA_PATTERN, size)
            for size in sizes
        )
        + _CELL_PATTERN
    )


def extract_leading_cells(line: str, num_cells: int) -> Column:
    """Return the text of the first ``num_cells`` cells, or an empty string unless the line has exactly 125 cells."""
    trailing_pattern = (
        f",{_cells_pattern(num_cells, len(COLUMNS))}"
        if num_cells < len(COLUMNS)
        else ""
    )
    return regexp_extract(
        line, rf"\A({_cells_pattern(0, num_cells)}){trailing_pattern}\z", 1
    )


def parse_cells(text: str, column_names: Sequence[str]) -> Column:
    """Parse well-formed CSV text into a struct of unquoted cells. Empty cells become null."""
    # The parser ends a record at an unquoted U+FFFF, so quote every cell in the rare lines that contain one.
    quoted_sql = f"""trim(TRAILING ',' FROM regexp_replace({text} || ',', r'{_CELL_CONTENT_PATTERN}', '"$1",'))"""
    sanitized_text = expr(rf"if(contains({text}, '\uffff'), {quoted_sql}, {text})")
    # By default NUL escapes the escape character. Use a line feed instead, since it never occurs within a line.
    return from_csv(
        sanitized_text,
        build_string_schema(column_names),
        {"escape": '"', "charToEscapeQuoteEscaping": "\n"},
    )


def parse_header_cells(line: str) -> Column:
    """Split a well-formed line of any width into cells if its third cell is ``LATITUDE``; otherwise return null."""
    header_pattern = rf'\A{_CELL_AND_COMMA_PATTERN}{{2}}+(?:"LATITUDE"|LATITUDE)(?:,{_CELL_PATTERN})*+\z'
    cells_sql = f"regexp_extract_all({line} || ',', r'{_CELL_CONTENT_PATTERN}')"
    return expr(f"CASE WHEN {line} RLIKE r'{header_pattern}' THEN {cells_sql} END")


def to_quoted_line() -> Column:
    """Serialise a row's 125 cells as a fully quoted CSV line ending in a line feed."""
    cells_sql = ", ".join(f"""replace({name}, '"', '""')""" for name in COLUMNS)
    return expr(rf"""concat('"', array_join(array({cells_sql}), '","', ''), '"\n')""")
