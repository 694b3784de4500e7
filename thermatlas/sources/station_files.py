"""Read station files as lines and parse the lines into cells."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, when

from thermatlas.functions.clock import is_valid_time
from thermatlas.functions.csv_text import extract_leading_cells, parse_cells
from thermatlas.functions.evaluation import expand_struct_once, once
from thermatlas.schema import COLUMNS
from thermatlas.skew import has_too_few_splits, repartition_by_cores
from thermatlas.sources.text_files import scan_lines

LINE_POSITION_COLUMNS = ("file_id", "line_no", "file_path")

IS_BAD = "kind IN ('malformed', 'bad_date')"
IS_REPORT = "kind = 'report'"


def as_lines(spark: SparkSession, source: DataFrame | str) -> DataFrame:
    """Return a DataFrame of lines from either a table of lines or the path to a folder of station files."""
    if not isinstance(source, DataFrame):
        return scan_lines(spark, source)
    return (
        repartition_by_cores(source, "file_id", "line_no")
        if has_too_few_splits(source)
        else source
    )


def classify_lines(lines: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Add each line's ``kind``, its four identifying cells and any additional requested ``columns``.

    The kind is the first match among ``blank``, ``malformed`` (not exactly 125 well-formed cells), ``header``,
    ``bad_date`` and ``report``. The entire line is always validated, but cells after the last requested column
    are not extracted.
    """
    parsed_columns = COLUMNS[
        : 1 + max(COLUMNS.index(name) for name in ("LONGITUDE", *columns))
    ]
    kind = (
        when(
            expr("_cells = ''"),
            expr(r"if(btrim(line, ' \t') = '', 'blank', 'malformed')"),
        )
        .when(expr("LATITUDE = 'LATITUDE'"), "header")
        .when(is_valid_time("DATE"), "report")
        .otherwise("bad_date")
    )
    return (
        lines.withColumn(
            "_cells", once(extract_leading_cells("line", len(parsed_columns)))
        )
        .select("*", expand_struct_once(parse_cells("_cells", parsed_columns)))
        .withColumn("kind", kind)
        .drop("_cells")
    )


def bad_lines(classified: DataFrame, position_columns: Sequence[str]) -> DataFrame:
    """Return the invalid lines with their ``position_columns``, kind and date cell."""
    return classified.filter(IS_BAD).selectExpr(
        *position_columns, "kind", "DATE AS date_cell", "line"
    )


def parse_observations(
    lines: DataFrame, columns: Sequence[str] = COLUMNS, on_error: str = "fail"
) -> DataFrame:
    """Parse each report line into columns, skipping headers and blank lines.

    A malformed line or an invalid date fails the job, or is skipped with ``on_error="drop"``.
    """
    if on_error not in ("fail", "drop"):
        raise ValueError(f"on_error must be 'fail' or 'drop', not {on_error!r}")
    predicate = IS_REPORT
    if on_error == "fail":
        predicate = f"if({IS_BAD}, raise_error('Bad line (' || kind || '): ' || line), {IS_REPORT})"
    passthrough_columns = [name for name in lines.columns if name != "line"]
    return (
        classify_lines(lines, columns)
        .filter(predicate)
        .selectExpr(*passthrough_columns, *columns)
    )
