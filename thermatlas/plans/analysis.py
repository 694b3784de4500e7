"""Build time series and heatmap rows from plain or zipped station files.

A result folder contains these tables, and each run replaces the ones it writes:

- ``skipped_files``, ``unreadable_archives`` and ``bad_lines``: skipped or quarantined input, with the reason
- ``location_series``: every raw reading, per year and location
- ``sources``: archive and report counts, per year and location
- ``monthly_series``: the monthly means, per year and location
- ``heatmap``: the mean of monthly means as coloured map points, per year and field

The ``verdicts`` table accumulates across runs instead. It caches validation results for unchanged archives.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, xxhash64

from thermatlas.functions.clock import calendar_parts
from thermatlas.operators.heatmap import heatmap_layer
from thermatlas.operators.means import monthly_means
from thermatlas.operators.reports import select_location_readings, with_location
from thermatlas.operators.series import (
    location_series,
    monthly_series,
    monthly_series_schema,
    series_means,
)
from thermatlas.plans.acquisition import acquire
from thermatlas.schema import TEMPERATURE, YEAR_LOCATION, match_measures
from thermatlas.skew import join_null_safe
from thermatlas.sources.archives import (
    archives_from_files,
    as_archives,
    filter_finished,
)
from thermatlas.sources.listing import list_files
from thermatlas.sources.results import new_run, read_results, write_results
from thermatlas.sources.servers import Server
from thermatlas.sources.station_files import (
    LINE_POSITION_COLUMNS,
    IS_BAD,
    IS_REPORT,
    as_lines,
    bad_lines,
    classify_lines,
)
from thermatlas.sources.tuple_text import describe_reading_tuples, write_reading_tuples
from thermatlas.sources.unpacking import (
    read_archive_lines,
    check_archives,
    current,
    readable,
    unpack_archives,
    unreadable,
)
from thermatlas.sources.verdicts import ValidationCache
from thermatlas.workspace import cached, checkpoint, run_concurrently

DEFAULT_PATTERNS = (TEMPERATURE,)
MEMBER_PLACE = ("archive_id", "file_name", "member", "line_no")

_log = logging.getLogger(__name__)


@contextmanager
def parsed_once(
    lines: DataFrame,
    position_cols: Sequence[str],
    measures: Sequence[str],
    quarantine: Callable[[DataFrame], object],
) -> Iterator[DataFrame]:
    """Parse and cache the lines, pass malformed ones to ``quarantine``, and yield the valid reports.

    ``year`` is derived from each report's date unless the input already has that column.
    """
    year_cols = ["year"] if "year" in lines.columns else []
    columns = dict.fromkeys(
        [*position_cols, *year_cols, "kind", "DATE", "LATITUDE", "LONGITUDE", *measures]
    )
    parsed = classify_lines(lines, measures).selectExpr(
        *columns, f"if({IS_BAD}, line, NULL) AS line"
    )
    with cached(parsed):
        quarantine(bad_lines(parsed, position_cols))
        date_parts = {
            name: part
            for name, part in calendar_parts("DATE").items()
            if name not in year_cols
        }
        yield with_location(parsed.filter(IS_REPORT)).withColumns(
            date_parts | {"origin": xxhash64(*position_cols)}
        )


def _make_quarantine_writer(folder: str) -> Callable[[DataFrame], DataFrame]:
    return partial(write_results, path=f"{folder}/bad_lines")


def _save_location_series(
    reports: DataFrame, measures: Sequence[str], folder: str
) -> DataFrame:
    readings = select_location_readings(reports, measures, [*YEAR_LOCATION, "origin"])
    return write_results(
        location_series(readings, measures), f"{folder}/location_series"
    )


def save_monthly_series(
    reports: DataFrame, measures: Sequence[str], folder: str
) -> DataFrame:
    """Save one record of monthly means per year and location, and return the saved records."""
    series = monthly_series(monthly_means(reports, measures, YEAR_LOCATION), measures)
    return write_results(series, f"{folder}/monthly_series")


def export_location_series(
    spark: SparkSession,
    source: DataFrame | str,
    folder: str,
    patterns: Sequence[str] = DEFAULT_PATTERNS,
) -> DataFrame:
    """Save and return the location series for a DataFrame of lines or a folder of ``*.csv`` files."""
    measures = match_measures(patterns)
    with parsed_once(
        as_lines(spark, source),
        LINE_POSITION_COLUMNS,
        measures,
        _make_quarantine_writer(folder),
    ) as reports:
        return _save_location_series(reports, measures, folder)


def export_location_tuple_text(
    spark: SparkSession,
    source: DataFrame | str,
    folder: str,
    patterns: Sequence[str] = DEFAULT_PATTERNS,
) -> DataFrame:
    """Save the location readings as text in ``location_tuples``, then read it back and summarize each line."""
    measures = match_measures(patterns)
    with parsed_once(
        as_lines(spark, source),
        LINE_POSITION_COLUMNS,
        measures,
        _make_quarantine_writer(folder),
    ) as reports:
        write_reading_tuples(reports, measures, f"{folder}/location_tuples")
    return describe_reading_tuples(spark, measures, f"{folder}/location_tuples")


def export_monthly_series(
    spark: SparkSession,
    source: DataFrame | str,
    folder: str,
    patterns: Sequence[str] = DEFAULT_PATTERNS,
) -> DataFrame:
    """Save and return the monthly series for a DataFrame of lines or a folder of ``*.csv`` files."""
    measures = match_measures(patterns)
    with parsed_once(
        as_lines(spark, source),
        LINE_POSITION_COLUMNS,
        measures,
        _make_quarantine_writer(folder),
    ) as reports:
        return save_monthly_series(reports, measures, folder)


def heatmap_from_saved_series(
    spark: SparkSession, folder: str, patterns: Sequence[str] = DEFAULT_PATTERNS
) -> DataFrame:
    """Build, save and return the heatmap rows, using only the folder's saved monthly series.

    Raises ``ValueError`` and leaves the saved heatmap unchanged if a requested field is missing from the series.
    """
    measures = match_measures(patterns)
    saved_fields = (
        read_results(spark, f"{folder}/monthly_series")
        .schema["months"]
        .dataType.elementType.names
    )
    if missing := [measure for measure in measures if measure not in saved_fields]:
        raise ValueError(
            f"The monthly series in {folder} were saved without {', '.join(missing)}"
        )
    series = read_results(
        spark, f"{folder}/monthly_series", monthly_series_schema(measures)
    )
    return save_heatmap(series, measures, folder)


def save_heatmap(series: DataFrame, measures: Sequence[str], folder: str) -> DataFrame:
    """Save and return the heatmap rows for the given monthly series."""
    return write_results(
        heatmap_layer(series_means(series, measures), keep=["months"]),
        f"{folder}/heatmap",
    )


def _set_aside(validation_results: DataFrame, folder: str) -> None:
    write_results(unreadable(validation_results), f"{folder}/unreadable_archives")


def extract_members(
    spark: SparkSession, source: DataFrame | str, folder: str
) -> DataFrame:
    """Extract all readable archives, including superseded ones, and return the ``members`` table.

    The table has one row per member. Its ``file`` column points to the extracted file in the same run directory.
    """
    archives = filter_finished(as_archives(spark, source))
    validation_results = check_archives(archives)
    with new_run(spark, f"{folder}/members") as run_dir:
        members, _ = run_concurrently(
            spark,
            lambda: unpack_archives(
                archives,
                readable(validation_results),
                f"{run_dir}/_files",
                ["archive_id", "file_name"],
            ),
            lambda: _set_aside(validation_results, folder),
        )
        members.write.mode("append").parquet(run_dir)
    return read_results(spark, f"{folder}/members", members.schema)


def analyze(
    spark: SparkSession,
    source: DataFrame | str,
    folder: str,
    patterns: Sequence[str] = DEFAULT_PATTERNS,
) -> DataFrame:
    """Analyze the current archives in a DataFrame or download folder, and return the saved heatmap rows.

    Results are grouped by the year in the archive's name. Archives are never modified, and nothing is
    extracted to disk.
    """
    measures = match_measures(patterns)
    files = as_archives(spark, source)
    archives = filter_finished(files)
    validation_results = ValidationCache(spark, f"{folder}/verdicts").check(archives)
    lines = read_archive_lines(
        archives, current(validation_results), ["archive_id", "file_name", "year"]
    )
    count_exprs = expr("count(DISTINCT archive_id) AS archives"), expr(
        "count(*) AS reports"
    )
    with parsed_once(
        lines, MEMBER_PLACE, measures, _make_quarantine_writer(folder)
    ) as reports:
        return run_concurrently(
            spark,
            lambda: save_heatmap(
                save_monthly_series(reports, measures, folder), measures, folder
            ),
            lambda: _save_location_series(reports, measures, folder),
            lambda: write_results(
                reports.groupBy(*YEAR_LOCATION).agg(*count_exprs), f"{folder}/sources"
            ),
            lambda: _set_aside(validation_results, folder),
            lambda: _report_skipped(files, validation_results, folder),
        )[0]


def _report_skipped(
    files: DataFrame, validation_results: DataFrame, folder: str
) -> None:
    if readable(validation_results).isEmpty():
        _log.warning(
            "No archive counts, so the results are empty. %s/skipped_files tells why.",
            folder,
        )
    file_info = files.selectExpr(
        "archive_id",
        "version",
        f"{'path' if 'path' in files.columns else 'file_name'} AS file",
    )
    reason_expr = (
        "if(version IS NULL, 'Not named like a finished archive', problem) AS reason"
    )
    file_status = file_info.join(unreadable(validation_results), "archive_id", "left")
    skipped = file_status.selectExpr("archive_id", "file", reason_expr).filter(
        "reason IS NOT NULL"
    )
    write_results(skipped, f"{folder}/skipped_files")


def analyze_plain_archives(
    spark: SparkSession,
    download_folders: Sequence[str],
    folder: str,
    patterns: Sequence[str] = DEFAULT_PATTERNS,
) -> DataFrame:
    """Run :func:`analyze` on all files named ``YEAR_data.zip``, searching the download folders recursively."""
    files = reduce(
        DataFrame.union,
        (list_files(spark, path, recursive=True) for path in download_folders),
    )
    return analyze(
        spark,
        archives_from_files(files.dropDuplicates(["path"]), plain_names=True),
        folder,
        patterns,
    )


def location_summary(
    spark: SparkSession, folder: str, measure: str = TEMPERATURE
) -> DataFrame:
    """Return ``archives``, ``reports``, ``months`` and ``value`` per year and location from a saved analysis."""
    means = series_means(
        read_results(spark, f"{folder}/monthly_series"), [measure]
    ).drop("field")
    return join_null_safe(
        read_results(spark, f"{folder}/sources"), means, YEAR_LOCATION
    )


def listings_to_heatmap(
    spark: SparkSession,
    server: Server,
    download_folder: str,
    result_folder: str,
    years: Sequence[int] | None = None,
    patterns: Sequence[str] = DEFAULT_PATTERNS,
) -> DataFrame:
    """Download all station files for the given years and analyze them. A restart reuses finished archives."""
    acquisition = acquire(
        spark, server, download_folder, years, sample_size=None, resume=True
    )
    acquisition.require_complete()
    return analyze(spark, checkpoint(acquisition.archives()), result_folder, patterns)
