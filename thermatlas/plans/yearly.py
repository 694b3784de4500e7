"""Poll for the archives of expected years and publish their results to stable paths.

A published year's folder contains:

- ``result.txt-NNNNN``: one tuple line per location with its raw readings
- ``averages.txt-NNNNN``: one tuple line per location with its monthly means
- ``FIELD_heatmap_plot.png``: one heatmap per field

A rerun overwrites each file atomically and never deletes files. To avoid stale output, it writes at least as many
shards as already exist, and overwrites any heatmap that no longer has points with the base map.
"""

import re
import time
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    expr,
    format_string,
    isnotnull,
    isnull,
    lit,
    when,
)

from thermatlas.operators.heatmap import filter_mappable, with_coordinates
from thermatlas.operators.means import field_values, monthly_means
from thermatlas.operators.rendering import (
    YEAR_IMAGE_TEMPLATE,
    draw_base_map,
    draw_heatmaps,
    rasterize_land,
)
from thermatlas.plans.analysis import DEFAULT_PATTERNS, MEMBER_PLACE, parsed_once
from thermatlas.schema import LOCATION, YEAR_LOCATION, match_measures
from thermatlas.sources.archives import (
    archives_from_files,
    as_archives,
    filter_finished,
)
from thermatlas.sources.batches import BatchTable
from thermatlas.sources.files import (
    exists,
    escape_glob,
    list_names,
    make_folder,
    qualify_path,
)
from thermatlas.sources.listing import list_files_in_roots, list_files
from thermatlas.sources.tuple_text import (
    ShardLayout,
    describe_reading_lines,
    parse_mean_lines,
    write_mean_lines,
    write_reading_lines,
)
from thermatlas.sources.unpacking import read_archive_lines, current, readable
from thermatlas.sources.verdicts import ValidationCache
from thermatlas.workspace import run_concurrently

TIMEOUT_SECONDS = 5
POLL_INTERVAL_SECONDS = 5
READINGS, MEANS = "result.txt", "averages.txt"

# A download folder, a DataFrame of archive bytes, or a callable that returns a fresh snapshot of that DataFrame.
ArchiveSource = str | DataFrame | Callable[[], DataFrame]


class ArchiveTimeoutError(TimeoutError):
    """Raised when an expected year has no complete, readable archive before the timeout."""


@dataclass(frozen=True)
class PublishResult:
    """The result of :func:`await_and_publish_years`: the output folder and the published and timed-out years."""

    spark: SparkSession
    folder: str
    measures: Sequence[str]
    published: Sequence[int]
    timed_out: Sequence[int]

    def summary(self) -> DataFrame:
        """Return each year's ``status``, with one row per location read only from the published files.

        Each row has the ``readings`` count and, for the first field, the number of ``months`` with a mean, their
        average ``value`` and the heatmap ``image`` path. A year without locations is ``empty`` or ``timed_out``.
        """
        status = when(col("year").isin(self.timed_out), "timed_out").when(
            isnull("readings"), "empty"
        )
        year_locations = self._years([*self.published, *self.timed_out]).join(
            self._locations(), "year", "left"
        )
        summary_columns = "readings", "months", "value", "image"
        return year_locations.select(
            *YEAR_LOCATION,
            status.otherwise("published").alias("status"),
            *summary_columns,
        )

    def _years(self, years: Sequence[int]) -> DataFrame:
        return self.spark.range(1).select(
            explode(lit(list(years)).cast("array<int>")).alias("year")
        )

    def _locations(self) -> DataFrame:
        measure = self.measures[0]
        field = self.measures[0].removeprefix("Hourly")
        roots = self._years(self.published).select(
            concat(lit(f"{self.folder}/"), "year").alias("root")
        )
        shards = list_files_in_roots(roots).filter(
            col("file_name").startswith(READINGS)
        )
        readings = describe_reading_lines(
            shards.selectExpr("path", "int(substring_index(root, '/', -1)) AS year"),
            self.measures,
        )

        path_globs = [
            f"{escape_glob(self.folder)}/{year}/{MEANS}*" for year in self.published
        ]
        year_expr = "int(split_part(_metadata.file_path, '/', -2)) AS year"
        means = parse_mean_lines(
            self.spark.read.text(path_globs).selectExpr(year_expr, "value"),
            self.measures,
        )
        yearly_means = means.groupBy(*YEAR_LOCATION).agg(
            expr(f"int(count({measure})) AS months"), expr(f"avg({measure}) AS value")
        )

        template = YEAR_IMAGE_TEMPLATE.format(year="%d", field=field)
        has_image = col("year").isin(
            [
                year
                for year in self.published
                if exists(f"{self.folder}/{template % year}")
            ]
        )
        plotted = filter_mappable(yearly_means.filter(has_image & isnotnull("value")))
        plotted = plotted.select(
            *YEAR_LOCATION, format_string(template, "year").alias("image")
        )
        return readings.join(yearly_means, list(YEAR_LOCATION), "left").join(
            plotted, list(YEAR_LOCATION), "left"
        )


def await_and_publish_years(
    spark: SparkSession,
    source: ArchiveSource,
    years: Collection[int],
    folder: str,
    outlines: DataFrame,
    patterns: Sequence[str] = DEFAULT_PATTERNS,
    timeout: float = TIMEOUT_SECONDS,
    fail_on_timeout: bool = False,
    plain_names: bool = False,
    poll_interval: float = POLL_INTERVAL_SECONDS,
) -> PublishResult:
    """Poll for up to ``timeout`` seconds, publishing each expected year as soon as it has a current archive.

    A year that times out keeps its previous output. With ``fail_on_timeout``, :class:`ArchiveTimeoutError` is raised
    after the other years are published. Corrupt archives and bad lines are quarantined by year in the
    ``unreadable_archives`` and ``bad_lines`` tables in ``folder``. Null coordinates are treated as empty strings.
    """
    folder = qualify_path(spark, folder)
    measures = match_measures(patterns)
    pending_years = set(years)
    validation_cache = ValidationCache(spark, f"{folder}/verdicts")
    for is_last_poll in _poll_until_timeout(timeout, poll_interval):
        archives = filter_finished(_load_archives(spark, source, plain_names)).filter(
            col("year").isin(sorted(pending_years))
        )
        checked = validation_cache.check(archives)
        ready_years = {
            year for (year,) in readable(checked).select("year").distinct().collect()
        }
        if resolved_years := set(pending_years if is_last_poll else ready_years):
            corrupt = checked.filter("problem IS NOT NULL").select(
                "year", "archive_id", "file_name", "problem"
            )
            _set_aside(corrupt, f"{folder}/unreadable_archives", resolved_years)
        if ready_years:
            lines = read_archive_lines(
                archives, current(checked), ["archive_id", "file_name", "year"]
            )
            _publish(lines, measures, sorted(ready_years), folder, outlines)
        if not (pending_years := pending_years - ready_years):
            break
    if pending_years and fail_on_timeout:
        raise ArchiveTimeoutError(
            f"No archive of {', '.join(map(str, sorted(pending_years)))} within {timeout:g} seconds"
        )
    return PublishResult(
        spark,
        folder,
        measures,
        sorted(set(years) - pending_years),
        sorted(pending_years),
    )


def _poll_until_timeout(timeout: float, interval: float) -> Iterator[bool]:
    """Yield whether each poll is the last, sleeping between polls. Processing time counts towards the wait."""
    deadline = time.monotonic() + timeout
    while (now := time.monotonic()) < deadline:
        yield False
        time.sleep(max(min(now + interval, deadline) - time.monotonic(), 0))
    yield True


def _load_archives(
    spark: SparkSession, source: ArchiveSource, plain_names: bool
) -> DataFrame:
    if isinstance(source, str):
        make_folder(qualify_path(spark, source))
        return archives_from_files(list_files(spark, source), plain_names)
    return as_archives(spark, source if isinstance(source, DataFrame) else source())


def _set_aside(df: DataFrame, path: str, years: Collection[int]) -> None:
    table = BatchTable(
        df.sparkSession, path, df.schema.toNullable().toDDL(), partition_by="year"
    )
    table.replace(
        f"run-{table.batch_count() + 1}",
        list(map(str, years)),
        df.filter(col("year").isin(*years)),
    )


def _publish(
    lines: DataFrame,
    measures: Sequence[str],
    years: list[int],
    folder: str,
    outlines: DataFrame,
) -> None:
    existing_files = [
        f"{year}/{name}" for year in years for name in list_names(f"{folder}/{year}")
    ]

    def build_shard_layout(prefix: str) -> ShardLayout:
        matches = (
            re.fullmatch(rf"[0-9]+/{re.escape(prefix)}-([0-9]+)", file)
            for file in existing_files
        )
        return ShardLayout(
            folder,
            f"%d/{prefix}-%05d",
            years,
            1 + max((int(m[1]) for m in matches if m), default=0),
        )

    def render_heatmaps(monthly: DataFrame) -> None:
        raster = rasterize_land(outlines)
        rendered = draw_heatmaps(
            with_coordinates(field_values(monthly, measures)),
            raster,
            folder,
            YEAR_IMAGE_TEMPLATE,
        )
        for file in set(existing_files) - {
            image for (image,) in rendered.select("image").collect()
        }:
            if stale_match := re.fullmatch(
                YEAR_IMAGE_TEMPLATE.format(year="[0-9]+", field="([A-Za-z]+)"), file
            ):
                draw_base_map(stale_match[1], raster, f"{folder}/{file}")

    def quarantine_lines(bad_lines: DataFrame) -> None:
        _set_aside(bad_lines, f"{folder}/bad_lines", years)

    with parsed_once(
        lines, ["year", *MEMBER_PLACE], measures, quarantine_lines
    ) as reports:
        reports = reports.fillna("", list(LOCATION))
        monthly = monthly_means(reports, measures, YEAR_LOCATION)
        run_concurrently(
            lines.sparkSession,
            lambda: write_reading_lines(
                reports, measures, build_shard_layout(READINGS)
            ),
            lambda: write_mean_lines(monthly, measures, build_shard_layout(MEANS)),
            lambda: render_heatmaps(monthly),
        )
