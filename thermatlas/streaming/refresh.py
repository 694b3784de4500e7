"""Incremental refresh of results as new archive versions supersede earlier ones.

Only the differences between an archive and its previous version are propagated:

1. ``contributions`` is keyed by shard. A new current archive replaces only its own shard's rows.
2. ``coverage`` stores a checksum per shard and location. Comparing the old and new checksums
   identifies the locations that were added, removed or changed.
3. Only those locations are recomputed, from all shards that contain them, and replaced in the results.

Sums are never corrected by subtraction, so removing a reading leaves no residual rounding error. A stale or corrupt
archive contributes nothing, and a new version with identical readings leaves the results unchanged.
"""

from abc import abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, format_string, lit, when, xxhash64

from thermatlas.functions.clock import calendar_parts, to_month_label
from thermatlas.operators.heatmap import FLAT_RANGE, IS_MAPPABLE, heatmap_layer
from thermatlas.operators.means import monthly_means
from thermatlas.operators.rendering import (
    YEAR_IMAGE_TEMPLATE,
    draw_heatmaps,
    rasterize_land,
)
from thermatlas.operators.reports import with_location, with_numeric_columns
from thermatlas.operators.series import (
    LAYER_KEY,
    location_series,
    monthly_series,
    monthly_series_schema,
    series_means,
)
from thermatlas.schema import (
    LOCATION,
    TEMPERATURE,
    YEAR_LOCATION,
    match_measures,
    build_string_schema,
)
from thermatlas.skew import broadcast_if_small, join_null_safe
from thermatlas.sources.archives import SHARD_KEY
from thermatlas.sources.batches import KeyedTable
from thermatlas.sources.files import exists, open_file, publish, qualify_path
from thermatlas.sources.results import copy_from_current_run, new_run
from thermatlas.sources.station_files import (
    IS_BAD,
    IS_REPORT,
    bad_lines,
    classify_lines,
)
from thermatlas.sources.unpacking import (
    read_archive_lines,
    check_archives,
    current,
    unreadable,
)
from thermatlas.streaming.archives import ArchiveJob
from thermatlas.workspace import cached, checkpoint, run_concurrently

REFRESH_INTERVAL = "1 minute"
# Number of hash buckets for each year's shards. A batch reads only the buckets that contain its locations. Increase
# this for a large station network. A folder's bucket count is fixed by its first batch.
BUCKETS = 8

_ARCHIVE_KEY = (*SHARD_KEY, "version", "archive_id")
# Each archive gets an extra marker row (is_archive), so it is tracked as current even if it has no reports.
_COVERAGE_SCHEMA = "year int, shard bigint, version bigint, archive_id bigint, is_archive boolean, lat string, lon string"


class _RefreshJob(ArchiveJob):
    """Tracks each shard's current archive and its ``contributions``, from which subclasses derive their results.

    Contributions are written first, so an interrupted batch can resume without rereading its archives.
    ``coverage`` is written last and marks the batch as complete.
    """

    def __init__(
        self, spark: SparkSession, folder: str, value_schema: str, buckets: int
    ):
        super().__init__(spark, folder)
        bucket_expr = f"year || '-' || pmod(xxhash64(shard), {buckets})"
        self.contributions = self._keyed(
            "contributions",
            f"{_COVERAGE_SCHEMA}, month string, {value_schema}",
            SHARD_KEY,
            bucket_expr,
        )
        self.coverage = self._keyed(
            "coverage", f"{_COVERAGE_SCHEMA}, checksum bigint", SHARD_KEY
        )
        self.unreadable = self._table(
            "unreadable_archives",
            "archive_id bigint, file_name string, problem string",
            partition_by="'all'",
        )

    def in_force(self) -> DataFrame:
        """Return ``year, shard, version, archive_id`` for each shard's current archive."""
        return self.coverage.read().filter("is_archive").select(*_ARCHIVE_KEY)

    def has_taken(self, label: str) -> bool:
        return self.coverage.has(label)

    def take(self, batch: DataFrame, label: str) -> None:
        if self.contributions.has(label) or self._receive(batch, label):
            self._bring_into_force(label)
        else:
            self.coverage.skip(label)

    @abstractmethod
    def _contribute(
        self, lines: DataFrame, label: str
    ) -> AbstractContextManager[DataFrame]:
        """Return a context manager that yields the ``contributions`` rows derived from the archive lines."""

    @abstractmethod
    def _publish(
        self, label: str, changed_locations: DataFrame, contributions: DataFrame
    ) -> None:
        """Recompute and replace the results for ``changed_locations`` from all their current ``contributions``."""

    def _keyed(
        self,
        name: str,
        schema: str,
        key: Sequence[str] = YEAR_LOCATION,
        partition_by: str = "year",
    ) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.folder}/{name}", schema, partition_by, key
        )

    def _receive(self, batch: DataFrame, label: str) -> bool:
        """Write the contributions of archives that supersede the current ones. Return whether there were any."""
        checked = check_archives(batch)
        _, newer_archives = run_concurrently(
            self.spark,
            lambda: self._set_aside(checked, label),
            lambda: self._newer(checked),
        )
        if newer_archives.isEmpty():
            return False
        marker_rows = newer_archives.selectExpr(*_ARCHIVE_KEY, "true AS is_archive")
        with self._contribute(
            read_archive_lines(batch, newer_archives, _ARCHIVE_KEY), label
        ) as rows:
            rows = rows.withColumn("is_archive", lit(False)).unionByName(
                marker_rows, allowMissingColumns=True
            )
            self.contributions.restate(label, newer_archives, rows)
        return True

    def _set_aside(self, checked: DataFrame, label: str) -> None:
        if not (corrupt_archives := unreadable(checked)).isEmpty():
            self.unreadable.append(
                label,
                corrupt_archives.join(self.unreadable.read(), "archive_id", "anti"),
            )

    def _newer(self, checked: DataFrame) -> DataFrame:
        stored_versions = self.in_force().selectExpr(
            *SHARD_KEY, "struct(version, archive_id) AS earlier"
        )
        candidates = current(checked).join(stored_versions, list(SHARD_KEY), "left")
        return checkpoint(
            candidates.filter(
                "earlier IS NULL OR struct(version, archive_id) > earlier"
            )
        )

    def _bring_into_force(self, label: str) -> None:
        updates = self.contributions.written_by(label)
        shards = updates.filter("is_archive").select(*SHARD_KEY)
        new_coverage = self._coverage_of(updates)
        if self.coverage.is_empty():
            self._publish(
                label,
                new_coverage.filter("NOT is_archive"),
                updates.filter("NOT is_archive"),
            )
        else:
            new_coverage = checkpoint(new_coverage)
            old_coverage = self.coverage.read(self.coverage.partitions_of(shards))
            changed_locations = checkpoint(
                _find_changed_locations(
                    old_coverage.join(
                        broadcast_if_small(shards), list(SHARD_KEY), "semi"
                    ),
                    new_coverage,
                )
            )
            if not changed_locations.isEmpty():
                changed_keys = broadcast_if_small(changed_locations)
                affected_coverage = join_null_safe(
                    old_coverage.unionByName(new_coverage),
                    changed_keys,
                    YEAR_LOCATION,
                    "semi",
                )
                contributions = self.contributions.read(
                    self.contributions.partitions_of(affected_coverage)
                ).filter("NOT is_archive")
                self._publish(
                    label,
                    changed_locations,
                    join_null_safe(contributions, changed_keys, YEAR_LOCATION, "semi"),
                )
        self.coverage.restate(label, shards, new_coverage)

    def _coverage_of(self, contributions: DataFrame) -> DataFrame:
        """Compute a checksum per archive and location, independent of row order and ``origin``."""
        key_columns = self.coverage.schema.names[:-1]
        value_columns = [
            name
            for name in contributions.columns
            if name not in (*key_columns, "origin")
        ]
        # xxhash64 skips nulls, so also hash a null flag for each column.
        row_hash = "xxhash64({})".format(
            ", ".join(f"{name}, {name} IS NULL" for name in value_columns)
        )
        checksum = f"xxhash64(count(*), sum(shiftright({row_hash}, 32)), sum({row_hash} & 4294967295)) AS checksum"
        return contributions.groupBy(*key_columns).agg(expr(checksum))


def _find_changed_locations(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the locations added, removed or changed between the old and new coverage of the same shards."""
    checksum_counts = (
        old.unionByName(new)
        .filter("NOT is_archive")
        .groupBy(*YEAR_LOCATION, "shard", "checksum")
        .count()
    )
    return checksum_counts.filter("count = 1").select(*YEAR_LOCATION).distinct()


class ResultRefresh(_RefreshJob):
    """Maintains the monthly means and heatmap values for one measure.

    A location can span several shards and means cannot be merged, so each shard contributes counts and sums.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        measure: str = TEMPERATURE,
        buckets: int = BUCKETS,
    ):
        _ensure_folder_purpose(spark, folder, f"means of {measure}")
        super().__init__(spark, folder, "readings bigint, total double", buckets)
        self.measure = measure
        self.results = self._keyed(
            "results",
            "year int, lat string, lon string, month string, readings bigint, mean double, location_value double",
        )

    def result(self) -> DataFrame:
        return self.results.read()

    @contextmanager
    def _contribute(self, lines: DataFrame, label: str) -> Iterator[DataFrame]:
        yield (
            with_numeric_columns(
                with_location(classify_lines(lines, [self.measure]).filter(IS_REPORT)),
                value=self.measure,
            )
            .groupBy(*_ARCHIVE_KEY, *LOCATION, to_month_label("DATE").alias("month"))
            .agg(expr("count(value) AS readings"), expr("sum(value) AS total"))
        )

    def _publish(
        self, label: str, changed_locations: DataFrame, contributions: DataFrame
    ) -> None:
        means = contributions.groupBy(*YEAR_LOCATION, "month").agg(
            expr("sum(readings) AS readings"),
            expr("try_divide(sum(total), sum(readings)) AS mean"),
        )
        location_value = (
            "avg(mean) OVER (PARTITION BY year, lat, lon) AS location_value"
        )
        self.results.restate(
            label, changed_locations, means.selectExpr("*", location_value)
        )


class HeatmapRefresh(_RefreshJob):
    """Maintains ``location_series``, ``monthly_series``, ``heatmap`` and the images for the selected fields.

    Images are rendered if land ``outlines`` are given. They are saved as the ``plots`` result, whose current run
    contains exactly the images derived from the current archives. Bad lines are logged in ``bad_lines``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        patterns: Sequence[str] = (TEMPERATURE,),
        outlines: DataFrame | None = None,
        buckets: int = BUCKETS,
    ):
        self.measures = match_measures(patterns)
        self.outlines = outlines
        _ensure_folder_purpose(spark, folder, f"heatmaps of {', '.join(self.measures)}")
        reading_schema = f"ts timestamp_ntz, {build_string_schema(self.measures)}"
        super().__init__(spark, folder, f"origin bigint, {reading_schema}", buckets)
        self.bad_lines = self._table(
            "bad_lines",
            "archive_id bigint, member string, line_no bigint, kind string, date_cell string, line string",
            partition_by="'all'",
        )
        self.location_series = self._keyed(
            "location_series",
            f"year int, lat string, lon string, piece bigint, length bigint, readings array<struct<{reading_schema}>>",
        )
        self.monthly_series = self._keyed(
            "monthly_series", monthly_series_schema(self.measures)
        )
        self.heatmap = self._keyed(
            "heatmap",
            self._layer(self.monthly_series.read(())).schema.toNullable().toDDL(),
        )

    def result(self) -> DataFrame:
        """Return the heatmap rows with each location's report count and the ``image`` that shows the point."""
        report_counts = (
            self.location_series.read()
            .groupBy(*YEAR_LOCATION)
            .agg(expr("sum(length) AS reports"))
        )
        image_name = format_string(
            YEAR_IMAGE_TEMPLATE.format(year="%d", field="%s"), "year", "field"
        )
        image = when(expr(IS_MAPPABLE) & lit(self.outlines is not None), image_name)
        return (
            self.heatmap.read()
            .join(report_counts, list(YEAR_LOCATION))
            .withColumn("image", image)
        )

    @contextmanager
    def _contribute(self, lines: DataFrame, label: str) -> Iterator[DataFrame]:
        origin_columns = ["member", "line_no"]
        data_columns = ["DATE", "LATITUDE", "LONGITUDE", *self.measures]
        projection = [
            *_ARCHIVE_KEY,
            *origin_columns,
            "kind",
            *data_columns,
            f"if({IS_BAD}, line, NULL) AS line",
        ]
        with cached(
            classify_lines(lines, self.measures).selectExpr(*projection)
        ) as parsed:
            self.bad_lines.append(
                label, bad_lines(parsed, ["archive_id", *origin_columns])
            )
            time_columns = {
                name: calendar_parts("DATE")[name] for name in ("ts", "month")
            }
            yield with_location(parsed.filter(IS_REPORT)).withColumns(
                time_columns | {"origin": xxhash64(*origin_columns)}
            )

    def _publish(
        self, label: str, changed_locations: DataFrame, contributions: DataFrame
    ) -> None:
        def refresh_location_series() -> None:
            readings = contributions.select(
                *YEAR_LOCATION, "ts", *self.measures, "origin"
            )
            self.location_series.restate(
                label, changed_locations, location_series(readings, self.measures)
            )

        def refresh_heatmaps() -> None:
            means = monthly_means(contributions, self.measures, YEAR_LOCATION)
            self.monthly_series.restate(
                label, changed_locations, monthly_series(means, self.measures)
            )
            years = self.heatmap.partitions_of(changed_locations)
            self._place_points(label, changed_locations, years)
            if self.outlines is not None:
                with new_run(self.spark, f"{self.folder}/plots") as run:
                    copy_from_current_run(
                        self.spark, f"{self.folder}/plots", run, without=years
                    )
                    draw_heatmaps(
                        self.heatmap.read(years), self._raster, run, YEAR_IMAGE_TEMPLATE
                    )

        run_concurrently(self.spark, refresh_location_series, refresh_heatmaps)

    def _place_points(
        self, label: str, changed_locations: DataFrame, years: Sequence[str]
    ) -> None:
        """Replace the changed heatmap points, plus all points of any year whose colour scale changed."""
        layer = self._layer(self.monthly_series.read(years))
        if self.heatmap.is_empty():
            self.heatmap.append(label, layer)
            return
        old_scales, new_scales = (
            points.select(*LAYER_KEY, "vmin", "vmax").distinct()
            for points in (self.heatmap.read(years), layer)
        )
        rescaled_years = self.heatmap.partitions_of(
            old_scales.union(new_scales)
            .groupBy(old_scales.columns)
            .count()
            .filter("count = 1")
        )
        is_rescaled = expr(self.heatmap.partition()).isin(rescaled_years)
        changed_points = join_null_safe(
            layer.filter(~is_rescaled),
            broadcast_if_small(changed_locations),
            YEAR_LOCATION,
            "semi",
        )
        self.heatmap.restate(
            label,
            changed_locations,
            layer.filter(is_rescaled).union(changed_points),
            rescaled_years,
        )

    def _layer(self, series: DataFrame) -> DataFrame:
        return heatmap_layer(
            series_means(series, self.measures), keep=["months"], flat_range=FLAT_RANGE
        )

    @cached_property
    def _raster(self) -> tuple[np.ndarray, np.ndarray]:
        return rasterize_land(self.outlines)


def _ensure_folder_purpose(spark: SparkSession, folder: str, purpose: str) -> None:
    """Record the folder's purpose and raise if it changes, as earlier archives are not reprocessed for new fields."""
    marker_path = qualify_path(spark, f"{folder}/_purpose")
    if not exists(marker_path):
        with publish(marker_path) as stream:
            stream.write(purpose.encode())
    with open_file(marker_path) as stream:
        if (stored_purpose := stream.read().decode()) != purpose:
            raise ValueError(
                f"{folder} keeps {stored_purpose}; use another folder for {purpose}"
            )
