"""Streaming jobs over a live feed of observation rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from thermatlas.functions.cells import report_digest
from thermatlas.operators.reports import (
    filter_known_stations,
    extract_temperatures,
    to_reports,
    with_numeric_columns,
)
from thermatlas.schema import COLUMNS, LOCATION, TEMPERATURE, build_string_schema
from thermatlas.skew import top_n_per_group, bloom_filter_rows
from thermatlas.sources.report_table import ReportTable
from thermatlas.streaming.job import StreamJob
from thermatlas.workspace import cached


def _make_aggregate_merger(
    keys: Sequence[str], **agg_functions: str
) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Return a function that merges stored and new partial aggregates using each column's aggregate function."""
    aggregates = [
        expr(f"{function}({name}) AS {name}")
        for name, function in agg_functions.items()
    ]
    return (
        lambda stored, updates: updates.unionByName(stored)
        .groupBy(*keys)
        .agg(*aggregates)
    )


class MonthlyMeans(StreamJob):
    """Maintains each location's monthly mean temperature, including reports that arrive arbitrarily late."""

    KEY = (*LOCATION, "month")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.months = self._table(
            "monthly_means",
            "lat string, lon string, month string, reports bigint, readings bigint, total double,"
            " last_received timestamp_ntz",
            partition_by="month",
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        return with_numeric_columns(to_reports(feed), temperature=TEMPERATURE).select(
            *self.KEY, "temperature", "received_at"
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        updates = batch.groupBy(*self.KEY).agg(
            expr("count(*) AS reports"),
            expr("count(temperature) AS readings"),
            expr("sum(temperature) AS total"),
            expr("max(received_at) AS last_received"),
        )
        merge_fn = _make_aggregate_merger(
            self.KEY, reports="sum", readings="sum", total="sum", last_received="max"
        )
        self.months.merge(label, updates, merge_fn)

    def result(self) -> DataFrame:
        mean = "total / nullif(readings, 0) AS mean"
        return self.months.read().selectExpr(
            *self.KEY, "reports", "readings", mean, "last_received"
        )


class DailySummaries(StreamJob):
    """Maintains daily temperature summaries per station. Reports that miss the cutoff go to a separate table.

    Lateness is determined by each report's ``received_at``, so it does not depend on how the feed is batched.
    """

    KEY = ("station", "day")

    def __init__(self, spark: SparkSession, folder: str, cutoff_hours: int = 48):
        super().__init__(spark, folder)
        self.cutoff_hours = cutoff_hours
        self.days = self._table(
            "daily_summaries",
            "station string, day date, readings bigint, low double, high double, total double, late_readings bigint",
            partition_by="substr(day, 1, 7)",
        )
        self.late_reports = self._table(
            "late_reports",
            "station string, ts timestamp_ntz, report_type string, received_at timestamp_ntz, temperature double",
            partition_by="year(ts)",
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        cutoff = f"cast(day AS timestamp_ntz) + INTERVAL {24 + self.cutoff_hours} HOURS"
        return extract_temperatures(filter_known_stations(to_reports(feed))).selectExpr(
            *self.KEY,
            "ts",
            "report_type",
            "received_at",
            "temperature",
            f"received_at > {cutoff} AS is_late",
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        on_time_temperature = "if(is_late, NULL, temperature)"
        with cached(batch):
            self.late_reports.append(label, batch.filter("is_late"))
            updates = batch.groupBy(*self.KEY).agg(
                expr(f"count({on_time_temperature}) AS readings"),
                expr(f"min({on_time_temperature}) AS low"),
                expr(f"max({on_time_temperature}) AS high"),
                expr(f"sum({on_time_temperature}) AS total"),
                expr("count_if(is_late) AS late_readings"),
            )
            merge_fn = _make_aggregate_merger(
                self.KEY,
                readings="sum",
                low="min",
                high="max",
                total="sum",
                late_readings="sum",
            )
            self.days.merge(label, updates, merge_fn)

    def result(self) -> DataFrame:
        mean = "total / nullif(readings, 0) AS mean"
        return self.days.read().selectExpr(
            *self.KEY, "readings", "low", "high", mean, "late_readings"
        )


class LatestConditions(StreamJob):
    """Maintains each station's latest temperature. Corrections replace it; late-arriving older reports do not."""

    PRECEDENCE = ("ts", "received_at", "temperature", *LOCATION)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        # Most stations report in every batch, so partitioning would not reduce the amount of data rewritten.
        self.stations = self._table(
            "latest_conditions",
            "station string, ts timestamp_ntz, received_at timestamp_ntz, temperature double, lat string, lon string",
            partition_by="'all'",
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        return extract_temperatures(filter_known_stations(to_reports(feed))).select(
            "station", *self.PRECEDENCE
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        newest_first = [desc(name) for name in self.PRECEDENCE]
        latest = top_n_per_group(
            batch.unionByName(self.stations.read()), ["station"], newest_first
        )
        self.stations.replace(label, ["all"], latest)

    def result(self) -> DataFrame:
        return self.stations.read()


class DistinctReports(StreamJob):
    """Deduplicates reports: redeliveries are dropped however late they arrive, and corrections are kept.

    A batch reads only the stored digests for its months, and a Bloom filter limits the shuffle to possible matches.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"{build_string_schema(COLUMNS)}, digest binary"
        self.reports = ReportTable(
            spark, f"{folder}/reports", schema, "substr(DATE, 1, 7)"
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        return (
            to_reports(feed).selectExpr(*COLUMNS).withColumn("digest", report_digest())
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        if self.reports.is_empty():
            self._append_distinct(batch, label)
        elif not self.reports.has(label):
            with cached(batch):
                stored_digests = self.reports.read(
                    self.reports.partitions_of(batch)
                ).select("digest")
                candidate_digests = bloom_filter_rows(stored_digests, batch, ["digest"])
                self._append_distinct(
                    batch.join(candidate_digests.hint("merge"), "digest", "anti"), label
                )

    def _append_distinct(self, reports: DataFrame, label: str) -> None:
        self.reports.add_first(label, reports, ["digest"], "DATE")

    def result(self) -> DataFrame:
        return self.reports.read().drop("digest")
