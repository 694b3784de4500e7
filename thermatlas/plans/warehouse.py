"""Warehouse tables: station file ingestion, report upserts, and incremental monthly aggregates."""

import math
import re
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, lit

from thermatlas.functions.cells import count_non_empty_cells
from thermatlas.functions.clock import calendar_parts
from thermatlas.operators.reports import (
    drop_header_rows,
    month_bucket,
    with_numeric_columns,
)
from thermatlas.schema import (
    COLUMNS,
    LOCATION,
    TEMPERATURE,
    WIND_SPEED,
    build_string_schema,
)
from thermatlas.skew import top_n_per_group
from thermatlas.sources.batches import BatchTable
from thermatlas.sources.report_table import ReportTable
from thermatlas.sources.results import write_results
from thermatlas.sources.station_files import (
    LINE_POSITION_COLUMNS,
    IS_REPORT,
    as_lines,
    bad_lines,
    classify_lines,
    parse_observations,
)
from thermatlas.workspace import cached, checkpoint, new_folder

# Approximate maximum rows per partition. A merge rewrites whole partitions, so their size must be bounded.
REPORTS_PER_BUCKET = 50_000_000


class BadLineError(ValueError):
    """Raised when a strict load finds a malformed line or an invalid date."""


def quarantine_bad_lines(
    spark: SparkSession, source: DataFrame | str, folder: str
) -> DataFrame:
    """Write lines that are malformed or have an invalid date to the ``bad_lines`` table in ``folder`` and return it."""
    return _write_bad_lines(as_lines(spark, source), folder)


def _write_bad_lines(lines: DataFrame, folder: str) -> DataFrame:
    return write_results(
        bad_lines(classify_lines(lines), LINE_POSITION_COLUMNS), f"{folder}/bad_lines"
    )


def load_observation_table(
    spark: SparkSession, source: DataFrame | str, folder: str, strict: bool = False
) -> DataFrame:
    """Load station files into the ``observations`` table in ``folder``, partitioned by month, and return it.

    Each row has the line's position, its 125 raw columns, and ``ts, temperature, wind_speed, filled_cells, month``.
    Bad lines are quarantined. With ``strict``, they raise :class:`BadLineError` before the table is written.
    """
    lines = as_lines(spark, source)
    quarantined = _write_bad_lines(lines, folder)
    if strict and (bad_line := quarantined.orderBy("file_id", "line_no").first()):
        raise BadLineError(
            f"Line {bad_line.line_no} of {bad_line.file_path} is {bad_line.kind}"
        )

    date_parts = calendar_parts("DATE")
    typed = with_numeric_columns(
        parse_observations(
            lines.select(*LINE_POSITION_COLUMNS, "line"), on_error="drop"
        ),
        temperature=TEMPERATURE,
        wind_speed=WIND_SPEED,
    ).withColumns(
        {
            "ts": date_parts["ts"],
            "filled_cells": count_non_empty_cells(),
            "month": date_parts["month"],
        }
    )
    return write_results(
        typed.hint("rebalance", "month"), f"{folder}/observations", ["month"]
    )


class ReportStore:
    """The latest report per station, time and report type, maintained by upserting deliveries of station files.

    In addition to its 125 raw columns, each row has audit columns: the ``delivery`` that last wrote it, the
    ``action`` (``inserted`` or ``updated``), and the previous raw temperature.
    """

    # A valid DATE has exactly one string representation, so the raw string is safe to use in the key.
    KEY = ("STATION", "DATE", "REPORT_TYPE")
    SCHEMA = f"{build_string_schema(COLUMNS)}, delivery string, action string, previous_cell string"
    FIRST_LOAD = "first-load"

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None):
        """Open a store partitioned by month and by ``buckets`` hash buckets of the station ID.

        The bucket count is fixed by the first load or delivery. By default it is derived from that batch's row count.
        """
        self.spark = spark
        self.folder = folder
        self.buckets = buckets
        self.table = self._table(buckets=1)

    def _table(self, buckets: int) -> ReportTable:
        partition_expr = (
            f"substr(DATE, 1, 7) || '-' || pmod(xxhash64(STATION), {buckets})"
        )
        return ReportTable(
            self.spark, f"{self.folder}/reports", self.SCHEMA, partition_expr
        )

    def _lay_out_for(self, first_load: DataFrame) -> None:
        if not self.table.batch_count():
            self.table = self._table(
                self.buckets
                or max(math.ceil(first_load.count() / REPORTS_PER_BUCKET), 1)
            )

    def initialize(self, observations: DataFrame) -> None:
        """Populate a new store with the most recently received report per key. No-op for an existing store."""
        if self.table.batch_count():
            return
        self._lay_out_for(observations)
        reports = month_bucket(drop_header_rows(observations), on_error="drop")
        audit_columns = [
            f"string(NULL) AS {name}"
            for name in ("delivery", "action", "previous_cell")
        ]
        received = reports.selectExpr(
            *COLUMNS, *audit_columns, "received_at", f"{TEMPERATURE} AS cell"
        )
        self.table.add_first(
            self.FIRST_LOAD, received, self.KEY, "received_at DESC, cell DESC"
        )

    def merge(self, source: DataFrame | str, delivery: str) -> None:
        """Upsert reports from station files, using the most recently delivered line per key.

        The merge is atomic, and idempotent per ``delivery`` name. Bad lines are quarantined in the
        ``deliveries/NAME/bad_lines`` table.
        """
        if not re.fullmatch(r"\w[\w.-]*", delivery):
            raise ValueError(
                f"A delivery's name may only have letters, digits, '_', '.' and '-': {delivery!r}"
            )
        if self.table.has(f"delivery-{delivery}"):
            return
        lines = as_lines(self.spark, source)

        # Deduplicate the raw lines first, so only the latest line per key is fully parsed.
        latest_first = [
            desc(name)
            for name in ("delivered_at", "file_id", "line_no")
            if name in lines.columns
        ]
        line_columns = dict.fromkeys([*LINE_POSITION_COLUMNS, *lines.columns])
        with cached(
            classify_lines(lines, self.KEY).select(*line_columns, "kind", *self.KEY)
        ) as classified:
            write_results(
                bad_lines(classified, LINE_POSITION_COLUMNS),
                f"{self.folder}/deliveries/{delivery}/bad_lines",
            )
            latest = checkpoint(
                top_n_per_group(
                    classified.filter(IS_REPORT), self.KEY, latest_first
                ).select(*self.KEY, "line")
            )
        self._lay_out_for(latest)

        affected_partitions = self.table.partitions_of(latest)
        existing = self.table.read(affected_partitions).selectExpr(
            "*", f"{TEMPERATURE} AS cell", "false AS is_new"
        )
        incoming = parse_observations(
            latest.selectExpr("line", f"'{delivery}' AS delivery", "true AS is_new")
        )
        self.table.add_first(
            f"delivery-{delivery}",
            existing.unionByName(incoming, allowMissingColumns=True),
            self.KEY,
            "is_new DESC",
            emptied=affected_partitions,
            action="if(is_new, if(lead(is_new) {rivals} IS NULL, 'inserted', 'updated'), action)",
            previous_cell="if(is_new, lead(cell) {rivals}, previous_cell)",
        )

    def changes(self, delivery: str) -> DataFrame:
        """Return every stored report with its action in the latest delivery: ``inserted``, ``updated`` or ``kept``."""
        reports = self.table.read().withColumn("is_new", col("delivery") == delivery)
        return reports.selectExpr(
            "STATION AS station",
            "cast(DATE AS timestamp_ntz) AS ts",
            "REPORT_TYPE AS report_type",
            f"{TEMPERATURE} AS cell",
            f"if(is_new, previous_cell, {TEMPERATURE}) AS previous_cell",
            "if(is_new, action, 'kept') AS action",
        )


class MonthlyMeanStore:
    """Incrementally maintained monthly mean temperatures per location.

    Counts and sums are stored, so late-arriving reports update their month without rereading earlier loads.
    """

    KEY = (*LOCATION, "month")
    SCHEMA = "lat string, lon string, month string, readings bigint, total double, action string, load string"
    _MEAN = "try_divide(total, readings) AS mean"

    def __init__(self, spark: SparkSession, folder: str):
        self.table = BatchTable(
            spark, f"{folder}/monthly_means", self.SCHEMA, "substr(month, 1, 4)"
        )

    def _totals(self, reports: DataFrame, *extra_keys: str) -> DataFrame:
        return (
            with_numeric_columns(reports, temperature=TEMPERATURE)
            .groupBy(*self.KEY, *extra_keys)
            .agg(
                expr("count(temperature) AS readings"),
                expr("sum(temperature) AS total"),
            )
        )

    def _fold(
        self, load_id: str, totals: DataFrame, years: Collection[str] | None = None
    ) -> None:
        def merge_totals(existing: DataFrame, incoming: DataFrame) -> DataFrame:
            combined = incoming.withColumn("arrived", lit(True)).unionByName(
                existing, allowMissingColumns=True
            )
            action = "CASE WHEN count(arrived) = 0 THEN 'kept' WHEN count(*) = 1 THEN 'inserted' ELSE 'updated' END"
            merged = combined.groupBy(*self.KEY).agg(
                expr("sum(readings) AS readings"),
                expr("sum(total) AS total"),
                expr(f"{action} AS action"),
            )
            return merged.withColumn("load", lit(load_id))

        self.table.merge(load_id, totals, merge_totals, years)

    def apply(self, load_id: str, reports: DataFrame) -> None:
        """Merge one load of reports into the stored totals. Idempotent per ``load_id``."""
        self._fold(load_id, self._totals(reports))

    def apply_by_quarter(self, reports: DataFrame) -> None:
        """Apply reports as one load per arrival quarter (e.g. ``2022-Q1``), skipping loads already applied."""
        quarter_expr = "format_string('%04d-Q%d', year(start), quarter(start)) AS load"
        totals = self._totals(
            reports.selectExpr("*", "trunc(date(received_at), 'QUARTER') AS start"),
            "start",
        )
        totals = totals.selectExpr(*self.KEY, "readings", "total", quarter_expr)
        # Stage the totals so the reports are scanned once; each load then reads only its own partition.
        staged = write_results(
            totals, new_folder(reports.sparkSession, "loads"), ["load"]
        )
        loads = (
            staged.groupBy("load")
            .agg(expr("collect_set(substr(month, 1, 4))"))
            .collect()
        )
        for load_id, years in sorted(loads):
            self._fold(
                load_id, staged.filter(f"load = '{load_id}'").drop("load"), years
            )

    def means(self) -> DataFrame:
        """Return the current ``readings`` count and ``mean`` per location and month."""
        return self.table.read().selectExpr(*self.KEY, "readings", self._MEAN)

    def changes(self) -> DataFrame:
        """Return the rows that each load ``inserted`` or ``updated``, with their count and mean after that load."""
        changed = self.table.written_by(*self.table.labels()).filter("action != 'kept'")
        return changed.selectExpr("load", *self.KEY, "action", "readings", self._MEAN)
