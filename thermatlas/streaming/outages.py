"""Station outage detection over a feed whose reports can arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from thermatlas.functions.clock import SECONDS_PER_DAY
from thermatlas.operators.reports import filter_known_stations, to_reports
from thermatlas.skew import bloom_filter_rows
from thermatlas.streaming.job import StreamJob
from thermatlas.workspace import cached

_BETWEEN_MONTHS = "between-months"


class StationOutages(StreamJob):
    """Detects gaps of more than 24 hours in a station's reports, including ongoing outages.

    Such a gap never fits within one calendar day, so the state only needs each station's first and last report
    time per day, stored as one row per month. Each batch recomputes the gaps within the affected months.
    Consecutive months with no outage between them are merged into active periods (``spells``), so a continuously
    reporting station has only one row there. Gaps between months and ongoing outages are derived from that table alone.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.activity = self._table(
            "activity",
            "station string, month string, first_ts timestamp_ntz, last_ts timestamp_ntz,"
            " days array<struct<first_ts: timestamp_ntz, last_ts: timestamp_ntz>>",
            partition_by="month",
        )
        self.spells = self._table(
            "spells",
            "station string, first_ts timestamp_ntz, last_ts timestamp_ntz",
            "'all'",
        )
        self.outages = self._table(
            "outages",
            "station string, silent_from timestamp_ntz, resumed_at timestamp_ntz, seconds bigint, scope string",
            partition_by="scope",
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        return filter_known_stations(to_reports(feed)).selectExpr(
            "station", "month", "ts AS first_ts", "ts AS last_ts"
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        with cached(_aggregate_day_spans(batch)) as updates:
            months = self.activity.partitions_of(updates)
            self.activity.merge(label, updates, _merge_days, months)
            affected_activity = self.activity.read(months)
            self.spells.merge(
                label,
                bloom_filter_rows(affected_activity, updates, ["station", "month"]),
                _merge_active_periods,
                ["all"],
            )
        gaps = _find_gaps_within_months(affected_activity).union(
            _find_gaps_between_periods(self.spells.read())
        )
        self.outages.replace(
            label,
            [*months, _BETWEEN_MONTHS],
            gaps.filter(f"seconds > {SECONDS_PER_DAY}"),
        )

    def result(self) -> DataFrame:
        return self.outages.read().drop("scope")


def _aggregate_day_spans(spans: DataFrame) -> DataFrame:
    by_day = spans.groupBy("station", "month", expr("date(first_ts) AS day"))
    return by_day.agg(
        expr("min(first_ts) AS first_ts"), expr("max(last_ts) AS last_ts")
    ).drop("day")


def _merge_days(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    combined = arrived.union(
        stored.selectExpr("station", "month", "inline(days)")
    ).repartition("station", "month")
    return (
        _aggregate_day_spans(combined)
        .groupBy("station", "month")
        .agg(
            expr("min(first_ts) AS first_ts"),
            expr("max(last_ts) AS last_ts"),
            expr("sort_array(collect_list(struct(first_ts, last_ts))) AS days"),
        )
    )


def _merge_active_periods(stored: DataFrame, months: DataFrame) -> DataFrame:
    window_template = "OVER (PARTITION BY station ORDER BY first_ts, last_ts ROWS BETWEEN UNBOUNDED PRECEDING AND {})"
    continues_period = f"bigint(first_ts - max(last_ts) {window_template.format('1 PRECEDING')}) <= {SECONDS_PER_DAY}"
    return (
        stored.union(months.select(stored.columns))
        .selectExpr("*", f"if({continues_period}, 0, 1) AS begins")
        .selectExpr(
            "*", f"sum(begins) {window_template.format('CURRENT ROW')} AS spell"
        )
        .groupBy("station", "spell")
        .agg(expr("min(first_ts) AS first_ts"), expr("max(last_ts) AS last_ts"))
    )


def _find_gaps_within_months(activity: DataFrame) -> DataFrame:
    gaps = "transform(days, (day, i) -> struct(day.last_ts AS silent_from, get(days, i + 1).first_ts AS resumed_at))"
    return activity.selectExpr("station", "month", f"inline({gaps})").selectExpr(
        "station",
        "silent_from",
        "resumed_at",
        "bigint(resumed_at - silent_from) AS seconds",
        "month AS scope",
    )


def _find_gaps_between_periods(active_periods: DataFrame) -> DataFrame:
    resumed_at = (
        "lead(first_ts) OVER (PARTITION BY station ORDER BY first_ts) AS resumed_at"
    )
    gaps = active_periods.selectExpr("station", "last_ts AS silent_from", resumed_at)
    return gaps.withColumn(
        "feed_time", active_periods.selectExpr("max(last_ts)").scalar()
    ).selectExpr(
        *gaps.columns,
        "bigint(coalesce(resumed_at, feed_time) - silent_from) AS seconds",
        f"'{_BETWEEN_MONTHS}' AS scope",
    )
