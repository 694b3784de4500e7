"""Time series operations on each station's reports.

No window here spans a station's entire set of reports. Reports are deduplicated first, leaving at most one point
per second, and windows are then partitioned by station and time bucket (the ``stretch`` column). Bucket boundaries
are handled by replicating nearby points into adjacent buckets, or by merging boundary segments afterwards.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from thermatlas.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    from_epoch_seconds,
    to_epoch_seconds,
)
from thermatlas.operators.reports import filter_known_stations, extract_temperatures
from thermatlas.skew import in_bounded_tasks, split_by_bloom_filter
from thermatlas.workspace import checkpoint

STRETCH_SECONDS = 14 * SECONDS_PER_DAY

_STRETCH_KEY = ["station", "stretch"]
_STRETCH_WINDOW = "OVER (PARTITION BY station, stretch ORDER BY second)"


def temperature_points(reports: DataFrame) -> DataFrame:
    """Return the maximum temperature per station and timestamp as ``station, ts, second, temperature``."""
    readings = extract_temperatures(filter_known_stations(reports))
    points = readings.groupBy("station", "ts").agg(
        expr("max(temperature) AS temperature")
    )
    return points.withColumn("second", to_epoch_seconds("ts"))


def assign_overlapping_stretches(
    points: DataFrame, look_back: int = 0, look_ahead: int = 0
) -> DataFrame:
    """Add the ``stretch`` time bucket, replicating each point into buckets whose look-back or look-ahead covers it.

    ``is_own`` is false on the replicas, which only provide window context and must not produce output rows.
    """
    first_bucket, own_bucket, last_bucket = (
        f"floor((second + {offset}) / {STRETCH_SECONDS})"
        for offset in (-look_ahead, 0, look_back)
    )
    replicated = points.selectExpr(
        "*", f"explode(sequence({first_bucket}, {last_bucket})) AS stretch"
    )
    return replicated.selectExpr("*", f"stretch = {own_bucket} AS is_own")


def temperature_spikes(
    points: DataFrame, threshold: float = 15, max_gap: int = 3 * SECONDS_PER_HOUR
) -> DataFrame:
    """Return points more than ``threshold`` above or below both neighbours, each at most ``max_gap`` seconds away."""
    with_neighbours = assign_overlapping_stretches(points, max_gap, max_gap).selectExpr(
        "*",
        f"lag(temperature) {_STRETCH_WINDOW} AS previous",
        f"lead(temperature) {_STRETCH_WINDOW} AS next",
        f"second - lag(second) {_STRETCH_WINDOW} AS gap_before",
        f"lead(second) {_STRETCH_WINDOW} - second AS gap_after",
    )
    return (
        with_neighbours.filter(
            f"is_own AND gap_before <= {max_gap} AND gap_after <= {max_gap}"
        )
        .filter(
            f"temperature - greatest(previous, next) > {threshold} OR least(previous, next) - temperature > {threshold}"
        )
        .selectExpr("station", "ts", "temperature", "previous", "next")
    )


def hourly_resample(
    points: DataFrame, max_gap: int = 6 * SECONDS_PER_HOUR
) -> DataFrame:
    """Resample temperatures to whole hours, interpolating linearly between points at most ``max_gap`` seconds apart."""
    deltas = assign_overlapping_stretches(points, look_ahead=max_gap).selectExpr(
        "*",
        f"lead(second) {_STRETCH_WINDOW} - second AS gap",
        f"lead(temperature) {_STRETCH_WINDOW} - temperature AS rise",
    )
    # Each point generates the hours from its own timestamp (inclusive) to the next point's (exclusive).
    intervals = deltas.filter("is_own").selectExpr(
        "*",
        f"second + pmod(-second, {SECONDS_PER_HOUR}) AS first_mark",
        f"second + if(gap <= {max_gap}, gap - 1, 0) AS last_second",
    )
    hourly_points = intervals.filter("first_mark <= last_second").selectExpr(
        "*", f"explode(sequence(first_mark, last_second, {SECONDS_PER_HOUR}L)) AS mark"
    )
    return hourly_points.withColumn("hour", from_epoch_seconds("mark")).selectExpr(
        "station",
        "hour",
        "if(mark = second, temperature, temperature + rise * (mark - second) / gap) AS temperature",
        "mark != second AS interpolated",
    )


def rolling_temperature(
    points: DataFrame, window_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Compute the rolling count, mean, minimum and maximum over the ``window_seconds`` ending at each point.

    A sliding frame would be re-aggregated for every point. Splitting time into blocks of one window length makes
    each window the head of the point's own block plus the tail of the previous block. Both are running
    aggregates, so the cost per point does not depend on how often the station reports.
    """
    bucketed = points.selectExpr(
        "station",
        "ts",
        f"pmod(second, {window_seconds}) AS phase",
        f"floor(second / {window_seconds}) AS own_block",
        "stack(2, 0, temperature, NULL, 1, NULL, temperature) AS (ahead, own, carried)",
    ).selectExpr("*", "own_block + ahead AS block")
    window_template = (
        "OVER (PARTITION BY station, block ORDER BY {} ROWS UNBOUNDED PRECEDING)"
    )
    # In the tail, a point sorts before a carried point of equal phase, excluding it as exactly one window length old.
    head_window = window_template.format("phase")
    tail_window = window_template.format("phase DESC, ahead")
    partial_aggregates = bucketed.selectExpr(
        "*",
        *[
            f"{function}(own) {head_window} AS head_{function}"
            for function in ("count", "sum", "min", "max")
        ],
        *[
            f"{function}(carried) {tail_window} AS tail_{function}"
            for function in ("count", "sum", "min", "max")
        ],
    )
    return partial_aggregates.filter("ahead = 0").selectExpr(
        "station",
        "ts",
        "own AS temperature",
        "head_count + tail_count AS points",
        "(head_sum + coalesce(tail_sum, 0)) / (head_count + tail_count) AS mean",
        "least(head_min, tail_min) AS low",
        "greatest(head_max, tail_max) AS high",
    )


def _segments(
    points: DataFrame, value: str, max_gap: int = STRETCH_SECONDS
) -> DataFrame:
    """Return runs of consecutive points with equal ``value`` in each time bucket, numbered by ``segment`` from 1.

    ``next_ts`` is the start of the bucket's next segment, or null for the last one. There can be as many segments
    as points, so they are derived from the sorted points, avoiding a hash table or a second sort. The input must
    already be partitioned by station and ``stretch``, and is sorted within partitions.
    """
    window = _STRETCH_WINDOW
    continues_segment = f"{value} <=> lead({value}) {window} AND lead(second) {window} - second <= {max_gap}"
    flagged = points.selectExpr(
        "*",
        f"if({continues_segment}, false, true) AS ends",
        f"lead(ts) {window} AS next_ts",
        f"row_number() {window} AS place",
        f"first(ts) {window} AS opens_at",
    )
    return flagged.filter("ends").selectExpr(
        "station",
        "stretch",
        f"bigint(row_number() {window}) AS segment",
        value,
        f"coalesce(lag(next_ts) {window}, opens_at) AS first_ts",
        "ts AS last_ts",
        "next_ts",
        f"bigint(place - lag(place, 1, 0) {window}) AS points",
    )


def stuck_sensor_runs(
    points: DataFrame,
    min_points: int = 8,
    min_duration: int = 6 * SECONDS_PER_HOUR,
    max_gap: int = SECONDS_PER_DAY,
    count: int | None = None,
) -> DataFrame:
    """Return constant-temperature runs with at least ``min_points`` points over at least ``min_duration`` seconds.

    The points are counted eagerly to size the tasks, unless the caller passes an upper bound as ``count``.
    """
    partitioned = in_bounded_tasks(
        assign_overlapping_stretches(points),
        points.count() if count is None else count,
        *_STRETCH_KEY,
    )
    is_stuck = (
        f"points >= {min_points} AND bigint(last_ts - first_ts) >= {min_duration}"
    )
    # Only a bucket's first and last segments can extend across its boundaries, so few segments are left to merge.
    segments = _segments(partitioned, "temperature", max_gap).filter(
        f"segment = 1 OR next_ts IS NULL OR {is_stuck}"
    )
    window = "OVER (PARTITION BY station ORDER BY first_ts)"
    continues_run = (
        f"segment = 1 AND temperature = lag(temperature) {window}"
        f" AND bigint(first_ts - lag(last_ts) {window}) <= {max_gap}"
    )
    runs = (
        segments.selectExpr("*", f"if({continues_run}, 0, 1) AS begins")
        .selectExpr("*", f"sum(begins) {window} AS run")
        .groupBy("station", "run")
        .agg(
            expr("min(first_ts) AS first_ts"),
            expr("max(last_ts) AS last_ts"),
            expr("sum(points) AS points"),
            expr("max(temperature) AS temperature"),
        )
    )
    return runs.filter(is_stuck).drop("run")


def _deduplicate_states(reports: DataFrame) -> DataFrame:
    """Return the maximum ``state`` per station and timestamp, partitioned by station and time bucket.

    Spark uses sort-based aggregation for the maximum of strings. The reports are repartitioned first, so that
    the sort is bounded in size and can be reused by downstream windows.
    """

    def aggregate_max_state(df: DataFrame) -> DataFrame:
        return df.groupBy(*_STRETCH_KEY, "second", "ts").agg(
            expr("max(state) AS state")
        )

    state = expr("struct(lat, lon, ELEVATION AS elevation, NAME AS name) AS state")
    states = filter_known_stations(reports).select(
        "station", "ts", to_epoch_seconds("ts").alias("second"), state
    )
    bucketed = assign_overlapping_stretches(states).drop("is_own")
    # Only duplicates can give a bucket more rows than seconds. Pre-aggregate such buckets before they reach one task.
    is_skewed = f"reports > {STRETCH_SECONDS}"
    bucket_sizes = bucketed.groupBy(*_STRETCH_KEY).agg(expr("count(*) AS reports"))
    count, has_skew = bucket_sizes.selectExpr(
        "coalesce(sum(reports), 0)", f"bool_or({is_skewed})"
    ).first()
    if has_skew:
        skewed, remaining = split_by_bloom_filter(
            bucketed, bucket_sizes.filter(is_skewed), _STRETCH_KEY
        )
        bucketed = remaining.unionByName(aggregate_max_state(skewed))
    return aggregate_max_state(in_bounded_tasks(bucketed, count, *_STRETCH_KEY))


def station_history(reports: DataFrame) -> DataFrame:
    """Return each station's numbered versions of position, elevation and name, with their validity periods."""
    segments = checkpoint(_segments(_deduplicate_states(reports), "state"))
    count = segments.count()

    # A station may change with every report, so version numbers are derived from one summary row per time bucket.
    window = "OVER (PARTITION BY station ORDER BY stretch)"
    bucket_summaries = (
        segments.groupBy("station", "stretch")
        .agg(
            expr("count(*) AS segments"),
            expr("min(first_ts) AS opens_at"),
            expr("min_by(state, segment) AS first_state"),
            expr("max_by(state, segment) AS last_state"),
        )
        .selectExpr(
            "*",
            f"segments - int(first_state <=> lag(last_state) {window}) AS new_versions",
        )
        .selectExpr(
            "station",
            "stretch",
            f"sum(new_versions) {window} - segments AS versions_before",
            f"lead(opens_at) {window} AS next_opens_at",
        )
    )
    versioned_segments = (
        in_bounded_tasks(segments, count, *_STRETCH_KEY)
        .join(bucket_summaries.hint("merge"), _STRETCH_KEY)
        .selectExpr("*", "int(versions_before + segment) AS version")
    )
    versions = (
        in_bounded_tasks(versioned_segments, count, "station", "version")
        .groupBy("station", "version", "state")
        .agg(
            expr("min(first_ts) AS valid_from"),
            expr("max_by(coalesce(next_ts, next_opens_at), first_ts) AS valid_to"),
            expr("sum(points) AS report_times"),
        )
    )
    return versions.selectExpr(
        "station", "version", "state.*", "valid_from", "valid_to", "report_times"
    )
