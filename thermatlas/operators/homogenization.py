"""Detect and correct level shifts caused by station relocations and instrument changes.

Weather affects neighbouring stations alike, while a relocation or instrument change affects only one. Changepoint
detection therefore runs on a station's differences from its neighbours rather than on its raw temperatures.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, desc, expr

from thermatlas.operators.heatmap import filter_mappable
from thermatlas.operators.proximity import find_nearest_neighbours
from thermatlas.operators.reports import filter_known_stations, extract_temperatures
from thermatlas.schema import LOCATION
from thermatlas.session import prefer_small_arrow_batches
from thermatlas.skew import top_n_per_group
from thermatlas.workspace import checkpoint

# Two stations' readings count as simultaneous if they fall into the same time slot of this many hours.
SLOT_HOURS = 3
# Minimum years of overlap needed to compute a station pair's baseline difference per calendar month.
SEASONAL_YEARS = 10


@dataclass(frozen=True)
class ShiftTest:
    """Thresholds for a level shift: its size in ``degrees``, Student's ``t``, and the ``months`` on each side."""

    degrees: float = 1.5
    t: float = 5
    months: int = 3


def homogenize_station_series(
    reports: DataFrame,
    neighbours: int = 8,
    max_km: float = 500,
    test: ShiftTest = ShiftTest(),
) -> DataFrame:
    """Compute each station's monthly mean temperatures, adjusting every ``segment`` to the level of the latest.

    A station with fewer than two neighbours that report at the same times is left unadjusted, because a shift
    between just two stations cannot be attributed to either.
    """
    slot = expr(f"int((24 * day(day) + hour_of_day) DIV {SLOT_HOURS}) AS slot")
    slots = checkpoint(
        extract_temperatures(filter_known_stations(reports))
        .groupBy("station", *LOCATION, "month", slot)
        .agg(expr("count(*) AS readings"), expr("sum(temperature) AS total"))
    )
    reading_counts = filter_mappable(
        slots.groupBy("station", *LOCATION).agg(expr("sum(readings) AS readings"))
    )
    locations = top_n_per_group(
        reading_counts, ["station"], [desc("readings"), *LOCATION]
    )
    months = _aggregate_station_months(slots)
    min_months = 2 * test.months
    eligible = locations.join(
        months.groupBy("station").count().where(f"count >= {min_months}"),
        "station",
        "semi",
    )
    diffs = _find_usable_neighbours(
        eligible,
        neighbours,
        max_km,
        partial(_monthly_pair_differences, months, min_months),
    )
    series = (
        months.join(_compute_departures(diffs), ["station", "month"], "left")
        .groupBy("station")
        .agg(
            expr(
                "sort_array(collect_list(struct(month, readings, mean, neighbours, departure))) AS item"
            )
        )
    )
    return _homogenize(series, test)


def homogenize_monthly_records(
    records: DataFrame,
    neighbours: int = 8,
    max_km: float = 500,
    test: ShiftTest = ShiftTest(months=12),
) -> DataFrame:
    """Homogenize long-term monthly means, using each month's latest finite value and each station's latest location.

    A series has only twelve values a year, so it is joined to its neighbours as one row rather than month by month.
    """
    station_records = records.where("station IS NOT NULL")
    min_months = 2 * test.months
    series = checkpoint(
        station_records.where("abs(mean_temperature) < double('inf')")
        .groupBy("station", expr("trunc(month_start, 'month') AS day"))
        .agg(expr("max_by(mean_temperature, record_id) AS mean"))
        .groupBy("station")
        .agg(
            expr(
                "sort_array(collect_list(struct(12 * year(day) + month(day) - 1 AS month, mean))) AS item"
            )
        )
        .selectExpr("station", "item.month AS months", "item.mean AS means")
    )
    mappable_records = station_records.where(
        "abs(latitude) <= 90 AND abs(longitude) <= 180"
    )
    locations = mappable_records.groupBy("station").agg(
        expr("max_by(longitude, record_id) AS x"),
        expr("max_by(latitude, record_id) AS y"),
    )
    eligible = locations.join(
        series.where(f"size(months) >= {min_months}").select("station"),
        "station",
        "semi",
    )
    pairs = _find_usable_neighbours(
        eligible,
        neighbours,
        max_km,
        partial(_filter_overlapping_pairs, series, min_months),
    )
    return _homogenize(_compare_with_neighbours(series, pairs), test).drop("readings")


def _filter_overlapping_pairs(
    series: DataFrame, min_months: int, pairs: DataFrame
) -> DataFrame:
    """Keep the station pairs whose series overlap by at least ``min_months``."""
    stations = series.selectExpr(
        "station", "array_except(months, array(NULL)) AS months"
    )
    neighbours = series.selectExpr("station AS neighbour_station", "months AS theirs")
    joined = pairs.join(neighbours.hint("merge"), "neighbour_station").join(
        stations.hint("merge"), "station"
    )
    return joined.where(
        f"size(array_intersect(months, theirs)) >= {min_months}"
    ).select(*pairs.columns)


def _compare_with_neighbours(series: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return each station's ordered months as the array ``item``, with departures from its neighbours in ``pairs``."""

    @arrow_udf("struct<neighbours: array<int>, departure: array<double>>")
    def departures_udf(groups: pa.Array) -> pa.Array:
        counts, departures = [], []
        for records in groups:
            count, departure = compute_record_departures(*records.values.flatten())
            counts.append(count)
            departures.append(departure)
        columns = pa.array(counts, pa.list_(pa.int32())), pa.array(
            departures, pa.list_(pa.float64()), from_pandas=True
        )
        return pa.StructArray.from_arrays(columns, ["neighbours", "departure"])

    prefer_small_arrow_batches(series.sparkSession)
    neighbour_series = (
        pairs.join(
            series.withColumnRenamed("station", "neighbour_station").hint("merge"),
            "neighbour_station",
        )
        .groupBy("station")
        .agg(expr("collect_list(struct(months, means)) AS others"))
    )
    records = expr("array(struct(months, means)) || coalesce(others, array())")
    month_label = "left(string(add_months(DATE '0000-01-01', number)), 7)"
    return (
        series.join(neighbour_series.hint("merge"), "station", "left")
        .select(
            "station",
            "months",
            col("means").alias("mean"),
            departures_udf(records).alias("found"),
        )
        .selectExpr(
            "station",
            f"transform(months, number -> {month_label}) AS month",
            "mean",
            "found.*",
        )
        .selectExpr("*", "array_repeat(1L, size(mean)) AS readings")
        .selectExpr(
            "station",
            "arrays_zip(month, readings, mean, neighbours, departure) AS item",
        )
    )


def compute_record_departures(
    months: pa.ListArray, means: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Compare the first series with the rest, returning its neighbour count and departure (or NaN) per month.

    Mirrors :func:`_compute_departures` for series with one value per month. Months are numbered sequentially.
    """
    month_ids, values = (
        lists.flatten().to_numpy(zero_copy_only=False) for lists in (months, means)
    )
    series_ids = np.repeat(np.arange(len(months)), months.value_lengths().to_numpy())
    target_idx = np.flatnonzero((series_ids == 0) & ~np.isnan(month_ids))
    anomalies = np.full((len(months[0]), len(months)), np.nan)
    if len(target_idx):
        match_idx = target_idx[
            np.searchsorted(month_ids[target_idx], month_ids).clip(
                max=len(target_idx) - 1
            )
        ]
        is_match = (series_ids > 0) & (month_ids[match_idx] == month_ids)
        match_idx, series_ids, diff = (
            match_idx[is_match],
            series_ids[is_match],
            (values[match_idx] - values)[is_match],
        )
        season = 12 * series_ids + month_ids[is_match].astype(int) % 12
        overall, seasonal = (
            np.bincount(key, diff)[key] / np.bincount(key)[key]
            for key in (series_ids, season)
        )
        anomalies[match_idx, series_ids] = diff - np.where(
            np.bincount(season)[season] >= SEASONAL_YEARS, seasonal, overall
        )

    anomalies.sort(axis=1)
    count = np.count_nonzero(~np.isnan(anomalies), axis=1)
    low, high = (
        anomalies[np.arange(len(anomalies)), median_idx]
        for median_idx in ((count - 1) // 2, count // 2)
    )
    consensus = np.maximum(low, np.minimum(high, 0))
    return count.astype(np.int32), np.select(
        [count > 2, count == 2], [(low + high) / 2, consensus], np.nan
    )


def _homogenize(station_departures: DataFrame, test: ShiftTest) -> DataFrame:
    @arrow_udf("array<int>")
    def segment_ids_udf(series: pa.Array) -> pa.Array:
        arrays = (
            departures.values.to_numpy(zero_copy_only=False) for departures in series
        )
        return pa.array(
            [segment_at_changepoints(departures, test) for departures in arrays],
            pa.list_(pa.int32()),
        )

    segmented = (
        station_departures.withColumn("part", segment_ids_udf("item.departure"))
        .selectExpr("station", "inline(arrays_zip(item, part))")
        .select("station", "item.*", "part")
    )
    with_levels = segmented.selectExpr(
        "*", "avg(departure) OVER (PARTITION BY station, part) AS level"
    )
    return with_levels.selectExpr(
        "station",
        "month",
        "readings",
        "mean",
        "coalesce(neighbours, 0) AS neighbours",
        "departure",
        "dense_rank() OVER (PARTITION BY station ORDER BY part) AS segment",
        "coalesce(max_by(level, part) OVER (PARTITION BY station) - level, 0) AS adjustment",
    ).selectExpr("*", "mean + adjustment AS adjusted_mean")


def _aggregate_station_months(slots: DataFrame) -> DataFrame:
    """Compute each station's monthly ``mean`` and a ``by_slot`` map of time slot means, with at most 248 entries."""
    return checkpoint(
        slots.groupBy("station", "month", "slot")
        .agg(expr("sum(readings) AS readings"), expr("sum(total) AS total"))
        .groupBy("station", "month")
        .agg(
            expr("sum(readings) AS readings"),
            expr("sum(total) / sum(readings) AS mean"),
            expr(
                "map_from_entries(collect_list(struct(slot, total / readings))) AS by_slot"
            ),
        )
    )


def _find_usable_neighbours(
    locations: DataFrame,
    neighbours: int,
    max_km: float,
    filter_usable: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the ``filter_usable`` output for each station's nearest usable neighbours, up to ``neighbours`` each.

    If too few candidates are usable, e.g. because they report at different times, the search is repeated with four
    times as many until the station has enough or all candidates within ``max_km`` are exhausted.
    """
    locations = checkpoint(locations.select("station", "x", "y"))
    usable = []
    pending = None
    previous_k = 0
    k = 2 * neighbours
    while pending is None or not pending.isEmpty():
        nearest = find_nearest_neighbours(locations, ["station"], k, only=pending)
        pairs = checkpoint(
            nearest.where(f"rank > {previous_k} AND distance_km <= {max_km}")
        )
        usable.append(checkpoint(filter_usable(pairs)))
        completed = (
            reduce(DataFrame.union, usable)
            .groupBy("station")
            .count()
            .where(f"count >= {neighbours}")
        )
        pending = pairs.where(f"rank = {k}").join(completed, "station", "anti")
        previous_k, k = k, 4 * k
    return top_n_per_group(
        reduce(DataFrame.union, usable), ["station"], ["rank"], neighbours
    )


def _monthly_pair_differences(
    months: DataFrame, min_months: int, pairs: DataFrame
) -> DataFrame:
    """Compute the monthly median difference of simultaneous readings for pairs sharing at least ``min_months``."""
    neighbour_months = months.selectExpr(
        "station AS neighbour_station", "month", "by_slot AS theirs"
    )
    differences = "sort_array(array_compact(map_values(map_zip_with(by_slot, theirs, (slot, a, b) -> a - b))))"
    median = "(apart[int((size(apart) - 1) DIV 2)] + apart[int(size(apart) DIV 2)]) / 2"
    return (
        pairs.join(months.hint("merge"), "station")
        .join(neighbour_months.hint("merge"), ["neighbour_station", "month"])
        .selectExpr("station", "rank", "month", f"{differences} AS apart")
        .groupBy("station", "rank")
        .agg(
            expr(
                f"collect_list(if(size(apart) > 0, struct(month, {median} AS gap), NULL)) AS gaps"
            )
        )
        .where(f"size(gaps) >= {min_months}")
    )


def _compute_departures(diffs: DataFrame) -> DataFrame:
    """Compute each station's monthly departure from its neighbours, relative to each pair's baseline difference."""
    by_pair = "OVER (PARTITION BY station, rank)"
    by_season = "OVER (PARTITION BY station, rank, right(month, 2))"
    baseline = f"if(count(gap) {by_season} >= {SEASONAL_YEARS}, avg(gap) {by_season}, avg(gap) {by_pair})"
    anomalies = diffs.selectExpr("station", "rank", "inline(gaps)").selectExpr(
        "station", "month", f"gap - {baseline} AS gap"
    )
    # Two neighbours cannot form a majority, so use the anomaly closer to zero, or zero if their signs differ.
    consensus = "greatest(min(gap), least(max(gap), 0))"
    return anomalies.groupBy("station", "month").agg(
        expr("int(count(gap)) AS neighbours"),
        expr(
            f"CASE WHEN count(gap) > 2 THEN median(gap) WHEN count(gap) = 2 THEN {consensus} END AS departure"
        ),
    )


def segment_at_changepoints(departures: np.ndarray, test: ShiftTest) -> np.ndarray:
    """Return a segment index per month, allowing any number of changepoints. NaN marks a missing departure.

    Optimal partitioning minimizes squared error plus a penalty per changepoint, so offsetting shifts cannot mask
    each other. Noise is estimated from first differences, which level shifts barely affect.
    """
    valid_idx = np.flatnonzero(np.isfinite(departures))
    if len(valid_idx) < 2 * test.months:
        return np.zeros(len(departures), np.int32)
    # For Gaussian noise, the median absolute difference of two values is 0.954 standard deviations.
    sigma = np.median(np.abs(np.diff(departures[valid_idx]))) / 0.954
    medians = np.median(
        np.lib.stride_tricks.sliding_window_view(
            np.pad(departures[valid_idx], 2, "reflect"), 5
        ),
        axis=1,
    )
    cumsum = np.append(
        0,
        np.cumsum(
            np.clip(departures[valid_idx], medians - 3 * sigma, medians + 3 * sigma)
        ),
    )

    penalty = max((test.t * sigma) ** 2, test.degrees**2 * test.months / 4)
    costs = np.append(0, np.full(len(valid_idx), np.inf))
    backpointers = np.zeros(len(valid_idx) + 1, int)
    # Segments span at least ``test.months``, so that many consecutive endpoints are independent and can be batched.
    for first_end in range(test.months, len(valid_idx) + 1, test.months):
        ends = np.arange(first_end, min(first_end + test.months, len(valid_idx) + 1))
        starts = np.arange(ends[-1] - test.months + 1)
        lengths = ends[:, None] - starts
        candidate_costs = (
            costs[starts]
            + penalty
            - (cumsum[ends, None] - cumsum[starts]) ** 2 / lengths
        )
        candidate_costs[lengths < test.months] = np.inf
        costs[ends], backpointers[ends] = candidate_costs.min(
            axis=1
        ), candidate_costs.argmin(axis=1)
    bounds = [len(valid_idx)]
    while bounds[0]:
        bounds.insert(0, backpointers[bounds[0]])

    while len(bounds) > 2:
        shifts = np.abs(
            np.diff(
                [
                    (cumsum[end] - cumsum[start]) / (end - start)
                    for start, end in pairwise(bounds)
                ]
            )
        )
        if shifts.min() >= test.degrees:
            break
        del bounds[shifts.argmin() + 1]
    return np.searchsorted(
        valid_idx[bounds[1:-1]], np.arange(len(departures)), side="right"
    ).astype(np.int32)
