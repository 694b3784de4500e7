"""Enrich locations and timestamps with the nearest recent temperature, using a spatial join then an as-of join."""

from collections.abc import Callable, Iterator
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, floor, struct

from thermatlas.functions.clock import SECONDS_PER_HOUR, to_epoch_seconds
from thermatlas.functions.sphere import (
    chord_distance,
    chord_to_km,
    to_grid_cell,
    km_to_chord,
)
from thermatlas.operators.heatmap import filter_mappable
from thermatlas.operators.proximity import (
    PLACES_PER_TASK,
    explode_nearby_cubes,
    with_position,
)
from thermatlas.operators.reports import filter_known_stations, extract_temperatures
from thermatlas.schema import LOCATION
from thermatlas.skew import (
    broadcast_if_small,
    top_n_per_group,
    bloom_filter_rows,
    salted_join,
    split_crowded,
)
from thermatlas.workspace import checkpoint

# If any cube has more sources than this in one time block, requests search a smaller radius first.
SPARSE_SOURCES = 200
# Number of nearest sources to try first. The rest are joined only for requests that remain unresolved.
INITIAL_CANDIDATES = 4
# Cubes or sources with more requests than this are salted, and the matching rows are replicated for each salt.
REQUESTS_PER_TASK = 100_000
# Sources with more readings than this in one block are first pruned to the readings that could be the best match.
READINGS_PER_SOURCE = 10_000

# Time is bucketed into periods of max_age seconds, with eight periods per block. A reading can match requests in its
# own period and the next, so only readings in a block's last period are replicated to a second block.
_BLOCK = "shiftright({}, 3)"
_PERIOD_BIT = "shiftleft(1, int({} & 7))"
_SOURCE_KEY = (*LOCATION, "block")
_CELL_KEY = ("block", "cube")


def attach_nearest_weather(
    requests: DataFrame,
    reports: DataFrame,
    radius_m: int = 100_000,
    max_age: int = 3 * SECONDS_PER_HOUR,
) -> DataFrame:
    """Add ``source_station, source_ts, distance_m, temperature`` to rows with ``lat, lon, ts``; null if unmatched.

    A reading is eligible if it was taken 0 to ``max_age`` seconds before the row, is within ``radius_m`` (rounded
    to whole metres), and is not from the row's own ``station``, if given. The nearest reading is selected, with ties
    broken by timestamp, arrival time, temperature and station, all descending. Smaller radii are searched first to
    avoid joining a request to every source in a dense cluster.
    """
    period = floor(to_epoch_seconds("ts") / max(max_age, 1))
    station_expr = (
        "string(station)"
        if "station" in map(str.lower, requests.columns)
        else "string(NULL)"
    )
    request_key = f"struct(string(lat) AS lat, string(lon) AS lon, {station_expr} AS station, to_timestamp_ntz(ts) AS ts)"
    keyed_rows = checkpoint(
        requests.selectExpr("struct(*) AS row", f"{request_key} AS request")
    )
    # Requests with the same location and period (``spot``) share candidate sources, so search once per spot.
    spot_key = struct(*LOCATION, period.alias("period")).alias("spot")
    distinct_requests = pending = checkpoint(
        keyed_rows.select("request")
        .distinct()
        .select("*", "request.*")
        .select("request", spot_key)
    )

    readings = extract_temperatures(filter_known_stations(reports)).select(
        *LOCATION, "ts", "received_at", "temperature", "station"
    )
    readings = checkpoint(readings).withColumn("period", period)
    sources = checkpoint(_build_source_index(readings))
    matches, request_count = [], keyed_rows.count()
    timeline = _build_timeline(readings, sources)
    select_readings = partial(
        _select_best_readings,
        timeline=timeline,
        max_age=max_age,
        request_count=request_count,
    )
    for radius, max_per_cube in reversed(list(_iter_search_radii(sources, radius_m))):
        if matches:
            pending = checkpoint(pending.join(matches[-1], "request", "anti"))
        candidates = _assign_cubes(sources, radius)
        probes = checkpoint(
            bloom_filter_rows(_build_probes(pending, radius), candidates, _CELL_KEY)
        )
        probes, candidates = split_crowded(
            probes, candidates, _CELL_KEY, REQUESTS_PER_TASK, "share", request_count
        )
        matches.append(
            _search_nearest_first(
                pending,
                probes,
                partial(_find_nearby_sources, candidates, radius, max_per_cube),
                select_readings,
            )
        )

    results = distinct_requests.select("request").join(
        reduce(DataFrame.union, matches), "request", "left"
    )
    return salted_join(results, keyed_rows, ["request"], REQUESTS_PER_TASK).selectExpr(
        "row.*",
        "best.reading.station AS source_station",
        "best.reading.ts AS source_ts",
        "-best.nearness AS distance_m",
        "best.reading.temperature",
    )


def _chord_radius(radius_m: int) -> float:
    return km_to_chord((radius_m + 0.5) / 1000)


def _assign_cubes(sources: DataFrame, radius_m: int) -> DataFrame:
    return sources.withColumn(
        "cube", to_grid_cell("offered", f"{2 * _chord_radius(radius_m)}D")
    )


def _iter_search_radii(sources: DataFrame, radius_m: int) -> Iterator[tuple[int, int]]:
    """Yield decreasing radii with their maximum source count per cube, until cubes are sparse or the radius is 0."""
    max_per_cube = (
        _assign_cubes(sources, radius_m)
        .groupBy(*_CELL_KEY)
        .count()
        .agg(F.max("count"))
        .first()[0]
        or 0
    )
    yield radius_m, max_per_cube
    if max_per_cube > SPARSE_SOURCES and radius_m:
        yield from _iter_search_radii(sources, radius_m // 8)


def _build_source_index(readings: DataFrame) -> DataFrame:
    """Return one row per location and block, with a ``readings`` count and a bitmask of the ``periods`` covered."""
    covered_periods = readings.selectExpr(
        *LOCATION, "posexplode(array(period, period + 1)) AS (later, period)"
    )
    sources = covered_periods.groupBy(
        *LOCATION, expr(f"{_BLOCK.format('period')} AS block")
    ).agg(
        expr(f"bit_or({_PERIOD_BIT.format('period')}) AS periods"),
        expr("count_if(later = 0) AS readings"),
    )
    return with_position(filter_mappable(sources)).selectExpr(
        *_SOURCE_KEY, "periods", "readings", "position AS offered"
    )


def _build_timeline(readings: DataFrame, sources: DataFrame) -> DataFrame:
    """Prune readings at skewed locations, then explode each reading into one row per block it can match."""
    hot_keys = sources.filter(f"readings > {READINGS_PER_SOURCE}").select(*LOCATION)
    if not hot_keys.isEmpty():
        hot_keys = broadcast_if_small(hot_keys)
        order_by = list(map(desc, ["received_at", "temperature", "station"]))
        deduplicated = top_n_per_group(
            readings.join(hot_keys, list(LOCATION), "semi"),
            [*LOCATION, "ts", "station"],
            order_by,
        )
        # A request excludes at most one station, so the top two readings per location and timestamp are enough.
        top_readings = checkpoint(
            top_n_per_group(deduplicated, [*LOCATION, "ts"], order_by, 2)
        )
        readings = readings.join(hot_keys, list(LOCATION), "anti").unionByName(
            top_readings
        )
    blocks = expr(
        f"explode(sequence({_BLOCK.format('period')}, {_BLOCK.format('period + 1')}))"
    )
    return readings.withColumn("block", blocks).drop("period")


def _build_probes(pending: DataFrame, radius_m: int) -> DataFrame:
    """Explode each distinct pending ``spot`` into one row per cube within the radius."""
    spots = with_position(
        filter_mappable(pending.select("spot").distinct().select("*", "spot.*"))
    )
    chord_radius = _chord_radius(radius_m)
    spots = spots.selectExpr("spot", "position", f"{_BLOCK.format('period')} AS block")
    return explode_nearby_cubes(spots, f"{chord_radius}D", f"{2 * chord_radius}D")


def _find_nearby_sources(
    candidates: DataFrame, radius_m: int, max_per_cube: int, probes: DataFrame
) -> DataFrame:
    """Return the sources within the radius that cover each spot's period, with their ``distance_m``."""
    joined = salted_join(
        probes,
        bloom_filter_rows(candidates, probes, _CELL_KEY),
        [*_CELL_KEY, "share"],
        PLACES_PER_TASK,
        max_per_cube,
    )
    in_period = joined.filter(f"periods & {_PERIOD_BIT.format('spot.period')} != 0")
    distance_m = F.round(1000 * chord_to_km("gap")).cast("int").alias("distance_m")
    near = in_period.withColumn("gap", chord_distance("position", "offered")).select(
        "spot", *_SOURCE_KEY, distance_m
    )
    return near.filter(f"distance_m <= {radius_m}")


def _search_nearest_first(
    pending: DataFrame,
    probes: DataFrame,
    find_sources: Callable[[DataFrame], DataFrame],
    select_readings: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Find each request's ``best`` reading, stopping early if a match is closer than the nearest unchecked source."""

    def join_requests(near: DataFrame, requests: DataFrame) -> DataFrame:
        return checkpoint(
            salted_join(near, requests, ["spot"], REQUESTS_PER_TASK).drop("spot")
        )

    closest = top_n_per_group(
        find_sources(probes),
        ["spot"],
        ["distance_m", *LOCATION],
        INITIAL_CANDIDATES + 1,
        rank="place",
    )
    closest = join_requests(closest, pending)
    next_closest = closest.filter(f"place > {INITIAL_CANDIDATES}").selectExpr(
        "request", "distance_m AS untried_m"
    )
    first_pass = checkpoint(
        select_readings(closest.filter(f"place <= {INITIAL_CANDIDATES}")).join(
            next_closest, "request", "full"
        )
    )
    is_resolved = expr("coalesce(-best.nearness < untried_m, untried_m IS NULL)")
    resolved = first_pass.filter(is_resolved).select("request", "best")
    unresolved = first_pass.filter(~is_resolved).select("request")
    if unresolved.isEmpty():
        return resolved
    unresolved = checkpoint(
        pending.join(broadcast_if_small(unresolved), "request", "semi")
    )
    near = find_sources(
        probes.join(broadcast_if_small(unresolved.select("spot")), "spot", "semi")
    )
    return checkpoint(resolved.union(select_readings(join_requests(near, unresolved))))


def _select_best_readings(
    near: DataFrame, timeline: DataFrame, max_age: int, request_count: int
) -> DataFrame:
    """As-of join requests to their sources' timelines and return the ``best`` reading per request.

    At each source, a request matches the latest reading at or before its timestamp, skipping its own station.
    """
    timeline = bloom_filter_rows(timeline, near, _SOURCE_KEY)
    near, timeline = split_crowded(
        near, timeline, _SOURCE_KEY, REQUESTS_PER_TASK, "share", request_count
    )
    order_by = "ts, distance_m NULLS FIRST, received_at, temperature, station"
    window_prefix = f"OVER (PARTITION BY lat, lon, block, share ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    other_station_reading = f"last(if(earlier.station != station, earlier, NULL), true) {window_prefix} CURRENT ROW)"
    return (
        near.selectExpr("*", "request.ts")
        .unionByName(timeline, allowMissingColumns=True)
        .repartition(*_SOURCE_KEY, "share")
        .selectExpr(
            "*",
            "if(request IS NULL, struct(ts, received_at, temperature, station), NULL) AS reading",
        )
        .selectExpr("*", f"last(reading, true) {window_prefix} 1 PRECEDING) AS earlier")
        .selectExpr(
            "request",
            "-distance_m AS nearness",
            "earlier",
            f"{other_station_reading} AS other",
        )
        .selectExpr(
            "*", "if(earlier.station = request.station, other, earlier) AS reading"
        )
        .filter(f"bigint(request.ts - reading.ts) <= {max_age}")
        .groupBy("request")
        .agg(expr("max(struct(nearness, reading)) AS best"))
    )
