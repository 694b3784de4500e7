"""Exact proximity searches on the sphere, implemented as equi-joins on a 3D grid of cubes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, expr, struct

from thermatlas.functions.sphere import (
    AXES,
    chord_distance,
    chord_to_km,
    to_grid_cell,
    build_axis_struct,
    to_unit_vector,
)
from thermatlas.skew import top_n_per_group, salted_join
from thermatlas.workspace import checkpoint

# Maximum number of places that one task sorts, or joins within one cube.
PLACES_PER_TASK = 10_000
# Cubes at this level have a side of 2^-40 Earth radii, a few micrometres.
FINEST_LEVEL = 40
# Tolerance added to every search radius, so that floating-point error cannot exclude a place on the boundary.
MARGIN = 1e-12


def with_position(places: DataFrame) -> DataFrame:
    """Add the unit vector ``position`` to rows with ``x`` and ``y``."""
    return places.withColumn("position", to_unit_vector("x", "y"))


def explode_nearby_cubes(probes: DataFrame, reach: str, cube_size: str) -> DataFrame:
    """Explode each probe into one row per ``cube`` of side ``cube_size`` within distance ``reach`` of its position."""
    for axis in AXES:
        low, high = (
            f"floor((position.{axis} {sign} ({reach} + {MARGIN})) / {cube_size})"
            for sign in "-+"
        )
        probes = probes.selectExpr("*", f"explode(sequence({low}, {high})) AS {axis}")
    return probes.withColumn("cube", struct(*AXES)).drop(*AXES)


def summarize_patches(
    places: DataFrame, cube_size: float, per: Sequence[str] = ()
) -> DataFrame:
    """Compute a bounding sphere for the places in each non-empty cube (``patch``), grouped by the ``per`` columns.

    The sphere has centre ``position`` and radius ``spread``. ``member`` is the position of one representative place.
    """
    squared_diagonal = " + ".join(
        f"pow(max(spot.{axis}) - min(spot.{axis}), 2)" for axis in AXES
    )
    return (
        places.withColumnRenamed("position", "spot")
        .groupBy(*per, to_grid_cell("spot", f"{cube_size}D").alias("patch"))
        .agg(
            build_axis_struct("(min(spot.{0}) + max(spot.{0})) / 2").alias("position"),
            expr(f"sqrt({squared_diagonal}) / 2 AS spread"),
            expr("min(spot) AS member"),
        )
    )


def _z_order_keys() -> list[str]:
    """Return SQL sort keys for a Z-order curve, which approximately preserves spatial locality."""
    quantized = [
        f"least(floor((position.{axis} + 1) * {2**41}L), {2**42 - 1}L)" for axis in AXES
    ]
    halves = (
        [f"shiftright({coord}, 21)" for coord in quantized],
        [f"({coord} & {2**21 - 1})" for coord in quantized],
    )
    # Interleave bits: parsing binary digits as octal leaves two free bits per digit for the other axes.
    return [
        " + ".join(
            f"shiftleft(bigint(conv(bin({bits}), 8, 10)), {offset})"
            for offset, bits in enumerate(half)
        )
        for half in halves
    ]


def _with_search_radius(places: DataFrame, k: int, num_partitions: int) -> DataFrame:
    """Add a search radius (``reach``) guaranteed to contain ``k`` other places, derived from Z-order neighbours."""
    coarse_key, fine_key = _z_order_keys()
    ordered = places.selectExpr("*", f"{coarse_key} AS coarse", f"{fine_key} AS fine")
    ordered = ordered.repartitionByRange(num_partitions, "coarse", "fine").selectExpr(
        "*", "spark_partition_id() AS task"
    )
    window_spec = f"PARTITION BY task ORDER BY coarse, fine ROWS BETWEEN {2 * k} PRECEDING AND {2 * k} FOLLOWING"
    squared_distance = " + ".join(
        f"pow(other.{axis} - position.{axis}, 2)" for axis in AXES
    )
    radius_expr = f"coalesce(sqrt(get(sort_array(transform(around, other -> {squared_distance})), {k})), 2)"
    return ordered.selectExpr(
        "*", f"collect_list(position) OVER ({window_spec}) AS around"
    ).selectExpr(*places.columns, f"{radius_expr} AS reach")


def find_nearest_neighbours(
    places: DataFrame,
    id_cols: Sequence[str],
    k: int,
    places_per_task: int = PLACES_PER_TASK,
    only: DataFrame | None = None,
) -> DataFrame:
    """Return each place's ``k`` nearest neighbours: the ID columns, ``rank``, ``neighbour_ID`` and ``distance_km``.

    The result is exact and has no distance limit; ties are broken by lowest ID. Each place is assigned a radius
    guaranteed to contain enough neighbours, then joined on a grid with cubes of about that size. This keeps the
    candidate count to a few dozen per place in both dense and sparse regions. If ``only`` is given, results are
    limited to its IDs, but neighbours are still drawn from all places.
    """
    points = checkpoint(
        with_position(places).selectExpr(
            f"struct({', '.join(id_cols)}) AS id", "position"
        )
    )
    point_count = points.count()

    # Only the first k + 1 places at the same position can be neighbours, and one query per position covers them all.
    eligible_points = top_n_per_group(points, ["position"], ["id"], k + 1, rank="turn")
    level_expr = f"int(least(floor(-log2(reach + {MARGIN})), {FINEST_LEVEL})) AS level"
    eligible_points = checkpoint(
        _with_search_radius(
            eligible_points, k, point_count // places_per_task + 1
        ).selectExpr("*", level_expr)
    )
    query_points = eligible_points.filter("turn = 1")
    if only is not None:
        points = points.join(
            only.selectExpr(f"struct({', '.join(id_cols)}) AS id"), "id", "semi"
        )
        query_points = query_points.join(points, "position", "semi")
    levels = query_points.agg(collect_set("level")).first()[0]

    cube_size = "pow(2, -level)"
    probes = explode_nearby_cubes(
        query_points.select("position", "reach", "level"), "reach", cube_size
    )
    candidates = eligible_points.selectExpr(
        "id AS neighbour",
        "position AS offered",
        f"explode(array({', '.join(map(str, levels or [0]))})) AS level",
    ).withColumn("cube", to_grid_cell("offered", cube_size))
    joined = salted_join(
        probes, candidates, ["level", "cube"], places_per_task, at_most=point_count
    )

    # Round distances to the nearest micrometre so that floating-point noise does not break ties.
    within_radius = (
        joined.withColumn("gap", chord_distance("position", "offered"))
        .filter(f"gap <= reach + {MARGIN}")
        .withColumn("distance_km", chord_to_km("gap"))
        .selectExpr(
            "position",
            "struct(rint(distance_km * 1e9) AS coarse, neighbour, distance_km) AS found",
        )
    )
    nearest_by_position = (
        top_n_per_group(within_radius, ["position"], ["found"], k + 1)
        .groupBy("position")
        .agg(expr("sort_array(collect_list(found)) AS shortlist"))
    )
    neighbours_expr = (
        f"slice(filter(shortlist, found -> found.neighbour != id), 1, {k})"
    )
    return (
        salted_join(
            nearest_by_position,
            points,
            ["position"],
            places_per_task,
            at_most=point_count,
        )
        .selectExpr("id", f"posexplode({neighbours_expr}) AS (place, found)")
        .selectExpr(
            "id.*",
            "place + 1 AS rank",
            *[f"found.neighbour.{name} AS neighbour_{name}" for name in id_cols],
            "found.distance_km",
        )
    )
