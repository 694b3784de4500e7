"""Assign points to landmasses with a point-in-polygon join."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from thermatlas.schema import LOCATION
from thermatlas.skew import broadcast_if_small, with_group_totals
from thermatlas.workspace import checkpoint

# Latitude strips are the join key, so a point is tested only against the coast edges that intersect its strip.
STRIPS_PER_DEGREE = 4


def extract_coast_edges(outlines: DataFrame) -> DataFrame:
    """Explode polygon rings into one row per edge ``x1, y1, x2, y2``, with the ring's ``west`` and ``east`` bounds.

    Rings with fewer than four points or with a missing coordinate are ignored.
    """
    valid_rings = outlines.filter(
        "size(ring) >= 4 AND forall(ring, p -> p.lon IS NOT NULL AND p.lat IS NOT NULL)"
    )
    edges = """zip_with(ring, concat(slice(ring, 2, size(ring)), slice(ring, 1, 1)),
                        (a, b) -> struct(a.lon AS x1, a.lat AS y1, b.lon AS x2, b.lat AS y2))"""
    with_bounds = valid_rings.selectExpr(
        "*", "array_min(ring.lon) AS west", "array_max(ring.lon) AS east"
    )
    return with_bounds.selectExpr(
        "land_id", "land_name", "west", "east", f"inline({edges})"
    )


def locate_on_land(points: DataFrame, outlines: DataFrame) -> DataFrame:
    """Add ``land_id`` and ``land_name`` to distinct rows with ``x`` and ``y``; both are null for points at sea.

    Uses ray casting: a point is on a landmass if it lies on the boundary, or if an eastward ray crosses the
    boundary an odd number of times. Where landmasses overlap, the lowest ``land_id`` is used.
    """
    strips = f"sequence(floor(least(y1, y2) * {STRIPS_PER_DEGREE}), floor(greatest(y1, y2) * {STRIPS_PER_DEGREE}))"
    edges = broadcast_if_small(
        checkpoint(
            extract_coast_edges(outlines).selectExpr("*", f"explode({strips}) AS strip")
        )
    )
    join_condition = expr(
        f"floor(y * {STRIPS_PER_DEGREE}) = strip AND x BETWEEN west AND east"
        " AND y BETWEEN least(y1, y2) AND greatest(y1, y2)"
    )
    cross_product = "(x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)"
    ray_crosses_edge = f"(y1 > y) != (y2 > y) AND ({cross_product} > 0) = (y2 > y1)"
    is_on_edge = f"{cross_product} = 0 AND x BETWEEN least(x1, x2) AND greatest(x1, x2)"
    return (
        points.join(edges, join_condition, "left")
        .groupBy(*points.columns, "land_id", "land_name")
        .agg(
            expr(
                f"count_if({ray_crosses_edge}) % 2 = 1 OR bool_or({is_on_edge}) AS is_on"
            )
        )
        .groupBy(*points.columns)
        .agg(expr("min(struct(land_id, land_name)) FILTER (WHERE is_on) AS land"))
        .selectExpr(*points.columns, "land.*")
    )


def compare_with_landmass(yearly: DataFrame, outlines: DataFrame) -> DataFrame:
    """Add the landmass's yearly location count and mean value to each location. Points at sea form one group."""
    with_land = checkpoint(locate_on_land(yearly, outlines).drop("x", "y"))
    with_totals = with_group_totals(
        with_land,
        ["year", "land_id"],
        LOCATION,
        land_locations=("sum", "1"),
        land_total=("sum", "value"),
    )
    return with_totals.selectExpr(
        *with_land.columns, "land_locations", "land_total / land_locations AS land_mean"
    )
