"""Spherical geometry expressions.

Positions are unit vectors of type ``struct<u, v, w>``. Chord distance increases with great-circle distance,
so a 3D grid supports neighbour search without special cases at the poles or the antimeridian.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import expr

EARTH_RADIUS_KM = 6371.0
AXES = ("u", "v", "w")


def build_axis_struct(template: str) -> Column:
    """Build a ``struct<u, v, w>`` from a SQL template with ``{0}`` as the axis placeholder."""
    return expr(
        f"struct({', '.join(f'{template.format(axis)} AS {axis}' for axis in AXES)})"
    )


def to_unit_vector(lon: str, lat: str) -> Column:
    """Convert longitude and latitude to a unit vector. Equivalent coordinates map to the same vector."""
    lon_radians = f"radians(if({lon} = 180, -180, {lon}))"
    cos_lat = f"if(abs({lat}) = 90, 0, cos(radians({lat})))"
    return expr(
        f"struct({cos_lat} * cos({lon_radians}) + 0 AS u, {cos_lat} * sin({lon_radians}) + 0 AS v,"
        f" sin(radians({lat})) + 0 AS w)"
    )


def chord_distance(point_a: str, point_b: str) -> Column:
    """Compute the Euclidean distance between two points on the unit sphere."""
    deltas = [f"({point_a}.{axis} - {point_b}.{axis})" for axis in AXES]
    return expr(f"sqrt({' + '.join(f'{delta} * {delta}' for delta in deltas)})")


def chord_to_km(chord_length: str) -> Column:
    """Convert a unit-sphere chord length to a great-circle distance in kilometres."""
    return expr(f"{2 * EARTH_RADIUS_KM}D * asin(least({chord_length} / 2, 1))")


def km_to_chord(km: float) -> float:
    """Convert a great-circle distance in kilometres to a unit-sphere chord length."""
    return 2 * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2)


def to_grid_cell(point: str, cell_size: str) -> Column:
    """Return the cell containing a point, in a 3D grid with edge length ``cell_size``."""
    return build_axis_struct(f"floor({point}.{{0}} / {cell_size})")


def parent_grid_cell(child_cell: str) -> Column:
    """Return the enclosing cell in the grid with four times the edge length."""
    return build_axis_struct(f"shiftright({child_cell}.{{0}}, 2)")
