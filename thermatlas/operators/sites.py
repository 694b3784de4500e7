"""Cluster locations into sites: connected components of locations linked within a distance threshold.

Space is divided into grid cubes small enough that all locations in a cube are linked. The graph therefore has
one node per occupied cube, regardless of location density, which avoids a pairwise self-join of locations.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from thermatlas.functions.sphere import (
    AXES,
    chord_distance,
    to_grid_cell,
    km_to_chord,
    parent_grid_cell,
)
from thermatlas.operators.proximity import (
    summarize_patches,
    explode_nearby_cubes,
    with_position,
)
from thermatlas.schema import LOCATION
from thermatlas.skew import broadcast_if_small, repartition_by_cores, with_group_totals
from thermatlas.workspace import checkpoint

# Bits per axis in a node ID, which packs the cube's three grid coordinates.
AXIS_BITS = 21
# Each tile is 2^7 times as wide as the nodes or tiles one level below it.
TILE_BITS = 7
# After this many refinements, each dividing the width by 4, a cube is smaller than floating-point error.
MAX_DEPTH = 20


def merge_nearby_locations(locations: DataFrame, link_km: float = 5) -> DataFrame:
    """Label each distinct location with its site's lexicographically smallest location and the site size."""
    reach = km_to_chord(link_km)
    cube_width = reach / math.sqrt(3) * (1 - 1e-9)
    offset = math.ceil(1 / cube_width)
    coordinate_bits = (2 * offset).bit_length()
    if coordinate_bits > AXIS_BITS:
        raise ValueError("link_km must be at least 0.011")
    node_id_expr = " + ".join(
        f"shiftleft(patch.{axis} + {offset}, {AXIS_BITS * axis_index})"
        for axis_index, axis in enumerate(AXES)
    )

    points = with_position(locations).withColumn(
        "patch", to_grid_cell("position", f"{cube_width}D")
    )
    points = checkpoint(
        points.selectExpr(*LOCATION, "position", f"{node_id_expr} AS site")
    )
    links = _find_linked_cubes(
        points,
        summarize_patches(points, cube_width).selectExpr(
            "*", f"{node_id_expr} AS node"
        ),
        cube_width,
        reach,
    )
    for label_mapping in _merges_by_tile(links, coordinate_bits):
        points = _relabel(points, "site", label_mapping)

    sites = with_group_totals(
        points,
        ["site"],
        LOCATION,
        first=("min", "struct(lat, lon)"),
        site_size=("sum", "1"),
    )
    return sites.selectExpr(
        *LOCATION, "first.lat AS site_lat", "first.lon AS site_lon", "site_size"
    )


def _add_column_suffix(df: DataFrame, suffix: str) -> DataFrame:
    return df.toDF(
        *(name if name == "cube" else f"{name}_{suffix}" for name in df.columns)
    )


def _find_linked_cubes(
    points: DataFrame, cubes: DataFrame, cube_width: float, reach: float
) -> DataFrame:
    """Return cube pairs ``node_a, node_b`` that have points within chord distance ``reach`` of each other.

    Most pairs are resolved using each cube's spread and one representative point. The remaining pairs are
    refined on successively finer grids, each a quarter of the previous width, until all are resolved.
    """
    bucket_width = f"{4 * reach}D"
    left_cubes = _add_column_suffix(
        explode_nearby_cubes(cubes, f"{1.5 * reach}D + spread", bucket_width), "a"
    )
    right_cubes = _add_column_suffix(
        cubes.withColumn("cube", to_grid_cell("position", bucket_width)), "b"
    )
    pairs = left_cubes.hint("merge").join(right_cubes, "cube").filter("node_a < node_b")

    pair_keys, links = ["node_a", "node_b"], []
    for depth in range(1, MAX_DEPTH + 1):
        pair_distances = pairs.withColumn(
            "gap", chord_distance("position_a", "position_b")
        )
        candidates = pair_distances.filter(
            f"gap - spread_a - spread_b <= {reach}D"
        ).select(
            *pair_keys,
            expr("patch_a AS parent_a"),
            expr("patch_b AS parent_b"),
            (chord_distance("member_a", "member_b") <= reach).alias("is_linked"),
        )
        candidates = checkpoint(candidates)
        links.append(candidates.filter("is_linked").select(pair_keys))
        unresolved = candidates.join(links[-1], pair_keys, "anti")
        if unresolved.isEmpty():
            return reduce(DataFrame.union, links)
        child_cubes = summarize_patches(points, cube_width / 4**depth).withColumn(
            "parent", parent_grid_cell("patch")
        )
        pairs = unresolved.join(_add_column_suffix(child_cubes, "a"), "parent_a").join(
            _add_column_suffix(child_cubes, "b"), "parent_b"
        )
    raise ArithmeticError(
        "Some places lie at the link distance to within rounding; change link_km slightly"
    )


def _merges_by_tile(links: DataFrame, coordinate_bits: int) -> list[DataFrame]:
    """Return ``label, merged`` lookup tables that, applied in order, map each node to its connected component.

    Links are short, so most fall within one tile, and geometry bounds the number per tile. Components are
    computed independently per tile. Only cross-tile links are relabelled and passed on to larger tiles.
    """
    links = links.selectExpr("*", "node_a AS label_a", "node_b AS label_b")
    mappings_by_level = []
    for shift in range(TILE_BITS, coordinate_bits + TILE_BITS, TILE_BITS):
        axis_mask = (1 << AXIS_BITS) - (1 << shift)
        tile_mask = sum(
            axis_mask << (AXIS_BITS * axis_index) for axis_index in range(len(AXES))
        )
        links = links.selectExpr(
            f"node_a & {tile_mask} AS node_a",
            f"node_b & {tile_mask} AS node_b",
            "label_a",
            "label_b",
        )
        if links.isEmpty():
            break
        intra_tile_links = repartition_by_cores(
            links.filter("node_a = node_b").distinct(), "node_a"
        ).groupBy("node_a")
        label_mapping = broadcast_if_small(
            checkpoint(
                intra_tile_links.applyInArrow(
                    _find_connected_components, "label bigint, merged bigint"
                )
            )
        )
        mappings_by_level.append(label_mapping)
        links = _relabel(
            _relabel(links.filter("node_a != node_b"), "label_a", label_mapping),
            "label_b",
            label_mapping,
        )
    return mappings_by_level


def _relabel(df: DataFrame, column: str, label_mapping: DataFrame) -> DataFrame:
    joined = df.join(label_mapping.withColumnRenamed("label", column), column, "left")
    return joined.withColumn(column, coalesce("merged", column)).drop("merged")


def _find_connected_components(links: pa.Table) -> pa.Table:
    """Map each label in a tile's links to the smallest label in its connected component."""
    labels, endpoints = np.unique(
        [links["label_a"].to_numpy(), links["label_b"].to_numpy()], return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(labels))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return pa.table({"label": labels, "merged": labels[roots]})
