"""Spatial consistency checks that compare each location with its neighbours."""

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermatlas.functions.sphere import (
    chord_distance,
    to_grid_cell,
    km_to_chord,
    parent_grid_cell,
)
from thermatlas.operators.heatmap import filter_mappable
from thermatlas.operators.proximity import (
    MARGIN,
    PLACES_PER_TASK,
    find_nearest_neighbours,
    summarize_patches,
    explode_nearby_cubes,
    with_position,
)
from thermatlas.operators.reports import extract_temperatures
from thermatlas.schema import LOCATION
from thermatlas.skew import salted_join
from thermatlas.workspace import checkpoint

# If no radius-sized cube has more means per month than this, skip the grid hierarchy and search per location.
SPARSE_MEANS = 200
# Number of bins per degree used to rank a patch's candidate means in dense areas.
BINS_PER_DEGREE = 64
# Daily means with a smaller range than this are treated as constant, to allow for floating-point noise.
CONSTANT_RANGE = 1e-9


def neighbour_correlation(
    reports: DataFrame, k: int = 3, min_days: int = 3
) -> DataFrame:
    """Compute bias and correlation of daily mean temperatures between each location and its ``k`` nearest neighbours."""
    daily = checkpoint(
        extract_temperatures(reports)
        .groupBy(*LOCATION, "day")
        .agg(F.expr("avg(temperature) AS own"))
    )
    neighbour_cols = ["neighbour_lat", "neighbour_lon"]
    pairs = find_nearest_neighbours(
        filter_mappable(daily.select(*LOCATION).distinct()), LOCATION, k
    )
    paired_days = (
        pairs.join(daily.hint("merge"), list(LOCATION))
        .join(
            daily.toDF(*neighbour_cols, "day", "other").hint("merge"),
            [*neighbour_cols, "day"],
            "left",
        )
        .selectExpr(
            *LOCATION, *neighbour_cols, "if(other IS NULL, NULL, own) AS own", "other"
        )
    )
    has_variance = (
        f"least(max(own) - min(own), max(other) - min(other)) > {CONSTANT_RANGE}"
    )
    pearson = "covar_pop(own, other) / (stddev_pop(own) * stddev_pop(other))"
    return paired_days.groupBy(*LOCATION, *neighbour_cols).agg(
        F.expr("int(count(other)) AS days"),
        F.expr("avg(own - other) AS bias"),
        F.expr(
            f"if(count(other) >= {min_days} AND {has_variance}, greatest(-1, least({pearson}, 1)), NULL) AS correlation"
        ),
    )


def neighbour_departures(
    monthly: DataFrame, radius_km: float = 100, task_means: int = PLACES_PER_TASK
) -> DataFrame:
    """Compare each monthly mean with the exact median of the other locations' means within ``radius_km``.

    To avoid an all-pairs join in dense clusters, locations are grouped into a hierarchy of grid cells (patches).
    Means within the radius of the whole patch form its *core*, and those within the radius of only part of it
    form its *rim*. The rim can shift the median's rank by at most the rim size, so only the rim and the middle
    of the sorted core are propagated to child patches, and finally to individual locations.
    """
    chord_radius = km_to_chord(radius_km)
    means = with_position(monthly).select(*LOCATION, "month", "mean", "position")
    means = checkpoint(
        means.withColumn("cube", to_grid_cell("position", f"{chord_radius}D"))
    )
    max_per_cube = (
        means.groupBy("month", "cube").count().agg(F.max("count")).first()[0] or 1
    )
    # Each level divides the cube side by 4, splitting a surface patch into about 16. Sparse data needs no subdivision.
    depth = 0 if max_per_cube <= SPARSE_MEANS else math.ceil(math.log(max_per_cube, 16))

    grids = [
        summarize_patches(means, chord_radius / 4**level, per=["month"]).drop("member")
        for level in range(1, depth + 1)
    ]
    grids = [grid.withColumn("parent", parent_grid_cell("patch")) for grid in grids]
    leaves = means.selectExpr(
        "month", "struct(lat, lon, mean) AS patch", "position", "0D AS spread"
    )
    grids.append(
        leaves.withColumn(
            "parent", to_grid_cell("position", f"{chord_radius / 4**depth}D")
        )
    )

    candidates = means.selectExpr(
        "month", "cube", *LOCATION, "mean AS other", "position AS offered"
    )
    probes = explode_nearby_cubes(
        grids[0], f"{chord_radius}D + spread", f"{chord_radius}D"
    )
    joined = salted_join(
        probes, candidates, ["month", "cube"], task_means, max_per_cube
    )
    prune_candidates = partial(
        _select_median_candidates, reach=chord_radius, in_bins=max_per_cube > task_means
    )
    pruned = prune_candidates(
        joined.selectExpr("*", "false AS is_core", "0L AS core_size", "0L AS skipped")
    )
    for grid in grids[1:]:
        # A parent has at most 4**3 child patches, but can contain any number of locations.
        max_children = max_per_cube if grid is grids[-1] else 4**3
        parent_candidates = pruned.withColumnRenamed("patch", "parent")
        pruned = prune_candidates(
            salted_join(
                parent_candidates, grid, ["month", "parent"], task_means, max_children
            )
        )

    def get_neighbour_mean_sql(rank: str) -> str:
        # The core includes the location itself, which increases the rank of all greater means by one.
        at_rank, at_next_rank = (
            f"max(if(rank = {rank} + {offset}, other, NULL))" for offset in (0, 1)
        )
        return f"if({at_rank} < patch.mean, {at_rank}, {at_next_rank})"

    median = f"({get_neighbour_mean_sql('core_size DIV 2')} + {get_neighbour_mean_sql('(core_size + 1) DIV 2')}) / 2"
    medians = pruned.groupBy("patch", "month").agg(
        F.expr("max(core_size) - 1 AS neighbours"),
        F.expr(f"if(max(core_size) > 1, {median}, NULL) AS median"),
    )
    return medians.selectExpr(
        "patch.lat",
        "patch.lon",
        "month",
        "patch.mean",
        "neighbours",
        "median AS neighbour_median",
        "patch.mean - median AS departure",
    )


def _select_median_candidates(
    found: DataFrame, reach: float, in_bins: bool
) -> DataFrame:
    """Classify each patch's candidate means as core or rim, keeping the rim and the middle of the sorted core.

    ``core_size`` and ``rank`` refer to the unpruned core. ``skipped`` counts the means pruned from its low end.
    """
    tolerance = f"if(spread > 0, spread + {MARGIN}, 0)"
    candidates = (
        found.withColumnRenamed("is_core", "was_core")
        .withColumn("gap", chord_distance("position", "offered"))
        .filter(f"was_core OR gap - {tolerance} <= {reach}D")
        .selectExpr("*", f"was_core OR gap + {tolerance} <= {reach}D AS is_core")
    )
    passthrough_cols = ["patch", "month", "other", "offered", "is_core", "rim_size"]
    return (
        _rank_core_means(candidates, in_bins)
        .selectExpr(
            *passthrough_cols,
            "skipped + place AS rank",
            "core_size + joined AS core_size",
        )
        .selectExpr("*", "greatest((core_size - rim_size) DIV 2 - 1, 0) AS skipped")
        .filter(
            "NOT is_core OR rank > skipped AND rank <= (core_size + rim_size) DIV 2 + 2"
        )
        .drop("rim_size")
    )


def _rank_core_means(candidates: DataFrame, in_bins: bool) -> DataFrame:
    """Add each core mean's rank (``place``), and each patch's new core member count (``joined``) and ``rim_size``.

    ``in_bins`` computes the same result from cumulative bin counts, to avoid sorting a whole patch in one task.
    """
    count_exprs = {
        "joined": "count_if(is_core AND NOT was_core)",
        "rim_size": "count_if(NOT is_core)",
    }
    window_prefix = "OVER (PARTITION BY patch, month"
    if not in_bins:
        totals = (
            f"{expr} {window_prefix}) AS {name}" for name, expr in count_exprs.items()
        )
        return candidates.selectExpr(
            "*",
            f"row_number() {window_prefix} ORDER BY is_core DESC, other) AS place",
            *totals,
        )

    keys = ["patch", "month", "bin"]
    binned = checkpoint(
        candidates.selectExpr("*", f"floor(other * {BINS_PER_DEGREE}) AS bin")
    )
    bin_counts = (
        F.expr(f"{expr} AS {name}")
        for name, expr in (count_exprs | {"core": "count_if(is_core)"}).items()
    )
    totals = (f"sum({name}) {window_prefix}) AS {name}" for name in count_exprs)
    rank_offset = f"sum(core) {window_prefix} ORDER BY bin) - core AS below"
    bins = binned.groupBy(keys).agg(*bin_counts).selectExpr(*keys, rank_offset, *totals)
    rank_expr = f"below + row_number() {window_prefix}, bin ORDER BY is_core DESC, other) AS place"
    return binned.join(bins.hint("merge"), keys).selectExpr("*", rank_expr)
