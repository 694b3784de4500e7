"""Temperatures by rank, latitude band, grid cell and map tile. Inputs must have valid ``x`` and ``y`` coordinates."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from thermatlas.functions.evaluation import once
from thermatlas.functions.sphere import (
    EARTH_RADIUS_KM,
    chord_distance,
    chord_to_km,
    to_unit_vector,
)
from thermatlas.operators.heatmap import min_max_scale
from thermatlas.schema import LOCATION
from thermatlas.skew import top_n_per_group, repartition_by_cores

_WRAPPED_X = "if(x = 180, -180, x)"


def extreme_locations(monthly: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` warmest and coldest locations for each month."""
    scored = monthly.selectExpr(
        "*", "stack(2, 'warmest', -mean, 'coldest', mean) AS (side, score)"
    )
    ranked = top_n_per_group(
        scored, ["month", "side"], ["score", *LOCATION], top_n, rank="rank"
    )
    return ranked.selectExpr("month", "side", "rank", *LOCATION, "readings", "mean")


def latitude_band_rollup(monthly: DataFrame, degrees: int = 10) -> DataFrame:
    """Roll up monthly means by latitude band, year and month, with a subtotal at each ``level``."""
    band = f"int(least(floor(y / {degrees}), ceil(90 / {degrees}) - 1) * {degrees}) AS band"
    level = "CASE grouping_id() WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'band' ELSE 'all' END AS level"
    rollup = (
        monthly.selectExpr("*", band)
        .rollup("band", "year", "month")
        .agg(
            expr(level),
            expr("count(DISTINCT lat, lon) AS locations"),
            expr("count(*) AS location_months"),
            expr("avg(mean) AS mean"),
            expr("min(mean) AS lowest"),
            expr("max(mean) AS highest"),
        )
    )
    return rollup.selectExpr(
        "level", *(name for name in rollup.columns if name != "level")
    )


def aggregate_monthly_cells(monthly: DataFrame, degrees: int = 1) -> DataFrame:
    """Count ``locations`` per month and grid cell, and average their means as ``value``.

    Cells are keyed by their south-west corner. The north pole is in the top row, and longitude 180 wraps to -180.
    """
    cell_lat = f"int(least(floor(y / {degrees}), ceil(90 / {degrees}) - 1) * {degrees}) AS cell_lat"
    cell_lon = f"int(floor({_WRAPPED_X} / {degrees}) * {degrees}) AS cell_lon"
    return monthly.groupBy("month", expr(cell_lat), expr(cell_lon)).agg(
        expr("count(*) AS locations"), expr("avg(mean) AS value")
    )


def area_weighted_means(monthly: DataFrame, degrees: int = 5) -> DataFrame:
    """Compute each month's area-weighted global mean of non-empty grid cells, and the unweighted location mean."""
    weight = f"cos(radians(cell_lat + {degrees / 2}D))"
    return (
        aggregate_monthly_cells(monthly, degrees)
        .groupBy("month")
        .agg(
            expr("sum(locations) AS locations"),
            expr("int(count(*)) AS cells"),
            expr(f"sum(value * {weight}) / sum({weight}) AS weighted_mean"),
            expr("sum(value * locations) / sum(locations) AS plain_mean"),
        )
    )


def build_heatmap_frames(monthly: DataFrame) -> DataFrame:
    """Build one-degree cells per month, normalized to a colour scale shared by all months."""
    cells = aggregate_monthly_cells(monthly)
    value_range = cells.selectExpr(
        "struct(min(value) AS vmin, max(value) AS vmax)"
    ).scalar()
    return (
        cells.withColumn("scale", value_range)
        .selectExpr(*cells.columns, "scale.*")
        .withColumn("norm", min_max_scale())
    )


def build_tile_pyramid(yearly: DataFrame, max_zoom: int = 8) -> DataFrame:
    """Aggregate location values into square tiles of ``180 / 2^zoom`` degrees, for zoom levels 0 to ``max_zoom``."""
    tile_size = "(180 / pow(2, zoom))"
    return (
        yearly.selectExpr("*", f"explode(sequence(0, {max_zoom})) AS zoom")
        .groupBy(
            "year",
            "zoom",
            expr(f"int(floor(({_WRAPPED_X} + 180) / {tile_size})) AS tile_x"),
            expr(
                f"int(least(floor((90 - y) / {tile_size}), shiftleft(1, zoom) - 1)) AS tile_y"
            ),
        )
        .agg(
            expr("count(*) AS locations"),
            expr("avg(value) AS mean"),
            expr("min(value) AS lowest"),
            expr("max(value) AS highest"),
        )
    )


def interpolate_surface(yearly: DataFrame, radius_km: float = 250) -> DataFrame:
    """Interpolate a one-degree grid by inverse distance weighting of the locations within ``radius_km``.

    Each location is exploded into the few cells in its bounding box and then aggregated per cell, avoiding a join.
    """
    arc_rad = radius_km / EARTH_RADIUS_KM + 1e-9
    arc_deg = f"{math.degrees(arc_rad)}D"
    half_width = f"if(abs(y) + {arc_deg} >= 90, 180, degrees(asin(least({math.sin(arc_rad)}D / cos(radians(y)), 1))))"
    lat_range = f"sequence(greatest(floor(y - {arc_deg}), -90), least(floor(y + {arc_deg}), 89))"
    lon_range = "sequence(floor(x - half_width), least(floor(x + half_width), floor(x - half_width) + 359))"
    candidate_cells = (
        yearly.withColumns(
            {"source": to_unit_vector("x", "y"), "half_width": expr(half_width)}
        )
        .selectExpr("*", f"explode({lat_range}) AS row")
        .selectExpr("*", f"explode({lon_range}) AS col")
        .selectExpr(
            "year",
            "value",
            "source",
            "int(row) AS cell_lat",
            "int(pmod(col + 180, 360) - 180) AS cell_lon",
        )
        .withColumn("centre", to_unit_vector("(cell_lon + 0.5D)", "(cell_lat + 0.5D)"))
        .withColumn("gap", chord_distance("source", "centre"))
        .withColumn("km", once(chord_to_km("gap")))
    )
    weight = "pow(greatest(km, 1), -2)"
    return (
        candidate_cells.filter(f"km <= {radius_km}")
        .groupBy("year", "cell_lat", "cell_lon")
        .agg(
            expr("count(*) AS locations"),
            expr("min(km) AS nearest_km"),
            expr(
                f"greatest(min(value), least(max(value), sum(value * {weight}) / sum({weight}))) AS value"
            ),
        )
    )


def fill_grid_gaps(cells: DataFrame, iterations: int = 5) -> DataFrame:
    """Iteratively fill empty cells of a one-degree monthly grid with the mean of their filled neighbours.

    ``round`` is the iteration in which a cell was filled. A month has at most 64,800 cells, so the grid is
    partitioned by month once and all iterations then run without another shuffle.
    """
    grid = repartition_by_cores(
        cells.selectExpr("month", "cell_lat", "cell_lon", "0 AS round", "value"),
        "month",
    )
    for iteration in range(1, iterations + 1):
        # ``move`` 0 to 8 indexes a 3x3 neighbourhood centred on 4. Only the last-filled cells border empty ones.
        expanded = grid.selectExpr(
            "*",
            f"explode(if(round = {iteration - 1}, sequence(0, 8), array(4))) AS move",
        )
        contributions = expanded.selectExpr(
            "month",
            "int(cell_lat + move DIV 3 - 1) AS cell_lat",
            "pmod(cell_lon + move % 3 + 179, 360) - 180 AS cell_lon",
            f"if(move = 4, round, {iteration}) AS round",
            "if(move = 4, value, NULL) AS settled",
            "value",
        )
        grid = (
            contributions.filter("cell_lat BETWEEN -90 AND 89")
            .groupBy("month", "cell_lat", "cell_lon")
            .agg(
                expr("min(round) AS round"),
                expr("coalesce(max(settled), avg(value)) AS value"),
            )
        )
    return grid
