"""Heatmap rendering. Spark aggregates land and points to pixels, so the image size bounds each render's input."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from thermatlas.operators.heatmap import IS_MAPPABLE, heatmap_layer
from thermatlas.operators.landmass import extract_coast_edges
from thermatlas.operators.series import LAYER_KEY
from thermatlas.schema import LOCATION
from thermatlas.skew import repartition_by_cores
from thermatlas.sources.images import MAP_HEIGHT, MAP_WIDTH, save_heatmap
from thermatlas.sources.results import new_run
from thermatlas.workspace import checkpoint

# Relative image path in an output directory with one subdirectory per year.
YEAR_IMAGE_TEMPLATE = "{year}/{field}_heatmap_plot.png"

_IMAGES_SCHEMA = "year int, field string, title string, locations bigint, vmin double, vmax double, image string, size bigint"


def _longitude_to_pixel_x(longitude: str) -> str:
    return f"({longitude} + 180) * {MAP_WIDTH} / 360"


def _latitude_to_pixel_y(latitude: str) -> str:
    return f"(90 - {latitude}) * {MAP_HEIGHT} / 180"


def _clamp_pixel(coordinate: str, size: int) -> str:
    return f"int(greatest(0, least(floor({coordinate}), {size - 1})))"


def rasterize_land(outlines: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return boolean land and coast masks. At most one row per pixel is collected to the driver."""
    edges = extract_coast_edges(outlines).selectExpr(
        "land_id",
        *[f"{_longitude_to_pixel_x(x)} AS {x}" for x in ("x1", "x2")],
        *[f"{_latitude_to_pixel_y(y)} AS {y}" for y in ("y1", "y2")],
    )
    edges_with_steps = edges.selectExpr(
        "*", f"least(ceil(hypot(x2 - x1, y2 - y1)), {2 * MAP_WIDTH}) + 1 AS steps"
    )
    coast_pixels = edges_with_steps.selectExpr(
        "*", "explode(sequence(0, steps)) AS step"
    ).selectExpr(
        f"{_clamp_pixel('y1 + (y2 - y1) * step / steps', MAP_HEIGHT)} AS row",
        f"{_clamp_pixel('x1 + (x2 - x1) * step / steps', MAP_WIDTH)} AS col",
        "0 AS entering",
    )
    # Scanline fill: along a pixel row's centre, crossings of one coastline alternately enter and leave land.
    scanlines_expr = f"sequence({_clamp_pixel('least(y1, y2)', MAP_HEIGHT)}, {_clamp_pixel('greatest(y1, y2)', MAP_HEIGHT)})"
    crossings = (
        edges.selectExpr("*", f"explode({scanlines_expr}) AS row")
        .where("(y1 > row + 0.5) != (y2 > row + 0.5)")
        .selectExpr(
            "land_id",
            "row",
            f"{_clamp_pixel('x1 + (x2 - x1) * (row + 0.5 - y1) / (y2 - y1)', MAP_WIDTH)} AS col",
        )
        .selectExpr(
            "row",
            "col",
            "row_number() OVER (PARTITION BY land_id, row ORDER BY col) % 2 * 2 - 1",
        )
    )
    pixels = (
        coast_pixels.union(crossings)
        .groupBy("row", "col")
        .agg(
            expr("sum(entering) AS entering"), expr("bool_or(entering = 0) AS is_coast")
        )
        .toArrow()
    )
    net_crossings, is_coast = np.zeros((2, MAP_HEIGHT, MAP_WIDTH), np.int64)
    indices = pixels["row"].to_numpy(), pixels["col"].to_numpy()
    net_crossings[indices], is_coast[indices] = (
        pixels["entering"].to_numpy(),
        pixels["is_coast"].to_numpy(),
    )
    return net_crossings.cumsum(axis=1) > 0, is_coast > 0


def _render_image(
    pixels: pd.DataFrame,
    land_mask: np.ndarray,
    coast_mask: np.ndarray,
    output_dir: str,
    path_template: str,
) -> pd.DataFrame:
    layer = pixels.iloc[0]
    image_path = path_template.format(year=layer.year, field=layer.field)
    point_arrays = [pixels[column].to_numpy() for column in ("row", "col", "norm")]
    size = save_heatmap(
        f"{output_dir}/{image_path}",
        layer.title,
        (layer.vmin, layer.vmax),
        land_mask,
        coast_mask,
        *point_arrays,
    )
    summary = pixels.head(1)[[*LAYER_KEY, "title", "vmin", "vmax"]]
    return summary.assign(
        locations=pixels["locations"].sum(), image=image_path, size=size
    )


def render_heatmaps(
    layer: DataFrame, outlines: DataFrame, output_dir: str
) -> DataFrame:
    """Write one heatmap PNG per year and field, replacing earlier images, and return one summary row per image."""
    with new_run(layer.sparkSession, output_dir) as run_dir:
        return draw_heatmaps(
            layer, rasterize_land(outlines), run_dir, "{year}_{field}_heatmap.png"
        )


def draw_heatmaps(
    layer: DataFrame,
    raster: tuple[np.ndarray, np.ndarray],
    output_dir: str,
    path_template: str,
) -> DataFrame:
    """Draw each year and field over the masks from :func:`rasterize_land`, naming files with ``path_template``.

    Locations in the same pixel share a marker with their mean colour. Points with invalid coordinates are
    excluded from both the image and the legend.
    """
    row_expr = _clamp_pixel(_latitude_to_pixel_y("y"), MAP_HEIGHT)
    col_expr = _clamp_pixel(_longitude_to_pixel_x("x"), MAP_WIDTH)
    pixels = (
        heatmap_layer(layer.where(IS_MAPPABLE).select(*LAYER_KEY, *LOCATION, "value"))
        .groupBy(
            *LAYER_KEY,
            "title",
            "vmin",
            "vmax",
            expr(f"{row_expr} AS row"),
            expr(f"{col_expr} AS col"),
        )
        .agg(expr("avg(norm) AS norm"), expr("count(*) AS locations"))
    )
    pixels_by_image = repartition_by_cores(pixels, *LAYER_KEY).groupBy(*LAYER_KEY)
    return checkpoint(
        pixels_by_image.applyInPandas(
            lambda group: _render_image(group, *raster, output_dir, path_template),
            _IMAGES_SCHEMA,
        )
    )


def draw_base_map(
    field: str, raster: tuple[np.ndarray, np.ndarray], output_path: str
) -> None:
    """Draw a land-only placeholder to replace the heatmap of a field that no longer has data."""
    save_heatmap(
        output_path, f"No {field} data", (0, 0), *raster, *np.zeros((3, 0), np.int64)
    )
