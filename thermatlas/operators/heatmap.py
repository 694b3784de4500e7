"""Convert locations to map points and normalize values to a colour scale."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, struct

from thermatlas.functions.cells import parse_number
from thermatlas.functions.evaluation import expand_struct_once
from thermatlas.operators.series import LAYER_KEY
from thermatlas.schema import LOCATION
from thermatlas.skew import join_null_safe

COLOR_LEVELS = 256
# Relative tolerance for floating-point error: means this close are treated as equal.
ROUNDING_NOISE = 1e-13
# Absolute tolerance for multi-field maps; smaller differences are not measurable in any field's units.
FLAT_RANGE = 1e-9

IS_MAPPABLE = "abs(y) <= 90 AND abs(x) <= 180"


def with_coordinates(df: DataFrame) -> DataFrame:
    """Add longitude ``x`` and latitude ``y``, and drop rows where either is not numeric.

    Apply this after aggregating, so that coordinates are parsed once per location rather than once per report.
    """
    coordinates = struct(parse_number("lon").alias("x"), parse_number("lat").alias("y"))
    return df.select("*", expand_struct_once(coordinates)).filter(
        "x IS NOT NULL AND y IS NOT NULL"
    )


def filter_mappable(df: DataFrame) -> DataFrame:
    """Apply :func:`with_coordinates` and keep only rows within the valid latitude and longitude ranges."""
    return with_coordinates(df).filter(IS_MAPPABLE)


def to_geo_points(df: DataFrame) -> DataFrame:
    """Build a point layer for mapping tools by adding ``x``, ``y``, a ``wkt`` geometry and a ``mappable`` flag."""
    wkt = "concat('POINT (', x, ' ', y, ')') AS wkt"
    return with_coordinates(df).selectExpr("*", wkt, f"{IS_MAPPABLE} AS mappable")


def reporting_locations(reports: DataFrame) -> DataFrame:
    """Count ``reports`` and distinct ``stations`` per location."""
    return reports.groupBy(*LOCATION).agg(
        expr("count(*) AS reports"), expr("count(DISTINCT station) AS stations")
    )


def min_max_scale(flat_range: float = 0) -> Column:
    """Scale ``value`` from ``[vmin, vmax]`` to ``[0, 1]``, or return 0 if the bounds are equal within tolerance."""
    is_flat = f"vmax - vmin < {flat_range} OR vmax - vmin <= {ROUNDING_NOISE} * greatest(-vmin, vmax)"
    return expr(f"if({is_flat}, 0, (value - vmin) / (vmax - vmin))")


def heatmap_layer(
    values: DataFrame,
    levels: int = COLOR_LEVELS,
    keep: Sequence[str] = (),
    flat_range: float = 0,
) -> DataFrame:
    """Build one heatmap layer per year and field from ``year, lat, lon, field, value`` rows.

    Adds the ``title``, the point ``x, y``, the legend's range ``vmin, vmax``, and the point's ``norm`` and
    ``color_index``. Rows with a null value or non-numeric coordinates are dropped.
    """
    points = with_coordinates(values.filter("value IS NOT NULL"))
    value_ranges = points.groupBy(*LAYER_KEY).agg(
        expr("min(value) AS vmin"), expr("max(value) AS vmax")
    )
    # Safe to broadcast: four-digit years and sixteen fields bound the row count.
    scaled = join_null_safe(points, broadcast(value_ranges), LAYER_KEY).withColumn(
        "norm", min_max_scale(flat_range)
    )
    return scaled.selectExpr(
        "year",
        *LOCATION,
        *keep,
        "field",
        "field || ' Heatmap' AS title",
        "x",
        "y",
        "value",
        "vmin",
        "vmax",
        "norm",
        f"int(least(floor({levels} * norm), {levels - 1})) AS color_index",
    )
