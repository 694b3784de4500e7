"""Queries that produce heatmaps, point layers, grids and tiles."""

from pyspark.sql import DataFrame, SparkSession

from thermatlas.operators import grids, heatmap, landmass, means
from thermatlas.plans import analysis, publishing
from thermatlas.queries.inputs import (
    read_mappable_monthly_means,
    read_mappable_yearly_means,
    read_reports,
)
from thermatlas.schema import MEASURES, TEMPERATURE, match_measures
from thermatlas.sources.layers import read_layer_points, write_layers
from thermatlas.sources.tables import read_table
from thermatlas.workspace import new_folder


def _compute_field_values(
    spark: SparkSession, data_dir: str, patterns: list[str]
) -> DataFrame:
    measures = match_measures(patterns)
    return means.field_values(
        means.monthly_means(read_reports(spark, data_dir), measures), measures
    )


def heatmap_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each year's temperature heatmap by mapping each location's mean of monthly means to a colour scale."""
    return heatmap.heatmap_layer(_compute_field_values(spark, data_dir, [TEMPERATURE]))


def heatmap_all_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build heatmaps for all hourly fields in a single scan, each with its own title and colour scale."""
    return heatmap.heatmap_layer(
        _compute_field_values(spark, data_dir, list(MEASURES)),
        flat_range=heatmap.FLAT_RANGE,
    )


def heatmap_from_saved_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the monthly temperature series, then build the heatmap from the saved series alone."""
    folder = new_folder(spark, "results")
    analysis.save_monthly_series(read_reports(spark, data_dir), [TEMPERATURE], folder)
    return analysis.heatmap_from_saved_series(spark, folder)


def render_heatmap_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render one PNG heatmap per year and field over the land outlines, and list the images."""
    outlines = read_table(spark, data_dir, "land_outlines")
    return publishing.publish_heatmap_images(
        read_reports(spark, data_dir), outlines, new_folder(spark, "images")
    )


def unpivot_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each location's yearly temperature and wind speed into one labelled row per field."""
    return _compute_field_values(spark, data_dir, ["DryBulb", "WindSpeed"])


def field_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all locations' temperature and wind values as one layer per year and field, and return the points."""
    folder = new_folder(spark, "layers")
    write_layers(unpivot_fields(spark, data_dir), folder)
    return read_layer_points(spark, folder)


def geo_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a point layer of all reporting locations, with their report and station counts."""
    points = heatmap.to_geo_points(
        heatmap.reporting_locations(read_reports(spark, data_dir))
    )
    return points.selectExpr(
        "lat", "lon", "x", "y", "wkt", "mappable", "reports", "stations"
    )


def extreme_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten warmest and ten coldest locations per month."""
    return grids.extreme_locations(read_mappable_monthly_means(spark, data_dir))


def latitude_band_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly mean temperatures by ten-degree latitude band, year and month, with subtotals."""
    return grids.latitude_band_rollup(read_mappable_monthly_means(spark, data_dir))


def area_weighted_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the global mean temperature per month, weighted by area rather than station density."""
    return grids.area_weighted_means(read_mappable_monthly_means(spark, data_dir))


def monthly_heatmap_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one gridded frame per month for an animated heatmap, on a shared colour scale."""
    return grids.build_heatmap_frames(read_mappable_monthly_means(spark, data_dir))


def fill_grid_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps in each month's grid up to five cells from observed data, so sparse regions are visible."""
    return grids.fill_grid_gaps(
        grids.aggregate_monthly_cells(read_mappable_monthly_means(spark, data_dir))
    )


def heatmap_tile_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a tile pyramid of the temperature heatmap with nine zoom levels."""
    return grids.build_tile_pyramid(read_mappable_yearly_means(spark, data_dir))


def interpolated_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate the temperature heatmap onto a continuous one-degree grid using inverse-distance weighting."""
    return grids.interpolate_surface(read_mappable_yearly_means(spark, data_dir))


def locations_by_landmass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each heatmap point to a landmass, or the sea, and add that landmass's mean."""
    return landmass.compare_with_landmass(
        read_mappable_yearly_means(spark, data_dir),
        read_table(spark, data_dir, "land_outlines"),
    )
