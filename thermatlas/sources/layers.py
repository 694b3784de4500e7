"""Read and write map layers, using the same storage layout regardless of size.

The ``layers`` table has one record per year and field, with the layer's length and an ordered list of its pieces.
The ``pieces`` table holds the points, so a renderer can load a layer of any length one piece at a time.
"""

from pyspark.sql import DataFrame, SparkSession

from thermatlas.operators.series import (
    LAYER_KEY,
    ITEMS_PER_PIECE,
    build_field_layers,
    build_layer_pieces,
)
from thermatlas.sources.results import get_current_run, new_run

_LAYERS_SCHEMA = "year int, field string, length bigint, pieces array<struct<piece: bigint, skipped: bigint>>"
_PIECES_SCHEMA = "year int, field string, piece bigint, length bigint, points array<struct<lat: string, lon: string, value: double>>"


def write_layers(
    values: DataFrame, folder: str, items_per_piece: int = ITEMS_PER_PIECE
) -> None:
    """Write ``year, field, lat, lon, value`` rows as layers, superseding the previous run."""
    spark = values.sparkSession
    with new_run(spark, folder) as run_path:
        build_layer_pieces(values, items_per_piece).write.parquet(f"{run_path}/pieces")
        build_field_layers(
            spark.read.schema(_PIECES_SCHEMA).parquet(f"{run_path}/pieces")
        ).write.parquet(f"{run_path}/layers")


def read_layers(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read the ``layers`` and ``pieces`` tables from the current run."""
    run_path = get_current_run(spark, folder)
    return spark.read.schema(_LAYERS_SCHEMA).parquet(
        f"{run_path}/layers"
    ), spark.read.schema(_PIECES_SCHEMA).parquet(f"{run_path}/pieces")


def read_layer_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per saved point, with its 1-based position ``seq`` and the number of ``points`` in its layer."""
    layers, pieces = read_layers(spark, folder)
    piece_offsets = layers.selectExpr(*LAYER_KEY, "length AS total", "inline(pieces)")
    points = pieces.join(piece_offsets, [*LAYER_KEY, "piece"]).selectExpr(
        "*", "posexplode(points) AS (place, point)"
    )
    return points.selectExpr(
        *LAYER_KEY, "skipped + place + 1 AS seq", "point.*", "total AS points"
    )
