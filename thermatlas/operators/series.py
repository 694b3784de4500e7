"""Build and flatten nested records: readings and monthly means per location, and points per field."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from thermatlas.operators.reports import unpivot_fields
from thermatlas.schema import LOCATION, YEAR_LOCATION
from thermatlas.skew import find_skewed_keys, join_null_safe

# Larger groups are split into pieces, so no single row or task has to hold an entire group.
ITEMS_PER_PIECE = 100_000

LAYER_KEY = ("year", "field")


def nest(
    df: DataFrame,
    keys: Sequence[str],
    item_columns: Sequence[str],
    array_column: str,
    piece_items: int = ITEMS_PER_PIECE,
) -> DataFrame:
    """Collect ``item_columns`` into a sorted struct array per group, with the keys, ``piece`` and ``length``.

    A group of up to ``piece_items`` rows becomes a single record with piece 0. Larger groups are
    range-partitioned, sorted and split into records with increasing positive piece numbers. Other columns
    of ``df`` are not stored; they act as tie-breakers, so heavily duplicated items still spread across tasks.
    ``df`` is scanned more than once.
    """
    skewed_keys = find_skewed_keys(df, keys, piece_items)
    if skewed_keys is None:
        pieces = df.selectExpr("*", "0L AS piece")
    else:
        non_skewed_rows = join_null_safe(df, skewed_keys, keys, "anti").selectExpr(
            "*", "0L AS piece"
        )
        pieces = non_skewed_rows.union(
            _assign_pieces(
                join_null_safe(df, skewed_keys, keys, "semi"),
                [*keys, *item_columns],
                piece_items,
            )
        )
    return _collect_sorted_items(pieces, keys, item_columns, array_column)


def _assign_pieces(
    df: DataFrame, sort_columns: Sequence[str], piece_items: int
) -> DataFrame:
    sort_columns = dict.fromkeys([*sort_columns, *df.columns])
    sorted_rows = df.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    return sorted_rows.selectExpr(
        "*", f"1 + monotonically_increasing_id() DIV {piece_items} AS piece"
    )


def _collect_sorted_items(
    pieces: DataFrame,
    keys: Sequence[str],
    item_columns: Sequence[str],
    array_column: str,
) -> DataFrame:
    return pieces.groupBy(*keys, "piece").agg(
        expr("count(*) AS length"),
        expr(
            f"sort_array(collect_list(struct({', '.join(item_columns)}))) AS {array_column}"
        ),
    )


def unnest(records: DataFrame, keys: Sequence[str], array_column: str) -> DataFrame:
    """Explode :func:`nest` output to one row per item, with its 1-based index ``seq`` and group size ``total``."""
    split_records = records.filter("piece > 0")
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    offsets = split_records.selectExpr(
        *keys,
        "piece",
        f"sum(length) OVER ({partition_clause} ORDER BY piece) - length AS skipped",
        f"sum(length) OVER ({partition_clause}) AS total",
    )
    unsplit_records = records.filter("piece = 0").selectExpr(
        "*", "0L AS skipped", "length AS total"
    )
    return (
        unsplit_records.unionByName(
            join_null_safe(split_records, offsets, [*keys, "piece"], "left")
        )
        .selectExpr(
            *keys, "skipped", "total", f"posexplode({array_column}) AS (place, item)"
        )
        .selectExpr(*keys, "skipped + place + 1 AS seq", "item.*", "total")
    )


def location_series(
    readings: DataFrame, measures: Sequence[str], keys: Sequence[str] = YEAR_LOCATION
) -> DataFrame:
    """Collect each location's raw ``readings`` with :func:`nest`, sorted by timestamp and then by raw value."""
    return nest(readings, keys, ["ts", *measures], "readings")


def monthly_series(
    monthly_means: DataFrame,
    measures: Sequence[str],
    keys: Sequence[str] = YEAR_LOCATION,
) -> DataFrame:
    """Collect each location's monthly means into a chronological ``months`` array. Missing months are not filled."""
    month_struct = f"struct(month, {', '.join(measures)})"
    return monthly_means.groupBy(*keys).agg(
        expr(f"sort_array(collect_list({month_struct})) AS months")
    )


def monthly_series_schema(measures: Sequence[str]) -> str:
    """Return the DDL schema of :func:`monthly_series` with its default keys."""
    measure_fields = ", ".join(f"{measure}: double" for measure in measures)
    return f"year int, lat string, lon string, months array<struct<month: string, {measure_fields}>>"


def explode_monthly_series(
    series: DataFrame, keys: Sequence[str] = YEAR_LOCATION
) -> DataFrame:
    """Explode :func:`monthly_series` output to one row per month, with its 1-based index ``seq``."""
    exploded = series.selectExpr(*keys, "posexplode(months) AS (place, item)")
    return exploded.selectExpr(*keys, "place + 1 AS seq", "item.*")


def series_means(series: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return the count (``months``) and unweighted mean (``value``) of non-null monthly means per series and field."""
    unpivoted = unpivot_fields(
        series, YEAR_LOCATION, measures, {"means": "array_compact(months.{})"}
    )
    mean_expr = "try_divide(aggregate(means, 0D, (total, mean) -> total + mean), size(means)) AS value"
    return unpivoted.selectExpr(
        *YEAR_LOCATION, "field", "size(means) AS months", mean_expr
    )


def build_layer_pieces(
    location_values: DataFrame, piece_items: int = ITEMS_PER_PIECE
) -> DataFrame:
    """Collect ``lat, lon, value`` into sorted ``points`` per year and field, split into pieces numbered in order."""
    point_columns = [*LOCATION, "value"]
    return _collect_sorted_items(
        _assign_pieces(location_values, [*LAYER_KEY, *point_columns], piece_items),
        LAYER_KEY,
        point_columns,
        "points",
    )


def build_field_layers(pieces: DataFrame) -> DataFrame:
    """Return one record per year and field, with its total ``length`` and its ordered ``pieces`` and their offsets."""
    offset_expr = (
        "sum(length) OVER (PARTITION BY year, field ORDER BY piece) - length AS skipped"
    )
    return (
        pieces.selectExpr(*LAYER_KEY, "piece", "length", offset_expr)
        .groupBy(*LAYER_KEY)
        .agg(
            expr("sum(length) AS length"),
            expr("sort_array(collect_list(struct(piece, skipped))) AS pieces"),
        )
    )
