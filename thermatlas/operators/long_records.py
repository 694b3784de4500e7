"""Climate normals, anomalies and trends computed from long-term monthly mean temperatures."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, max_by, month, year
from pyspark.sql.pandas.types import from_arrow_type

from thermatlas.session import prefer_small_arrow_batches

# The World Meteorological Organization's current standard period, and the percentage of its years a normal requires.
BASE_PERIOD = (1991, 2020)
MIN_NORMAL_COVERAGE_PERCENT = 80

_TREND_FIT_TYPE = pa.struct(
    {"pairs": pa.int64(), "trend": pa.float64(), "tau": pa.float64()}
)


def get_latest_monthly_means(records: DataFrame) -> DataFrame:
    """Return the latest finite mean for each station and month as ``station, year, month_of_year, mean``."""
    return (
        records.where(
            "station IS NOT NULL AND month_start IS NOT NULL AND abs(mean_temperature) < double('inf')"
        )
        .groupBy(
            "station",
            year("month_start").alias("year"),
            month("month_start").alias("month_of_year"),
        )
        .agg(expr("max_by(mean_temperature, record_id) AS mean"))
    )


def get_latest_station_positions(records: DataFrame) -> DataFrame:
    """Return each station's latest valid ``latitude`` and ``longitude``, omitting stations that have none."""
    valid_records = records.where(
        "station IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180"
    )
    latest_coords = (
        max_by(name, "record_id").alias(name) for name in ("latitude", "longitude")
    )
    return valid_records.groupBy("station").agg(*latest_coords)


def climate_normals(
    means: DataFrame, period: tuple[int, int] = BASE_PERIOD
) -> DataFrame:
    """Compute the ``normal`` over ``period`` for each station and calendar month with enough ``years`` of data."""
    start_year, end_year = period
    if start_year > end_year:
        raise ValueError(
            f"The base period must not end before it begins: {start_year} to {end_year}"
        )
    return (
        means.where(col("year").between(start_year, end_year))
        .groupBy("station", "month_of_year")
        .agg(expr("int(count(*)) AS years"), expr("avg(mean) AS normal"))
        .where(
            100 * col("years")
            >= MIN_NORMAL_COVERAGE_PERCENT * (end_year - start_year + 1)
        )
    )


def yearly_anomalies(means: DataFrame, normals: DataFrame) -> DataFrame:
    """Average ``mean, normal, anomaly`` per station and year over the ``months`` that have a normal.

    Each month is compared with its own normal, so missing months do not introduce a seasonal bias in the anomaly.
    """
    return (
        means.join(normals, ["station", "month_of_year"])
        .groupBy("station", "year")
        .agg(
            expr("int(count(*)) AS months"),
            expr("avg(mean) AS mean"),
            expr("avg(normal) AS normal"),
            expr("avg(mean - normal) AS anomaly"),
        )
    )


def warming_trends(means: DataFrame) -> DataFrame:
    """Compute each station's seasonal Theil-Sen ``trend`` in degrees per decade and its seasonal Kendall ``tau``.

    Both use ``pairs`` of means from the same calendar month, so they handle seasonality and gaps and are robust to
    outliers. Stations without a pair are omitted. The output also includes the ``months``, ``first_year`` and
    ``last_year`` of each station's record.

    Pairs are never materialized as rows. Regardless of revisions, each station is one row with at most twelve means
    per year, and the slopes for three centuries of data take 4 MB of task memory.
    """
    series = means.groupBy("station").agg(
        expr("int(count(*)) AS months"),
        expr("min(year) AS first_year"),
        expr("max(year) AS last_year"),
        expr("collect_list(struct(year, month_of_year, mean)) AS record"),
    )

    def fit_trends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = (
                [field.to_numpy() for field in record.values.flatten()]
                for record in batch["record"]
            )
            fits = pa.array(
                (_seasonal_trend(*record) for record in records), _TREND_FIT_TYPE
            )
            yield batch.drop_columns("record").append_column("fit", fits)

    prefer_small_arrow_batches(means.sparkSession)
    fitted = series.mapInArrow(
        fit_trends,
        series.drop("record").schema.add("fit", from_arrow_type(_TREND_FIT_TYPE)),
    )
    return fitted.where("fit IS NOT NULL").select("*", "fit.*").drop("fit")


def _seasonal_trend(
    years: np.ndarray, months: np.ndarray, means: np.ndarray
) -> dict | None:
    unique_years, year_idx = np.unique(years, return_inverse=True)
    means_matrix = np.full((len(unique_years), 12), np.nan)
    means_matrix[year_idx, months - 1] = means
    earlier_idx, later_idx = np.triu_indices(len(unique_years), 1)
    deltas = means_matrix[later_idx] - means_matrix[earlier_idx]
    is_valid_pair = ~np.isnan(deltas)
    slopes = (deltas / (unique_years[later_idx] - unique_years[earlier_idx])[:, None])[
        is_valid_pair
    ]
    if not len(slopes):
        return None
    return {
        "pairs": len(slopes),
        "trend": 10 * np.median(slopes),
        "tau": np.sign(deltas[is_valid_pair]).mean(),
    }


def with_station_position(
    df: DataFrame, records: DataFrame, *leading_cols: str
) -> DataFrame:
    """Add station coordinates (null if unknown), ordering ``station``, ``leading_cols`` and the coordinates first."""
    first_cols = ["station", *leading_cols, "latitude", "longitude"]
    joined = df.join(get_latest_station_positions(records), "station", "left")
    return joined.select(
        *first_cols, *(name for name in df.columns if name not in first_cols)
    )
