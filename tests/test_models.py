"""Test the ML models, evaluating predictions on the held-out year."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests import brute_force
from tests.support import assert_same_rows, data_dir, make_input_df, make_report
from thermatlas.operators import models
from thermatlas.operators.climate import daily_temperatures
from thermatlas.operators.reports import to_reports
from thermatlas.queries import estimates as queries
from thermatlas.queries.inputs import read_reports
from thermatlas.schema import DEW_POINT, HUMIDITY, PRECIPITATION, TEMPERATURE

parametrize_scales = pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])


@parametrize_scales
def test_temperature_imputation_outperforms_median_baseline(spark, scale):
    predictions_pdf = (
        queries.impute_temperature(spark, data_dir(scale))
        .dropna(subset="temperature")
        .toPandas()
    )
    baseline_mae = (
        (predictions_pdf.temperature - predictions_pdf.temperature.median())
        .abs()
        .mean()
    )
    assert (
        predictions_pdf.temperature - predictions_pdf.estimate
    ).abs().mean() < 0.15 * baseline_mae


@parametrize_scales
def test_forecast_outperforms_persistence_baseline(spark, scale):
    forecasts_pdf = queries.forecast_next_day(spark, data_dir(scale)).toPandas()
    rmse_ratio = np.linalg.norm(
        forecasts_pdf.actual - forecasts_pdf.forecast
    ) / np.linalg.norm(forecasts_pdf.actual - forecasts_pdf.previous)
    assert rmse_ratio < (0.97 if len(forecasts_pdf) >= 1000 else 1.1)


@parametrize_scales
def test_precipitation_classifier_exceeds_roc_auc_threshold(spark, scale):
    predictions_pdf = (
        queries.classify_precipitation(spark, data_dir(scale))
        .dropna(subset="wet")
        .toPandas()
    )
    n_wet = predictions_pdf.wet.sum()
    n_dry = (~predictions_pdf.wet).sum()
    roc_auc = (
        predictions_pdf.probability.rank()[predictions_pdf.wet].sum()
        - n_wet * (n_wet + 1) / 2
    ) / (n_wet * n_dry)
    assert roc_auc > 0.88


@parametrize_scales
def test_climate_zones_have_low_within_cluster_variance(spark, scale):
    zones_pdf = queries.climate_zones(spark, data_dir(scale)).toPandas()
    features = zones_pdf[["warmth", "seasonal_range", "humidity"]]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(zones_pdf.zone).mean()
    assert list(centroids.index) == list(range(6))
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == zones_pdf.zone).mean() >= 0.99
    assert squared_distances.min(axis=1).sum() <= 0.4 * scaled_features.size


@pytest.mark.parametrize("distinct", [1, 3, 6])
def test_up_to_k_distinct_climates_get_separate_zones(spark, distinct):
    temperatures = [0, 0.01, 0.02, 5, 50, 500][:distinct]
    rows = [
        make_report(
            "2022-01-01T00:00:00",
            temperatures[n % distinct],
            lat=str(n),
            **{HUMIDITY: "50"},
        )
        for n in range(18)
    ]
    zones_df = models.cluster_climate_zones(
        to_reports(make_input_df(spark, "observations", rows))
    )
    assert (
        zones_df.select("zone").distinct().count()
        == zones_df.select("zone", "warmth").distinct().count()
        == distinct
    )


def test_every_eligible_report_gets_a_finite_prediction(spark, tables):
    reports = brute_force.reports(tables)
    measure_cols = (DEW_POINT, HUMIDITY, TEMPERATURE)
    parsed_rows = [
        (row["DATE"], *(brute_force.parse_number(row[name]) for name in measure_cols))
        for row in reports
    ]
    imputed = queries.impute_temperature(spark, tables).collect()
    expected = [
        row
        for row in parsed_rows
        if None not in row[:3] and (row[0] >= "2023" or row[3] is None)
    ]
    assert_same_rows([(row.ts.isoformat(), *row[2:5]) for row in imputed], expected)
    assert np.isfinite([row.estimate for row in imputed]).all()

    def is_wet(raw_value: str | None) -> bool | None:
        return (
            True
            if raw_value == "T"
            else (
                None
                if brute_force.parse_number(raw_value) is None
                else brute_force.parse_number(raw_value) > 0
            )
        )

    classified = queries.classify_precipitation(spark, tables).collect()
    held_out = [
        (row["STATION"], row["DATE"], is_wet(row[PRECIPITATION]))
        for row in reports
        if row["DATE"] >= "2023"
    ]
    assert_same_rows(
        [(row.station, row.ts.isoformat(), row.wet) for row in classified], held_out
    )
    assert all(0 <= row.probability <= 1 for row in classified)


def test_forecasts_every_held_out_day_with_previous_day_data(spark, tables):
    daily_rows = daily_temperatures(read_reports(spark, tables)).collect()
    means = {(row.station, row.day.toordinal()): row.mean for row in daily_rows}
    holdout_start = date(2023, 1, 1).toordinal()
    expected = [
        (station, day, means[station, day - 1], mean)
        for (station, day), mean in means.items()
        if day >= holdout_start and (station, day - 1) in means
    ]
    forecasts = queries.forecast_next_day(spark, tables).collect()
    assert_same_rows(
        [
            (row.station, row.day.toordinal(), row.previous, row.actual)
            for row in forecasts
        ],
        expected,
    )
    assert np.isfinite([row.forecast for row in forecasts]).all()


@pytest.mark.parametrize(
    "model, hidden, kept",
    [
        (models.impute_temperature, TEMPERATURE, ["station", "ts", "estimate"]),
        (
            models.classify_precipitation,
            PRECIPITATION,
            ["station", "ts", "probability"],
        ),
        (
            models.forecast_next_day,
            TEMPERATURE,
            ["station", "day", "if(day <= '2023-06-01', forecast, 0)"],
        ),
    ],
)
def test_predictions_do_not_depend_on_held_out_labels_or_row_order(
    spark, model, hidden, kept
):
    reports_df = read_reports(spark, data_dir("sf0.01"))
    perturbed_label = expr(
        f"if(DATE >= '2023-06-01', translate({hidden}, '0123456789', '5678901234'), {hidden})"
    )
    perturbed_df = reports_df.withColumn(hidden, perturbed_label).repartition(5)
    assert_same_rows(
        model(perturbed_df).selectExpr(*kept), model(reports_df).selectExpr(*kept)
    )


def test_climate_zones_do_not_depend_on_row_order(spark):
    reports_df = read_reports(spark, data_dir("sf0.01"))
    assert_same_rows(
        models.cluster_climate_zones(reports_df.repartition(5)),
        models.cluster_climate_zones(reports_df),
    )


@pytest.mark.parametrize("training_days", [0, 1, 5])
def test_models_handle_empty_or_minimal_training_data(spark, training_days):
    measurements = {DEW_POINT: "40", HUMIDITY: "70", PRECIPITATION: "0.00"}
    days = [f"2022-01-0{day + 1}" for day in range(training_days)] + [
        "2023-01-01",
        "2023-01-02",
    ]
    reports_df = to_reports(
        make_input_df(
            spark,
            "observations",
            [make_report(f"{day}T00:00:00", 50, **measurements) for day in days],
        )
    )
    assert [
        row.estimate for row in models.impute_temperature(reports_df).collect()
    ] == pytest.approx([50, 50], abs=1)
    assert [
        row.forecast for row in models.forecast_next_day(reports_df).collect()
    ] == pytest.approx([50])
    assert [
        row.probability <= 0.5
        for row in models.classify_precipitation(reports_df).collect()
    ] == [True, True]
