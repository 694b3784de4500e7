"""MLlib models for imputation, forecasting, precipitation classification and climate zone clustering.

The supervised models train on the years before ``holdout_year`` and score the rest, so that they can
be evaluated on held-out data.
"""

from collections.abc import Mapping

from pyspark.ml import Estimator
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermatlas.functions.cells import parse_sky_ceiling, parse_sky_cover
from thermatlas.operators.heatmap import filter_mappable
from thermatlas.operators.means import monthly_means
from thermatlas.operators.reports import (
    filter_numeric_reports,
    filter_known_stations,
    extract_temperatures,
    with_numeric_columns,
)
from thermatlas.schema import DEW_POINT, HUMIDITY, LOCATION, PRECIPITATION, TEMPERATURE
from thermatlas.workspace import cached, checkpoint

HOLDOUT_YEAR = 2023
# Magnus coefficients for the saturation vapour pressure over water (Alduchov and Eskridge, 1996).
MAGNUS_A, MAGNUS_B = 17.625, 243.04
LOCATIONS_PER_TASK = 50_000


def _clamp(value: str, low: float, high: float) -> str:
    """Return SQL that clamps ``value`` to ``[low, high]`` so outliers cannot dominate a fit. Nulls are preserved."""
    return f"CASE WHEN {value} < {low} THEN {low} WHEN {value} > {high} THEN {high} ELSE {value} END"


def _with_features(df: DataFrame, features: Mapping[str, str]) -> DataFrame:
    return df.selectExpr(
        "*",
        *[f"coalesce(double({expr}), 0) AS {name}" for name, expr in features.items()],
    )


def _fit_score_sql(
    estimator: Estimator, training: DataFrame, features: Mapping[str, str]
) -> str:
    """Fit a linear model and return its linear predictor as SQL, or a zero literal if the training set is empty.

    The coefficients are rounded so that results do not depend on task completion order.
    """
    if training.isEmpty():
        return "0D"
    model = estimator.fit(
        VectorAssembler(inputCols=list(features), outputCol="features").transform(
            training
        )
    )
    terms = zip((model.intercept, *model.coefficients.toArray()), ("1", *features))
    return " + ".join(f"double('{weight:.6f}') * {name}" for weight, name in terms)


def _least_squares_estimator() -> LinearRegression:
    return LinearRegression(solver="normal", regParam=1e-3)


def impute_temperature(
    reports: DataFrame, holdout_year: int = HOLDOUT_YEAR
) -> DataFrame:
    """Estimate temperature from dew point and humidity for held-out reports and reports where it is missing.

    The Magnus formula provides a baseline, and a regression on the residuals accounts for sensor bias.
    """
    dew_point = f"({_clamp('dew_point', -130, 110)})"
    humidity = f"({_clamp('humidity', 1, 100)})"
    dew_point_c = f"(({dew_point} - 32) / 1.8)"
    log_pressure = f"({MAGNUS_A} * {dew_point_c} / ({MAGNUS_B} + {dew_point_c}) - ln({humidity} / 100))"
    baseline = f"32 + 1.8 * {MAGNUS_B} * {log_pressure} / ({MAGNUS_A} - {log_pressure}) AS physical"
    features = {
        "dew": dew_point,
        "dryness": f"100 - {humidity}",
        "depression": f"physical - {dew_point}",
    }

    readings = with_numeric_columns(
        filter_numeric_reports(reports, dew_point=DEW_POINT, humidity=HUMIDITY),
        temperature=TEMPERATURE,
    )
    output_cols = ["station", "ts", "dew_point", "humidity", "temperature"]
    samples = _with_features(
        readings.selectExpr(*output_cols, "year", baseline), features
    )
    labelled = samples.filter(f"year < {holdout_year} AND temperature IS NOT NULL")
    # Aggregate rows with identical features into one weighted sample, which leaves the least-squares fit unchanged.
    training = labelled.groupBy(*features).agg(
        F.expr(f"avg({_clamp('temperature - physical', -30, 30)}) AS label"),
        F.expr("count(*) AS weight"),
    )
    correction = _fit_score_sql(
        _least_squares_estimator().setWeightCol("weight"),
        checkpoint(training),
        features,
    )
    to_score = samples.filter(f"year >= {holdout_year} OR temperature IS NULL")
    return to_score.selectExpr(*output_cols, f"physical + {correction} AS estimate")


def forecast_next_day(
    reports: DataFrame, holdout_year: int = HOLDOUT_YEAR
) -> DataFrame:
    """Forecast each station's daily mean temperature from the preceding days.

    The model predicts the day-over-day change using mean reversion towards recent rolling averages and a
    correction for time-of-observation bias in the previous day's readings.
    """
    angle = "hour_of_day * pi() / 12"
    daily = (
        extract_temperatures(filter_known_stations(reports))
        .groupBy("station", "day")
        .agg(
            F.expr("avg(temperature) AS actual"),
            F.expr("count(*) AS readings"),
            F.expr(f"avg(cos({angle})) AS night_share"),
            F.expr(f"avg(sin({angle})) AS morning_share"),
        )
    )
    lookback = "OVER (PARTITION BY station ORDER BY day_number RANGE BETWEEN {} PRECEDING AND 1 PRECEDING)"
    window_days = (2, 5, 14)
    history = daily.selectExpr("*", "unix_date(day) AS day_number").selectExpr(
        "station",
        "day",
        "actual",
        f"avg(actual) {lookback.format(1)} AS previous",
        *[
            f"avg({name}) {lookback.format(1)} AS last_{name}"
            for name in ("readings", "night_share", "morning_share")
        ],
        *[
            f"avg({name}) {lookback.format(window_days[-1])} AS usual_{name}"
            for name in ("night_share", "morning_share")
        ],
        *[
            f"avg(actual) {lookback.format(days)} AS level_{days}"
            for days in window_days
        ],
    )
    reversion_features = {
        f"pull_{days}": _clamp(f"level_{days} - previous", -100, 100)
        for days in window_days
    }
    features = {
        **reversion_features,
        "thin_day_pull": f"({reversion_features[f'pull_{window_days[-1]}']}) / last_readings",
        "night_excess": "last_night_share - usual_night_share",
        "morning_excess": "last_morning_share - usual_morning_share",
    }
    samples = checkpoint(
        _with_features(history.filter("previous IS NOT NULL"), features)
    )
    label = f"{_clamp('actual - previous', -100, 100)} AS label"
    predicted_change = _fit_score_sql(
        _least_squares_estimator(),
        samples.filter(f"year(day) < {holdout_year}").selectExpr("*", label),
        features,
    )
    return samples.filter(f"year(day) >= {holdout_year}").selectExpr(
        "station",
        "day",
        "previous",
        "actual",
        f"previous + {predicted_change} AS forecast",
    )


def classify_precipitation(
    reports: DataFrame, holdout_year: int = HOLDOUT_YEAR
) -> DataFrame:
    """Predict precipitation probability for held-out reports from humidity, visibility, sky conditions and pressure."""
    readings = with_numeric_columns(
        reports,
        amount=PRECIPITATION,
        humidity=HUMIDITY,
        visibility="HourlyVisibility",
        sea_level="HourlySeaLevelPressure",
        altimeter="HourlyAltimeterSetting",
    ).withColumns(
        {
            "cover": parse_sky_cover("HourlySkyConditions"),
            "ceiling": parse_sky_ceiling("HourlySkyConditions"),
        }
    )
    # Discretize each feature into a few bins. This bounds the number of distinct training samples, and therefore
    # the cost of each solver iteration, regardless of the number of reports.
    binned_features = {
        "damp": f"rint({_clamp('humidity', 0, 100)} / 5)",
        "sight": f"rint({_clamp('visibility', 0, 10)})",
        "cloud": "cover",
        "low": f"rint(5 * (30 - {_clamp('coalesce(sea_level, altimeter)', 29, 31)}))",
    }
    features = {
        **binned_features,
        **{f"no_{name}": f"({expr}) IS NULL" for name, expr in binned_features.items()},
        "hazy": "visibility < 10",
        "low_ceiling": "ceiling <= 3000",
    }
    wet_expr = f"if({PRECIPITATION} = 'T', true, amount > 0) AS wet"
    samples = _with_features(readings.selectExpr("*", wet_expr), features)
    labelled = samples.filter(f"year < {holdout_year} AND {PRECIPITATION} IS NOT NULL")
    training = labelled.groupBy(*features, F.expr("double(wet) AS label")).agg(
        F.expr("count(wet) AS weight")
    )
    # This solver takes Newton steps, which converge to the same optimum regardless of row order.
    estimator = GeneralizedLinearRegression(
        family="binomial", weightCol="weight", regParam=1e-2, tol=1e-3
    )
    log_odds = _fit_score_sql(
        estimator, checkpoint(training.filter("weight > 0")), features
    )
    return samples.filter(f"year >= {holdout_year}").selectExpr(
        "station",
        "ts",
        "report_type",
        "wet",
        f"1 / (1 + exp(-({log_odds}))) AS probability",
    )


def cluster_climate_zones(
    reports: DataFrame, num_zones: int = 6, seed: int = 0
) -> DataFrame:
    """Cluster locations with k-means on standardized mean temperature, seasonal range and humidity."""
    feature_cols = ("warmth", "seasonal_range", "humidity")
    locations = (
        monthly_means(reports, [TEMPERATURE, HUMIDITY])
        .groupBy(*LOCATION)
        .agg(
            F.expr(f"avg({TEMPERATURE}) AS warmth"),
            F.expr(f"max({TEMPERATURE}) - min({TEMPERATURE}) AS seasonal_range"),
            F.expr(f"avg({HUMIDITY}) AS humidity"),
        )
    )
    locations = checkpoint(
        filter_mappable(locations.filter("warmth IS NOT NULL AND humidity IS NOT NULL"))
    )
    stat_exprs = [f"struct(avg({name}), stddev_pop({name}))" for name in feature_cols]
    count, *feature_stats = locations.selectExpr("count(*)", *stat_exprs).first()
    if count == 0:
        return locations.selectExpr(*LOCATION, *feature_cols, "0 AS zone")

    features = {
        f"standard_{name}": (
            f"round(({name} - {mean!r}D) / {stddev!r}D, 9)" if stddev > 1e-9 else "0"
        )
        for name, (mean, stddev) in zip(feature_cols, feature_stats)
    }
    samples = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        _with_features(locations, features)
    )
    # K-means initialization depends on partitioning and row order, so fix both for reproducible results.
    training = samples.repartition(
        count // LOCATIONS_PER_TASK + 1, *LOCATION
    ).sortWithinPartitions(*LOCATION)
    with cached(training):
        model = KMeans(
            k=num_zones,
            seed=seed,
            initSteps=num_zones,
            maxIter=100,
            tol=3e-3,
            predictionCol="zone",
        ).fit(training)
    return model.transform(samples).select(*LOCATION, *feature_cols, "zone")
