from datetime import date

import pytest

from tests.support import assert_same_rows, make_input_df, collect_rows
from thermatlas.operators.long_records import get_latest_monthly_means, warming_trends
from thermatlas.plans.publishing import publish_anomalies
from thermatlas.sources.results import read_results


def make_monthly_records(spark, temperature_fn):
    """Build 30 years of monthly records for one station, with a seventh of the months missing."""
    months = [
        date(year, month, 1)
        for year in range(1991, 2021)
        for month in range(1, 13)
        if (year + month) % 7
    ]
    rows = [
        {
            "record_id": record_id,
            "station": "A",
            "month_start": month,
            "mean_temperature": temperature_fn(month),
        }
        for record_id, month in enumerate(months)
    ]
    return make_input_df(spark, "monthly_records", rows)


def test_trend_is_robust_to_seasonality_gaps_and_an_outlier(spark):
    def simulate_warming(month: date) -> float:
        return month.month**2 + month.year / 10

    baseline = warming_trends(
        get_latest_monthly_means(make_monthly_records(spark, simulate_warming))
    ).first()
    assert (baseline.trend, baseline.tau) == pytest.approx((1, 1))
    with_outlier_df = make_monthly_records(
        spark, lambda month: simulate_warming(month) + 500 * (month == date(1992, 1, 1))
    )
    assert warming_trends(
        get_latest_monthly_means(with_outlier_df)
    ).first().trend == pytest.approx(1)


def test_anomalies_ignore_calendar_month_offset_and_use_base_period(spark, tmp_path):
    original_df = make_monthly_records(spark, lambda month: month.year / 10)
    shifted_df = make_monthly_records(
        spark, lambda month: month.year / 10 + 40 * (month.month == 3)
    )
    anomalies = collect_rows(
        publish_anomalies(original_df, str(tmp_path)).select("year", "anomaly")
    )
    assert (
        len(anomalies) == 30
        and read_results(spark, f"{tmp_path}/normals").count() == 12
    )
    assert_same_rows(
        publish_anomalies(shifted_df, str(tmp_path)).select("year", "anomaly"),
        anomalies,
    )

    publish_anomalies(original_df, str(tmp_path), period=(2000, 2000))
    published_df = read_results(spark, f"{tmp_path}/anomalies").select(
        "year", "anomaly"
    )
    assert_same_rows(
        published_df, [(year, (year - 2000) / 10) for year in range(1991, 2021)]
    )
