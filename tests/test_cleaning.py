import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta

from tests import brute_force
from tests.support import assert_same_rows, make_input_df, make_report, collect_rows
from thermatlas.operators.reports import to_reports
from thermatlas.plans import cleaning
from thermatlas.plans.cleaning import publish_clean_temperatures
from thermatlas.queries import warehouse
from thermatlas.schema import TEMPERATURE
from thermatlas.sources.results import read_results


def detect_faults(times: list[datetime], values: list[float]) -> list[str]:
    statuses, start = ["kept"] * len(times), 0
    for end in range(1, len(times) + 1):
        if (
            end == len(times)
            or values[end] != values[start]
            or times[end] - times[end - 1] > timedelta(days=1)
        ):
            if end - start >= 8 and times[end - 1] - times[start] >= timedelta(hours=6):
                statuses[start:end] = ["stuck"] * (end - start)
            start = end
    for i in range(1, len(times) - 1):
        deltas = [values[i] - values[neighbor] for neighbor in (i - 1, i + 1)]
        within_max_gap = max(
            times[i] - times[i - 1], times[i + 1] - times[i]
        ) <= timedelta(hours=3)
        if within_max_gap and (min(deltas) > 15 or max(deltas) < -15):
            statuses[i] = "spike"
    return statuses


def test_cleaning_summary_accounts_for_every_reading(spark, tables):
    readings_by_station = defaultdict(lambda: defaultdict(list))
    monthly_readings = defaultdict(list)
    for row in brute_force.reports(tables):
        if None not in (
            row["STATION"],
            value := brute_force.parse_number(row[TEMPERATURE]),
        ):
            location = row["LATITUDE"], row["LONGITUDE"]
            precedence = (
                row["received_at"],
                value,
                [(coord is not None, coord or "") for coord in location],
            )
            time = datetime.fromisoformat(row["DATE"])
            readings_by_station[row["STATION"]][time].append(
                (*precedence, (*location, row["DATE"][:7]))
            )
    for readings_by_time in readings_by_station.values():
        ranked = [
            sorted(readings_by_time[time], reverse=True)
            for time in sorted(readings_by_time)
        ]
        for readings, status in zip(
            ranked,
            detect_faults(
                sorted(readings_by_time), [readings[0][1] for readings in ranked]
            ),
        ):
            for rank, (_, value, _, key) in enumerate(readings):
                monthly_readings[key].append(("superseded" if rank else status, value))
    monthly_means = {
        key: brute_force.mean(
            value for label, value in labeled_values if label == "kept"
        )
        for key, labeled_values in monthly_readings.items()
    }
    means_by_location_year = defaultdict(list)
    for (*location, month), mean in monthly_means.items():
        means_by_location_year[*location, month[:4]].append(mean)
    expected = []
    for key, labeled_values in monthly_readings.items():
        counts = map(
            Counter(label for label, _ in labeled_values).__getitem__,
            ("superseded", "spike", "stuck", "kept"),
        )
        expected.append(
            (
                *key,
                *counts,
                monthly_means[key],
                brute_force.mean(means_by_location_year[*key[:2], key[2][:4]]),
            )
        )
    assert_same_rows(warehouse.publish_clean_temperatures(spark, tables), expected)


def test_quarantine_records_reasons_and_rerun_overwrites_tables(spark, tmp_path):
    def publish(rows: list[dict]) -> None:
        publish_clean_temperatures(
            to_reports(make_input_df(spark, "observations", rows)), str(tmp_path)
        )

    def read_output(table: str, *columns: str) -> list[tuple]:
        return sorted(
            collect_rows(read_results(spark, f"{tmp_path}/{table}").select(*columns))
        )

    rows = [
        make_report(datetime(2022, 1, 1, hour), value)
        for hour, value in enumerate([10, 40, 12, 99, *[20] * 8])
    ]
    publish(
        [
            *rows,
            make_report(datetime(2022, 1, 1, 3), 14, received_at=datetime(2022, 2, 1)),
        ]
    )
    assert read_output("readings", "temperature") == [
        (10,),
        (12,),
        (14,),
    ] and read_output("heatmap", "value") == [(12,)]
    assert read_output("quarantine", "reason", "temperature") == [
        ("spike", 40),
        *[("stuck", 20)] * 8,
        ("superseded", 99),
    ]
    publish(rows[:1])
    assert read_output("quarantine", "reason") == [] and read_output(
        "heatmap", "value"
    ) == [(10,)]


def test_except_all_runs_only_on_duplicate_timestamps_and_segments_are_not_aggregated(
    spark, tmp_path, monkeypatch, capsys
):
    rows = [
        make_report(datetime(2022, 1, 1, hour), hour) for hour in [*range(24), 3, 3]
    ]
    reports_df = to_reports(make_input_df(spark, "observations", rows))
    input_counts = []
    original_except_all = type(reports_df).exceptAll
    original_checkpoint = cleaning.checkpoint
    monkeypatch.setattr(
        type(reports_df),
        "exceptAll",
        lambda *dfs: input_counts.append(dfs[0].count()) or original_except_all(*dfs),
    )
    monkeypatch.setattr(
        cleaning, "checkpoint", lambda df: df.explain() or original_checkpoint(df)
    )
    (monthly_summary,) = publish_clean_temperatures(reports_df, str(tmp_path)).collect()
    assert (monthly_summary.superseded, monthly_summary.kept, input_counts) == (
        2,
        24,
        [3],
    )
    assert not re.search(r"Aggregate\(keys?=\[[^]]*segment", capsys.readouterr().out)
