import os
from collections import Counter
from datetime import datetime, timedelta

import pytest

from tests import brute_force
from tests.support import (
    assert_same_rows,
    csv_line,
    make_input_df,
    make_line_rows,
    make_report,
    collect_rows,
    measure_shuffle_bytes,
    query_duckdb,
    make_station_csv,
    read_table_rows,
)
from thermatlas.plans import warehouse
from thermatlas.queries.inputs import read_reports
from thermatlas.queries.statements import sql_statements
from thermatlas.schema import COLUMNS
from thermatlas.sources.report_table import pack_cells, unpack_cells
from thermatlas.sources.results import read_results
from thermatlas.sources.tables import read_table


def test_load_accounts_for_every_line_and_is_idempotent(spark, awkward_dir, tmp_path):
    lines_df = read_table(spark, awkward_dir, "csv_lines")
    warehouse.load_observation_table(spark, lines_df, str(tmp_path))
    loaded_df = warehouse.load_observation_table(spark, lines_df, str(tmp_path))

    parsed = [
        brute_force.classify(row["line"])
        for row in read_table_rows(awkward_dir, "csv_lines")
    ]
    kind_counts = Counter(kind for kind, _ in parsed)
    reports = [fields for kind, fields in parsed if kind == "report"]
    assert_same_rows(
        loaded_df.select(*COLUMNS), [report.values() for report in reports]
    )
    assert (
        read_results(spark, f"{tmp_path}/bad_lines").count()
        == kind_counts["malformed"] + kind_counts["bad_date"]
    )
    month_partitions = {
        path.name for path in tmp_path.glob("observations/run-*/month=*")
    }
    assert month_partitions == {f"month={report['DATE'][:7]}" for report in reports}

    with pytest.raises(warehouse.BadLineError, match="2022/0.csv"):
        warehouse.load_observation_table(spark, lines_df, str(tmp_path), strict=True)
    assert read_results(spark, f"{tmp_path}/observations").count() == len(reports)


def test_merge_is_atomic_and_idempotent(spark, awkward_dir, tmp_path, stop_at_commit):
    lines_df = read_table(spark, awkward_dir, "csv_lines")
    warehouse.ReportStore(spark, str(tmp_path), buckets=3).initialize(
        read_table(spark, awkward_dir, "observations")
    )
    store = warehouse.ReportStore(spark, str(tmp_path))
    initial_rows = collect_rows(store.table.read())

    with stop_at_commit("reports"), pytest.raises(InterruptedError):
        store.merge(lines_df, "monday")
    assert_same_rows(store.table.read(), initial_rows)

    store.merge(lines_df, "monday")
    expected = query_duckdb(awkward_dir, sql_statements()["upsert_delivered_reports"])
    assert_same_rows(store.changes("monday"), expected)
    merged_rows = collect_rows(store.table.read().select(*COLUMNS))
    store.merge(lines_df, "tuesday")
    assert_same_rows(store.table.read().select(*COLUMNS), merged_rows)


def test_merge_overwrites_all_columns_from_latest_file(spark, tmp_path):
    time = "2022-01-01T00:00:00"
    input_dir = tmp_path / "delivery"
    store = warehouse.ReportStore(spark, str(tmp_path / "store"))
    store.initialize(
        make_input_df(spark, "observations", [make_report(time, 0, REM="old remark")])
    )
    input_dir.mkdir()
    for age in range(1, 6):
        (input_dir / f"{age}.csv").write_bytes(make_station_csv(make_report(time, age)))
        os.utime(input_dir / f"{age}.csv", (1000 - age, 1000 - age))
    store.merge(str(input_dir), "files")
    assert collect_rows(
        store.table.read().select("HourlyDryBulbTemperature", "previous_cell", "REM")
    ) == [("1", "0", None)]


def test_quarterly_loads_are_resumable_and_idempotent(spark, awkward_dir, tmp_path):
    reports_df = read_reports(spark, awkward_dir)
    statements = sql_statements()
    store = warehouse.MonthlyMeanStore(spark, str(tmp_path))
    store.apply("2022-Q1", reports_df.filter("received_at < '2022-04-01'"))
    store.apply_by_quarter(reports_df)
    store.apply_by_quarter(reports_df)
    assert_same_rows(
        store.changes(),
        query_duckdb(awkward_dir, statements["incremental_monthly_means"]),
    )
    full_recompute_sql = f"SELECT lat, lon, month, readings, mean FROM ({statements['stream_monthly_means']})"
    assert_same_rows(store.means(), query_duckdb(awkward_dir, full_recompute_sql))


def test_load_and_merge_each_shuffle_less_than_full_repartition(spark, tmp_path):
    rows = [
        make_report(datetime(2022, 1, 1) + timedelta(minutes=n), n % 70, f"S{n % 9}")
        for n in range(20_000)
    ]
    observations_df = make_input_df(spark, "observations", rows)
    store = warehouse.ReportStore(spark, str(tmp_path))
    full_shuffle_bytes = measure_shuffle_bytes(
        spark,
        observations_df.repartition("DATE").write.format("noop").mode("append").save,
    )
    updates_df = make_input_df(spark, "csv_lines", make_line_rows([csv_line(rows[0])]))
    assert (
        measure_shuffle_bytes(spark, lambda: store.initialize(observations_df))
        < full_shuffle_bytes
    )
    assert (
        measure_shuffle_bytes(spark, lambda: store.merge(updates_df, "monday"))
        < full_shuffle_bytes
    )
    assert_same_rows(
        store.changes("monday").groupBy("action").count(),
        [("kept", 19_999), ("updated", 1)],
    )


def test_pack_unpack_round_trip_is_lossless(spark):
    # The control characters and invalid UTF-8 are synthetic test data.
    text_expr = "explode(array(NULL, '', ' ', 'é', char(30), char(31), 'a' || char(31) || 'b', string(X'C3'))) AS text"
    position_expr = f"explode(array(0, 5, 24, {COLUMNS.index('REM')}, 124)) AS place"
    column_exprs = (
        f"if(place = {index}, text, NULL) AS {name}"
        for index, name in enumerate(COLUMNS)
    )
    reports_df = (
        spark.range(1)
        .selectExpr(text_expr)
        .selectExpr("*", position_expr)
        .selectExpr(*column_exprs)
    )
    binary_exprs = [f"binary({name}) AS {name}" for name in COLUMNS]
    unpacked_df = unpack_cells(pack_cells(reports_df).repartition(2))
    assert_same_rows(
        unpacked_df.selectExpr(*binary_exprs), reports_df.selectExpr(*binary_exprs)
    )
