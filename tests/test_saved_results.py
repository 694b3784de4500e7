import ast
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Barrier

import pytest
from pyspark.errors import SparkRuntimeException

from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_input_df,
    make_report,
    collect_rows,
    make_station_csv,
    read_table_rows,
)
from thermatlas.operators.reports import to_reports
from thermatlas.operators.series import monthly_series_schema
from thermatlas.plans import analysis
from thermatlas.schema import TEMPERATURE
from thermatlas.sources import batches, files, tuple_text
from thermatlas.sources.batches import BatchTable, KeyedTable, compact_tables
from thermatlas.sources.files import OwnedFolder, qualify_path
from thermatlas.sources.layers import read_layer_points, read_layers, write_layers
from thermatlas.sources.results import (
    get_current_run,
    new_run,
    read_results,
    write_results,
)
from thermatlas.sources.staging import stage_in_order
from thermatlas.sources.tables import read_table
from thermatlas.sources.tuple_text import read_tuple_text, write_tuple_text

MONTHS = [("2022-01", 20.0, 6.0), ("2022-02", 50.0, None)]


def make_series_df(spark, *records):
    return spark.createDataFrame(list(records), monthly_series_schema(["t", "w"]))


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_write_results_preserves_nulls_and_replaces_previous_results(
    spark, tmp_path, file_format
):
    write_results(
        make_series_df(spark, (2021, "1", "2", MONTHS)),
        str(tmp_path),
        ["year"],
        file_format,
    )
    series_df = make_series_df(spark, (2022, None, "", MONTHS))
    assert (
        write_results(series_df, str(tmp_path), ["year"], file_format).collect()
        == series_df.collect()
    )


def test_failed_run_keeps_previous_results_and_no_run_deletes_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("someone else's")
    with pytest.raises(FileNotFoundError):
        read_results(spark, str(tmp_path))
    write_results(spark.range(3), str(tmp_path))
    with pytest.raises(SparkRuntimeException):
        write_results(
            spark.range(100).filter("id < 99 OR raise_error('stopped')"), str(tmp_path)
        )
    assert read_results(spark, str(tmp_path)).count() == 3
    assert write_results(spark.range(5), str(tmp_path)).count() == 5
    assert (tmp_path / "notes.txt").exists()


def test_concurrent_writers_never_share_a_run(spark, tmp_path, monkeypatch):
    num_writers, list_names = 8, files.list_names
    barrier = Barrier(num_writers, timeout=60)

    def list_names_with_barrier(folder: str) -> list[str]:
        if folder.endswith("00000001"):
            barrier.wait()
        return list_names(folder)

    def create_run(_: int) -> str:
        with new_run(spark, f"file:{tmp_path}/bare") as run:
            return run

    with ThreadPoolExecutor(num_writers) as pool:
        saved_dfs = list(
            pool.map(
                lambda n: write_results(spark.range(n, n + 1), f"{tmp_path}/rows"),
                range(num_writers),
            )
        )
        assert [collect_rows(df) for df in saved_dfs] == [
            [(n,)] for n in range(num_writers)
        ]
        assert read_results(spark, f"{tmp_path}/rows").count() == 1

        runs = list(pool.map(create_run, range(200)))
        assert len(set(runs)) == 200 and get_current_run(
            spark, f"{tmp_path}/bare"
        ) == max(runs)

        monkeypatch.setattr(files, "list_names", list_names_with_barrier)
        assert not any(pool.map(files.claim, [f"{tmp_path}/00000001"] * num_writers))


@pytest.mark.parametrize(
    "name", ["", "..", "../kept", "a/../../kept", "/kept", "a//b", "."]
)
def test_owned_folder_remove_rejects_unsafe_paths(tmp_path, name):
    (tmp_path / "kept").touch()
    owned_folder = OwnedFolder(str(tmp_path), "work")
    with owned_folder as folder:
        Path(folder, "a").mkdir(parents=True)
        with pytest.raises(ValueError):
            owned_folder.remove(name)
    assert [path.name for path in tmp_path.iterdir()] == ["kept"]


def test_remote_file_operations_reuse_one_connection(monkeypatch):
    # Each new connection to the in-memory filesystem starts empty, so reads only see writes if it is reused.
    monkeypatch.setattr(files, "_connections", {})
    with OwnedFolder("mock:///a b%20", "work") as folder:
        with files.publish(f"{folder}/x=1/note.json") as stream:
            stream.write(b"{}")
        assert files.read_json(f"{folder}/x=1/note.json") == {} and files.claim(
            f"{folder}/1"
        )
        assert files.list_names(folder) == ["1", "x=1"] and not files.claim(
            f"{folder}/1"
        )
    assert files.list_names("mock:///a b%20/") == []


def test_path_without_scheme_uses_default_filesystem(spark):
    cluster_session = spark.newSession()
    cluster_session.conf.set("fs.defaultFS", "hdfs://namenode:8020")
    assert qualify_path(cluster_session, "/data") == "hdfs://namenode:8020/data"
    assert qualify_path(cluster_session, "s3a://bucket/data") == "s3a://bucket/data"
    assert qualify_path(spark, "/data") == "file:/data"


def test_tuple_text_matches_downstream_format(spark, tmp_path):
    write_tuple_text(
        make_series_df(spark, (2022, "40.0", "-75.0", MONTHS)),
        ["t", "w"],
        str(tmp_path),
    )
    text = "".join(path.read_text() for path in tmp_path.glob("run-*/year=2022/part-*"))
    assert text == "('40.0', '-75.0', [[20.0, 6.0], [50.0, nan]])\n"


def test_tuple_text_round_trip_preserves_special_characters_and_precision(
    spark, tmp_path
):
    strings = ["nan", "it's", "a\\", "\\n", "\\\n", "a\r\nb", "', '", "[[1]])", "é", ""]
    means = (0.1 + 0.2, -1e-300)
    records = [(2022, text, text, [("2022-01", *means)]) for text in strings]
    write_tuple_text(make_series_df(spark, *records), ["t", "w"], str(tmp_path))
    loaded_rows = collect_rows(read_tuple_text(spark, ["t", "w"], str(tmp_path)))
    assert sorted(loaded_rows) == sorted(
        (2022, text, text, 1, *means) for text in strings
    )
    lines = [
        line
        for path in tmp_path.glob("run-*/*/part-*")
        for line in path.read_text("utf-8").splitlines()
    ]
    assert sorted(map(ast.literal_eval, lines)) == sorted(
        (text, text, [list(means)]) for text in strings
    )


def test_exports_read_station_csv_directory(spark, tmp_path):
    (tmp_path / "in").mkdir()
    rows = [
        make_report("2022-01-01T00:00:00", "12s"),
        make_report("2022-03-01T00:00:00", 4),
        make_report("2022-13-01T00:00:00", 9),
    ]
    (tmp_path / "in" / "A.csv").write_bytes(make_station_csv(*rows))
    input_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    readings = (
        analysis.export_location_series(spark, input_dir, output_dir).first().readings
    )
    assert [raw_value for _, raw_value in readings] == ["12s", "4"]
    months = analysis.export_monthly_series(spark, input_dir, output_dir).first().months
    assert months == [("2022-01", None), ("2022-03", 4.0)]
    assert collect_rows(
        read_results(spark, f"{output_dir}/bad_lines").select("line_no", "kind")
    ) == [(4, "bad_date")]
    assert collect_rows(
        analysis.heatmap_from_saved_series(spark, output_dir).select("months", "value")
    ) == [(1, 4.0)]


@pytest.fixture
def table(spark, tmp_path) -> BatchTable:
    batch_table = BatchTable(spark, str(tmp_path), "id bigint", partition_by="id % 2")
    batch_table.append("first/1", spark.range(4))
    return batch_table


def test_writes_with_same_label_are_idempotent(spark, table):
    table.append("first/1", spark.range(4))
    table.merge(
        "first/1", spark.range(4), lambda existing_df, new_df: existing_df.union(new_df)
    )
    assert table.labels() == ["first/1"] and table.read().count() == 4


def test_merge_rewrites_only_affected_partitions(spark, table):
    unaffected_files = table.read(["0"]).inputFiles()
    table.merge(
        "second",
        spark.range(9, 10),
        lambda existing_df, new_df: existing_df.filter("id > 1").union(new_df),
    )
    assert_same_rows(table.read(), [(0,), (2,), (3,), (9,)])
    assert_same_rows(table.written_by("second"), [(3,), (9,)])
    assert table.read(["0"]).inputFiles() == unaffected_files
    assert [folder.rsplit("/", 1)[1] for folder in table.superseded_folders()] == [
        "part=1"
    ]


def test_compaction_preserves_rows_and_reduces_file_count(spark, table):
    table.append("second", spark.range(4, 20))
    assert table.compact() == ["0", "1"] and not table.compact()
    assert len(table.read(["0"]).inputFiles()) == 1
    assert_same_rows(table.read(), spark.range(20))


def test_failed_write_leaves_table_unchanged(spark, table):
    with pytest.raises(SparkRuntimeException):
        table.replace(
            "second",
            ["0", "1"],
            spark.range(100).filter("id < 99 OR raise_error('stopped')"),
        )
    assert table.labels() == ["first/1"] and table.read().count() == 4
    table.replace("second", ["0", "1"], spark.range(1))
    assert_same_rows(table.read(), [(0,)])


def test_appends_are_incremental_until_compaction(spark, tmp_path, monkeypatch):
    batch_table = BatchTable(spark, f"{tmp_path}/numbers", "id bigint")
    opened_files = []
    read_json = batches.read_json
    monkeypatch.setattr(
        batches, "read_json", lambda file: opened_files.append(file) or read_json(file)
    )
    for batch_id in range(30):
        batch_table.append(f"batch-{batch_id}", spark.range(batch_id, batch_id + 1))
    assert_same_rows(batch_table.read(), spark.range(30))
    assert (
        len(opened_files)
        == len(list(tmp_path.glob("numbers/batch=*/*/*.parquet")))
        == 30
    )

    assert (
        compact_tables(spark, str(tmp_path)) == {"numbers": ["all"]}
        and len(batch_table.read().inputFiles()) == 1
    )
    batch_table.append("batch-26", spark.range(99))
    assert_same_rows(batch_table.read(), spark.range(30))
    assert_same_rows(batch_table.written_by("batch-26"), [(26,)])
    assert len(batch_table.superseded_folders()) == 30


def test_keyed_table_returns_latest_version_before_and_after_compaction(
    spark, tmp_path
):
    schema = "name string, value int"
    table = KeyedTable(
        spark, f"{tmp_path}/values", schema, "coalesce(length(name), 0)", ["name"]
    )

    def overwrite_keys(label: str, names: list, *rows: tuple) -> None:
        keys_df = spark.createDataFrame([(name,) for name in names], "name string")
        table.restate(label, keys_df, spark.createDataFrame(list(rows), schema))

    overwrite_keys(
        "first",
        ["a", "b", None, "cc"],
        ("a", 1),
        ("a", 2),
        ("b", 3),
        (None, 4),
        ("cc", 5),
    )
    overwrite_keys("second", ["a", None], ("a", 6))
    overwrite_keys("third", [None, "b"], (None, 7))
    overwrite_keys("second", ["cc"])
    expected = [("a", 6), (None, 7), ("cc", 5)]
    assert_same_rows(table.read(), expected)
    assert_same_rows(table.written_by("second"), [("a", 6)])
    assert compact_tables(spark, str(tmp_path)) == {"values": ["0", "1"]}
    assert_same_rows(
        spark.read.parquet(*table.read().inputFiles()).select("name", "value"), expected
    )
    overwrite_keys("fourth", ["a"])
    assert_same_rows(table.read(), expected[1:])


def test_concurrent_write_conflict_raises(spark, table, monkeypatch):
    other_writer = BatchTable(spark, table.path, "id bigint")
    list_names = batches.list_names
    monkeypatch.setattr(
        batches,
        "list_names",
        lambda folder: other_writer.skip("other") or list_names(folder),
    )
    with pytest.raises(RuntimeError, match="Another job"):
        table.append("second", spark.range(1))
    assert table.labels() == ["first/1", "other"]


def test_failed_batch_stays_uncommitted_after_next_commit(
    spark, tmp_path, stop_at_commit
):
    batch_table = BatchTable(spark, str(tmp_path / "numbers"), "id bigint")
    with stop_at_commit("numbers"), pytest.raises(InterruptedError):
        batch_table.append("stopped", spark.range(1))
    batch_table.append("other", spark.range(1))
    assert batch_table.has("other") and not batch_table.has("stopped")


@pytest.mark.parametrize("piece_items", [3, 1000])
def test_layer_is_one_record_regardless_of_chunk_size(spark, tmp_path, piece_items):
    points = [(None, "", None), *((f"{n:02d}", "5", float(n)) for n in range(20))]
    rows = [(2022, field, *point) for field in "ab" for point in reversed(points)]
    points_df = spark.createDataFrame(
        rows, "year int, field string, lat string, lon string, value double"
    )
    write_layers(points_df, str(tmp_path), piece_items)
    layers_df, chunks_df = read_layers(spark, str(tmp_path))
    assert_same_rows(layers_df.drop("pieces"), [(2022, "a", 21), (2022, "b", 21)])
    assert chunks_df.filter(f"size(points) > {piece_items}").isEmpty()
    expected = [
        (2022, field, seq, *point, 21)
        for field in "ab"
        for seq, point in enumerate(points, start=1)
    ]
    assert_same_rows(read_layer_points(spark, str(tmp_path)), expected)


def test_unsaved_field_raises_and_preserves_existing_heatmap(spark, tmp_path):
    reports_df = to_reports(
        make_input_df(spark, "observations", [make_report("2022-01-01T00:00:00", 4)])
    )
    analysis.save_monthly_series(reports_df, [TEMPERATURE], str(tmp_path))
    analysis.heatmap_from_saved_series(spark, str(tmp_path))
    with pytest.raises(ValueError, match="HourlyWindSpeed"):
        analysis.heatmap_from_saved_series(spark, str(tmp_path), ["WindSpeed"])
    assert read_results(spark, f"{tmp_path}/heatmap").count() == 1


def test_skewed_group_is_sorted_across_multiple_tasks(spark, spark_setting, tmp_path):
    spark_setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = spark.range(9000).selectExpr(
        "if(id % 3 = 0, 0, id % 50) AS member", "id", "'x' AS content"
    )
    sizes = collect_rows(
        stage_in_order(skewed_df, ["member"], ["id"], str(tmp_path)).selectExpr(
            "staged.stop - staged.start"
        )
    )
    assert sum(size for (size,) in sizes) == 9000 and max(sizes) < (2000,)


def test_location_tuple_export_matches_brute_force(spark, tables, tmp_path):
    series = defaultdict(list)
    for kind, raw_values in (
        brute_force.classify(row["line"])
        for row in read_table_rows(tables, "csv_lines")
    ):
        if kind == "report":
            lat, lon, raw_value = (
                raw_values[name] or ""
                for name in ("LATITUDE", "LONGITUDE", TEMPERATURE)
            )
            series[int(raw_values["DATE"][:4]), lat, lon].append(
                (raw_values["DATE"], [raw_value])
            )
    summary_df = analysis.export_location_tuple_text(
        spark, read_table(spark, tables, "csv_lines"), str(tmp_path)
    )
    expected = []
    for path in tmp_path.glob("location_tuples/*/year=*/part-*"):
        for line in path.read_bytes().splitlines():
            year, (lat, lon, raw_values) = int(path.parent.name[5:]), ast.literal_eval(
                line.decode()
            )
            assert raw_values == [
                reading for _, reading in sorted(series.pop((year, lat, lon)))
            ]
            expected.append(
                (year, lat, lon, len(raw_values), len(line), brute_force.md5(line))
            )
    assert not series
    assert_same_rows(summary_df, expected)


def test_line_written_by_multiple_tasks_preserves_format_and_escaping(
    spark, tmp_path, spark_setting, monkeypatch
):
    spark_setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(tuple_text, "READ_BYTES", 7)
    rows = [
        (2022, "it's", None, second, f"{second}\\", None if second else "'], ['\r\n")
        for second in range(200)
    ]
    readings_df = spark.createDataFrame(
        rows[::-1], "year int, lat string, lon string, ts int, a string, b string"
    )
    tuple_text.write_reading_tuples(readings_df, ["a", "b"], str(tmp_path))
    remaining_readings = "".join(rf", ['{second}\\', '']" for second in range(1, 200))
    expected_line = (
        rf"('it\'s', '', [['0\\', '\'], [\'\r\n']{remaining_readings}])".encode()
    )
    assert [path.read_bytes() for path in tmp_path.glob("*/year=2022/*")] == [
        expected_line + b"\n"
    ]
    summary_df = tuple_text.describe_reading_tuples(spark, ["a", "b"], str(tmp_path))
    assert collect_rows(summary_df) == [
        (2022, "it's", "", 200, len(expected_line), brute_force.md5(expected_line))
    ]
