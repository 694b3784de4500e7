import csv
import io
import random
import zipfile
from collections import Counter, defaultdict
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_input_df,
    make_report,
    collect_rows,
    make_station_csv,
    make_zip_bytes,
    read_zip_members,
)
from thermatlas.plans import analysis, publishing
from thermatlas.queries import archives as queries
from thermatlas.schema import COLUMNS, match_measures
from thermatlas.sources import (
    archives,
    files,
    packing,
    unpacking,
    verdicts,
    zip_sink,
    zip_tasks,
)
from thermatlas.sources.files import publish
from thermatlas.sources.results import read_results
from thermatlas.sources.tables import read_table
from thermatlas.workspace import get_shared_root


def test_unpack_archives(spark, tables):
    expected = [
        (
            archive["archive_id"],
            name,
            len(content),
            brute_force.md5(content),
            name.endswith(".csv"),
        )
        for archive in brute_force.usable_archives(tables)
        for name, content in archive["members"].items()
    ]
    assert_same_rows(queries.unpack_archives(spark, tables), expected)


def test_scan_lines(spark, tables):
    expected = [
        (archive["archive_id"], name, line_no, line)
        for archive in brute_force.current_archives(tables).values()
        for name, content in brute_force.csv_members(archive).items()
        for line_no, line in enumerate(brute_force.split_lines(content), start=1)
        if line
    ]
    assert_same_rows(queries.scan_lines(spark, tables), expected)


def test_audit_archives(spark, tables):
    current_archives = brute_force.current_archives(tables)
    expected = []
    for row in brute_force.archives(tables):
        current_id = current_archives.get((row["year"], row["shard"]), {}).get(
            "archive_id"
        )
        state = "current" if row["archive_id"] == current_id else "superseded"
        state = (
            "unfinished"
            if row["version"] is None
            else "unreadable" if row["members"] is None else state
        )
        key_values = (row[name] for name in ("archive_id", "year", "shard", "version"))
        expected.append((*key_values, len(row["content"]), state, current_id))
    assert_same_rows(queries.audit_archives(spark, tables), expected)


def test_archive_version_changes(spark, tables):
    versions = {
        (row["year"], row["shard"], row["version"]): row
        for row in brute_force.usable_archives(tables)
    }
    keys, expected = sorted(versions), []
    for old_key, new_key in zip(keys, keys[1:]):
        old_members, new_members = (
            brute_force.csv_members(versions[key]) for key in (old_key, new_key)
        )
        for name in {*old_members, *new_members}:
            if old_key[:2] == new_key[:2] and old_members.get(name) != new_members.get(
                name
            ):
                change = (
                    "added"
                    if name not in old_members
                    else "removed" if name not in new_members else "changed"
                )
                counts = [
                    (
                        len(brute_force.parse_reports(members[name]))
                        if name in members
                        else None
                    )
                    for members in (old_members, new_members)
                ]
                expected.append((*new_key, name, old_key[2], change, *counts))
    assert_same_rows(queries.archive_version_changes(spark, tables), expected)


def test_analyze_archives(spark, tables):
    current_archives = brute_force.current_archives(tables).values()
    assert_same_rows(
        queries.analyze_archives(spark, tables), brute_force.heatmap(current_archives)
    )


def test_analyze_multiple_fields(spark, tables):
    current_archives = brute_force.current_archives(tables).values()
    measures = match_measures(["Temperature", "WindSpeed"])
    expected = [
        row
        for measure in measures
        for row in brute_force.heatmap(current_archives, measure)
    ]
    assert_same_rows(queries.analyze(spark, tables).drop("months"), expected)


def test_listings_to_heatmap(spark, tables):
    assert_same_rows(
        queries.listings_to_heatmap(spark, tables),
        brute_force.heatmap(brute_force.expected_mirror_archives(tables)),
    )


def test_directory_analysis_quarantines_corrupt_data_and_overwrites_results(
    spark, tmp_path
):
    downloads_dir = tmp_path / "downloads"
    results_dir = tmp_path / "results"
    downloads_dir.mkdir()
    january = make_report("2022-01-01T00:00:00", 10)
    february = make_report("2022-02-01T00:00:00", 30)
    # The truncated line and truncated archive are synthetic.
    (downloads_dir / "2022_0_1_data.zip").write_bytes(
        make_zip_bytes(("A.csv", make_station_csv(january, february) + b'"cut'))
    )
    (downloads_dir / "2022_0_5_data.zip").write_bytes(b"PK cut")

    def read_output(table: str, *columns: str) -> list[tuple]:
        return collect_rows(
            read_results(spark, str(results_dir / table)).selectExpr(*columns)
        )

    assert (
        analysis.analyze(spark, str(downloads_dir), str(results_dir)).first().value
        == 20
    )
    assert read_output("unreadable_archives", "file_name", "left(problem, 10)") == [
        ("2022_0_5_data.zip", "BadZipFile")
    ]
    assert read_output("bad_lines", "member", "line_no", "kind", "line") == [
        ("A.csv", 4, "malformed", '"cut')
    ]
    assert read_output("location_series", "readings.HourlyDryBulbTemperature") == [
        (["10", "30"],)
    ]
    assert read_output("monthly_series", "months.month") == [(["2022-01", "2022-02"],)]

    (downloads_dir / "2022_0_2_data.zip").write_bytes(make_zip_bytes())
    assert analysis.analyze(spark, str(downloads_dir), str(results_dir)).isEmpty()
    assert not any(
        read_output(table, "1")
        for table in ("bad_lines", "location_series", "monthly_series", "heatmap")
    )
    assert len(list(downloads_dir.iterdir())) == 3


def test_splitting_large_archives_keeps_members_intact(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(unpacking, "SLICE_BYTES", 3000)
    monkeypatch.setattr(unpacking, "PIECE_BYTES", 100)
    members = {
        f"{n}.csv": "".join(f"é{n},{line}\r\n" for line in range(n * 30)).encode()
        for n in range(1, 12)
    }
    valid_zip = make_zip_bytes(
        ("3.csv", b"replaced by the later member"), *members.items()
    )
    (tmp_path / "2022_0_1_data.zip").write_bytes(valid_zip)
    # Simulate corruption by changing one byte in the last slice.
    (tmp_path / "2022_1_1_data.zip").write_bytes(
        valid_zip.replace(b"11,329", b"11,328")
    )

    source_archives = archives.list_archives(spark, str(tmp_path))
    validation_df = unpacking.check_archives(source_archives)
    results_by_shard = {row.shard: row for row in validation_df.collect()}
    readable_df = unpacking.readable(validation_df)
    assert (
        results_by_shard[0].problem,
        results_by_shard[0].csv_members,
        results_by_shard[0].copies,
    ) == (None, 11, 1)
    assert "CRC" in results_by_shard[1].problem

    extracted_rows = unpacking.unpack_archives(
        source_archives, readable_df, str(tmp_path / "members")
    ).collect()
    assert {
        row.member: Path(row.file.removeprefix("file:")).read_bytes()
        for row in extracted_rows
    } == members
    assert sorted(row.md5 for row in extracted_rows) == sorted(
        map(brute_force.md5, members.values())
    )

    lines_df = unpacking.read_archive_lines(source_archives, readable_df).select(
        "member", "line_no", "line"
    )
    assert_same_rows(
        lines_df,
        [
            (f"{n}.csv", line + 1, f"é{n},{line}")
            for n in range(1, 12)
            for line in range(n * 30)
        ],
    )


def test_large_member_is_parsed_across_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(unpacking, "PIECE_BYTES", 100)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    (tmp_path / "2022_0_1_data.zip").write_bytes(
        make_zip_bytes(("hot.csv", b"a line\n" * 5000))
    )
    source_archives = archives.list_archives(spark, str(tmp_path))
    lines_df = unpacking.read_archive_lines(
        source_archives, unpacking.check_archives(source_archives)
    )
    rows_per_partition = Counter(
        collect_rows(lines_df.selectExpr("spark_partition_id()"))
    )
    assert (
        rows_per_partition.total() == 5000 and max(rows_per_partition.values()) < 1500
    )


@pytest.mark.parametrize("compression", [0, 8, 12, 14])
def test_validation_tolerates_corrupt_archives(spark, tmp_path, compression):
    # Generate synthetic, randomly corrupted copies of one archive.
    rng = random.Random(1)
    valid_zip = make_zip_bytes(
        ("é.csv", b"abc" * 20), ("b.csv", b"x"), compression=compression
    )
    corrupted = [
        valid_zip[:offset] + bytes([rng.randrange(256)]) + valid_zip[offset + 1 :]
        for offset in list(range(len(valid_zip))) * 4
    ]
    truncated = [valid_zip[:length] for length in range(len(valid_zip))]
    rows = [
        dict(archive_id=n, file_name="2022_0_1_data.zip", content=data)
        for n, data in enumerate(truncated + corrupted)
    ]
    source_archives = archives.archives_from_table(
        make_input_df(spark, "zip_archives", rows)
    )
    readable_df = unpacking.readable(unpacking.check_archives(source_archives))
    assert readable_df.filter(f"archive_id < {len(truncated)}").isEmpty()
    assert (
        unpacking.unpack_archives(source_archives, readable_df, str(tmp_path)).count()
        > 0
    )


def test_publish_is_atomic(tmp_path):
    with pytest.raises(InterruptedError), publish(f"file:{tmp_path}/a.zip") as stream:
        stream.write(b"half")
        assert not (tmp_path / "a.zip").exists()
        raise InterruptedError
    assert not list(tmp_path.iterdir())


def test_reports_round_trip_through_station_archives(spark, tables, tmp_path):
    manifest_rows = publishing.pack_station_archives(
        read_table(spark, tables, "observations"), str(tmp_path)
    ).collect()
    reports_by_station_month = defaultdict(list)
    for row in brute_force.reports(tables):
        if row["STATION"] is not None:
            reports_by_station_month[row["STATION"], row["DATE"][:7]].append(row)
    assert sorted((row.station, row.month) for row in manifest_rows) == sorted(
        reports_by_station_month
    )

    members_by_archive = {
        path.name: read_zip_members(path) for path in tmp_path.iterdir()
    }
    assert sum(map(len, members_by_archive.values())) == len(reports_by_station_month)
    for row in manifest_rows:
        source_reports, content = (
            reports_by_station_month[row.station, row.month],
            members_by_archive[row.archive][row.member],
        )
        header, *lines = csv.reader(content.decode().splitlines())
        assert tuple(header) == COLUMNS and [line[1] for line in lines] == sorted(
            report["DATE"] for report in source_reports
        )
        assert Counter(content.split(b"\n")) == Counter(
            make_station_csv(*source_reports).split(b"\n")
        )
        assert (row.reports, row.size) == (len(source_reports), len(content))
        assert row.archive.startswith(row.month[:4]) and "/" not in row.member
        assert row.member == f"{row.station}_{row.month}.csv" or "/" in row.station


def test_repacking_supersedes_shards_that_become_empty(spark, tmp_path):
    rows = [
        make_report(datetime(year, 1, 1), 1, f"S{n}")
        for year in (2021, 2022)
        for n in range(9)
    ]
    publishing.pack_station_archives(
        make_input_df(spark, "observations", rows), str(tmp_path), shards=3
    )
    publishing.pack_station_archives(
        make_input_df(spark, "observations", rows[-1:]), str(tmp_path), shards=1
    )
    source_archives = archives.list_archives(spark, str(tmp_path))
    current_df = unpacking.current(unpacking.check_archives(source_archives))
    extracted_df = unpacking.unpack_archives(
        source_archives, current_df, str(tmp_path / "members")
    )
    assert collect_rows(extracted_df.select("member")) == [("S8_2022-01.csv",)]


@pytest.mark.parametrize("slice_bytes", [50, 1 << 20])
def test_flags_corrupt_and_zero_byte_files_at_any_slice_size(
    spark, tmp_path, monkeypatch, slice_bytes
):
    monkeypatch.setattr(unpacking, "SLICE_BYTES", slice_bytes)
    valid_zip = make_zip_bytes(("A.csv", b"abc" * 500), compression=zipfile.ZIP_BZIP2)
    # The corruption is synthetic.
    for shard, content in enumerate(
        [valid_zip, valid_zip.replace(b"1AY&SY", b"broken"), b"", make_zip_bytes()]
    ):
        (tmp_path / f"2022_{shard}_1_data.zip").write_bytes(content)
    validation_df = unpacking.check_archives(
        archives.list_archives(spark, str(tmp_path))
    )
    errors_df = validation_df.selectExpr("shard", "substring_index(problem, ':', 1)")
    assert_same_rows(
        errors_df, [(0, None), (1, "OSError"), (2, "BadZipFile"), (3, None)]
    )


def test_storage_errors_are_not_treated_as_corruption():
    class FailingStream(io.BytesIO):
        def readinto(self, buffer):
            raise OSError("connection lost")

    with pytest.raises(files.StorageError):
        list(
            zip_tasks.find_damage(
                io.BufferedReader(files._StoredFile(FailingStream(make_zip_bytes()))),
                range(99),
            )
        )


def test_extraction_prevents_path_traversal(spark, tmp_path):
    row = {
        "archive_id": 1,
        "file_name": "2022_0_1_data.zip",
        "content": make_zip_bytes(("../../../x" * 99, b"x")),
    }
    (member,) = analysis.extract_members(
        spark, make_input_df(spark, "zip_archives", [row]), str(tmp_path)
    ).collect()
    assert (
        Path(member.file.removeprefix("file:"))
        .resolve()
        .is_relative_to(tmp_path / "members")
    )


def test_station_ids_are_escaped_in_member_names_only_when_required(spark, tmp_path):
    escaped_ids = {
        "A%B": "A%B",
        "a/b\\c": "a%2Fb%5Cc",
        "%2F": "%252F",
        "%2f%/": "%2f%%2F",
        "%25+": "%2525+",
    }
    rows = [make_report(datetime(2022, 1, 1), 1, station) for station in escaped_ids]
    manifest_df = publishing.pack_station_archives(
        make_input_df(spark, "observations", rows), str(tmp_path)
    )
    assert_same_rows(
        manifest_df.select("station", "member"),
        [
            (station, f"{escaped}_2022-01.csv")
            for station, escaped in escaped_ids.items()
        ],
    )


def test_unversioned_archives_are_opt_in_and_skipped_files_are_reported(
    spark, tmp_path, caplog
):
    def make_archive(temperature: int) -> bytes:
        return make_zip_bytes(
            ("A.csv", make_station_csv(make_report("2022-01-01T00:00:00", temperature)))
        )

    def list_skipped_files() -> list[str]:
        return sorted(
            row.file.rsplit("/", 1)[1]
            for row in read_results(spark, f"{results_dir}/skipped_files").collect()
        )

    first_dir = tmp_path / "a"
    second_dir = tmp_path / "b"
    results_dir = str(tmp_path / "results")
    contents = {
        first_dir / "2022_data.zip": make_archive(10),
        second_dir / "2022_data.zip": make_archive(30),
    }
    for path, content in (
        contents
        | {
            first_dir / "2023_data.zip": b"",
            second_dir / "2022_DATA.zip": make_archive(99),
        }
    ).items():
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(content)
    assert analysis.analyze(spark, str(first_dir), results_dir).isEmpty()
    assert (
        list_skipped_files() == ["2022_data.zip", "2023_data.zip"]
        and "No archive counts" in caplog.text
    )

    assert (
        analysis.analyze_plain_archives(
            spark, [str(first_dir), str(second_dir)], results_dir
        )
        .first()
        .value
        == 20
    )
    assert list_skipped_files() == ["2022_DATA.zip", "2023_data.zip"]
    (first_dir / "2022_data.zip").write_bytes(make_archive(50))
    analysis.analyze_plain_archives(
        spark, [str(first_dir), str(second_dir)], results_dir
    )
    assert collect_rows(analysis.location_summary(spark, results_dir)) == [
        (2022, "40.0", "-75.0", 2, 2, 1, 40.0)
    ]


def test_packing_cleans_up_staged_and_temp_files(spark, tmp_path):
    rows = [
        ("a.zip", "x", b"old", 1),
        ("a.zip", "x", b"newer", 2),
        ("a.zip", "y", None, 1),
        ("b.zip", None, None, 1),
    ]
    members_df = spark.createDataFrame(
        rows, "archive string, member string, content binary, pos int"
    )
    assert_same_rows(
        packing.pack_archives(members_df, str(tmp_path), ["pos"]),
        [("a.zip", 2, 5), ("b.zip", 0, 0)],
    )
    packing.pack_lines(
        members_df.replace("a.zip", "c.zip"), str(tmp_path), ["pos"], header="é\n"
    )
    concatenated_members = {"x": "é\noldnewer".encode(), "y": "é\n".encode()}
    expected = {
        "a.zip": {"x": b"newer", "y": b""},
        "b.zip": {},
        "c.zip": concatenated_members,
    }
    assert {
        path.name: read_zip_members(path) for path in tmp_path.iterdir()
    } == expected
    assert not list(Path(get_shared_root(spark).removeprefix("file:")).glob("staged-*"))


def test_failed_packing_job_publishes_no_archives(spark, tmp_path):
    (tmp_path / "body").write_bytes(b"abc")
    staged_expr = f"struct('{tmp_path}/' || if(id < 30, 'body', 'lost') AS file, 0L AS start, 3L AS stop) AS staged"
    members_df = spark.range(31).selectExpr(
        "id || '.zip' AS archive", "'A.csv' AS member", staged_expr
    )
    with pytest.raises(PythonException, match="lost"):
        packing.pack_archives(members_df, str(tmp_path / "zips"))
    assert not list(tmp_path.glob("zips/**/*.zip"))


@pytest.mark.parametrize("succeeds", [True, False])
def test_sink_commits_only_accepted_attempts_and_removes_temp_files(tmp_path, succeeds):
    (tmp_path / "notes.txt").touch()
    writer = zip_sink.ZipArchiveSink({"path": str(tmp_path)}).writer(
        None, overwrite=False
    )
    row = {"archive": ["a.zip"], "comment": [None], "staged": [None]}
    commit_message, _ = (
        writer.write([pa.record_batch(row | {"member": [name]})])
        for name in ("accepted", "speculative")
    )
    assert not list(tmp_path.glob("**/*.zip"))
    (writer.commit if succeeds else writer.abort)([commit_message])
    assert {path.name for path in tmp_path.iterdir()} == {
        "notes.txt",
        *["a.zip"] * succeeds,
    }
    assert not succeeds or read_zip_members(tmp_path / "a.zip") == {"accepted": b""}


@pytest.mark.parametrize("in_table", [False, True])
def test_rerun_validates_only_changed_archives(spark, tmp_path, monkeypatch, in_table):
    validated_shards = []
    downloads_dir = tmp_path / "downloads"
    results_dir = str(tmp_path / "results")
    downloads_dir.mkdir()

    def spy_check_archives(source_archives, also):
        validated_shards.extend(
            row.shard for row in source_archives.select("shard").collect()
        )
        return unpacking.check_archives(source_archives, also)

    def write_archive(shard: int, temperature: int, is_corrupt: bool = False) -> None:
        content = make_zip_bytes(
            ("A.csv", make_station_csv(make_report("2022-01-01T00:00:00", temperature)))
        )
        # The synthetic corruption changes neither the file size nor the ZIP central directory.
        (downloads_dir / f"2022_{shard}_1_data.zip").write_bytes(
            content.replace(b"DATE", b"DATA", int(is_corrupt))
        )

    def run_analysis() -> tuple:
        validated_shards.clear()
        paths = enumerate(downloads_dir.iterdir(), start=random.randrange(1 << 40))
        rows = [
            dict(archive_id=n, file_name=path.name, content=path.read_bytes())
            for n, path in paths
        ]
        heatmap_df = analysis.analyze(
            spark,
            (
                make_input_df(spark, "zip_archives", rows)
                if in_table
                else str(downloads_dir)
            ),
            results_dir,
        )
        return (
            sorted(validated_shards),
            heatmap_df.first().value,
            read_results(spark, f"{results_dir}/unreadable_archives").count(),
        )

    monkeypatch.setattr(verdicts, "check_archives", spy_check_archives)
    for shard, temperature in enumerate([10, 20, 60]):
        write_archive(shard, temperature, is_corrupt=shard == 2)
    assert run_analysis() == ([0, 1, 2], 15, 1)
    assert run_analysis() == ([], 15, 1)
    write_archive(2, 60)
    assert run_analysis() == ([2], 30, 0)


def test_packing_stages_far_fewer_bytes_than_it_publishes(spark, tmp_path, monkeypatch):
    staged_sizes = []
    original_write_zips = packing.write_zips

    def spy_write_zips(*args, **kwargs):
        shared_root = Path(get_shared_root(spark).removeprefix("file:"))
        staged_sizes.extend(
            path.stat().st_size for path in shared_root.glob("staged-*/*")
        )
        original_write_zips(*args, **kwargs)

    monkeypatch.setattr(packing, "write_zips", spy_write_zips)
    rows = [
        make_report(datetime(2022, 1, 1 + n // 1440, n // 60 % 24, n % 60), n % 70)
        for n in range(12_000)
    ]
    (manifest_row,) = publishing.pack_station_archives(
        make_input_df(spark, "observations", rows[::-1]), str(tmp_path)
    ).collect()
    assert read_zip_members(tmp_path / manifest_row.archive) == {
        "A_2022-01.csv": make_station_csv(*rows)
    }
    assert 0 < sum(staged_sizes) < manifest_row.size / 10
