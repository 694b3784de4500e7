import os
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from tests import brute_force
from tests.support import (
    append_parquet_file,
    assert_same_rows,
    make_report,
    collect_rows,
    measure_shuffle_bytes,
    query_duckdb,
    make_station_csv,
    read_table_rows,
    make_zip_bytes,
)
from thermatlas.plans.acquisition import acquire
from thermatlas.queries import streams as queries
from thermatlas.queries.inputs import load_recorded_server
from thermatlas.queries.statements import sql_statements
from thermatlas.schema import COLUMNS, TEMPERATURE, WIND_SPEED
from thermatlas.sources.batches import compact_tables
from thermatlas.sources.files import publish
from thermatlas.sources.results import get_current_run
from thermatlas.sources.tables import read_table, stream_table
from thermatlas.sources.watching import watch_archives
from thermatlas.streaming.archives import ArchiveIngestion
from thermatlas.streaming.outages import StationOutages
from thermatlas.streaming.refresh import HeatmapRefresh, ResultRefresh
from thermatlas.streaming.reports import (
    DailySummaries,
    DistinctReports,
    LatestConditions,
    MonthlyMeans,
)


@pytest.fixture
def run_with_stops(spark, tmp_path, stop_at_commit):
    """Run a job over three batches, restarting it after the first and interrupting it during the second."""

    def run(job_class, table: str, batches: list[list[dict]], last_table: str):
        def run_job():
            job = job_class(spark, str(tmp_path / "job"))
            job.catch_up(
                stream_table(spark, str(tmp_path), table, maxFilesPerTrigger="1")
            )
            return job

        append_parquet_file(tmp_path, table, batches[0])
        run_job()
        for batch in batches[1:]:
            append_parquet_file(tmp_path, table, batch)
        for committed in (False, True):
            with stop_at_commit(last_table, committed), pytest.raises(
                StreamingQueryException
            ):
                run_job()
        return run_job()

    return run


@pytest.mark.parametrize(
    "job_class, last_table, statement",
    [
        (MonthlyMeans, "monthly_means", "stream_monthly_means"),
        (DailySummaries, "daily_summaries", "stream_daily_summaries"),
        (LatestConditions, "latest_conditions", "stream_latest_conditions"),
        (StationOutages, "outages", "stream_station_outages"),
    ],
)
def test_result_is_independent_of_batching_and_restarts(
    run_with_stops, awkward_dir, job_class, last_table, statement
):
    rows = read_table_rows(awkward_dir, "observations")
    # The last batch contains late data for a single month.
    december_rows = [
        row for row in rows[::2] if (row["DATE"] or "").startswith("2022-12")
    ]
    other_rows = [
        row for row in rows[::2] if not (row["DATE"] or "").startswith("2022-12")
    ]
    job = run_with_stops(
        job_class, "observations", [rows[1::2], other_rows, december_rows], last_table
    )
    expected = query_duckdb(awkward_dir, sql_statements()[statement])
    assert_same_rows(job.result(), expected)
    if job_class is DailySummaries:
        assert job.late_reports.read().count() == sum(row[-1] for row in expected) > 0


def test_redelivered_reports_are_deduplicated(run_with_stops, awkward_dir):
    rows = read_table_rows(awkward_dir, "observations")
    job = run_with_stops(
        DistinctReports, "observations", [rows[::2], rows[::3], rows], "reports"
    )
    assert_same_rows(
        job.result(),
        {
            tuple(row[name] for name in COLUMNS)
            for row in brute_force.reports(awkward_dir)
        },
    )


def test_backlog_deduplication_shuffles_less_than_full_repartition(spark, tmp_path):
    rows = [
        make_report(datetime(2022, 1, 1) + timedelta(minutes=n), n % 70, f"S{n % 9}")
        for n in range(20_000)
    ]
    append_parquet_file(tmp_path, "observations", rows + rows[:100])
    job = DistinctReports(spark, str(tmp_path / "job"))
    source = stream_table(spark, str(tmp_path), "observations")
    wide_df = job.prepare(read_table(spark, str(tmp_path), "observations")).repartition(
        "digest"
    )
    full_shuffle_bytes = measure_shuffle_bytes(
        spark, wide_df.write.format("noop").mode("append").save
    )
    assert (
        measure_shuffle_bytes(spark, lambda: job.catch_up(source)) < full_shuffle_bytes
    )
    assert job.result().count() == len(rows)


def test_late_report_retracts_outage(spark, tmp_path):
    def process_batch(*rows: dict) -> list[tuple]:
        append_parquet_file(tmp_path, "observations", rows)
        source = stream_table(spark, str(tmp_path), "observations")
        outages_df = StationOutages(spark, str(tmp_path / "job")).catch_up(source)
        return sorted(collect_rows(outages_df))

    gap_start = datetime(2022, 1, 31)
    midpoint = datetime(2022, 2, 1)
    gap_end = datetime(2022, 2, 2)
    open_outage = ("B", gap_start, None, 172800)
    closed_outage = ("A", gap_start, gap_end, 172800)
    assert process_batch(
        make_report(gap_start),
        make_report(gap_end),
        make_report(gap_start, station="B"),
    ) == [closed_outage, open_outage]
    assert process_batch(make_report(midpoint)) == [open_outage]


def log_counts(archive: dict) -> tuple:
    if archive["members"] is None:
        return False, None, None, None
    files = brute_force.csv_members(archive).values()
    report_count = sum(len(brute_force.parse_reports(file)) for file in files)
    return True, len(files), report_count, sum(map(brute_force.bad_line_count, files))


def expected_log(tables_dir: str) -> list[tuple]:
    completed_archives = (
        row for row in brute_force.archives(tables_dir) if row["version"] is not None
    )
    return [
        (row["archive_id"], row["year"], row["shard"], row["version"], *log_counts(row))
        for row in completed_archives
    ]


def test_stream_watch_archives(spark, tables):
    assert_same_rows(queries.stream_watch_archives(spark, tables), expected_log(tables))


def test_stream_refresh_results(spark, tables):
    expected = brute_force.refreshed_results(
        brute_force.current_archives(tables).values()
    )
    assert_same_rows(queries.stream_refresh_results(spark, tables), expected)


def test_streams_consume_acquisition_output_directory(spark, awkward_dir, tmp_path):
    acquired = acquire(
        spark,
        load_recorded_server(spark, awkward_dir),
        str(tmp_path / "downloads"),
        sample_size=None,
    )
    source = watch_archives(spark, acquired.folder)
    expected_archives = brute_force.expected_mirror_archives(awkward_dir)
    log_df = ArchiveIngestion(spark, str(tmp_path / "ingestion")).catch_up(source)
    counts_df = log_df.select("year", "readable", "csv_members", "reports", "bad_lines")
    assert_same_rows(
        counts_df,
        [(archive["year"], *log_counts(archive)) for archive in expected_archives],
    )
    results_df = ResultRefresh(spark, str(tmp_path / "refresh")).catch_up(source)
    assert_same_rows(results_df, brute_force.refreshed_results(expected_archives))


def test_redelivered_archives_are_ingested_once(run_with_stops, awkward_dir):
    rows = read_table_rows(awkward_dir, "zip_archives")
    job = run_with_stops(
        ArchiveIngestion, "zip_archives", [rows[:5], rows[3:10] * 2, rows], "log"
    )
    assert_same_rows(
        job.result().drop("file_name", "problem"), expected_log(awkward_dir)
    )
    expected = [
        (archive["archive_id"], *report.values())
        for archive in brute_force.usable_archives(awkward_dir)
        for file in brute_force.csv_members(archive).values()
        for report in brute_force.parse_reports(file)
    ]
    assert_same_rows(job.reports().select("archive_id", *COLUMNS), expected)


@pytest.mark.parametrize("newest_first", [False, True])
def test_results_are_independent_of_version_arrival_order(
    run_with_stops, awkward_dir, newest_first
):
    rows = brute_force.archives(awkward_dir)[:: -1 if newest_first else 1]
    job = run_with_stops(
        ResultRefresh, "zip_archives", [rows[:7], rows[5:11] * 2, rows[8:]], "results"
    )
    assert_same_rows(
        job.result(),
        brute_force.refreshed_results(
            brute_force.current_archives(awkward_dir).values()
        ),
    )
    corrupt_ids = [(row["archive_id"],) for row in rows if row["members"] is None]
    assert_same_rows(job.unreadable.read().select("archive_id"), corrupt_ids)


def wait_for_full_trigger(query: StreamingQuery) -> None:
    def count_completed_batches() -> int:
        return query.lastProgress.batchId + 1 if query.lastProgress else 0

    # The in-progress micro-batch may have already listed the directory.
    target_count = count_completed_batches() + 2
    while count_completed_batches() < target_count:
        assert not query.awaitTermination(0.1)


def test_running_refresh_picks_up_new_downloads(spark, tmp_path):
    download_dir = str(tmp_path / "downloads")
    job = ResultRefresh(spark, str(tmp_path / "job"))
    arrivals = [
        ("2022_0_1_data.zip", [10, 20], [15.0]),
        ("2022_1_1_data.zip", [60], [30.0]),
        ("2022_0_3_data.zip", [40], [50.0]),
        ("2022_0_2_data.zip", [99], [50.0]),
        ("2022_0_4_data.zip.tmp", [99], [50.0]),
        ("2022_0_4_data.zip", [], [60.0]),
        ("2022_1_2_data.zip", [], []),
    ]
    query = job.start(watch_archives(spark, download_dir), every="200 milliseconds")
    try:
        for name, temperatures, expected_means in arrivals:
            rows = [
                make_report("2022-01-01T00:00:00", temperature)
                for temperature in temperatures
            ]
            with publish(f"{download_dir}/{name}") as stream:
                stream.write(make_zip_bytes(("A.csv", make_station_csv(*rows))))
            wait_for_full_trigger(query)
            assert [row.mean for row in job.result().collect()] == expected_means, name
    finally:
        query.stop()
    assert len(list((tmp_path / "downloads").iterdir())) == len(arrivals)


def make_archive(*temperatures: int, **fields) -> bytes:
    rows = [
        make_report("2022-01-01T00:00:00", value, lat=f"4{n}", **fields)
        for n, value in enumerate(temperatures)
    ]
    return make_zip_bytes(("A.csv", make_station_csv(*rows)))


def test_repaired_or_overwritten_archive_is_ingested_once(
    spark, tmp_path, stop_at_commit
):
    source = watch_archives(spark, str(tmp_path / "downloads"))
    ingestion = ArchiveIngestion(spark, str(tmp_path / "job"))
    for content in (b"", make_archive(10)):
        (tmp_path / "downloads" / "2022_0_1_data.zip").write_bytes(content)
        ingestion.catch_up(source)
    (tmp_path / "downloads" / "2022_0_1_data.zip").write_bytes(make_archive(50))
    with stop_at_commit("log"), pytest.raises(StreamingQueryException):
        ingestion.catch_up(source)
    assert collect_rows(
        ingestion.catch_up(source).orderBy("archive_id").select("reports")
    ) == [(None,), (1,), (1,)]
    assert collect_rows(
        ingestion.reports().orderBy("archive_id").select(TEMPERATURE)
    ) == [("10",), ("50",)]


def test_backlog_is_ingested_oldest_first_in_bounded_batches(
    spark, tmp_path, stop_at_commit, monkeypatch
):
    small_zip = make_archive(1)
    large_zip = make_archive(*range(20))
    source = watch_archives(
        spark, str(tmp_path / "in"), max_bytes=2 * len(small_zip), max_archives=3
    )

    def write_archive(shard: int, content: bytes, mtime: int) -> None:
        (tmp_path / "in" / f"2022_{shard}_1_data.zip").write_bytes(content)
        os.utime(tmp_path / "in" / f"2022_{shard}_1_data.zip", (mtime, mtime))

    for index, content in enumerate(
        [small_zip, small_zip, small_zip, large_zip, b"", b"", b"", b""]
    ):
        write_archive(9 - index, content, 1000 + min(index, 5))
    with stop_at_commit("log"), pytest.raises(StreamingQueryException):
        ArchiveIngestion(spark, str(tmp_path / "job")).catch_up(source)
    job = ArchiveIngestion(spark, str(tmp_path / "job"))
    arrivals_table = job.arrivals.table
    assert arrivals_table.batch_count() == 1
    assert collect_rows(
        job.catch_up(source).selectExpr("count(*)", "sum(reports)")
    ) == [(8, 23)]
    shards_per_batch = [
        sorted(row.shard for row in arrivals_table.written_by(label).collect())
        for label in arrivals_table.labels()
    ]
    assert shards_per_batch == [[8, 9], [7], [6], [2, 3, 5], [4]]

    # The same job instance does not re-read its arrivals table, and it detects a new file even with an old mtime.
    monkeypatch.setattr(arrivals_table, "read", None)
    write_archive(4, small_zip, 5)
    job.catch_up(source)
    assert collect_rows(
        job.catch_up(source).orderBy("archive_id").select("shard", "reports")
    )[-2:] == [(4, None), (4, 1)]


class RowCounter:
    """Counts the rows written to each of a job's tables since the previous call to `written`."""

    def __init__(self, folder: Path):
        self.folder, self.seen = folder, set()

    def written(self) -> Counter:
        counts = Counter()
        for file in set(self.folder.glob("*/batch=*/*/*.parquet")) - self.seen:
            self.seen.add(file)
            rows = pq.read_table(file).to_pylist()
            counts[file.parents[2].name] += sum(
                not row.get("_is_key") and not row.get("is_archive") for row in rows
            )
        return +counts


@pytest.mark.parametrize("job_class", [ResultRefresh, HeatmapRefresh])
def test_incremental_refresh_rewrites_only_updated_shard_and_changed_locations(
    spark, tmp_path, job_class
):
    job = job_class(spark, str(tmp_path / "job"))
    counter = RowCounter(tmp_path / "job")
    archive_names = []
    result_tables = (
        ["results"]
        if job_class is ResultRefresh
        else ["location_series", "monthly_series", "heatmap"]
    )

    def ingest_shards(version: int, shards: dict[int, dict[int, float]]) -> Counter:
        """Ingest one archive per shard, with one reading per station, and count the rows written per table."""
        rows = []
        for shard, stations in shards.items():
            file = make_station_csv(
                *(
                    make_report("2022-01-01T00:00:00", t, lat=f"{n / 100}")
                    for n, t in stations.items()
                )
            )
            name = f"2022_{shard}_{version}_data.zip"
            rows.append(
                {
                    "archive_id": len(archive_names),
                    "file_name": name,
                    "content": make_zip_bytes(("A.csv", file)),
                }
            )
            archive_names.append(name)
        append_parquet_file(tmp_path, "zip_archives", rows)
        job.catch_up(stream_table(spark, str(tmp_path), "zip_archives"))
        return counter.written()

    def expected_writes(
        contribution_count: int, result_count: int, **overrides: int
    ) -> Counter:
        counts = {
            "contributions": contribution_count,
            "coverage": contribution_count,
        } | dict.fromkeys(result_tables, result_count)
        return +Counter(
            counts
            | {
                name: count
                for name, count in overrides.items()
                if name in result_tables
            }
        )

    def assert_up_to_date() -> None:
        current_archives = brute_force.current_archives(str(tmp_path)).values()
        if job_class is ResultRefresh:
            assert_same_rows(
                job.result(), brute_force.refreshed_results(current_archives)
            )
        else:
            assert_same_rows(
                job.heatmap.read().drop("months"), brute_force.heatmap(current_archives)
            )

    initial_shards = {
        shard: {n: n % 50 for n in range(200 * shard, 200 * shard + 200)}
        for shard in range(20)
    }
    assert ingest_shards(2, initial_shards) == expected_writes(4000, 4000)
    updated_shard = dict.fromkeys(initial_shards[3], 20.5)
    assert ingest_shards(3, {3: updated_shard}) == expected_writes(200, 200)
    assert ingest_shards(1, {3: initial_shards[3]}) == expected_writes(0, 0)
    assert ingest_shards(
        4, {3: dict(reversed(updated_shard.items()))}
    ) == expected_writes(200, 0)

    # Remove one station and add one that also exists in another shard, with an outlier that widens the colour scale.
    assert ingest_shards(
        5, {3: {n: 20.5 for n in range(601, 800)} | {7: 1e30}}
    ) == expected_writes(200, 1, heatmap=3999)
    assert_up_to_date()
    compact_tables(spark, str(tmp_path / "job"))
    assert counter.written()["contributions"] < 2000
    assert ingest_shards(6, {3: updated_shard}) == expected_writes(200, 2, heatmap=4000)
    assert_up_to_date()
    assert (
        job.in_force().filter("version = 6").count() == 1
        and job.in_force().count() == 20
    )


def test_stream_redraw_heatmaps(spark, tables):
    current_archives = brute_force.current_archives(tables).values()
    expected = []
    report_counts = Counter(
        (archive["year"], report["LATITUDE"], report["LONGITUDE"])
        for archive in current_archives
        for file in brute_force.csv_members(archive).values()
        for report in brute_force.parse_reports(file)
    )
    for measure in (TEMPERATURE, WIND_SPEED):
        monthly_values = brute_force.group_monthly_values(current_archives, measure)
        for year, lat, lon, field, _, x, y, *scaled, _ in brute_force.heatmap(
            current_archives, measure
        ):
            counts = report_counts[year, lat, lon], sum(
                map(bool, monthly_values[year, lat, lon].values())
            )
            image_path = (
                f"{year}/{field}_heatmap_plot.png"
                if abs(x) <= 180 and abs(y) <= 90
                else None
            )
            expected.append((year, field, lat, lon, *counts, *scaled, image_path))
    assert_same_rows(queries.stream_redraw_heatmaps(spark, tables), expected)


def test_overwritten_archive_rerenders_its_year_and_removes_stale_output(
    spark, awkward_dir, tmp_path, stop_at_commit
):
    folder = str(tmp_path / "job")
    source = watch_archives(spark, str(tmp_path / "in"), plain_names=True)
    job = HeatmapRefresh(
        spark,
        folder,
        ["DryBulb", "WindSpeed"],
        read_table(spark, awkward_dir, "land_outlines"),
    )

    def read_images() -> dict[str, bytes]:
        run_dir = Path(get_current_run(spark, f"{folder}/plots").removeprefix("file:"))
        return {
            f"{path.parent.name} {path.name[:3]}": path.read_bytes()
            for path in run_dir.glob("*/*_heatmap_plot.png")
        }

    (tmp_path / "in" / "2022_data.zip").write_bytes(
        make_archive(10, 20, 90, HourlyWindSpeed="5")
    )
    (tmp_path / "in" / "2023_data.zip").write_bytes(make_archive(7))
    job.catch_up(source)
    initial_images = read_images()
    (tmp_path / "in" / "2022_data.zip").write_bytes(make_archive(50, 30))
    with stop_at_commit("heatmap"), pytest.raises(StreamingQueryException):
        job.catch_up(source)
    points_df = job.catch_up(source).select(
        "year", "lat", "reports", "vmin", "vmax", "norm"
    )
    assert sorted(collect_rows(points_df)) == [
        (2022, "40", 1, 30, 50, 1),
        (2022, "41", 1, 30, 50, 0),
        (2023, "40", 1, 7, 7, 0),
    ]
    assert {
        name: image == initial_images[name] for name, image in read_images().items()
    } == {"2022 Dry": False, "2023 Dry": True}
    assert (
        "2022 Win" in initial_images
        and job.location_series.read().count() == job.monthly_series.read().count() == 3
    )
    with pytest.raises(ValueError, match="another folder"):
        HeatmapRefresh(spark, folder, ["DryBulb"])
