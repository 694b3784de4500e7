import pytest

from tests import brute_force
from tests.support import assert_same_rows, make_report, make_station_csv
from thermatlas.cli import main
from thermatlas.operators.heatmap import heatmap_layer
from thermatlas.operators.means import field_values, monthly_means
from thermatlas.operators.reports import filter_known_stations
from thermatlas.plans.mirror import FileMirror
from thermatlas.plans.warehouse import ReportStore
from thermatlas.queries.acquisition import sync_file_mirror
from thermatlas.queries.inputs import read_reports
from thermatlas.schema import TEMPERATURE, WIND_SPEED
from thermatlas.sources.results import read_results
from thermatlas.streaming.archives import ArchiveIngestion
from thermatlas.streaming.refresh import ResultRefresh
from thermatlas.streaming.reports import MonthlyMeans


def test_batch_and_streaming_commands_end_to_end(spark, awkward_dir, tmp_path):
    download_args = ["--downloads", f"{tmp_path}/zips"]
    expected_archives = brute_force.expected_mirror_archives(awkward_dir)
    server_args = ["--recorded", awkward_dir, "--years", "2022", "2023"]
    main(["acquire", *server_args, *download_args, "--all"])

    land_path = f"{awkward_dir}/land_outlines.parquet"
    main(
        [
            "analyze",
            *download_args,
            "--output",
            f"{tmp_path}/wind",
            "--fields",
            "windspeed",
            "--land",
            land_path,
        ]
    )
    heatmap_df = read_results(spark, f"{tmp_path}/wind/heatmap").drop("months")
    assert_same_rows(heatmap_df, brute_force.heatmap(expected_archives, WIND_SPEED))
    assert len(list(tmp_path.glob("wind/plots/run-*/202?_WindSpeed_heatmap.png"))) == 2

    main(["run", *server_args, *download_args, "--output", f"{tmp_path}/all"])
    assert_same_rows(
        read_results(spark, f"{tmp_path}/all/heatmap").drop("months"),
        brute_force.heatmap(expected_archives),
    )

    for command in ("watch", "refresh"):
        main([command, *download_args, "--output", f"{tmp_path}/{command}", "--once"])
    assert ArchiveIngestion(spark, f"{tmp_path}/watch").result().count() == len(
        expected_archives
    )
    assert_same_rows(
        ResultRefresh(spark, f"{tmp_path}/refresh").result(),
        brute_force.refreshed_results(expected_archives),
    )
    main(
        [
            "refresh",
            *download_args,
            "--output",
            f"{tmp_path}/redrawn",
            "--fields",
            "windspeed",
            "--land",
            land_path,
            "--once",
        ]
    )
    assert (
        len(list(tmp_path.glob("redrawn/plots/run-*/202?/WindSpeed_heatmap_plot.png")))
        == 2
    )


def test_commands_process_unarchived_station_files(spark, tmp_path):
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "A.csv").write_bytes(
        make_station_csv(*(make_report("2022-01-01T00:00:00", t) for t in (10, 20)))
    )
    output_dir = str(tmp_path / "out")
    for command in (
        ["export", "--tuples"],
        ["load", "--strict"],
        ["merge", "--delivery", "first"],
    ):
        main([*command, "--files", str(tmp_path / "files"), "--output", output_dir])
    main(["heatmap", "--output", output_dir, "--tuples"])
    text = "".join(
        path.read_text()
        for path in tmp_path.glob("out/monthly_tuples/*/year=2022/part-*")
    )
    assert text == "('40.0', '-75.0', [[15.0]])\n"
    assert (
        next(tmp_path.glob("out/location_tuples/*/*/part-*")).read_text()
        == "('40.0', '-75.0', [['10'], ['20']])\n"
    )
    assert read_results(spark, f"{output_dir}/heatmap").first().value == 15
    assert read_results(spark, f"{output_dir}/observations").count() == 2
    assert_same_rows(
        ReportStore(spark, output_dir).changes("first").select("cell", "action"),
        [("20", "inserted")],
    )


def test_query_command_runs_named_query(spark, awkward_dir, tmp_path):
    main(["query", "month_bucket", "--data", awkward_dir, "--output", str(tmp_path)])
    assert read_results(spark, f"{tmp_path}/month_bucket").count() == len(
        brute_force.reports(awkward_dir)
    )


def test_heatmap_from_packed_observations_matches_source_table(
    spark, awkward_dir, tmp_path
):
    download_args = ["--downloads", f"{tmp_path}/zips"]
    main(["pack", "--data", awkward_dir, *download_args])
    main(["analyze", *download_args, "--output", str(tmp_path)])
    monthly_df = monthly_means(
        filter_known_stations(read_reports(spark, awkward_dir)), [TEMPERATURE]
    )
    expected_df = heatmap_layer(field_values(monthly_df, [TEMPERATURE]))
    assert_same_rows(
        read_results(spark, f"{tmp_path}/heatmap").drop("months"), expected_df
    )


def test_follow_command_aggregates_all_reports(spark, awkward_dir, tmp_path):
    main(
        [
            "follow",
            "monthly-means",
            "--data",
            awkward_dir,
            "--output",
            str(tmp_path),
            "--once",
        ]
    )
    monthly_rows = MonthlyMeans(spark, str(tmp_path)).result().collect()
    assert sum(row.reports for row in monthly_rows) == len(
        brute_force.reports(awkward_dir)
    )


def test_merge_rewrites_only_affected_months_and_buckets(spark, tmp_path):
    def merge_delivery(name: str, rows: list[dict], *options: str) -> set[str]:
        (tmp_path / name).mkdir()
        (tmp_path / name / "A.csv").write_bytes(make_station_csv(*rows))
        main(
            [
                "merge",
                "--files",
                str(tmp_path / name),
                "--output",
                str(tmp_path),
                "--delivery",
                name,
                *options,
            ]
        )
        return set(ReportStore(spark, str(tmp_path)).table.read().inputFiles())

    rows = [
        make_report(f"2022-0{month}-01T00:00:00", 1, f"S{n}")
        for month in (1, 2, 3)
        for n in range(9)
    ]
    initial_files = merge_delivery("first", rows, "--buckets", "2")
    assert (
        len(initial_files) == 6
        and len(initial_files - merge_delivery("second", rows[:1])) == 1
    )


def test_sync_publish_and_maintenance_commands(spark, awkward_dir, tmp_path, capsys):
    for year in ("2022", "2023"):
        main(
            [
                "sync",
                "--recorded",
                awkward_dir,
                "--years",
                year,
                "--output",
                f"{tmp_path}/out/mirror",
            ]
        )
    main(["compact", "--folder", f"{tmp_path}/out/mirror"])
    inventory_df = FileMirror(spark, f"{tmp_path}/out/mirror").inventory().drop("file")
    assert_same_rows(inventory_df, sync_file_mirror(spark, awkward_dir))

    for period_args in ([], ["--period", "1995", "2005"]):
        main(
            [
                "normals",
                "--data",
                awkward_dir,
                "--output",
                f"{tmp_path}/out/climate",
                *period_args,
            ]
        )
    main(
        [
            "expired",
            "--folder",
            f"{tmp_path}/out",
            "--days",
            "0",
            "--output",
            f"{tmp_path}/expired",
        ]
    )
    expired_df = read_results(spark, f"{tmp_path}/expired", file_format="json")
    assert_same_rows(expired_df.groupBy("kind").count(), [("batch", 6), ("run", 2)])

    publish_args = [
        "publish",
        "--years",
        "2022",
        "--downloads",
        f"{tmp_path}/zips",
        "--output",
        f"{tmp_path}/years",
    ]
    publish_args += [
        "--outlines",
        f"{awkward_dir}/land_outlines.parquet",
        "--timeout",
        "0",
    ]
    main(publish_args)
    assert "Timed out: [2022]" in capsys.readouterr().out
    with pytest.raises(TimeoutError):
        main([*publish_args, "--fail-on-timeout"])
