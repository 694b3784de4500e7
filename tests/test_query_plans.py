"""Test the physical plan properties that determine whether a query scales on a large cluster."""

import re
from types import SimpleNamespace

import pytest

from tests.support import data_dir, make_input_df, make_report
from thermatlas import skew
from thermatlas.operators import timeseries
from thermatlas.operators.reports import to_reports
from thermatlas.queries import maps, quality, readings, weather
from thermatlas.queries.catalog import all_queries
from thermatlas.workspace import new_folder, get_shared_root


@pytest.fixture
def plan_of(spark, capsys):
    def explain(name: str, run: bool = False) -> str:
        result_df = all_queries()[name](spark, data_dir("sf0.001"))
        if run:
            result_df.collect()
        result_df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return explain


def test_heatmap_scans_four_columns_once_and_aggregates_before_shuffle(plan_of):
    plan = plan_of("heatmap_layer", run=True)
    (scan,) = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert (
        re.sub(r"#\d+", "", scan) == "DATE,LATITUDE,LONGITUDE,HourlyDryBulbTemperature"
    )
    map_stage = plan[
        plan.rindex(
            "Exchange hashpartitioning", 0, plan.index("FileScan")
        ) : plan.index("FileScan")
    ]
    assert "partial_avg" in map_stage
    assert re.findall(r"RLIKE\((\w+)", map_stage) == [
        "HourlyDryBulbTemperature",
        "DATE",
    ]


@pytest.mark.parametrize(
    "name", ["heatmap_all_fields", "sampled_location_estimate", "fill_grid_gaps"]
)
def test_reused_result_is_scanned_once(plan_of, name):
    assert plan_of(name, run=True).count("FileScan") == 1


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("monthly_means", 1),
        ("location_means", 2),
        ("rolling_temperature", 2),
        ("heat_waves", 2),
        ("fill_grid_gaps", 3),
    ],
)
def test_shuffle_counts(plan_of, name, shuffles):
    assert plan_of(name).count("Exchange") == shuffles


NATIVE = [
    name
    for name, query in all_queries().items()
    if query.__module__
    in {module.__name__ for module in (maps, quality, readings, weather)}
    or name.endswith("_links")
]


@pytest.mark.parametrize("name", NATIVE)
def test_no_python_stage_and_no_cross_join(plan_of, name):
    assert not re.search(
        "EvalPython|InPandas|InArrow|CartesianProduct|BroadcastNestedLoopJoin",
        plan_of(name),
    )


@pytest.mark.parametrize("name", ["extreme_locations", "sample_links_per_year"])
def test_top_k_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .*, 10, Partial", plan_of(name))


def test_station_history_sorts_segment_states_once(spark, monkeypatch, capsys):
    monkeypatch.setattr(
        timeseries,
        "checkpoint",
        lambda segments_df: segments_df.explain() or segments_df,
    )
    rows = [
        make_report(f"2022-01-01T0{hour}:00:00", NAME=name)
        for hour, name in enumerate("aabba")
    ]
    history_df = timeseries.station_history(
        to_reports(make_input_df(spark, "observations", rows))
    )
    assert capsys.readouterr().out.partition("Exchange")[0].count("Sort [") == 1
    assert [(row.name, row.report_times) for row in sorted(history_df.collect())] == [
        ("a", 2),
        ("b", 2),
        ("a", 1),
    ]


def test_large_join_side_is_not_broadcast(spark, monkeypatch, capsys):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 10)
    for row_count, strategy in ((10, "BroadcastHashJoin"), (11, "SortMergeJoin")):
        spark.range(1000).join(
            skew.broadcast_if_small(spark.range(row_count)), "id"
        ).explain()
        assert strategy in capsys.readouterr().out


def test_workspace_uses_configured_checkpoint_dir():
    checkpoint_dirs = []
    context = SimpleNamespace(master="yarn", setCheckpointDir=checkpoint_dirs.append)
    context.getCheckpointDir = lambda: next(iter(checkpoint_dirs), None)
    cluster_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs://shared"}
    )
    first_dir = new_folder(cluster_session, "a")
    second_dir = new_folder(cluster_session, "a")
    assert first_dir.startswith("hdfs://shared/a-") and first_dir != second_dir


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=context, conf={}))
