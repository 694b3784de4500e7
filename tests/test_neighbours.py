"""Compare spatial searches with all-pairs SQL, using point distributions that are adversarial for grid indexes."""

import math
import random

import numpy as np
import pytest

from tests.support import (
    append_parquet_file,
    assert_same_rows,
    make_report,
    query_duckdb,
)
from thermatlas.operators.heatmap import filter_mappable
from thermatlas.operators.neighbours import neighbour_departures
from thermatlas.operators.proximity import find_nearest_neighbours
from thermatlas.operators.sites import merge_nearby_locations
from thermatlas.queries.inputs import read_mappable_monthly_means
from thermatlas.queries.statements import sql_statements
from thermatlas.schema import LOCATION


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory) -> str:
    rng = random.Random(11)

    def make_cluster(count: int, y: float, x: float, spread: float) -> list[tuple]:
        offsets = [
            (rng.uniform(-spread, spread), rng.uniform(-spread, spread))
            for _ in range(count)
        ]
        return [(y + dy, (x + dx + 180) % 360 - 180) for dy, dx in offsets]

    points = [
        *make_cluster(150, 48, 11, 1e-7),
        *make_cluster(200, 48, 11, 0.03),
        *make_cluster(150, 48.9, 11, 0.03),
        *make_cluster(60, 10, 10, 0.002)
        + make_cluster(60, 10.049, 10, 0.002)
        + make_cluster(60, 10.097, 10, 0.002),
        *make_cluster(300, -20, 180, 0.4),
        *[(90 - rng.random() * 0.3, rng.uniform(-180, 180)) for _ in range(80)],
        *[(0.5, 20 + 0.044 * step) for step in range(400)],
        *[
            (math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180))
            for _ in range(40)
        ],
    ]
    coord_strings = [(repr(y), repr(x)) for y, x in points] + [
        ("48.1" + "0" * zeros, "11") for zeros in range(30)
    ]
    rows = [
        make_report(f"2022-0{month}-01T00:00:00", rng.randrange(40), lat=lat, lon=lon)
        for lat, lon in coord_strings
        for month in rng.choice([[1], [2], [1, 2]])
    ]
    input_dir = tmp_path_factory.mktemp("crowded")
    append_parquet_file(input_dir, "observations", rows)
    return str(input_dir)


def all_pairs_result(input_dir: str, query_name: str) -> list[tuple]:
    return query_duckdb(input_dir, sql_statements()[query_name])


def locations(spark, input_dir: str):
    return (
        read_mappable_monthly_means(spark, input_dir)
        .select(*LOCATION, "x", "y")
        .distinct()
    )


@pytest.mark.parametrize("task_places", [100_000, 40])
def test_nearest_neighbours_match_all_pairs_sql(spark, crowded_dir, task_places):
    result_df = find_nearest_neighbours(
        locations(spark, crowded_dir), LOCATION, 5, task_places
    )
    assert_same_rows(result_df, all_pairs_result(crowded_dir, "nearest_locations"))


def test_finds_antipodal_neighbours_with_fewer_than_k_locations(spark):
    locations_df = filter_mappable(
        spark.createDataFrame([("90", "0"), ("-90", "77")], "lat string, lon string")
    )
    antipodal_km = np.pi * 6371
    expected = [
        ("90", "0", 1, "-90", "77", antipodal_km),
        ("-90", "77", 1, "90", "0", antipodal_km),
    ]
    assert_same_rows(find_nearest_neighbours(locations_df, LOCATION, 5), expected)


@pytest.mark.parametrize(
    "sparse_means, task_means",
    [(100_000, 100_000), (10, 40)],
    ids=["one by one", "by patches"],
)
def test_neighbour_medians_match_all_pairs_sql(
    spark, crowded_dir, monkeypatch, sparse_means, task_means
):
    monkeypatch.setattr("thermatlas.operators.neighbours.SPARSE_MEANS", sparse_means)
    result_df = neighbour_departures(
        read_mappable_monthly_means(spark, crowded_dir), task_means=task_means
    )
    assert_same_rows(result_df, all_pairs_result(crowded_dir, "neighbour_departures"))


@pytest.mark.parametrize("link_km", [5, 0.3])
def test_merged_sites_match_all_pairs_sql(spark, crowded_dir, link_km):
    statement = sql_statements()["merge_nearby_locations"].replace(
        "km <= 5", f"km <= {link_km}"
    )
    expected = query_duckdb(crowded_dir, statement)
    assert_same_rows(
        merge_nearby_locations(locations(spark, crowded_dir), link_km), expected
    )
