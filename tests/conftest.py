from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark.sql import SparkSession

from tests.awkward_data import write_edge_case_tables, write_empty_tables
from tests.support import data_dir, collect_rows
from thermatlas.queries.catalog import all_queries
from thermatlas.session import DRIVER_TUNING_SETTINGS
from thermatlas.sources import batches
from thermatlas.sources.files import publish


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "2g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(map=DRIVER_TUNING_SETTINGS)
        # A time zone with daylight saving exposes code that treats station timestamps as timezone-aware.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sf0.01", "awkward"])
def tables(request) -> str:
    """Return a folder with all input tables, parametrized over the sample and edge-case datasets."""
    return (
        request.getfixturevalue("awkward_dir")
        if request.param == "awkward"
        else data_dir(request.param)
    )


@pytest.fixture(scope="module")
def run_queries(spark, request):
    """Return a function that runs queries concurrently and collects their columns and rows.

    The queries are taken from the ``name`` parameter of the module's selected tests.
    """
    query_names = {
        test.callspec.params["name"]
        for test in request.session.items
        if test.module is request.module
    }

    def run_query(name: str, folder: str) -> tuple[list[str], list[tuple]]:
        result_df = all_queries()[name](spark, folder)
        return result_df.columns, collect_rows(result_df)

    def run_all(folder: str) -> dict[str, Future]:
        with ThreadPoolExecutor(4) as pool:
            return {
                name: pool.submit(run_query, name, folder)
                for name in sorted(query_names)
            }

    return run_all


@pytest.fixture
def spark_setting(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_values = {}

    def set_conf(name: str, value: str) -> None:
        original_values.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_values.items():
        spark.conf.set(name, value)


@pytest.fixture
def stop_at_commit():
    """Return a context manager factory that simulates a crash just before or after a commit to the given table."""

    def inject_failure(table: str, committed: bool = False):
        @contextmanager
        def failing_publish(location: str):
            is_target = f"/{table}/{batches.MARKERS}/" in location
            with publish(location) as stream:
                yield stream
                if is_target and not committed:
                    raise InterruptedError
            if is_target:
                raise InterruptedError

        return patch.object(batches, "publish", failing_publish)

    return inject_failure
