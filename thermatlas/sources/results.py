"""Versioned result storage: typed Parquet, or JSON Lines for human-readable output.

A result is a folder of numbered runs, and readers use the latest complete run. A rerun therefore supersedes the
previous output atomically, a failed run leaves it current, and writes never delete existing files.
"""

import random
import re
import shutil
import time
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from thermatlas.sources.files import (
    claim,
    create_file,
    exists,
    escape_glob,
    list_names,
    open_file,
    publish,
    qualify_path,
)

COMPLETE_MARKER = "_COMPLETE"

_CLAIMS_FOLDER = "_claims"
_CLAIM_BACKOFF_SECONDS = 0.2


def _runs(path: str) -> list[str]:
    return [
        f"{path}/{name}"
        for name in list_names(path)
        if re.fullmatch(r"run-[0-9]{8}", name)
    ]


def _find_latest_complete_run(spark: SparkSession, path: str) -> str | None:
    return next(
        (
            run_path
            for run_path in reversed(_runs(qualify_path(spark, path)))
            if exists(f"{run_path}/{COMPLETE_MARKER}")
        ),
        None,
    )


def _claim_run(path: str) -> str:
    used_numbers = [
        name[-8:] for name in (*_runs(path), *list_names(f"{path}/{_CLAIMS_FOLDER}"))
    ]
    for run_number in count(max(map(int, used_numbers), default=0) + 1):
        if claim(f"{path}/{_CLAIMS_FOLDER}/{run_number:08d}"):
            return f"{path}/run-{run_number:08d}"
        # Back off with jitter so that concurrent writers do not collide again on the next run number.
        time.sleep(random.uniform(0, _CLAIM_BACKOFF_SECONDS))


@contextmanager
def new_run(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a run folder exclusive to this writer, and commit it to supersede earlier runs if the block succeeds.

    With concurrent writers, the run that started last takes precedence.
    """
    run_path = _claim_run(qualify_path(spark, path))
    yield run_path
    create_file(f"{run_path}/{COMPLETE_MARKER}").close()


def get_current_run(spark: SparkSession, path: str) -> str:
    """Return the path of the latest complete run. A retention job may expire earlier runs."""
    if run_path := _find_latest_complete_run(spark, path):
        return run_path
    raise FileNotFoundError(f"No complete result has been saved at {path}")


def copy_from_current_run(
    spark: SparkSession, path: str, run_path: str, without: Collection[str]
) -> None:
    """Copy any subfolders of the current run into a new run, except those in ``without``. For small results only."""
    if current_run_path := _find_latest_complete_run(spark, path):
        for subfolder in set(list_names(current_run_path)) - {
            COMPLETE_MARKER,
            *without,
        }:
            for file_name in list_names(f"{current_run_path}/{subfolder}"):
                with open_file(
                    f"{current_run_path}/{subfolder}/{file_name}"
                ) as source, publish(f"{run_path}/{subfolder}/{file_name}") as target:
                    shutil.copyfileobj(source, target)


def write_results(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> DataFrame:
    """Write ``rows`` as a new run that supersedes the previous one, and return the table read back from storage."""
    with new_run(rows.sparkSession, path) as run_path:
        rows.write.format(file_format).partitionBy(*partition_by).save(run_path)
    saved = rows.sparkSession.read.load(
        escape_glob(run_path), file_format, rows.schema, mode="FAILFAST"
    )
    return saved.selectExpr(*rows.columns) if partition_by else saved


def read_results(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a saved table. An explicit schema preserves types and nulls in any format, even if the table is empty."""
    return spark.read.load(
        escape_glob(get_current_run(spark, path)), file_format, schema, mode="FAILFAST"
    )
