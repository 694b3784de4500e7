"""Test data builders and result assertions with floating-point tolerance."""

import io
import math
import os
import warnings
import zipfile
from collections.abc import Callable, Iterable, Sequence
from contextlib import suppress
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from thermatlas.schema import COLUMNS, TEMPERATURE
from thermatlas.sources.tables import SCHEMAS

HEADER = ",".join(f'"{name}"' for name in COLUMNS)


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def read_table_rows(input_dir: str | Path, table: str) -> list[dict]:
    return pq.read_table(f"{input_dir}/{table}.parquet").to_pylist()


def connect_duckdb(input_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the input tables registered by name."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(input_dir) / f"{table}.parquet"
        connection.register(
            table, pq.read_table(path) if path.exists() else _arrow_table(table, [])
        )
    return connection


def query_duckdb(input_dir: str | Path, statement: str) -> list[tuple]:
    with connect_duckdb(input_dir) as connection:
        return connection.execute(statement).fetchall()


def make_report(
    date: str | datetime | None,
    temperature=None,
    station="A",
    lat="40.0",
    lon="-75.0",
    **cells,
) -> dict:
    """Build one observation row, leaving unspecified columns empty."""
    return {
        "STATION": station,
        "DATE": date.isoformat() if isinstance(date, datetime) else date,
        "LATITUDE": lat,
        "LONGITUDE": lon,
        TEMPERATURE: None if temperature is None else str(temperature),
        "received_at": date if isinstance(date, datetime) else datetime(2024, 1, 1),
        **cells,
    }


def csv_line(row: dict) -> str:
    return ",".join(
        '"' + (row.get(name) or "").replace('"', '""') + '"' for name in COLUMNS
    )


def make_station_csv(*rows: dict) -> bytes:
    return "".join(line + "\n" for line in [HEADER, *map(csv_line, rows)]).encode()


def make_line_rows(lines: Iterable[str], file_id: int = 1) -> list[dict]:
    file_metadata = {"file_id": file_id, "file_path": f"2022/{file_id}.csv"}
    return [
        file_metadata | {"line_no": line_no, "line": line}
        for line_no, line in enumerate(lines, start=1)
    ]


def make_zip_bytes(
    *members: tuple[str, bytes], compression: int = zipfile.ZIP_STORED
) -> bytes:
    stream = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        stream, "w", compression
    ) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return stream.getvalue()


def read_zip_members(path: Path) -> dict[str, bytes]:
    with zipfile.ZipFile(path) as archive:
        return {name: archive.read(name) for name in archive.namelist()}


def read_stored_bytes(location: str) -> bytes:
    return Path(location.removeprefix("file:")).read_bytes()


def _arrow_table(table: str, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    )


def make_input_df(spark: SparkSession, table: str, rows: Sequence[dict]) -> DataFrame:
    """Create a DataFrame from ``rows`` using the schema of the given input table."""
    return spark.createDataFrame(_arrow_table(table, rows), SCHEMAS[table])


def append_parquet_file(input_dir: Path, table: str, rows: Sequence[dict]) -> None:
    """Append a Parquet part file to an input table in ``input_dir``."""
    table_dir = input_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _arrow_table(table, rows),
        table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet",
    )


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run a job in a local session and return the total size of the new shuffle files left on disk."""
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def get_shuffle_file_sizes() -> dict[Path, int]:
        sizes = {}
        for path in (
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
        return sizes

    sizes_before = get_shuffle_file_sizes()
    job()
    return sum(
        size
        for path, size in get_shuffle_file_sizes().items()
        if path not in sizes_before
    )


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        round(value, 5) for value in row if isinstance(value, float)
    ]


def _is_close(first, second) -> bool:
    if isinstance(first, float) and isinstance(second, float):
        return math.isclose(first, second, rel_tol=1e-9, abs_tol=1e-9)
    return first == second


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that both inputs contain the same rows, ignoring order."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"
