"""Batch and streaming readers for the input tables, with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from thermatlas.schema import COLUMNS, build_string_schema

# Approximate micro-batch size when a stream processes a backlog of files.
BATCH_BYTES = 256 << 30

SCHEMAS = {
    "observations": f"{build_string_schema(COLUMNS)}, received_at timestamp_ntz",
    "csv_lines": "file_id bigint, file_path string, line_no int, line string",
    "zip_archives": "archive_id bigint, file_name string, arrived_at timestamp_ntz, content binary",
    "listing_responses": (
        "listing_id bigint, year int, url string, fetched_at timestamp_ntz, status int, html string"
    ),
    "file_responses": (
        "response_id bigint, file_url string, requested_at timestamp_ntz, status int, content binary"
    ),
    "land_outlines": "land_id bigint, land_name string, ring array<struct<lon: double, lat: double>>",
    "monthly_records": (
        "record_id bigint, station string, month_start date, latitude double, longitude double, mean_temperature double"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``NAME.parquet``, which may be a single file or a folder of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, **options: str
) -> DataFrame:
    """Stream ``NAME.parquet`` as files are added to it. ``options`` are passed to Spark's file source."""
    # The file source rejects a literal path to a single file, but accepts a glob that matches it.
    path_glob = f"{data_dir}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(SCHEMAS[name])
        .options(**file_stream_options(options))
        .parquet(path_glob)
    )


def file_stream_options(overrides: dict[str, str]) -> dict[str, str]:
    """Return file source options that process a backlog in bounded batches and never skip a file due to its age."""
    options = {"maxFileAge": "36500d", **overrides}
    if "maxFilesPerTrigger" not in options:
        options.setdefault("maxBytesPerTrigger", str(BATCH_BYTES))
    return options
