"""Zip archives of station files, stored either as table rows or as files in a folder.

An archive DataFrame has ``archive_id, file_name, archive_bytes, year, shard, version`` and either ``content``
or ``path`` and ``modified_ns``. An archive is finished only if its name matches ``YEAR_SHARD_VERSION_data.zip``.
A higher version supersedes lower versions of the same year and shard.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from thermatlas.sources.files import exists, make_folder, qualify_path
from thermatlas.sources.listing import list_files, empty_file_listing

SHARD_KEY = ("year", "shard")
IDENTITY_COLUMNS = ("archive_id", "file_name", "archive_bytes", *SHARD_KEY, "version")

_FINISHED_NAME_PATTERN = r"\A([0-9]{4})_([0-9]{1,9})_([0-9]{1,9})_data\.zip\z"
_PLAIN_NAME_PATTERN = r"\A([0-9]{4})_data\.zip\z"


def archive_name(version_expr: str = "version") -> Column:
    """Build the finished archive's file name from a row's ``year`` and ``shard`` and the given version expression."""
    return expr(
        f"concat_ws('_', lpad(year, 4, '0'), shard, {version_expr}, 'data.zip')"
    )


def _with_name_parts(archives: DataFrame) -> DataFrame:
    fields = [("year", "int"), ("shard", "bigint"), ("version", "bigint")]
    return archives.selectExpr(
        "*",
        *[
            f"try_cast(regexp_extract(file_name, r'{_FINISHED_NAME_PATTERN}', {group}) AS {dtype}) AS {name}"
            for group, (name, dtype) in enumerate(fields, start=1)
        ],
    )


def archives_from_table(df: DataFrame) -> DataFrame:
    """Build an archive DataFrame from a table or stream of ``archive_id, file_name, content``."""
    return _with_name_parts(
        df.selectExpr(
            "archive_id",
            "file_name",
            "bigint(length(content)) AS archive_bytes",
            "content",
        )
    )


def archives_from_files(files: DataFrame, plain_names: bool = False) -> DataFrame:
    """Build an archive DataFrame from a file listing, without opening the files.

    With ``plain_names``, finished archives are named ``YEAR_data.zip`` instead, and each file is its own shard.
    """
    archives = files.selectExpr(
        "xxhash64(path) AS archive_id",
        "file_name",
        "size AS archive_bytes",
        "path",
        "modified_ns",
    )
    if not plain_names:
        return _with_name_parts(archives)
    with_year = archives.selectExpr(
        "*",
        f"try_cast(regexp_extract(file_name, r'{_PLAIN_NAME_PATTERN}', 1) AS int) AS year",
    )
    return with_year.selectExpr(
        "*", "archive_id AS shard", "if(year IS NULL, NULL, 0L) AS version"
    )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List all files in a folder as an archive DataFrame."""
    return archives_from_files(list_files(spark, folder))


def list_target_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List the archives in a job's output folder. If it is missing, create it and return an empty DataFrame."""
    if exists(folder := qualify_path(spark, folder)):
        return list_archives(spark, folder)
    make_folder(folder)
    return archives_from_files(empty_file_listing(spark))


def as_archives(spark: SparkSession, source: DataFrame | str) -> DataFrame:
    """Return an archive DataFrame for a folder path, a table of archive bytes or an existing archive DataFrame."""
    if not isinstance(source, DataFrame):
        return list_archives(spark, source)
    return source if "version" in source.columns else archives_from_table(source)


def filter_finished(archives: DataFrame) -> DataFrame:
    """Filter out unfinished archives and unrelated files."""
    return archives.filter("version IS NOT NULL")
