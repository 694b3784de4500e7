"""Write zip archives from the executors. Archives are published to their final paths only once all are complete."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from thermatlas.skew import top_n_per_group, repartition_by_cores
from thermatlas.sources.archives import (
    SHARD_KEY,
    archive_name,
    list_target_archives,
    filter_finished,
)
from thermatlas.sources.files import qualify_path
from thermatlas.sources.staging import stage_content, stage_in_order
from thermatlas.sources.zip_sink import write_zips
from thermatlas.workspace import create_scratch_folder


def get_next_version(archives: DataFrame) -> int:
    """Return the highest archive version plus one, or 1 if there is none."""
    return (archives.agg(F.max("version")).first()[0] or 0) + 1


def assign_next_version(
    rows: DataFrame, folder: str, years: Collection[int] | None = None
) -> tuple[DataFrame, int]:
    """Add an ``archive`` name built from ``year``, ``shard`` and the folder's next version.

    Each existing shard gets a placeholder row, so a shard with no remaining rows is superseded by an empty
    archive. If ``years`` is given, other years are left unchanged. Returns the rows and the new version.
    """
    existing_archives = filter_finished(list_target_archives(rows.sparkSession, folder))
    version = get_next_version(existing_archives)
    if years is not None:
        existing_archives = existing_archives.filter(col("year").isin(list(years)))
    all_shards = rows.unionByName(
        existing_archives.select(*SHARD_KEY).distinct(), allowMissingColumns=True
    )
    return all_shards.withColumn("archive", archive_name(str(version))), version


def pack_archives(
    files: DataFrame, folder: str, order: Sequence[str] = ()
) -> DataFrame:
    """Write rows of ``archive, member, content`` as uncompressed zips; return ``archive, members, member_bytes``.

    Members are deduplicated, keeping the last row by ``order``. An optional ``comment`` column is stored with
    the member. A row with a null member only ensures that its archive is created. Content may already be
    ``staged``; either way it is never shuffled, and temporary copies made here are deleted before returning.
    """
    dedup_order = [desc(name) for name in order] or ["member"]
    with create_scratch_folder(files.sparkSession, "staged") as staging_path:
        parts = (
            stage_content(files, staging_path) if "content" in files.columns else files
        )
        _write_zips(parts, folder, dedup_order, first_only="true")
    return (
        top_n_per_group(parts, ["archive", "member"], dedup_order)
        .groupBy("archive")
        .agg(
            expr("count(member) AS members"),
            expr("coalesce(sum(staged.stop - staged.start), 0) AS member_bytes"),
        )
    )


def pack_lines(
    lines: DataFrame, folder: str, order: Sequence[str], header: str = ""
) -> None:
    """Like :func:`pack_archives`, but write each member as ``header`` followed by all its rows, sorted by ``order``."""
    with create_scratch_folder(lines.sparkSession, "staged") as staging_path:
        _write_zips(
            stage_in_order(lines, ["archive", "member"], order, staging_path),
            folder,
            ["run"],
            header=header,
        )


def _write_zips(
    parts: DataFrame, folder: str, order: Sequence[Column | str], **options: str
) -> None:
    spark = parts.sparkSession
    comment_expr = "comment" if "comment" in parts.columns else "'' AS comment"
    sorted_parts = repartition_by_cores(parts, "archive").sortWithinPartitions(
        "archive", "member", *order
    )
    write_zips(
        sorted_parts.selectExpr("archive", "member", comment_expr, "staged"),
        qualify_path(spark, folder),
        **options
    )
