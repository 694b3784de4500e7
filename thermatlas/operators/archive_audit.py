"""Audit the download folder and diff consecutive archive versions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from thermatlas.skew import top_n_per_group, pair_consecutive_rows, with_group_totals
from thermatlas.sources.archives import IDENTITY_COLUMNS, SHARD_KEY, filter_finished
from thermatlas.sources.station_files import IS_REPORT, classify_lines
from thermatlas.sources.unpacking import read_archive_lines, check_archives, readable


def audit_archives(archives: DataFrame) -> DataFrame:
    """Classify each file's ``state`` as ``unfinished``, ``unreadable``, ``current`` or ``superseded``."""
    checked = check_archives(filter_finished(archives))
    latest_readable = ("max", "if(problem IS NULL, struct(version, archive_id), NULL)")
    classified = with_group_totals(
        checked, SHARD_KEY, ["archive_id"], newest=latest_readable
    ).selectExpr(
        *IDENTITY_COLUMNS,
        """CASE WHEN problem IS NOT NULL THEN 'unreadable'
                WHEN archive_id = newest.archive_id THEN 'current'
                ELSE 'superseded' END AS state""",
        "newest.archive_id AS current_archive_id",
    )
    unfinished = archives.filter("version IS NULL").selectExpr(
        *IDENTITY_COLUMNS, "'unfinished' AS state"
    )
    return classified.unionByName(unfinished, allowMissingColumns=True).selectExpr(
        "archive_id",
        *SHARD_KEY,
        "version",
        "archive_bytes AS size",
        "state",
        "current_archive_id",
    )


def _list_station_files(archives: DataFrame, selected: DataFrame) -> DataFrame:
    """Return ``archive_id, member, size, md5, reports`` for every CSV member of the selected archives."""
    lines = classify_lines(read_archive_lines(archives, selected))
    # Count first: aggregating string values at line level would force a sort-based aggregation.
    counts = lines.groupBy("archive_id", "member", "size", "md5").agg(
        expr(f"count_if({IS_REPORT}) AS reports")
    )
    return counts.groupBy("archive_id", "member").agg(
        expr("max(size) AS size"),
        expr("max(md5) AS md5"),
        expr("sum(reports) AS reports"),
    )


def diff_archive_versions(archives: DataFrame) -> DataFrame:
    """Return the station files ``added``, ``removed`` or ``changed`` by each readable version of a shard."""
    versions = top_n_per_group(
        readable(check_archives(filter_finished(archives))),
        [*SHARD_KEY, "version"],
        [desc("archive_id")],
    )
    diff_sides = pair_consecutive_rows(
        versions, SHARD_KEY, ["version", "archive_id"], "version DIV 10000"
    ).selectExpr(
        *SHARD_KEY,
        "later.version",
        "earlier.version AS previous_version",
        "stack(2, later.archive_id, true, earlier.archive_id, false) AS (archive_id, is_later)",
    )
    group_keys = [*SHARD_KEY, "version", "member", "previous_version"]
    compared = (
        _list_station_files(archives, versions)
        .join(diff_sides, "archive_id")
        .groupBy(*group_keys)
        .agg(
            expr(
                "count(*) = 2 AND min(md5) = max(md5) AND min(size) = max(size) AS is_same"
            ),
            expr("max(reports) FILTER (WHERE NOT is_later) AS reports_before"),
            expr("max(reports) FILTER (WHERE is_later) AS reports_after"),
        )
    )
    change_expr = """CASE WHEN reports_before IS NULL THEN 'added'
                     WHEN reports_after IS NULL THEN 'removed'
                     ELSE 'changed' END AS change"""
    return compared.filter("NOT is_same").selectExpr(
        *group_keys, change_expr, "reports_before", "reports_after"
    )
