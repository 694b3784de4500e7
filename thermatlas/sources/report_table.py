"""Tables of full reports, deduplicated and written with a single shuffle of packed rows.

In a shuffle or sort, 125 columns take over a kilobyte per row even if most are null, so the report columns are
packed first. The sort that groups duplicate keys also orders the rows for the writer.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from thermatlas.schema import COLUMNS
from thermatlas.skew import core_count
from thermatlas.sources.batches import BatchTable

# These columns are populated only in daily and monthly summaries.
_SPARSE_COLUMNS = COLUMNS[COLUMNS.index("Sunrise") : COLUMNS.index("REM")]
_DENSE_COLUMNS = tuple(name for name in COLUMNS if name not in _SPARSE_COLUMNS)
_SEPARATOR, _NO_CELL = r"\u001f", r"\u001e"


class ReportTable(BatchTable):
    """A table whose schema includes the 125 report columns."""

    def add_first(
        self,
        label: str,
        reports: DataFrame,
        key_columns: Sequence[str],
        order_by: str,
        emptied: Collection[str] = (),
        **derived_columns: str,
    ) -> None:
        """Atomically clear the ``emptied`` partitions and add the first report per station, date and ``key_columns``.

        ``order_by`` and ``derived_columns`` are SQL expressions over the key and non-report columns. In
        ``derived_columns``, ``{rivals}`` expands to the window over reports sharing a key, sorted by ``order_by``.
        """
        if self.has(label):
            return
        # Salt each table partition across all cores, which also caps its file count at the core count.
        salt_expr = (
            f"pmod(xxhash64(STATION, left(DATE, 10)), {core_count(reports)}) AS _share"
        )
        key_columns = list(dict.fromkeys(["STATION", "DATE", *key_columns]))
        packed = pack_cells(
            reports.selectExpr("*", f"{self.partition()} AS part", salt_expr),
            key_columns,
        )
        dedup_window = f"OVER (PARTITION BY part, _share, {', '.join(key_columns)} ORDER BY {order_by})"
        ranked = packed.repartition("part", "_share").selectExpr(
            *(name for name in packed.columns if name not in derived_columns),
            *(
                f"{expr.format(rivals=dedup_window)} AS {name}"
                for name, expr in derived_columns.items()
            ),
            f"row_number() {dedup_window} AS _rank",
        )
        deduplicated = unpack_cells(
            ranked.filter("_rank = 1").sortWithinPartitions("part")
        )
        self._store(label, emptied, deduplicated.selectExpr(*self.schema.names, "part"))


def pack_cells(reports: DataFrame, keep: Collection[str] = ()) -> DataFrame:
    """Pack the report columns, except those in ``keep``, into a single delimited ``_text`` column.

    Rows with sparse columns populated, or with values that would not round-trip as text, use the ``_all`` array.
    """
    dense_sql, sparse_sql = (
        ", ".join(name for name in names if name not in keep)
        for names in (_DENSE_COLUMNS, _SPARSE_COLUMNS)
    )
    is_text_safe = f"try_validate_utf8(concat_ws(' ', {dense_sql})) RLIKE '^[^{_SEPARATOR}{_NO_CELL}]*+$'"
    use_text = f"coalesce({sparse_sql}) IS NULL AND {is_text_safe}"
    return reports.selectExpr(
        *(name for name in reports.columns if name in keep or name not in COLUMNS),
        f"if({use_text}, array_join(array({dense_sql}), '{_SEPARATOR}', '{_NO_CELL}'), NULL) AS _text",
        f"if({use_text}, NULL, array({dense_sql}, {sparse_sql})) AS _all",
    )


def unpack_cells(packed: DataFrame) -> DataFrame:
    """Restore the columns packed by :func:`pack_cells`. The original column order is not preserved."""
    passthrough_columns = packed.drop("_text", "_all").columns
    unpack_exprs = (
        (
            f"_all[{index}]"
            if name in _SPARSE_COLUMNS
            else f"coalesce(_all[{index}], nullif(_cut[{index}], '{_NO_CELL}'))"
        )
        + f" AS {name}"
        for index, name in enumerate(
            name
            for name in (*_DENSE_COLUMNS, *_SPARSE_COLUMNS)
            if name not in passthrough_columns
        )
    )
    return packed.selectExpr("*", f"split(_text, '{_SEPARATOR}') AS _cut").selectExpr(
        *passthrough_columns, *unpack_exprs
    )
