"""A Spark data source that writes zip archives and publishes them only after the whole job succeeds.

Each task attempt writes its archives to its own subfolder of the job's temporary ``drafts`` folder. Once all tasks
succeed, the commit moves the archives from the attempts Spark accepted to their final paths. Both commit and abort
finish by deleting the temporary folder, including the output of failed, lost and speculative attempts.
"""

import uuid
import zipfile
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from thermatlas.sources.files import OwnedFolder, create_file, list_names, move
from thermatlas.sources.staging import copy_staged

COMMIT_THREADS = 32


class ZipArchiveSink(DataSource):
    """Appends uncompressed zip archives to a folder, from rows of ``archive, member, comment, staged``.

    Rows for each archive, and for each member within it, must be contiguous in one partition. A member contains the
    ``header`` option followed by the ``staged`` bytes of its rows, or of just its first row if ``first_only`` is set.
    A row with a null member only ensures that its archive is created.
    """

    def writer(self, schema: StructType, overwrite: bool) -> "_ZipWriter":
        if overwrite:
            raise ValueError(
                "Archives are superseded by new versions and never overwritten; use the append mode"
            )
        folder = self.options["path"]
        header = self.options.get("header", "").encode()
        return _ZipWriter(
            folder,
            OwnedFolder(folder, "_drafts"),
            header,
            self.options.get("first_only") == "true",
        )


def write_zips(rows: DataFrame, folder: str, **options: str) -> None:
    """Write rows with :class:`ZipArchiveSink` without registering it in the session.

    For a registered source, Spark takes seconds to start the planning and commit processes. This runs the same
    writer without that overhead. Each task returns one commit message.
    """
    writer = ZipArchiveSink({"path": folder} | options).writer(
        rows.schema, overwrite=False
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"attempt_folder": [writer.write(batches).attempt_folder]}
        )

    try:
        writer.commit(
            [
                _DraftCommitMessage(*row)
                for row in rows.mapInArrow(
                    write_partition, "attempt_folder string"
                ).collect()
            ]
        )
    except BaseException:
        writer.abort([])
        raise


@dataclass
class _DraftCommitMessage(WriterCommitMessage):
    attempt_folder: str


@dataclass
class _ZipWriter(DataSourceArrowWriter):
    folder: str
    drafts: OwnedFolder
    header: bytes
    first_only: bool

    def write(self, batches: Iterator[pa.RecordBatch]) -> _DraftCommitMessage:
        attempt_folder = f"{self.drafts.path}/{uuid.uuid4().hex}"
        for name, rows in groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter("archive"),
        ):
            with create_file(f"{attempt_folder}/{name}.tmp") as stream, zipfile.ZipFile(
                stream, "w"
            ) as archive:
                for member, parts in groupby(rows, itemgetter("member")):
                    if member is not None:
                        self._write_member(
                            archive, next(parts), () if self.first_only else parts
                        )
        return _DraftCommitMessage(attempt_folder)

    def commit(self, messages: list[_DraftCommitMessage]) -> None:
        def commit_attempt(message: _DraftCommitMessage) -> None:
            for name in list_names(message.attempt_folder):
                move(
                    f"{message.attempt_folder}/{name}",
                    f"{self.folder}/{name.removesuffix('.tmp')}",
                )

        with ThreadPoolExecutor(COMMIT_THREADS) as pool:
            list(pool.map(commit_attempt, messages))
        self.drafts.discard()

    def abort(self, messages: list[_DraftCommitMessage | None]) -> None:
        self.drafts.discard()

    def _write_member(
        self,
        archive: zipfile.ZipFile,
        first_part: dict,
        remaining_parts: Iterable[dict],
    ) -> None:
        entry = zipfile.ZipInfo(first_part["member"])
        entry.comment = (first_part["comment"] or "").encode()
        with archive.open(entry, "w", force_zip64=True) as member_file:
            member_file.write(self.header)
            copy_staged(
                (part["staged"] for part in chain([first_part], remaining_parts)),
                member_file,
            )
