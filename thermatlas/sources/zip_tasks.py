"""Executor-side zip processing. Members are streamed rather than loaded fully into memory."""

import hashlib
import lzma
import re
import struct
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

from thermatlas.sources.files import publish
from thermatlas.sources.text_files import decode_lines

# Exceptions the zip reader raises on corrupt input. Storage failures are not among these, so they fail the task.
_CORRUPTION_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def _filter_entries_in_span(
    entries: Iterable[zipfile.ZipInfo], span: range
) -> list[zipfile.ZipInfo]:
    return [entry for entry in entries if max(entry.header_offset, 0) in span]


def _select_members(
    archive: zipfile.ZipFile, span: range, csv_only: bool
) -> list[zipfile.ZipInfo]:
    last_by_name = {
        entry.filename: entry for entry in archive.infolist() if not entry.is_dir()
    }
    return _filter_entries_in_span(
        (
            entry
            for name, entry in last_by_name.items()
            if name.endswith(".csv") or not csv_only
        ),
        span,
    )


def find_damage(stream: BinaryIO, span: range) -> Iterator[dict]:
    """Validate entries starting in ``span``. Yield one row: ``csv_members`` and ``text_bytes``, or the ``problem``."""
    try:
        with zipfile.ZipFile(stream) as archive:
            sizes = [
                entry.file_size
                for entry in _select_members(archive, span, csv_only=True)
            ]
            result = {"csv_members": len(sizes), "text_bytes": sum(sizes)}
            for entry in _filter_entries_in_span(archive.infolist(), span):
                with archive.open(entry) as member_file:
                    while member_file.read(1 << 20):
                        pass
    except _CORRUPTION_ERRORS as error:
        result = {"problem": f"{type(error).__name__}: {error}"}
    yield result


def member_texts(stream: BinaryIO, span: range, piece_bytes: int) -> Iterator[dict]:
    """Yield each CSV member starting in ``span`` in line-aligned chunks. Its last chunk has ``size`` and ``md5``."""
    with zipfile.ZipFile(stream) as archive:
        for entry in _select_members(archive, span, csv_only=True):
            digest, first_line, has_more = hashlib.md5(usedforsecurity=False), 1, True
            with archive.open(entry) as member_file:
                while has_more:
                    chunk = member_file.read(piece_bytes) + member_file.readline()
                    digest.update(chunk)
                    has_more = bool(member_file.peek(1))
                    row = {
                        "member": entry.filename,
                        "content": decode_lines(chunk),
                        "first_line": first_line,
                    }
                    yield (
                        row
                        if has_more
                        else row | {"size": entry.file_size, "md5": digest.hexdigest()}
                    )
                    first_line += chunk.count(b"\n")


def describe_members(stream: BinaryIO, span: range) -> Iterator[dict]:
    """Yield ``member, size, md5, line_ends, comment`` for each member starting in ``span``."""
    with zipfile.ZipFile(stream) as archive:
        yield from (
            _scan_member(archive, entry)
            for entry in _select_members(archive, span, csv_only=False)
        )


def extract_members(stream: BinaryIO, span: range, folder: str) -> Iterator[dict]:
    """Like :func:`describe_members`, but also extract each member into ``folder`` and include its path as ``file``."""
    with zipfile.ZipFile(stream) as archive:
        for entry in _select_members(archive, span, csv_only=False):
            # The offset makes the file name unique, and sanitizing the member name prevents path traversal.
            name = f"{entry.header_offset}_{re.sub(r'[^A-Za-z0-9._-]', '_', entry.filename)[-100:]}"
            with publish(f"{folder}/{name}") as output:
                metadata = _scan_member(archive, entry, output)
            yield metadata | {"file": f"{folder}/{name}"}


def _scan_member(
    archive: zipfile.ZipFile, entry: zipfile.ZipInfo, output: BinaryIO | None = None
) -> dict:
    digest = hashlib.md5(usedforsecurity=False)
    newline_count = 0
    with archive.open(entry) as member_file:
        while chunk := member_file.read(1 << 20):
            digest.update(chunk)
            newline_count += chunk.count(b"\n")
            if output is not None:
                output.write(chunk)
    metadata = {
        "member": entry.filename,
        "comment": entry.comment.decode("utf-8", "replace"),
    }
    return metadata | {
        "size": entry.file_size,
        "md5": digest.hexdigest(),
        "line_ends": newline_count,
    }
