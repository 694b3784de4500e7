"""File-level I/O on shared storage, for formats that Spark cannot read or write."""

import io
import json
import logging
import os
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

_log = logging.getLogger(__name__)
_connections: dict[str, tuple[fs.FileSystem, str]] = {}


class StorageError(Exception):
    """Raised when a storage read fails. This does not mean the file is corrupt, so the task must be retried."""


class _StoredFile(io.RawIOBase):
    """A file wrapper that raises ``StorageError`` on failed reads, to distinguish them from a decoder's ``OSError``."""

    def __init__(self, file: pa.NativeFile):
        self._file = file

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        try:
            return self._file.seek(offset, whence)
        except pa.ArrowInvalid as error:
            raise OSError(str(error)) from error

    def readinto(self, buffer: memoryview) -> int:
        try:
            return self._file.readinto(buffer)
        except OSError as error:
            raise StorageError(str(error)) from error

    def close(self) -> None:
        self._file.close()
        super().close()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return a fully qualified URI. As in Spark, a path without a scheme uses the cluster's default file system."""
    if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:/", location):
        return location
    default_fs = spark.sql("SET fs.defaultFS").first().value
    if default_fs.startswith("file:"):
        return f"file:{os.path.abspath(location)}"
    if not location.startswith("/"):
        raise ValueError(f"Give an absolute path or a URI, not {location!r}")
    return default_fs.rstrip("/") + location


def escape_glob(location: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def _resolve_path(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path or URI to a PyArrow file system and path."""
    path = re.sub(r"^file:(//)?", "", location)
    if "://" not in path:
        return fs.LocalFileSystem(), os.path.abspath(path)
    root, subpath = re.fullmatch(r"(.*?://[^/]*)(.*)", path, re.DOTALL).groups()
    filesystem, base_path = _get_filesystem(re.sub(r"^s3[an]:", "s3:", root))
    return filesystem, base_path.rstrip("/") + subpath.rstrip("/")


def _get_filesystem(root: str) -> tuple[fs.FileSystem, str]:
    """Return the file system and base path of a bucket or cluster, cached because connecting costs extra requests."""
    if root not in _connections:
        _connections[root] = fs.FileSystem.from_uri(f"{root}/")
    return _connections[root]


def list_names(folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    filesystem, path = _resolve_path(folder)
    entries = filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True))
    return sorted(entry.base_name for entry in entries)


def list_entries(folder: str) -> Iterator[dict]:
    """Yield ``path, file_name, size, modified_ns`` for each entry if the folder exists. Subfolders have a null size."""
    filesystem, path = _resolve_path(folder)
    for entry in filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True)):
        if entry.type in (fs.FileType.File, fs.FileType.Directory):
            path_fields = {
                "path": f"{folder.rstrip('/')}/{entry.base_name}",
                "file_name": entry.base_name,
            }
            yield path_fields | {
                "size": entry.size if entry.is_file else None,
                "modified_ns": entry.mtime_ns,
            }


def is_unchanged(location: str, size: int, modified_ns: int) -> bool:
    """Return whether a file still exists with the given size and modification time."""
    filesystem, path = _resolve_path(location)
    file_info = filesystem.get_file_info(path)
    return (file_info.size, file_info.mtime_ns) == (size, modified_ns)


def exists(location: str) -> bool:
    """Return whether a file or folder exists."""
    filesystem, path = _resolve_path(location)
    return filesystem.get_file_info(path).type != fs.FileType.NotFound


def make_folder(folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    filesystem, path = _resolve_path(folder)
    filesystem.create_dir(path)


def open_file(location: str, buffer_bytes: int = 1 << 20) -> BinaryIO:
    """Open a file for buffered random-access reads."""
    filesystem, path = _resolve_path(location)
    return io.BufferedReader(
        _StoredFile(filesystem.open_input_file(path)), buffer_bytes
    )


def read_json(location: str) -> dict:
    """Read and parse a small JSON file."""
    with open_file(location, buffer_bytes=1 << 12) as stream:
        return json.load(stream)


def create_file(location: str) -> BinaryIO:
    """Open a new file for writing, creating its parent folder if needed."""
    filesystem, path = _resolve_path(location)
    filesystem.create_dir(posixpath.dirname(path))
    # Local and mounted files are seekable, which lets the zip writer put each checksum before its member's data.
    return (
        open(path, "wb")
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_output_stream(path)
    )


def move(draft: str, location: str) -> None:
    """Rename a completed temporary file to its final path on the same file system."""
    filesystem, path = _resolve_path(draft)
    filesystem.move(path, _resolve_path(location)[1])


@contextmanager
def publish(location: str) -> Iterator[BinaryIO]:
    """Write to a hidden temporary file and rename it to ``location`` on success.

    Each attempt uses a unique temporary file, so retried or speculative tasks cannot corrupt each other's output.
    """
    folder, _, name = location.rpartition("/")
    temp_path = f"{folder or '.'}/.{name}.{uuid.uuid4().hex}.tmp"
    try:
        with create_file(temp_path) as stream:
            yield stream
        move(temp_path, location)
    except BaseException:
        with suppress(OSError):
            _remove(temp_path)
        raise


def claim(folder: str) -> bool:
    """Try to acquire a permanent, exclusive lock on a folder, and return whether it succeeded.

    Not all storage supports exclusive file creation, so each caller writes a token and then lists the tokens. Of two
    concurrent callers, at least one sees the other's token. If both do, neither acquires the lock.
    """
    token = uuid.uuid4().hex
    create_file(f"{folder}/{token}").close()
    return list_names(folder) == [token]


class OwnedFolder:
    """A uniquely named temporary folder under ``parent``, owned by the current run.

    Apart from cleaning up after a failed :func:`publish`, the library deletes only inside these folders. An existing
    one cannot be reopened, so no argument or setting can cause unrelated files or an earlier run's to be deleted.
    """

    def __init__(self, parent: str, prefix: str):
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *exc_info: object) -> None:
        self.discard()

    def discard(self) -> None:
        """Delete the folder. It holds only copies, so a storage error logs a warning instead of failing the job."""
        try:
            _remove(self.path)
        except (OSError, pa.ArrowException) as error:
            _log.warning("Could not remove %s: %s", self.path, error)

    def remove(self, name: str) -> None:
        """Delete a file or subfolder inside this folder, if it exists."""
        if not re.fullmatch(r"\w[\w.=-]*(/\w[\w.=-]*)*", name):
            raise ValueError(f"Not a name inside {self.path}: {name!r}")
        _remove(f"{self.path}/{name}")


def _remove(location: str) -> None:
    filesystem, path = _resolve_path(location)
    with suppress(FileNotFoundError):
        if filesystem.get_file_info(path).type == fs.FileType.Directory:
            filesystem.delete_dir(path)
        else:
            filesystem.delete_file(path)
