"""File metadata operations for any file system Spark supports (HDFS, object stores, local).

This module never processes row data. It lists and renames files, and reads and writes small
amounts of text such as header lines and commit records.
"""

import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import lru_cache
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

_GLOB_ESCAPES = str.maketrans({char: "\\" + char for char in "\\*?[]{}"})
_EMPTY_NAME = "%"
_PARALLEL_OPERATIONS = 8
_PATH_CACHE_SIZE = 64


class Entry(NamedTuple):
    """A file or directory. ``uri`` is percent-encoded, as in Spark's ``_metadata.file_path``."""

    uri: str
    is_folder: bool
    n_bytes: int

    @property
    def path(self) -> str:
        return unquote(self.uri)

    @property
    def name(self) -> str:
        return posixpath.basename(self.path)

    @property
    def is_hidden(self) -> bool:
        return self.name[0] in "._"


def encode_path_segment(text: str) -> str:
    """Percent-encode ``text`` as a single path segment that is neither hidden nor numeric."""
    name = quote(text, safe="") or _EMPTY_NAME
    return (
        f"%{ord(name[0]):02X}{name[1:]}"
        if name[0] in "._" or name.isdecimal()
        else name
    )


def decode_path_segment(name: str) -> str:
    """Decode a path segment produced by :func:`encode_path_segment`."""
    return "" if name == _EMPTY_NAME else unquote(name)


def literal_path(path: str) -> str:
    """Escape glob characters in ``path`` so that Spark's readers treat it literally."""
    return path.translate(_GLOB_ESCAPES)


def unique_name() -> str:
    """Generate a name that is unique across runs and sorts by creation time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:12]}"


def parallel_map[Item, Result](
    operation: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply a file operation to ``items`` in a thread pool, since the work is I/O-bound."""
    with ThreadPoolExecutor(_PARALLEL_OPERATIONS) as pool:
        return list(pool.map(operation, items))


class Storage:
    """A wrapper around the Hadoop file system that contains ``root``.

    To reduce JVM round trips, ``Path`` objects are cached and partition listings are fetched as a
    single string.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/") or "/"
        self._jvm = spark._jvm
        self._path = lru_cache(_PATH_CACHE_SIZE)(
            getattr(self._jvm, "org.apache.hadoop.fs.Path")
        )
        self._files = self._path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._known_folders = set()
        self._own_folders = set()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._files.exists(self._path(path))

    def describe(self, path: str) -> Entry:
        """Return metadata for the file or directory at ``path``, which must exist."""
        return _entry_from_status(self._files.getFileStatus(self._path(path)))

    def entries(self, folder: str) -> list[Entry]:
        """List the direct children of ``folder``, sorted by name."""
        return sorted(
            _entry_from_status(status)
            for status in self._files.listStatus(self._path(folder))
        )

    def make_folder(self, folder: str) -> None:
        """Create ``folder`` and its parents if they do not exist."""
        if folder not in self._known_folders and not self.exists(folder):
            self._files.mkdirs(self._path(folder))
        self._known_folders.add(folder)

    def read_text(self, path: str, max_bytes: int | None = None) -> str:
        """Read a small text file in full, or only the first ``max_bytes`` if given."""
        stream = self._files.open(self._path(path))
        try:
            content = (
                stream.readAllBytes()
                if max_bytes is None
                else stream.readNBytes(max_bytes)
            )
        finally:
            stream.close()
        return bytes(content).decode("utf-8", errors="replace")

    def create(self, path: str, text: str) -> None:
        """Create a file non-atomically. Use only for paths that are not yet visible to readers."""
        stream = self._files.create(self._path(path), False)
        try:
            stream.write(text.encode("utf-8", errors="replace"))
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a file atomically by writing to a temporary path and renaming it."""
        temp_path = f"{posixpath.dirname(path)}/_{unique_name()}"
        self.create(temp_path, text)
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not exist yet."""
        if self.exists(target):
            raise FileExistsError(target)
        self.make_folder(posixpath.dirname(target))
        if not self._files.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not move {source} to {target}")

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Yield a hidden staging path under the root and delete it recursively on exit."""
        folder = f"{self.root}/_staging-{unique_name()}"
        try:
            yield folder
        finally:
            self._files.delete(self._path(folder), True)

    def new_folder(self, parent: str) -> str:
        """Allocate a unique path under ``parent``. Both paths are relative to the root."""
        self._own_folders.add(folder := f"{parent}/{unique_name()}")
        return folder

    def discard(self, folder: str) -> None:
        """Delete ``folder`` only if this instance allocated its parent with :meth:`new_folder`."""
        if posixpath.dirname(folder) in self._own_folders:
            self._files.delete(self._path(f"{self.root}/{folder}"), True)

    def temporary_folder(self) -> str:
        """Create a directory under the root that is deleted when the application exits."""
        folder = f"{self.root}/table-{unique_name()}"
        self._files.mkdirs(self._path(folder))
        self._files.deleteOnExit(self._path(folder))
        return folder

    def partitions(self, folder: str) -> dict[str, str]:
        """Map each partition value to its path for the ``partitionBy`` output in ``folder``."""
        statuses = self._files.globStatus(self._path(f"{literal_path(folder)}/*=*"))
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return {
            unquote(path.rpartition("=")[2]): path
            for path in joined_paths.split("\0")
            if path
        }


def _entry_from_status(status) -> Entry:
    return Entry(
        status.getPath().toUri().toString(), status.isDirectory(), status.getLen()
    )
