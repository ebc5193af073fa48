"""Byte-level file access from Spark tasks, on any filesystem that Arrow supports."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from adtally.storage import Storage

_LOCATION = re.compile(
    r"(?:(?P<scheme>\w+):(?://(?P<host>[^/]*))?)?(?P<path>.*)", re.DOTALL
)
# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder, which must be new or empty, and return its absolute location."""
    storage = Storage(spark, folder)
    storage.make_folder(folder)
    if storage.entries(folder):
        raise FileExistsError(f"{folder} is not empty")
    return storage.describe(folder).path


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(location)
    return filesystem.open_input_file(path)


@contextmanager
def new_file(location: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it to ``location`` on success.

    A failed task leaves at most a hidden temporary file, and its retry writes the same final path.
    """
    filesystem, path = _resolve_filesystem(location)
    temp_path = f"{posixpath.dirname(path)}/_draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    scheme, host, path = _LOCATION.fullmatch(location).groups()
    if scheme in (None, "file"):
        return fs.LocalFileSystem(), path
    scheme = _ARROW_SCHEMES.get(scheme, scheme)
    return fs.FileSystem.from_uri(f"{scheme}://{host or ''}{quote(path)}")
