"""Binary file I/O for Spark tasks, on any shared file system that Arrow supports."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from meterlake.sources import files

_BUFFER_BYTES = 1024 * 1024


def create_folder(spark: SparkSession, path: str) -> str:
    """Create a folder and return its fully qualified URI.

    Raises ``FileExistsError`` if the path exists, to avoid overwriting or mixing with existing data.
    """
    if files.exists(spark, path):
        raise FileExistsError(path)
    files.create_folder(spark, path)
    return files.qualify_path(spark, path)


@contextmanager
def published(address: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to ``address`` on success.

    A failed attempt leaves nothing at the final path, and a retry overwrites the output of an earlier attempt.
    """
    filesystem, path = _resolve_filesystem(address)
    folder, name = posixpath.split(path)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_file(address: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(address)
    return filesystem.open_input_file(path)


def _resolve_filesystem(address: str) -> tuple[fs.FileSystem, str]:
    # Hadoop returns URIs without percent-encoding them.
    return fs.FileSystem.from_uri(
        address if address.startswith("/") else quote(address, safe=":/@")
    )
