"""Direct binary file I/O from Spark tasks, on a mounted disk, HDFS, S3 or GCS."""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from silverpay.storage.folders import Folder


def create_output_folder(spark: SparkSession, path: str) -> Folder:
    """Create an output folder. Raise ``FileExistsError`` rather than clear a non-empty one."""
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(f"{folder.url()} is not empty")
    folder.make()
    return folder


@contextmanager
def created(url: str) -> Iterator[BinaryIO]:
    """Write a temp file and rename it on success, so a failed task publishes no partial file."""
    fs, path = _resolve_filesystem(url)
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    fs.move(temp_path, path)


def open_file(url: str, buffer_bytes: int = 1 << 20) -> BinaryIO:
    """Open a file for buffered random-access reads."""
    fs, path = _resolve_filesystem(url)
    return io.BufferedReader(fs.open_input_file(path), buffer_bytes)


def _resolve_filesystem(url: str) -> tuple[FileSystem, str]:
    """Resolve a full Hadoop URL, which is not percent-encoded, to an Arrow filesystem and path."""
    scheme, _, rest = url.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
