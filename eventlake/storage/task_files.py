"""Executor-side file I/O through Arrow, for cases where Spark cannot control exact file names or contents."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs

_BUFFER_BYTES = 2**20


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and path."""
    scheme, _, location = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + location.lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{location}" if scheme == "s3a" else path)


def file_exists(system: fs.FileSystem, path: str) -> bool:
    """Return whether a file exists."""
    return system.get_file_info(path).type != fs.FileType.NotFound


@contextmanager
def new_file(system: fs.FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temp file, then rename it, so failed or retried tasks leave no partial or duplicate output."""
    parent_dir = path.rpartition("/")[0]
    temp_path = f"{parent_dir}/.draft-{uuid4().hex}"
    system.create_dir(parent_dir)
    with system.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    system.move(temp_path, path)
