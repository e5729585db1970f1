"""Files that tasks open themselves, on storage that all executors share."""

from __future__ import annotations

import re
import sys
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, LocalFileSystem
from pyspark import cloudpickle

# This code travels with its tasks, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _resolve_filesystem(address: str) -> tuple[FileSystem, str]:
    if address.startswith(("file:", "/")):
        return LocalFileSystem(), re.sub("^file:/*", "/", address)
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", address))


def file_sizes(folder: str) -> dict[str, int]:
    """The size of each file in a folder, by name."""
    filesystem, path = _resolve_filesystem(folder)
    return {
        entry.base_name: entry.size
        for entry in filesystem.get_file_info(FileSelector(path))
        if entry.is_file
    }


def open_file(address: str) -> pa.NativeFile:
    """Open a file for reading at any offset."""
    filesystem, path = _resolve_filesystem(address)
    return filesystem.open_input_file(path)


def can_open(address: str) -> bool:
    """Whether a file can be opened without Hadoop's connectors."""
    try:
        open_file(address).close()
    except (OSError, pa.ArrowException):
        return False
    return True


@contextmanager
def create_file(address: str) -> Iterator[pa.NativeFile]:
    """Write a file that appears whole or not at all, so that a lost or repeated task does no harm."""
    filesystem, path = _resolve_filesystem(address)
    draft = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    try:
        with filesystem.open_output_stream(
            draft, compression=None, buffer_size=2**20
        ) as stream:
            yield stream
        filesystem.move(draft, path)
    except BaseException:
        with suppress(OSError):
            filesystem.delete_file(draft)
        raise
