"""A Spark streaming data source that tails log files as they are written.

Spark's built-in file source reads each file once, when it appears. This source tracks each file's size as
its offset, and a micro-batch reads only the appended bytes. A line belongs to the byte range that contains
its line feed, so ranges can be split anywhere, even mid-character, and a partial line is deferred until complete.

A gzip file is decompressed from the start whenever it grows, and its line offsets count decompressed bytes. Files
must be append-only: a truncated file fails the stream, and a renamed file is treated as new. For rotated
files, use :mod:`logtally.sources.rotation`. Files whose names start with ``_`` or ``.`` are ignored.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from logtally.sources.files import exists, qualify_path
from logtally.sources.log_files import original_name
from logtally.sources.task_files import file_sizes, open_file

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPLIT_BYTES = 64 * 2**20

_BLOCK_BYTES = 4 * 2**20
_LOOK_BACK_BYTES = 2**16
_GZIP_FORMAT = zlib.MAX_WBITS | 16


@dataclass
class ByteRange(InputPartition):
    """An input partition covering the on-disk bytes ``[start, end)`` of a file."""

    name: str
    start: int
    end: int


def follow_files(
    spark: SparkSession,
    folder: str,
    once: bool = False,
    split_bytes: int = SPLIT_BYTES,
    source: type[LogTail] | None = None,
    **options: int,
) -> DataFrame:
    """Stream the complete lines in a folder as ``file_name``, zero-based ``byte_offset`` and ``raw_line``.

    With ``once``, only data present when the query starts is read. Bytes appended to an uncompressed file are
    read by one task per ``split_bytes``. ``source`` selects a :class:`LogTail` subclass, which receives ``options``.
    """
    if not exists(spark, folder):
        raise FileNotFoundError(f"there is no folder {folder}")
    source = source or LogTail
    spark.dataSource.register(source)
    reader = spark.readStream.format(source.name()).options(
        once=once, split_bytes=split_bytes, **options
    )
    return reader.load(qualify_path(spark, folder)).withColumn(
        "file_name", original_name(col("file_name"))
    )


class LogTail(DataSource):
    """The ``log_tail`` data source; see :func:`follow_files`."""

    @classmethod
    def name(cls) -> str:
        return "log_tail"

    def schema(self) -> str:
        return "file_name string, byte_offset bigint, raw_line binary"

    def streamReader(self, schema: StructType) -> TailReader:
        return TailReader(*self.settings())

    def settings(self) -> tuple[str, bool, int]:
        """Return the folder path and the parsed ``once`` and ``split_bytes`` options."""
        split_bytes = int(self.options.get("split_bytes", SPLIT_BYTES))
        return self.options["path"], self.options.get("once") == "true", split_bytes


class TailReader(DataSourceStreamReader):
    """Partitions the bytes appended between two file listings into ranges, and reads each range as lines."""

    def __init__(
        self, folder: str, once: bool = False, split_bytes: int = SPLIT_BYTES
    ) -> None:
        self._folder = folder
        self._once = once
        self._split_bytes = split_bytes
        self._sizes: dict[str, int] | None = None

    def initialOffset(self) -> dict[str, int]:
        return {}

    def latestOffset(self) -> dict[str, int]:
        if self._sizes is None or not self._once:
            listing = sorted(file_sizes(self._folder).items())
            self._sizes = {
                name: size for name, size in listing if size and is_followed(name)
            }
        return self._sizes

    def partitions(self, start: dict[str, int], end: dict[str, int]) -> list[ByteRange]:
        splits = (
            split_appended_ranges(name, start.get(name, 0), size, self._split_bytes)
            for name, size in end.items()
        )
        return [byte_range for file_splits in splits for byte_range in file_splits]

    def read(self, partition: ByteRange) -> Iterator[pa.RecordBatch]:
        with open_file(f"{self._folder}/{partition.name}") as file:
            yield from read_range(file, partition)


def is_followed(name: str) -> bool:
    """Return whether a file should be tailed, i.e. is not hidden."""
    return not name.startswith(("_", "."))


def split_appended_ranges(
    name: str, prev_size: int, size: int, split_bytes: int
) -> list[ByteRange]:
    """Split the bytes appended to a file into one range per task. Gzip files are not splittable."""
    if size < prev_size:
        raise ValueError(
            f"{name} has shrunk from {prev_size} to {size} bytes; followed files may only grow"
        )
    step = size if name.endswith(".gz") else split_bytes
    return [
        ByteRange(name, start, min(start + step, size))
        for start in range(prev_size, size, step)
    ]


def read_range(file: pa.NativeFile, byte_range: ByteRange) -> Iterator[pa.RecordBatch]:
    """Yield batches of the lines whose line feed falls within the given byte range of an open file."""
    if byte_range.name.endswith(".gz"):
        splitter = _LineSplitter(byte_range.name, 0)
        decompressor = _GzipDecompressor()
        for block in decompressor.inflate(_read_blocks(file, 0, byte_range.start)):
            splitter.take_complete(block)
        blocks = decompressor.inflate(
            _read_blocks(file, byte_range.start, byte_range.end)
        )
    else:
        splitter = _LineSplitter(
            byte_range.name, _find_line_start(file, byte_range.start)
        )
        blocks = _read_blocks(file, splitter.offset, byte_range.end)
    yield from filter(len, map(splitter.lines, blocks))


class _LineSplitter:
    """Splits consecutive blocks into lines. ``offset`` is the start of the buffered partial line."""

    def __init__(self, name: str, offset: int) -> None:
        self._name = name
        self.offset = offset
        self._unfinished = bytearray()

    def take_complete(self, block: bytes) -> bytes:
        """Return the lines completed by a block, including line feeds, and buffer the remainder."""
        end, complete_lines = block.rfind(b"\n") + 1, b""
        if end:
            complete_lines, self._unfinished = (
                bytes(self._unfinished) + block[:end],
                bytearray(),
            )
        self._unfinished += block[end:]
        self.offset += len(complete_lines)
        return complete_lines

    def lines(self, block: bytes) -> pa.RecordBatch:
        """Return the lines completed by a block as a record batch."""
        start_offset = self.offset
        lines = pc.split_pattern(pa.array([self.take_complete(block)]), "\n").values[
            :-1
        ]
        lengths = pc.binary_length(lines).to_numpy().astype(np.int64) + 1
        offsets = start_offset + np.cumsum(lengths) - lengths
        columns = {
            "file_name": pa.repeat(self._name, len(lines)),
            "byte_offset": offsets,
            "raw_line": lines,
        }
        return pa.record_batch(columns)


class _GzipDecompressor:
    """Incrementally decompresses gzip members, including partially written ones, into blocks of bounded size."""

    def __init__(self) -> None:
        self._member = zlib.decompressobj(_GZIP_FORMAT)

    def inflate(self, blocks: Iterable[bytes]) -> Iterator[bytes]:
        """Yield all data that can be decompressed from the next compressed blocks."""
        for compressed in blocks:
            decompressed = b""
            while compressed or len(decompressed) == _BLOCK_BYTES:
                if self._member.eof:
                    self._member = zlib.decompressobj(_GZIP_FORMAT)
                yield (
                    decompressed := self._member.decompress(compressed, _BLOCK_BYTES)
                )
                compressed = (
                    self._member.unused_data
                    if self._member.eof
                    else self._member.unconsumed_tail
                )


def _read_blocks(file: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    for offset in range(start, end, _BLOCK_BYTES):
        block = file.read_at(min(_BLOCK_BYTES, end - offset), offset)
        if len(block) < min(_BLOCK_BYTES, end - offset):
            raise OSError(
                "a file has shrunk since it was listed; followed files may only grow"
            )
        yield block


def _find_line_start(file: pa.NativeFile, position: int) -> int:
    """Return the start offset of the line containing the byte at ``position``."""
    for end in range(position, 0, -_LOOK_BACK_BYTES):
        start = max(end - _LOOK_BACK_BYTES, 0)
        if after_line_feed := file.read_at(end - start, start).rfind(b"\n") + 1:
            return start + after_line_feed
    return 0
