"""Tail log files across rotation, where a file is renamed, copied and truncated, or compressed, and its name reused.

File names are not stable, so a file is identified by its base name (without the rotation suffix) and a
fingerprint of its first lines. ``access.log``, later ``access.log.1`` and finally ``access.log.2.gz`` are one
*generation*, such as ``access.log#5d41402abc4b2a76``, whose lines are each read once. Tasks verify that the
file they open is still the one that was listed, so rotation is safe mid-batch or while the stream is stopped.

Every listing reads the head of each file, so this is best suited to folders where old generations are deleted.
"""

from __future__ import annotations

import hashlib
import re
import sys
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSourceStreamReader
from pyspark.sql.types import StructType

from logtally.sources.tail import (
    SPLIT_BYTES,
    ByteRange,
    LogTail,
    split_appended_ranges,
    follow_files,
    is_followed,
    read_range,
)
from logtally.sources.task_files import file_sizes, open_file

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps each generation to its file's name and size.
Offset = dict[str, tuple[str, int]]

_ROTATION_SUFFIX = re.compile(r"([.-]\d+)*(\.gz)?\Z")
_HEAD_BYTES = 4096


@dataclass
class GenerationRange(ByteRange):
    """A byte range of a ``generation``'s file, excluding lines that end in the first ``loaded`` uncompressed bytes."""

    generation: str
    loaded: int = 0


class _FileSnapshot(NamedTuple):
    generation: str
    name: str
    size: int
    first_lines: list[bytes]


def follow_rotating_files(
    spark: SparkSession, folder: str, once: bool = False, head_lines: int = 1
) -> DataFrame:
    """Like :func:`~logtally.sources.tail.follow_files`, but rotation-aware, with the generation as ``file_name``.

    The first ``head_lines`` lines must distinguish generations with the same base name, so include any header
    lines in the count. A file is skipped until it has that many lines. The stream fails if two files have the
    same fingerprint but diverge shortly after those lines.
    """
    if head_lines < 1:
        raise ValueError("head_lines must be at least 1")
    return follow_files(
        spark, folder, once, source=RotatingLogTail, head_lines=head_lines
    )


class RotatingLogTail(LogTail):
    """Data source for the ``rotating_log_tail`` format; see :func:`follow_rotating_files`."""

    @classmethod
    def name(cls) -> str:
        return "rotating_log_tail"

    def streamReader(self, schema: StructType) -> RotatingReader:
        return RotatingReader(*self.settings(), int(self.options.get("head_lines", 1)))


class RotatingReader(DataSourceStreamReader):
    """Stream reader that splits each generation's new data between two offsets into byte ranges and reads their lines."""

    def __init__(
        self,
        folder: str,
        once: bool = False,
        split_bytes: int = SPLIT_BYTES,
        head_lines: int = 1,
    ) -> None:
        self._folder = folder
        self._once = once
        self._split_bytes = split_bytes
        self._head_lines = head_lines
        self._latest: Offset | None = None

    def initialOffset(self) -> Offset:
        return {}

    def latestOffset(self) -> Offset:
        if self._latest is None or not self._once:
            # List until stable: a file renamed mid-listing can be missed, and would later reappear as new.
            previous, self._latest = self._list(), self._list()
            while previous.keys() != self._latest.keys():
                previous, self._latest = self._latest, self._list()
        return self._latest

    def partitions(self, start: Offset, end: Offset) -> list[GenerationRange]:
        ranges = []
        for generation, (name, size) in end.items():
            previous_name, previous_size = start.get(generation, (name, 0))
            if name.endswith(".gz") == previous_name.endswith(".gz"):
                appended_ranges = split_appended_ranges(
                    name, previous_size, size, self._split_bytes
                )
                ranges += [
                    GenerationRange(name, split.start, split.end, generation)
                    for split in appended_ranges
                ]
            elif name.endswith(".gz"):
                ranges.append(
                    GenerationRange(name, 0, size, generation, loaded=previous_size)
                )
            else:
                raise ValueError(
                    f"{name} is {previous_name} unpacked; unpack followed files in another folder"
                )
        return ranges

    def read(self, partition: GenerationRange) -> Iterator[pa.RecordBatch]:
        name, file = self._open(partition)
        with file:
            byte_range, start_offset, end_offset = (
                ByteRange(name, partition.start, partition.end),
                partition.loaded,
                sys.maxsize,
            )
            if name.endswith(".gz") != partition.name.endswith(".gz"):
                byte_range, start_offset, end_offset = (
                    ByteRange(name, 0, file.size()),
                    partition.start,
                    partition.end,
                )
            for batch in read_range(file, byte_range):
                newline_offsets = (
                    batch["byte_offset"].to_numpy()
                    + pc.binary_length(batch["raw_line"]).to_numpy()
                )
                batch = batch.filter(
                    (newline_offsets >= start_offset) & (newline_offsets < end_offset)
                )
                yield batch.set_column(
                    0, "file_name", pa.repeat(partition.generation, len(batch))
                )

    def _names(self) -> list[str]:
        """List file names, uncompressed first and then largest first, as a copy or compressed file may be incomplete."""
        sizes = file_sizes(self._folder)
        return sorted(
            filter(is_followed, sizes),
            key=lambda name: (name.endswith(".gz"), -sizes[name], name),
        )

    def _list(self) -> Offset:
        def snapshot_file(name: str) -> _FileSnapshot | None:
            with suppress(FileNotFoundError), open_file(
                f"{self._folder}/{name}"
            ) as file:
                return self._identify(name, file)

        snapshots: dict[str, _FileSnapshot] = {}
        with ThreadPoolExecutor() as pool:
            for snapshot in filter(None, pool.map(snapshot_file, self._names())):
                selected = snapshots.setdefault(snapshot.generation, snapshot)
                if any(
                    line != selected_line
                    for line, selected_line in zip(
                        snapshot.first_lines, selected.first_lines
                    )
                ):
                    raise ValueError(
                        f"{snapshot.name} and {selected.name} start alike but differ; raise head_lines"
                    )
        return {
            generation: (snapshot.name, snapshot.size)
            for generation, snapshot in sorted(snapshots.items())
        }

    def _identify(self, name: str, file: pa.NativeFile) -> _FileSnapshot | None:
        size, end, lines = file.size(), 0, []
        while len(lines) < self._head_lines:
            if end == size:
                return None
            end = min(2 * end + _HEAD_BYTES, size)
            batches = read_range(file, ByteRange(name, 0, end))
            lines = [
                line for batch in batches for line in batch["raw_line"].to_pylist()
            ]
        digest = hashlib.blake2b(
            b"\n".join(lines[: self._head_lines]), digest_size=8
        ).hexdigest()
        return _FileSnapshot(
            f"{_strip_rotation_suffix(name)}#{digest}", name, size, lines
        )

    def _open(self, partition: GenerationRange) -> tuple[str, pa.NativeFile]:
        """Locate a generation's file and return its current name and an open handle."""

        def candidate_names() -> Iterator[str]:
            yield partition.name
            rotated_names = (
                name
                for name in self._names()
                if _strip_rotation_suffix(name)
                == _strip_rotation_suffix(partition.name)
            )
            yield from (
                name
                for name in rotated_names
                if name.endswith(".gz") or not partition.name.endswith(".gz")
            )

        for name in candidate_names():
            with suppress(FileNotFoundError):
                file = open_file(f"{self._folder}/{name}")
                if (
                    snapshot := self._identify(name, file)
                ) and snapshot.generation == partition.generation:
                    return name, file
                file.close()
        raise FileNotFoundError(
            f"{partition.generation}, once {partition.name}, was removed before it was loaded"
        )


def _strip_rotation_suffix(name: str) -> str:
    return _ROTATION_SUFFIX.sub("", name)
