"""Versioned sets of Parquet tables with atomic multi-table commits.

Jobs that update several tables, or that need exactly-once semantics, write their output to new
folders and then commit one small manifest that lists the active folders::

    <folder>/<table>/version=7_<attempt>/[<partition>=<value>/]part-*.parquet
    <folder>/manifests/7.json

Readers use the latest manifest, so they never see a partial update. A failed run commits nothing
and cleans up its output. :meth:`TableSet.reclaim` deletes unreferenced folders written by this
process. Nothing else is ever modified or deleted: :meth:`TableSet.superseded` lists the
unreferenced folders left by other processes, so that the table set's owner can delete them.
If two writers race to commit the same version, the later one fails, provided that renames are atomic.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Collection, Iterator
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from logtally.sources.files import (
    create_text_atomically,
    exists,
    qualify_path,
    list_names,
    read_text,
    remove_own,
)
from logtally.sources.scratch import scratch_scope
from logtally.sources.tables import PARQUET_OPTIONS

# Maps a table set's qualified path to the (table, version folder) pairs this process has written and not yet deleted.
_own_folders: defaultdict[str, set[tuple[str, str]]] = defaultdict(set)


@dataclass(frozen=True)
class Table:
    """A table definition: name, DDL schema, optional date partition column and optional point-lookup column."""

    name: str
    columns: str
    partition_by: str | None = None
    looked_up_by: str | None = None

    @cached_property
    def schema(self) -> StructType:
        """The columns as a Spark schema."""
        return StructType.fromDDL(self.columns)

    def lookup_options(self) -> dict[str, bool]:
        """Return writer options that enable Bloom filters, so point lookups can skip non-matching row groups."""
        suffixes = (
            ["adaptive.enabled", f"enabled#{self.looked_up_by}"]
            if self.looked_up_by
            else []
        )
        return {f"parquet.bloom.filter.{suffix}": True for suffix in suffixes}

    def partition_folders(self, dates: Collection[date]) -> tuple[str, ...]:
        """Return the path suffixes of the given partitions."""
        return tuple(f"/{self.partition_by}={value.isoformat()}" for value in dates)

    def partitions_of(self, df: DataFrame) -> set[date]:
        """Collect the distinct partition values in ``df``; the result is bounded by the number of calendar days."""
        return {row[0] for row in df.select(self.partition_by).distinct().collect()}

    def rebalanced(self, df: DataFrame) -> DataFrame:
        """Rebalance before a write to avoid small files; Spark splits skewed partitions across tasks."""
        return (
            df.hint("rebalance", self.partition_by)
            if self.partition_by
            else df.hint("rebalance")
        )


def _parse_version(part: str) -> int:
    return int(part.removeprefix("version=").partition("_")[0])


def _latest_version(spark: SparkSession, folder: str) -> int:
    """Find the latest version by exponential search, to avoid listing the many manifests a stream produces.

    This relies on versions being consecutive from 1.
    """

    def is_missing(version: int) -> bool:
        return not exists(spark, f"{folder}/manifests/{version}.json")

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return (
        bisect_left(range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing)
        - 1
    )


class TableSet:
    """The latest committed snapshot of the tables in a folder. A table that was never written reads as empty.

    ``state`` holds a few JSON values that are committed atomically with the tables, such as the
    ID of the last processed micro-batch.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.version = _latest_version(spark, folder)
        manifest = (
            json.loads(read_text(spark, f"{folder}/manifests/{self.version}.json"))
            if self.version
            else {}
        )
        self.state: dict[str, Any] = manifest.get("state", {})
        self._parts: dict[str, list[str]] = manifest.get("tables", {})

    def read(
        self, table: Table, partitions: Collection[date] | None = None
    ) -> DataFrame:
        """Read a table, optionally restricted to the given partitions."""
        parts = self._parts_of(table)
        if partitions is not None:
            suffixes = table.partition_folders(partitions)
            parts = [part for part in parts if part.endswith(suffixes)]
        return self._load(table, parts)

    def runs(self, table: Table) -> list[str]:
        """Return the names of an unpartitioned table's active runs (one per write), oldest first."""
        return list(self._parts_of(table))

    def read_runs(self, table: Table, runs: list[str]) -> DataFrame:
        """Read the given :meth:`runs` of a table."""
        return self._load(table, runs)

    def has(self, table: Table) -> bool:
        """Return whether this snapshot references any data folders for the table."""
        return bool(self._parts_of(table))

    def partitions(self, table: Table) -> set[date]:
        """Return the table's non-empty partitions."""
        return {
            date.fromisoformat(part.rpartition("=")[2])
            for part in self._parts_of(table)
        }

    def superseded(self) -> list[str]:
        """List folders not referenced by this or any later version. They can be deleted once no job reads them."""
        unreferenced = []
        for name in list_names(self.spark, self.folder):
            active_parts, root = set(self._parts.get(name, [])), f"{self.folder}/{name}"
            for version in list_names(self.spark, root):
                if (
                    version.startswith("version=")
                    and _parse_version(version) <= self.version
                ):
                    partitions = [
                        child
                        for child in list_names(self.spark, f"{root}/{version}")
                        if "=" in child
                    ]
                    parts = [f"{version}/{partition}" for partition in partitions] or [
                        version
                    ]
                    unreferenced += [
                        f"{root}/{part}" for part in parts if part not in active_parts
                    ]
        return unreferenced

    def reclaim(self) -> None:
        """Delete the :meth:`superseded` folders written by this process, including any temporary files in them.

        This invalidates DataFrames that read earlier versions.
        """
        owned_folders = self._written_here()
        for name, version_dir in [
            entry
            for entry in list(owned_folders)
            if _parse_version(entry[1]) <= self.version
        ]:
            path = f"{self.folder}/{name}/{version_dir}"
            in_use = {
                part.partition("/")[2]
                for part in self._parts.get(name, [])
                if part.startswith(version_dir)
            }
            if not in_use:
                remove_own(self.spark, path)
                owned_folders.discard((name, version_dir))
            elif in_use != {""}:
                for partition in set(list_names(self.spark, path)) - in_use:
                    if "=" in partition:
                        remove_own(self.spark, f"{path}/{partition}")

    def _written_here(self) -> set[tuple[str, str]]:
        return _own_folders[qualify_path(self.spark, self.folder).rstrip("/")]

    def _parts_of(self, table: Table) -> list[str]:
        return self._parts.get(table.name, [])

    def _load(self, table: Table, parts: list[str]) -> DataFrame:
        if not parts:
            null_exprs = (
                f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
                for field in table.schema
            )
            return self.spark.range(0).selectExpr(*null_exprs).limit(0)
        root = f"{self.folder}/{table.name}"
        reader = self.spark.read.schema(table.schema).option("basePath", root)
        return reader.parquet(*(f"{root}/{part}" for part in parts)).select(
            *table.schema.names
        )


class Update(TableSet):
    """An open transaction that writes the next version of a :class:`TableSet`; created by :func:`updating`.

    Each table can be written once. Writes run in background threads, so small tables do not block
    large ones. Reading a table waits for its pending write and includes the result.
    """

    def __init__(
        self, spark: SparkSession, folder: str, executor: ThreadPoolExecutor
    ) -> None:
        super().__init__(spark, folder)
        self.version += 1
        self._own_folder = f"version={self.version}_{uuid.uuid4().hex[:12]}"
        self._background = executor
        self._writes: dict[str, Future[list[str]]] = {}
        self._published_state = dict(self.state)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to a table."""
        self._write(table, df, keep=self._parts_of(table))

    def replace(self, table: Table, df: DataFrame, **options: Any) -> None:
        """Overwrite a whole table; ``options`` are passed to the Parquet writer."""
        self._write(table, df, keep=[], **options)

    def replace_partitions(
        self, table: Table, df: DataFrame, partitions: Collection[date]
    ) -> None:
        """Overwrite the given partitions, leaving the files of all other partitions untouched."""
        suffixes = table.partition_folders(partitions)
        self._write(
            table,
            df,
            keep=[
                part for part in self._parts_of(table) if not part.endswith(suffixes)
            ],
        )

    def replace_runs(
        self, table: Table, df: DataFrame, runs: Collection[str], **options: Any
    ) -> str:
        """Replace the given :meth:`runs` of a table with ``df`` and return the name of the new run."""
        self._write(
            table,
            df,
            keep=[run for run in self._parts_of(table) if run not in runs],
            **options,
        )
        return self._own_folder

    def consolidate(self, table: Table, after_version: int) -> None:
        """Compact the data added after ``after_version`` into fewer, larger files."""
        older_parts = [
            part
            for part in self._parts_of(table)
            if _parse_version(part) <= after_version
        ]
        self._write(
            table,
            table.rebalanced(self._added_after(table, after_version)),
            keep=older_parts,
        )

    def written(self, table: Table) -> DataFrame:
        """Read back the rows this update wrote to a table, to avoid recomputing them."""
        return self._added_after(table, self.version - 1)

    def clear(self) -> None:
        """Start this version with empty tables and reset the state."""
        self._parts = {name: [] for name in self._parts}
        self.state = {"cleared_in": self.version}

    def publish(self) -> None:
        """Wait for all writes and commit this version. Does nothing if there are no changes."""
        if self._writes or self.state != self._published_state:
            tables = self._parts | {
                name: future.result() for name, future in self._writes.items()
            }
            manifest = json.dumps({"state": self.state, "tables": tables})
            create_text_atomically(
                self.spark, f"{self.folder}/manifests", f"{self.version}.json", manifest
            )

    def discard(self) -> None:
        """Roll back by deleting the folders this update wrote, unless its version has been committed."""
        wait(self._writes.values())
        if not exists(self.spark, f"{self.folder}/manifests/{self.version}.json"):
            for name in self._writes:
                remove_own(self.spark, f"{self.folder}/{name}/{self._own_folder}")

    def _parts_of(self, table: Table) -> list[str]:
        return (
            self._writes[table.name].result()
            if table.name in self._writes
            else super()._parts_of(table)
        )

    def _added_after(self, table: Table, version: int) -> DataFrame:
        return self._load(
            table,
            [part for part in self._parts_of(table) if _parse_version(part) > version],
        )

    def _write(
        self, table: Table, df: DataFrame, keep: list[str], **options: Any
    ) -> None:
        if table.name in self._writes:
            raise ValueError(f"table {table.name!r} was already written in this update")
        output_path = f"{self.folder}/{table.name}/{self._own_folder}"
        writer = df.to(table.schema).write.options(
            **PARQUET_OPTIONS | table.lookup_options() | options
        )
        self._written_here().add((table.name, self._own_folder))

        def write() -> list[str]:
            writer.parquet(output_path, partitionBy=table.partition_by)
            if table.partition_by is None:
                return [*keep, self._own_folder]
            return [
                *keep,
                *(
                    f"{self._own_folder}/{name}"
                    for name in list_names(self.spark, output_path)
                ),
            ]

        self._writes[table.name] = self._background.submit(
            inheritable_thread_target(self.spark)(write)
        )


@contextmanager
def drafting(spark: SparkSession, folder: str) -> Iterator[Update]:
    """Open an update that must be committed explicitly. On exit, wait for its writes and clean up scratch data."""
    with scratch_scope(), ThreadPoolExecutor() as executor:
        yield Update(spark, folder, executor)


@contextmanager
def updating(
    spark: SparkSession, folder: str, reclaim: bool = False
) -> Iterator[Update]:
    """Commit the block's writes atomically, or roll back on failure. With ``reclaim``, free space after the commit."""
    with drafting(spark, folder) as update:
        try:
            yield update
            update.publish()
        except BaseException:
            update.discard()
            raise
    if reclaim:
        TableSet(spark, folder).reclaim()
