"""Metadata operations on any Hadoop-compatible file system, using Spark's Hadoop configuration."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, resolved against Spark's default file system and working directory."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def _sorted_paths(spark: SparkSession, statuses: JavaObject) -> list[str]:
    """Return the sorted paths of a listing, fetched from the JVM in a single call regardless of its size."""
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined = getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    return sorted(filter(None, joined.split("\0")))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List a folder's sorted entry names, excluding those Spark treats as hidden. Empty if the folder is missing."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    names = (
        path.rpartition("/")[2]
        for path in _sorted_paths(spark, filesystem.listStatus(hadoop_path))
    )
    return [name for name in names if not name.startswith(("_", "."))]


def list_files(spark: SparkSession, pattern: str) -> list[str]:
    """List all paths in a folder or in the matches of a glob pattern, including hidden ones."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, pattern)
    if not filesystem.exists(hadoop_path):
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            filesystem.globStatus(hadoop_path)
        )
    return (
        []
        if hadoop_path is None
        else _sorted_paths(spark, filesystem.listStatus(hadoop_path))
    )


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder if it does not exist."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, folder)
    filesystem.mkdirs(hadoop_path)


def remove_own(spark: SparkSession, own_folder: str) -> None:
    """Recursively delete a folder. Only for folders that the caller has just created under a random name."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, own_folder)
    filesystem.delete(hadoop_path, True)


def commit_file(spark: SparkSession, temp_path: str, path: str) -> None:
    """Rename a fully written temporary file to its final path. Fails if the target already exists."""
    filesystem, target = resolve_hadoop_path(spark, path)
    if filesystem.exists(target) or not filesystem.rename(
        resolve_hadoop_path(spark, temp_path)[1], target
    ):
        raise FileExistsError(f"{path} exists already")


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_first_bytes(spark: SparkSession, path: str, n_bytes: int) -> bytes:
    """Read the first ``n_bytes`` of a file, decompressing it if its name ends in ``.gz``."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        if path.endswith(".gz"):
            stream = getattr(spark._jvm, "java.util.zip.GZIPInputStream")(stream)
        return bytes(stream.readNBytes(n_bytes))
    finally:
        stream.close()


def create_text_atomically(
    spark: SparkSession, folder: str, name: str, text: str
) -> None:
    """Create a small text file atomically, so readers never see a partial write. Fails if it already exists."""
    temp_path = f"{folder}/_{uuid.uuid4().hex}"
    filesystem, hadoop_path = resolve_hadoop_path(spark, temp_path)
    stream = filesystem.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    commit_file(spark, temp_path, f"{folder}/{name}")
