"""Scratch storage for intermediate data that survives executor loss.

All data is stored in the shared folder set by ``spark.checkpoint.dir``. It is deleted when the
enclosing :func:`scratch_scope` ends, or on application exit if there is no scope.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from logtally.sources.files import resolve_hadoop_path, make_folder, remove_own
from logtally.sources.sizes import store_and_measure
from logtally.sources.tables import write_table

_cleanup: ContextVar[ExitStack | None] = ContextVar("scratch_cleanup", default=None)


def _application_folder(spark: SparkSession) -> str:
    """Return this application's subfolder of the shared checkpoint folder, configuring it if needed."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        shared_folder = spark.conf.get("spark.checkpoint.dir", None)
        if shared_folder is None and not re.fullmatch(
            r"local(\[.*\])?", context.master
        ):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        context.setCheckpointDir(shared_folder or tempfile.mkdtemp(prefix="logtally-"))
    return context.getCheckpointDir()


def _register_cleanup(spark: SparkSession, scratch_folder: str) -> None:
    cleanup_stack = _cleanup.get()
    if cleanup_stack is None:
        filesystem, hadoop_path = resolve_hadoop_path(spark, scratch_folder)
        filesystem.deleteOnExit(hadoop_path)
    else:
        cleanup_stack.callback(remove_own, spark, scratch_folder)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch data created inside the block on exit. Intended for jobs that write out all their results."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_cleanup.reset, _cleanup.set(cleanup_stack))
        yield


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint, preserving its partitions and their row order.

    The result's size is cached, so measuring it does not trigger another job.
    """
    _application_folder(df.sparkSession)
    checkpointed = store_and_measure(df, lambda observed: observed.checkpoint())
    checkpoint_file = (
        checkpointed._jdf.queryExecution().analyzed().rdd().getCheckpointFile()
    )
    _register_cleanup(df.sparkSession, checkpoint_file.get())
    return checkpointed


def materialize_columns(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet, for wide tables where several downstream steps benefit from column pruning."""
    return write_table(
        df,
        f"{create_scratch_folder(df.sparkSession, 'table')}/rows",
        compression=compression,
    )


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty scratch folder on the shared file system and return its path."""
    folder = f"{_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    make_folder(spark, folder)
    _register_cleanup(spark, folder)
    return folder
