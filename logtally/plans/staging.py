"""Stage the tables in a data directory as input files and stores for the ingestion jobs."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from logtally.sources.files import exists, commit_file
from logtally.sources.log_files import stored_name
from logtally.sources.scratch import create_scratch_folder
from logtally.sources.tables import read_table
from logtally.sources.text import write_lines
from logtally.store.tables import import_store, save_store


def unpack_log_files(spark: SparkSession, data_dir: str) -> str:
    """Recreate the original text files from the ``log_lines`` table and return their directory."""
    log_dir = create_scratch_folder(spark, "log-files")
    write_lines(read_table(spark, data_dir, "log_lines"), log_dir)
    return log_dir


def deliver_log_files(
    spark: SparkSession, data_dir: str, landing_dir: str, num_batches: int
) -> Iterator[int]:
    """Move the archived log files to ``landing_dir`` in batches, in their original order, yielding each batch index."""
    staging_dir = unpack_log_files(spark, data_dir)
    files_df = (
        read_table(spark, data_dir, "log_lines")
        .groupBy("file_name")
        .agg(F.min("line_id").alias("first_line"))
    )
    files_df = files_df.withColumn("file_name", stored_name(col("file_name")))
    files = sorted(
        files_df.collect(), key=lambda file: file.first_line
    )  # Collects only one row per file
    for batch_index in range(num_batches):
        for file in files[
            len(files)
            * batch_index
            // num_batches : len(files)
            * (batch_index + 1)
            // num_batches
        ]:
            commit_file(
                spark,
                f"{staging_dir}/{file.file_name}",
                f"{landing_dir}/{file.file_name}",
            )
        yield batch_index


def copy_store(spark: SparkSession, data_dir: str, output_dir: str | None) -> str:
    """Write a working copy of the exported store and return its directory."""
    store_dir = output_path(spark, output_dir, "store")
    save_store(import_store(spark, data_dir), store_dir)
    return store_dir


def output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path for ``name`` under ``output_dir``, raising ``FileExistsError`` if it already exists.

    Without ``output_dir``, use a scratch directory that is deleted when the application exits.
    """
    path = f"{output_dir or create_scratch_folder(spark, 'output')}/{name}"
    if exists(spark, path):
        raise FileExistsError(f"{path} exists already")
    return path
