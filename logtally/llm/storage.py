"""Output folders for files written directly by Spark tasks."""

from __future__ import annotations

from pyspark.sql import SparkSession

from logtally.sources.files import qualify_path, list_names, make_folder


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder and return its qualified path for tasks. Raise ``FileExistsError`` if it is not empty."""
    if list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    make_folder(spark, folder)
    return qualify_path(spark, folder)
