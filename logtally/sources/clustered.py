"""Store a typed log as time-clustered Parquet files, so time range queries can skip most files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from logtally.operators.hits import select_hits
from logtally.operators.layout import CHUNK_ROWS
from logtally.sources.snapshots import Table, TableSet, updating

CLUSTERED_LOG = Table("log", "seq bigint, ts timestamp_ntz, url string")
FILE_SPANS = Table(
    "file_spans",
    "file_path string, n_rows bigint, min_ts timestamp_ntz, max_ts timestamp_ntz",
)


def write_clustered(
    log: DataFrame, folder: str, file_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Overwrite the log in ``folder`` with sorted files of at most ``file_rows`` hits; return per-file statistics.

    The statistics are each file's row count and time range. Range partitioning uses ``seq`` as well as
    time to avoid skew, so even a single very busy second is split across tasks.
    """
    sorted_hits = (
        select_hits(log)
        .select("seq", "ts", "url")
        .repartitionByRange("ts", "seq")
        .sortWithinPartitions("ts", "seq")
    )
    with updating(log.sparkSession, folder, reclaim=True) as update:
        update.replace(CLUSTERED_LOG, sorted_hits, maxRecordsPerFile=file_rows)
        file_stats = (
            update.read(CLUSTERED_LOG)
            .groupBy(col("_metadata.file_path").alias("file_path"))
            .agg(
                count("*").alias("n_rows"),
                F.min("ts").alias("min_ts"),
                F.max("ts").alias("max_ts"),
            )
        )
        update.replace(FILE_SPANS, file_stats)
    return update.read(FILE_SPANS)


def read_clustered(spark: SparkSession, folder: str) -> DataFrame:
    """Read the log most recently written by :func:`write_clustered`."""
    return TableSet(spark, folder).read(CLUSTERED_LOG)
