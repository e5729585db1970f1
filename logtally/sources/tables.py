"""Plain Parquet tables, always read with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Schemas of the tables in a data directory; each table is stored as <name>.parquet.
SCHEMAS = {
    "search_log": "seq bigint, ts timestamp_ntz, url string",
    "log_lines": "line_id bigint, file_name string, raw_line binary",
    "api_requests": "request_id bigint, received_at timestamp_ntz, request_path string",
    "report_ranges": "range_id bigint, lo_s bigint, hi_s bigint, top_n int",
    "store_hits": "row_id bigint, chunk_id bigint, epoch_s bigint, url_id bigint",
    "store_urls": "url_id bigint, url string",
    "store_chunks": "chunk_id bigint, min_time bigint, max_time bigint",
    "gateway_log": "seq bigint, ts timestamp_ntz, url string",
    "url_reviews": "review_id bigint, url string, reviewed_at timestamp_ntz, is_scripted boolean",
}

# Logs compress so well that a default 128 MB row group would hold tens of millions of rows.
# A row group is the smallest unit that a scan can assign to a task or skip using min/max time statistics.
PARQUET_OPTIONS = {"parquet.block.row.count.limit": 250_000}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from a data directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def write_table(
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path already exists."""
    df.write.options(**PARQUET_OPTIONS).parquet(
        path, partitionBy=partition_by, compression=compression
    )
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored_df.select(*df.columns) if partition_by else stored_df


def write_json(df: DataFrame, path: str) -> DataFrame:
    """Write a new folder of JSON Lines files and read it back. Fails if the path already exists."""
    df.write.json(path)
    return df.sparkSession.read.schema(df.schema).json(path, mode="FAILFAST")
