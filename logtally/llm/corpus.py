"""Table schemas and row keys for a corpus directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

# Each table is stored in the corpus directory as <name>.parquet.
TABLE_SCHEMAS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "toxic": "int"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
}

_MAX_DOC_ID = 2**63 - 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table and cast it to its standard schema."""
    raw_df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    return raw_df.select(
        [col(column).cast(dtype) for column, dtype in TABLE_SCHEMAS[name].items()]
    )


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout whose labels no model trains on; false for a null ``doc_id``."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)


def document_key() -> Column:
    """Build a non-null ``key`` that sorts by ``doc_id``, nulls last, and distinguishes texts that share an id."""
    doc_id = coalesce(col("doc_id").cast("bigint"), lit(_MAX_DOC_ID))
    return struct(doc_id.alias("id"), xxhash64("text").alias("text_hash")).alias("key")


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return each document's ``key`` and full ``row`` as a struct, which avoids column name collisions in joins."""
    return docs.select(document_key(), struct("*").alias("row"))


def uniform_hash(*columns: Column | str) -> Column:
    """Hash columns to a pseudo-random number in the open interval (0, 1), deterministic across runs and retries."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / float(2**52)
