"""Table definitions and on-disk layout of a store.

Chunks are logical: rows carry their ``chunk_id`` and are stored in time order in normally sized
Parquet files, partitioned by week. Queries prune by partition and by Parquet statistics, which are
always consistent with the rows, so an incorrect chunk header never changes a query result.
"""

from __future__ import annotations

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from logtally.functions.times import week_of
from logtally.sources.snapshots import Table, TableSet, Update, updating
from logtally.sources.tables import read_table

URLS = Table("urls", "url_id bigint, url string", looked_up_by="url")
HITS = Table(
    "hits",
    "row_id bigint, chunk_id bigint, pos bigint, epoch_s bigint, url_id bigint, hit_week date",
    partition_by="hit_week",
)
HEADERS = Table("headers", "chunk_id bigint, min_time bigint, max_time bigint")

# State key indicating whether the store's headers were computed from its rows.
HEADERS_ACCURATE_KEY = "true_headers"

_ID_COLUMNS = ("url_id", "chunk_id", "row_id")


class Store(NamedTuple):
    """The three tables of a store. ``pos`` orders the hits within a chunk; both header time bounds are inclusive."""

    urls: DataFrame
    hits: DataFrame
    headers: DataFrame


def open_store(spark: SparkSession, folder: str) -> Store:
    """Open the store's current snapshot. Its DataFrames stay valid across updates until old files are cleaned up."""
    return store_from_tables(TableSet(spark, folder))


def store_from_tables(tables: TableSet) -> Store:
    """Read a store from a table set. Raises ``FileNotFoundError`` if the table set contains no store."""
    if not (tables.has(HEADERS) or tables.has(URLS)):
        raise FileNotFoundError(f"there is no store in {tables.folder}")
    return Store(tables.read(URLS), tables.read(HITS), tables.read(HEADERS))


def read_all_store_files(spark: SparkSession, folder: str) -> Store:
    """Read all of a store's data files, including stale ones. This equals the store once those are removed."""
    reader = spark.read.option("recursiveFileLookup", True)
    return Store(
        *(
            reader.schema(table.schema).parquet(f"{folder}/{table.name}")
            for table in (URLS, HITS, HEADERS)
        )
    )


def import_store(spark: SparkSession, data_dir: str) -> Store:
    """Load a store exported as three plain tables, in which ``row_id`` orders the rows within a chunk."""
    return Store(
        read_table(spark, data_dir, "store_urls"),
        read_table(spark, data_dir, "store_hits").withColumn("pos", col("row_id")),
        read_table(spark, data_dir, "store_chunks"),
    )


def save_store(store: Store, folder: str, is_compacted: bool = False) -> None:
    """Atomically write a store, without repairing inconsistencies, so that it can be extended and maintained.

    Set ``is_compacted`` if the store is already in time order and its headers are accurate.
    """
    with updating(store.hits.sparkSession, folder) as update:
        update.clear()
        update.replace(URLS, store.urls)
        update.replace(
            HITS,
            to_storage_layout(
                store.hits if is_compacted else cluster_by_time(store.hits)
            ),
        )
        update.replace(HEADERS, store.headers)
        update.state[HEADERS_ACCURATE_KEY] = is_compacted
        reserve_ids(update, *store)


def save_dictionary(store: Store, folder: str) -> None:
    """Write only a store's dictionary. IDs referenced by hits stay reserved even if missing from the dictionary."""
    with updating(store.urls.sparkSession, folder) as update:
        update.clear()
        update.replace(URLS, store.urls)
        reserve_ids(update, store.urls, store.hits.select("url_id"))


def cluster_by_time(hits: DataFrame) -> DataFrame:
    """Range-partition hits so that each partition covers a contiguous time range."""
    return hits.repartitionByRange("epoch_s", "row_id")


def to_storage_layout(clustered_hits: DataFrame) -> DataFrame:
    """Add the partition column to time-clustered hits and sort them in the storage order of :data:`HITS`."""
    hits_with_week = clustered_hits.withColumn("hit_week", week_of("epoch_s"))
    return hits_with_week.sortWithinPartitions("hit_week", "epoch_s", "chunk_id", "pos")


def compute_chunk_headers(hits: DataFrame) -> DataFrame:
    """Compute the header (min and max time) of each non-empty chunk from its rows."""
    return hits.groupBy("chunk_id").agg(
        F.min("epoch_s").alias("min_time"), F.max("epoch_s").alias("max_time")
    )


def get_next_id(tables: TableSet, column: str) -> int:
    """Return the store's next unused ``url_id``, ``chunk_id`` or ``row_id``."""
    return tables.state.get(f"next_{column}", 0)


def reserve_ids(update: Update, *written_dfs: DataFrame) -> None:
    """Advance the ID counters past newly written rows, so appends need not scan the store for unused IDs."""
    rows = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), written_dfs)
    id_columns = [name for name in _ID_COLUMNS if name in rows.columns]
    for column, max_id in zip(id_columns, rows.agg(*map(F.max, id_columns)).first()):
        if max_id is not None:
            key = f"next_{column}"
            update.state[key] = max(max_id + 1, update.state.get(key, max_id + 1))
