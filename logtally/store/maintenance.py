"""Store maintenance. Each job commits a single new version, so an interrupted job leaves the previous one active."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnotnull,
    isnull,
    sha2,
    split,
    when,
)

from logtally.functions.lines import strip_carriage_return
from logtally.functions.times import DAY
from logtally.ingest.quarantine import QUARANTINE
from logtally.operators.hits import hit_count
from logtally.operators.joins import join_lookup, filter_by_keys
from logtally.operators.layout import CHUNK_ROWS, cut_into_chunks
from logtally.operators.ordering import with_row_number
from logtally.sources.scratch import materialize
from logtally.sources.sizes import measure_size
from logtally.sources.snapshots import Table, TableSet, Update, updating
from logtally.store.tables import (
    HEADERS,
    HITS,
    HEADERS_ACCURATE_KEY,
    URLS,
    Store,
    to_storage_layout,
    cluster_by_time,
    compute_chunk_headers,
    reserve_ids,
    store_from_tables,
)

ID_CHANGES = Table("id_changes", "old_url_id bigint, new_url_id bigint")


def build_compacted_store(store: Store, chunk_rows: int = CHUNK_ROWS) -> Store:
    """Sort a store's rows globally by time and repack them into full chunks, numbered from 0, with new headers."""
    old_hits = store.hits.selectExpr(
        "row_id", "epoch_s", "url_id", "chunk_id AS old_chunk", "pos AS old_pos"
    )
    hits = cut_into_chunks(
        old_hits, ["epoch_s", "old_chunk", "old_pos"], chunk_rows
    ).drop("old_chunk", "old_pos")
    return Store(store.urls, hits, compute_chunk_headers(hits))


def compact(spark: SparkSession, folder: str, chunk_rows: int = CHUNK_ROWS) -> None:
    """Replace the store in a folder with the result of :func:`build_compacted_store`."""
    with updating(spark, folder) as update:
        write_compacted_store(update, chunk_rows)


def write_compacted_store(update: Update, chunk_rows: int = CHUNK_ROWS) -> None:
    """Compact a store within an open update; see :func:`build_compacted_store`."""
    store = build_compacted_store(store_from_tables(update), chunk_rows)
    update.replace(HITS, to_storage_layout(store.hits))
    update.replace(HEADERS, store.headers)
    update.state[HEADERS_ACCURATE_KEY] = True
    update.state.pop("next_chunk_id", None)
    reserve_ids(update, update.read(HEADERS))


def vacuum(spark: SparkSession, folder: str) -> list[str]:
    """Delete the superseded versions and aborted updates that this process wrote to a store's folder.

    Returns other processes' unreferenced folders for the store's owner to delete. All other files are left untouched.
    """
    tables = TableSet(spark, folder)
    tables.reclaim()
    return tables.superseded()


def expire(spark: SparkSession, folder: str, cutoff_s: int) -> None:
    """Delete rows before the epoch second ``cutoff_s``, leaving exactly one accurate header per remaining chunk.

    Fully expired weekly partitions are dropped, and only the one containing the cutoff is rewritten. If there
    is nothing to delete or correct, the store is unchanged. Old files are cleaned up as in :func:`vacuum`.
    """
    cutoff_day = date(1970, 1, 1) + timedelta(days=cutoff_s // DAY)
    with updating(spark, folder, reclaim=True) as update:
        old_headers = store_from_tables(update).headers
        old_weeks = {week for week in update.partitions(HITS) if week <= cutoff_day}
        old_hits = update.read(HITS, old_weeks)
        if not old_hits.filter(col("epoch_s") < cutoff_s).isEmpty():
            update.replace_partitions(
                HITS,
                to_storage_layout(old_hits.filter(col("epoch_s") >= cutoff_s)),
                old_weeks,
            )

        headers = materialize(compute_chunk_headers(update.read(HITS)))
        header_diff = (
            headers.unionByName(old_headers)
            .groupBy(*headers.columns)
            .count()
            .filter("count != 2")
        )
        if not header_diff.isEmpty():
            update.replace(HEADERS, headers)
            update.state[HEADERS_ACCURATE_KEY] = True


def expiry_report(before: Store, after: Store) -> DataFrame:
    """Report whether each chunk was ``kept``, ``trimmed`` or ``dropped``, with its row counts and current header."""
    counts_before = before.hits.groupBy("chunk_id").agg(count("*").alias("rows_before"))
    counts_after = after.hits.groupBy("chunk_id").agg(count("*").alias("rows_left"))
    chunks = (
        counts_before.join(before.headers.select("chunk_id"), "chunk_id", "full")
        .join(counts_after.join(after.headers, "chunk_id", "left"), "chunk_id", "left")
        .fillna(0, ["rows_before", "rows_left"])
        .withColumn("rows_deleted", col("rows_before") - col("rows_left"))
    )
    outcome = (
        when(col("rows_left") == 0, "dropped")
        .when(col("rows_deleted") > 0, "trimmed")
        .otherwise("kept")
    )
    return chunks.select(
        "chunk_id",
        outcome.alias("outcome"),
        "rows_deleted",
        "rows_left",
        "min_time",
        "max_time",
    )


def erase(spark: SparkSession, folder: str, urls: DataFrame) -> list[str]:
    """Atomically delete the given ``url`` values from the dictionary, along with all hits that reference them.

    Quarantined lines are also deleted if any tab-separated field matches one of the non-empty URLs.
    Only affected weekly partitions are rewritten. Affected chunks get a recomputed header, or none if they
    become empty. Erased IDs are never reused.

    Old files are cleaned up as in :func:`vacuum`. Returns the remaining unreferenced folders, which may still
    contain erased data: erasure is complete only once this list is empty or its folders have been deleted.
    """
    with updating(spark, folder) as update:
        store = store_from_tables(update)
        target_urls = materialize(urls.select("url").dropna().distinct())
        _erase_ids(
            update,
            store,
            materialize(filter_by_keys(store.urls, target_urls).select("url_id")),
        )
        if update.has(QUARANTINE):
            _erase_quarantined_lines(update, target_urls)
    return vacuum(spark, folder)


def _erase_ids(update: Update, store: Store, target_ids: DataFrame) -> None:
    if not measure_size(target_ids).rows:
        return
    update.replace(URLS, join_lookup(store.urls, target_ids, ["url_id"], "left_anti"))
    deleted_hits = join_lookup(store.hits, target_ids, ["url_id"], "left_semi").select(
        "chunk_id", "hit_week"
    )
    affected_chunks = materialize(deleted_hits.distinct())
    weeks = HITS.partitions_of(affected_chunks)
    chunk_ids = affected_chunks.select("chunk_id")
    remaining_hits = join_lookup(
        update.read(HITS, weeks), target_ids, ["url_id"], "left_anti"
    )
    update.replace_partitions(
        HITS, to_storage_layout(cluster_by_time(remaining_hits)), weeks
    )
    new_headers = compute_chunk_headers(update.read(HITS)).join(
        chunk_ids, "chunk_id", "left_semi"
    )
    update.replace(
        HEADERS,
        store.headers.join(chunk_ids, "chunk_id", "left_anti").unionByName(new_headers),
    )


def _erase_quarantined_lines(update: Update, target_urls: DataFrame) -> None:
    lines = update.read(QUARANTINE).withColumn("digest", sha2("raw_line", 256))
    fields = split(strip_carriage_return(col("raw_line")).cast("string"), "\t")
    line_fields = lines.select("digest", explode(fields).alias("url")).filter(
        "url != ''"
    )
    digests = materialize(
        join_lookup(line_fields, target_urls, ["url"], "left_semi")
        .select("digest")
        .distinct()
    )
    if measure_size(digests).rows:
        update.replace(QUARANTINE, join_lookup(lines, digests, ["digest"], "left_anti"))


def build_erasure_report(before: Store, after: Store) -> DataFrame:
    """Report ``is_erased``, the current ``url``, ``hits_before`` and ``hits_left`` for each URL ID."""
    counts_before = before.hits.groupBy("url_id").agg(count("*").alias("hits_before"))
    counts_after = after.hits.groupBy("url_id").agg(count("*").alias("hits_left"))
    ids = counts_before.join(
        before.urls.selectExpr("url_id", "true AS was_listed"), "url_id", "full"
    )
    report = (
        ids.join(after.urls, "url_id", "left")
        .join(counts_after, "url_id", "left")
        .fillna(0)
    )
    is_erased = isnotnull("was_listed") & isnull("url")
    return report.select(
        "url_id", is_erased.alias("is_erased"), "url", "hits_before", "hits_left"
    )


def build_dense_id_mapping(store: Store) -> DataFrame:
    """Map each ``old_url_id`` referenced by a hit to a consecutive ``new_url_id`` from 0, preserving order."""
    return with_row_number(
        store.hits.selectExpr("url_id AS old_url_id").distinct(),
        ["old_url_id"],
        "new_url_id",
    )


def remap_url_ids(store: Store, id_mapping: DataFrame) -> Store:
    """Apply an ID mapping to a store. Unmapped entries are dropped; orphaned IDs remain absent from the dictionary."""
    lookup = id_mapping.selectExpr("old_url_id", "new_url_id AS url_id")
    urls, hits = (
        df.withColumnRenamed("url_id", "old_url_id") for df in (store.urls, store.hits)
    )
    return Store(
        urls.join(lookup, "old_url_id").select("url_id", "url"),
        join_lookup(hits, lookup, ["old_url_id"]).drop("old_url_id"),
        store.headers,
    )


def compact_dictionary(spark: SparkSession, folder: str) -> None:
    """Renumber a store's URL IDs with :func:`build_dense_id_mapping` and save the mapping to :data:`ID_CHANGES`."""
    with updating(spark, folder) as update:
        old_store = store_from_tables(update)
        id_mapping = build_dense_id_mapping(old_store)
        new_store = remap_url_ids(old_store, id_mapping)
        update.replace(ID_CHANGES, id_mapping)
        update.replace(URLS, new_store.urls)
        update.replace(HITS, to_storage_layout(cluster_by_time(new_store.hits)))
        update.state["next_url_id"] = id_mapping.count()


def build_id_remap_report(id_mapping: DataFrame, after: Store) -> DataFrame:
    """Report each old and new ID pair with the new ID's ``url`` and ``hits`` in the renumbered store."""
    hit_counts = (
        after.hits.groupBy("url_id").agg(hit_count()).join(after.urls, "url_id", "left")
    )
    report = id_mapping.join(
        hit_counts.withColumnRenamed("url_id", "new_url_id"), "new_url_id"
    )
    return report.select("old_url_id", "new_url_id", "url", "hits")
