"""Jobs that build, query and maintain the dictionary-encoded store."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from logtally.functions.periods import parse_period
from logtally.functions.requests import KINDS, parse_requests
from logtally.ingest.quarantine import read_log
from logtally.operators.dictionary import decode
from logtally.operators.hits import hit_count
from logtally.operators.joins import join_lookup
from logtally.plans.periods import LIST_SIZES, PERIODS
from logtally.plans.shared_sql import HITS, LINES, REQUESTS
from logtally.plans.staging import copy_store, output_path, unpack_log_files
from logtally.reports.traffic import daily_totals
from logtally.sources.files import create_text_atomically
from logtally.sources.snapshots import drafting
from logtally.sources.tables import read_table
from logtally.sources.text import export_log
from logtally.store.audit import audit
from logtally.store.build import append, ingest, merge_urls
from logtally.store.maintenance import (
    compact,
    compact_dictionary,
    write_compacted_store,
    build_compacted_store,
    build_dense_id_mapping,
    erase,
    build_erasure_report,
    expire,
    expiry_report,
    remap_url_ids,
    build_id_remap_report,
    vacuum,
)
from logtally.store.queries import (
    count_ranges,
    decode_log,
    popular_ranges,
    with_chunk_headers,
)
from logtally.store.reader import StoreReader
from logtally.store.tables import (
    read_all_store_files,
    import_store,
    open_store,
    save_dictionary,
    save_store,
)
from logtally.store.usage import compute_read_cost, count_requests_per_chunk

RETENTION_CUTOFF = "2024-11-15"
REQUESTED_SIZES = {**LIST_SIZES, "2024-12 10": 100}

_URL_IDS = "(SELECT url_id FROM store_urls UNION SELECT url_id FROM store_hits)"
_NEXT_URL_ID = f"(SELECT coalesce(max(url_id) + 1, 0) FROM {_URL_IDS})"
_CHUNK_IDS = "(SELECT chunk_id FROM store_chunks UNION SELECT chunk_id FROM store_hits)"


def ingest_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the raw log files into a new store and return its rows with their decoded URL and chunk header."""
    store_dir = output_path(spark, output_dir, "store")
    ingest(spark, unpack_log_files(spark, data_dir), store_dir)
    store = open_store(spark, store_dir)
    decoded_df = with_chunk_headers(decode(store.hits, store.urls), store)
    return decoded_df.select(
        "chunk_id", "pos", "epoch_s", "url_id", "url", "min_time", "max_time"
    )


INGEST_LOG_SQL = f"""
WITH {LINES},
source AS (SELECT *, row_number() OVER (ORDER BY file_name, line_id) AS source_no FROM kept),
entry AS (SELECT url, row_number() OVER (ORDER BY min(source_no)) - 1 AS url_id FROM source GROUP BY url),
sorted AS (SELECT *, row_number() OVER (ORDER BY epoch_s, source_no) - 1 AS place FROM source)
SELECT place // 250001 AS chunk_id, place % 250001 AS pos, epoch_s, url_id, url,
       min(epoch_s) OVER chunk AS min_time, max(epoch_s) OVER chunk AS max_time
FROM sorted JOIN entry USING (url) WINDOW chunk AS (PARTITION BY place // 250001)
"""


def _open_sorted_copy(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> StoreReader:
    store_dir = output_path(spark, output_dir, "store")
    save_store(
        build_compacted_store(import_store(spark, data_dir)),
        store_dir,
        is_compacted=True,
    )
    return StoreReader(spark, store_dir)


def store_answer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a time-sorted store, run individual ``count`` and ``popular`` queries on it, and union the results."""
    reader = _open_sorted_copy(spark, data_dir, output_dir)
    result_dfs = (
        reader.answer(kind, prefix, size).withColumns(
            {"kind": lit(kind), "prefix": lit(prefix)}
        )
        for prefix, size in REQUESTED_SIZES.items()
        for kind in KINDS
    )
    union_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), result_dfs
    ).fillna({"rank_no": 0})
    return union_df.select("kind", "prefix", "rank_no", "url", "hits", "distinct_urls")


STORE_ANSWER_SQL = f"""
WITH {PERIODS},
counted AS (
    SELECT prefix, coalesce(size, 100) AS size, url_id, coalesce(url, 'ERROR') AS url, count(*) AS hits
    FROM period LEFT JOIN store_hits ON epoch_s >= epoch(lo) AND epoch_s < epoch(hi)
    LEFT JOIN store_urls USING (url_id) GROUP BY ALL
)
SELECT 'popular' AS kind, prefix,
       row_number() OVER (PARTITION BY prefix ORDER BY hits DESC, url, url_id) - 1 AS rank_no,
       url, hits, NULL::BIGINT AS distinct_urls
FROM counted WHERE url_id IS NOT NULL QUALIFY rank_no < size
UNION ALL
SELECT 'count', prefix, 0, NULL, NULL, count(url_id) FROM counted GROUP BY prefix
"""


def store_drill_down(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a time-sorted store and drill down from its busiest year to one second, with each period's top URL."""
    return _open_sorted_copy(spark, data_dir, output_dir).drill_down()


STORE_DRILL_DOWN_SQL = """
WITH RECURSIVE counted AS (
    SELECT grain, depth, date_trunc(grain, make_timestamp(epoch_s * 1000000)) AS period_start, url_id, count(*) AS n
    FROM store_hits, (SELECT unnest(['year', 'month', 'day', 'hour', 'minute', 'second']) grain, unnest(range(6)) depth)
    GROUP BY ALL
),
period AS MATERIALIZED (
    SELECT grain, depth, period_start, sum(n)::BIGINT AS hits, count(*) AS distinct_urls,
           first(url_id ORDER BY n DESC, url_id) AS top_url_id, max(n) AS top_hits
    FROM counted GROUP BY ALL
),
covered AS (
    SELECT *, row_number() OVER (ORDER BY hits DESC, period_start) = 1 AS is_chosen FROM period WHERE depth = 0
    UNION ALL
    SELECT period.*, row_number() OVER (ORDER BY period.hits DESC, period.period_start) = 1
    FROM covered JOIN period ON period.depth = covered.depth + 1
    WHERE is_chosen AND date_trunc(covered.grain, period.period_start) = covered.period_start
)
SELECT grain, period_start, hits, distinct_urls, top_url_id, top_hits, coalesce(url, 'ERROR') AS top_url, is_chosen
FROM covered LEFT JOIN store_urls ON url_id = top_url_id
"""


def store_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits and distinct URLs in the existing store for each range in ``report_ranges``."""
    return count_ranges(
        import_store(spark, data_dir), read_table(spark, data_dir, "report_ranges")
    )


STORE_COUNT_SQL = """
SELECT range_id, count(row_id) AS hits, count(DISTINCT url_id) AS distinct_urls
FROM report_ranges LEFT JOIN store_hits ON epoch_s >= lo_s AND epoch_s < hi_s GROUP BY range_id
"""


def store_popular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top URLs in the existing store for each range in ``report_ranges``."""
    return popular_ranges(
        import_store(spark, data_dir), read_table(spark, data_dir, "report_ranges")
    )


STORE_POPULAR_SQL = """
SELECT range_id, row_number() OVER (PARTITION BY range_id ORDER BY hits DESC, url_id) - 1 AS rank_no, url_id,
       coalesce(url, 'ERROR') AS url, hits
FROM (
    SELECT range_id, top_n, url_id, count(*) AS hits
    FROM report_ranges JOIN store_hits ON epoch_s >= lo_s AND epoch_s < hi_s GROUP BY ALL
) LEFT JOIN store_urls USING (url_id)
QUALIFY rank_no < top_n::BIGINT & 4294967295
"""


def store_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the store into log rows, flagging URL IDs that are missing from the dictionary."""
    return decode_log(import_store(spark, data_dir))


STORE_DECODE_SQL = """
SELECT row_id, make_timestamp(epoch_s * 1000000) AS ts, url_id, coalesce(store_urls.url, 'ERROR') AS url,
       store_urls.url IS NOT NULL AS is_known
FROM store_hits LEFT JOIN store_urls USING (url_id)
"""


def store_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the store as compressed log files, then read them back and compute daily totals."""
    export_dir = output_path(spark, output_dir, "export")
    export_log(decode_log(import_store(spark, data_dir)), export_dir)
    return daily_totals(read_log(spark, export_dir))


STORE_EXPORT_SQL = f"""
SELECT ts::DATE AS hit_day, count(*) AS hits, count(DISTINCT url) AS distinct_urls,
       sum(strlen(url))::BIGINT AS url_bytes, min(ts) AS min_ts, max(ts) AS max_ts
FROM ({STORE_DECODE_SQL}) GROUP BY 1
"""


def chunk_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the API requests whose time range overlaps each chunk of the store."""
    requests_df = read_table(spark, data_dir, "api_requests")
    return count_requests_per_chunk(
        import_store(spark, data_dir), parse_requests(requests_df)
    )


CHUNK_DEMAND_SQL = f"""
WITH {REQUESTS}, asked AS (SELECT epoch(lo)::BIGINT AS lo_s, epoch(hi)::BIGINT AS hi_s FROM request)
SELECT chunk_id, count(lo_s) AS n_requests, count(*) FILTER (min_time >= lo_s AND max_time < hi_s) AS n_whole
FROM store_chunks LEFT JOIN asked ON max_time >= lo_s AND min_time < hi_s AND min_time <= max_time GROUP BY chunk_id
"""


def range_read_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the chunks and rows each report range would scan after min/max pruning with its matching hits."""
    return compute_read_cost(
        import_store(spark, data_dir), read_table(spark, data_dir, "report_ranges")
    )


RANGE_READ_COST_SQL = f"""
SELECT range_id, count(DISTINCT chunk_id) AS chunks_read, count(row_id) AS rows_read, hits
FROM report_ranges JOIN ({STORE_COUNT_SQL}) USING (range_id)
LEFT JOIN store_chunks ON max_time >= lo_s AND min_time < hi_s AND lo_s < hi_s AND min_time <= max_time
LEFT JOIN store_hits USING (chunk_id)
GROUP BY range_id, hits
"""


def store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each chunk's header against its rows, and check the rows for sort order and unknown URL IDs."""
    return audit(import_store(spark, data_dir))


STORE_AUDIT_SQL = """
WITH checked AS (
    SELECT *, epoch_s < lag(epoch_s) OVER (PARTITION BY chunk_id ORDER BY row_id) AS breaks_order,
           url_id NOT IN (SELECT url_id FROM store_urls) AS is_unknown
    FROM store_hits
)
SELECT chunk_id, count(row_id) AS n_rows,
       CASE WHEN count(store_chunks.chunk_id) = 0 THEN 'missing'
            WHEN n_rows = 0 THEN 'no_rows'
            WHEN min_time IS NULL OR max_time IS NULL THEN 'incomplete'
            WHEN min(epoch_s) < min_time OR max(epoch_s) > max_time THEN 'too_narrow'
            WHEN min(epoch_s) > min_time OR max(epoch_s) < max_time THEN 'too_wide' ELSE 'ok' END AS header_state,
       if(header_state = 'too_narrow', count(*) FILTER (epoch_s < min_time OR epoch_s > max_time), 0) AS rows_outside,
       count(*) FILTER (breaks_order) AS order_breaks, count(*) FILTER (is_unknown) AS unknown_rows
FROM checked FULL JOIN store_chunks USING (chunk_id) GROUP BY chunk_id, min_time, max_time
"""


def dict_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the URLs from ``search_log`` into a copy of the store's dictionary and flag the new entries.

    The upsert runs twice to exercise idempotency.
    """
    dictionary_dir = output_path(spark, output_dir, "dictionary")
    log_df = read_table(spark, data_dir, "search_log")
    save_dictionary(import_store(spark, data_dir), dictionary_dir)
    existing_ids_df = open_store(spark, dictionary_dir).urls.select(
        "url_id", lit(False).alias("is_new")
    )
    for _ in range(2):
        merge_urls(log_df, dictionary_dir)
    return (
        open_store(spark, dictionary_dir)
        .urls.join(existing_ids_df, "url_id", "left")
        .fillna({"is_new": True})
    )


DICT_UPSERT_SQL = f"""
WITH {HITS}
SELECT url_id, url, false AS is_new FROM store_urls
UNION ALL
SELECT {_NEXT_URL_ID} + row_number() OVER (ORDER BY min(seq)) - 1, url, true
FROM hit ANTI JOIN store_urls USING (url) GROUP BY url
"""


def store_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the raw log lines to a copy of the store and return hit counts per chunk and URL.

    The append runs twice to exercise idempotency.
    """
    store_dir = copy_store(spark, data_dir, output_dir)
    lines_df = read_table(spark, data_dir, "log_lines")
    for _ in range(2):
        append(spark, lines_df, store_dir)
    store = open_store(spark, store_dir)
    counts_df = store.hits.groupBy("chunk_id", "url_id").agg(
        hit_count(), F.min("epoch_s").alias("first_s"), F.max("epoch_s").alias("last_s")
    )
    return decode(counts_df, store.urls).select(
        "chunk_id", "url_id", "url", "hits", "first_s", "last_s"
    )


STORE_APPEND_SQL = f"""
WITH {LINES},
source AS (SELECT *, row_number() OVER (ORDER BY file_name, line_id) AS source_no FROM kept),
entry AS (
    SELECT url_id, url FROM store_urls
    UNION ALL
    SELECT {_NEXT_URL_ID} + row_number() OVER (ORDER BY min(source_no)) - 1, url
    FROM source ANTI JOIN store_urls USING (url) GROUP BY url
),
stored AS (
    SELECT chunk_id, url_id, epoch_s FROM store_hits
    UNION ALL
    SELECT (SELECT coalesce(max(chunk_id) + 1, 0) FROM {_CHUNK_IDS})
           + (row_number() OVER (ORDER BY epoch_s, source_no) - 1) // 250001, url_id, epoch_s
    FROM source JOIN entry USING (url)
)
SELECT chunk_id, url_id, coalesce(url, 'ERROR') AS url, count(*) AS hits, min(epoch_s) AS first_s,
       max(epoch_s) AS last_s
FROM stored LEFT JOIN entry USING (url_id) GROUP BY 1, 2, 3
"""


def store_compact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the store into full, sorted chunks and return each row with its new position and chunk header."""
    store_dir = output_path(spark, output_dir, "store")
    save_store(
        build_compacted_store(import_store(spark, data_dir)),
        store_dir,
        is_compacted=True,
    )
    store = open_store(spark, store_dir)
    return with_chunk_headers(store.hits, store).selectExpr(
        "row_id",
        "epoch_s",
        "url_id",
        "chunk_id AS new_chunk_id",
        "pos",
        "min_time",
        "max_time",
    )


STORE_COMPACT_SQL = """
SELECT row_id, epoch_s, url_id, place // 250001 AS new_chunk_id, place % 250001 AS pos,
       min(epoch_s) OVER chunk AS min_time, max(epoch_s) OVER chunk AS max_time
FROM (SELECT *, row_number() OVER (ORDER BY epoch_s, chunk_id, row_id) - 1 AS place FROM store_hits)
WINDOW chunk AS (PARTITION BY place // 250001)
"""


def store_expire(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete rows older than the retention cutoff from a copy of the store and report the outcome per chunk.

    The delete runs twice to exercise idempotency.
    """
    store_dir = copy_store(spark, data_dir, output_dir)
    for _ in range(2):
        expire(spark, store_dir, parse_period(RETENTION_CUTOFF).lo_s)
    return expiry_report(import_store(spark, data_dir), open_store(spark, store_dir))


STORE_EXPIRE_SQL = f"""
WITH marked AS (SELECT chunk_id, epoch_s, epoch_s >= epoch(TIMESTAMP '{RETENTION_CUTOFF}') AS stays FROM store_hits)
SELECT chunk_id, CASE WHEN bool_and(stays) THEN 'kept' WHEN bool_or(stays) THEN 'trimmed' ELSE 'dropped' END AS outcome,
       count(*) FILTER (NOT stays) AS rows_deleted, count(*) FILTER (stays) AS rows_left,
       min(epoch_s) FILTER (stays) AS min_time, max(epoch_s) FILTER (stays) AS max_time
FROM {_CHUNK_IDS} LEFT JOIN marked USING (chunk_id) GROUP BY chunk_id
"""


def dict_compact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite the store with dense URL IDs and no unused dictionary entries, and return the old-to-new ID mapping."""
    store_dir = output_path(spark, output_dir, "store")
    store = import_store(spark, data_dir)
    id_mapping = build_dense_id_mapping(store)
    save_store(remap_url_ids(store, id_mapping), store_dir)
    return build_id_remap_report(id_mapping, open_store(spark, store_dir))


DICT_COMPACT_SQL = """
SELECT url_id AS old_url_id, row_number() OVER (ORDER BY url_id) - 1 AS new_url_id, url, count(*) AS hits
FROM store_hits LEFT JOIN store_urls USING (url_id) GROUP BY url_id, url
"""


def store_vacuum(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact a copy of the store in place, vacuum it, and count the rows in all remaining files.

    The first compaction is left uncommitted, and the directory also contains a text file unrelated to the store.
    """
    store_dir = copy_store(spark, data_dir, output_dir)
    create_text_atomically(
        spark, store_dir, "ABOUT.txt", f"A working copy of the store in {data_dir}\n"
    )
    with drafting(spark, store_dir) as uncommitted_draft:
        write_compacted_store(uncommitted_draft)
    compact(spark, store_dir)
    compact_dictionary(spark, store_dir)
    for _ in range(2):
        vacuum(spark, store_dir)
    store = read_all_store_files(spark, store_dir)
    counts_df = join_lookup(
        store.hits.groupBy("chunk_id", "url_id").agg(hit_count()),
        store.urls,
        ["url_id"],
        "left",
    )
    return with_chunk_headers(counts_df, store).select(
        "chunk_id", "url_id", "url", "hits", "min_time", "max_time"
    )


STORE_VACUUM_SQL = f"""
SELECT new_chunk_id AS chunk_id, new_url_id AS url_id, url, count(*) AS hits, min_time, max_time
FROM ({STORE_COMPACT_SQL}) AS sorted JOIN ({DICT_COMPACT_SQL}) ON sorted.url_id = old_url_id GROUP BY ALL
"""


def store_erase(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Erase every URL that any review flagged as scripted from a copy of the store, and report the outcome per ID.

    The erasure runs twice to exercise idempotency.
    """
    store_dir = copy_store(spark, data_dir, output_dir)
    for _ in range(2):
        erase(
            spark,
            store_dir,
            read_table(spark, data_dir, "url_reviews").filter("is_scripted"),
        )
    return build_erasure_report(
        import_store(spark, data_dir), open_store(spark, store_dir)
    )


STORE_ERASE_SQL = f"""
WITH entry AS (SELECT *, url IN (SELECT url FROM url_reviews WHERE is_scripted) AS is_listed FROM store_urls)
SELECT url_id, coalesce(is_listed, false) AS is_erased, if(is_erased, NULL, entry.url) AS url,
       count(row_id) AS hits_before, if(is_erased, 0, hits_before) AS hits_left
FROM {_URL_IDS} LEFT JOIN entry USING (url_id) LEFT JOIN store_hits USING (url_id) GROUP BY url_id, is_listed, entry.url
"""
