"""Query plans for dictionary encoding, sorting and chunking logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from logtally.functions.lines import parse_lines
from logtally.functions.responses import display_text
from logtally.ingest.quarantine import kept_lines
from logtally.operators.dictionary import build_dictionary, encode
from logtally.operators.hits import select_hits
from logtally.operators.layout import (
    CHUNK_ROWS,
    chunks_to_read,
    merge_in_time_order,
    sort_runs,
    zone_maps,
)
from logtally.plans.shared_sql import HITS, LINES
from logtally.plans.staging import output_path
from logtally.reports.traffic import daily_totals
from logtally.sources.clustered import read_clustered, write_clustered
from logtally.sources.scratch import materialize_columns
from logtally.sources.tables import read_table, write_table
from logtally.store.queries import decode_log
from logtally.store.tables import import_store

_DICTIONARY = f"""{HITS}, entry AS (
    SELECT row_number() OVER (ORDER BY min(seq)) - 1 AS url_id, url, min(seq) AS first_seq FROM hit GROUP BY url
)"""


def dict_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write the URL dictionary, assigning dense IDs in order of first arrival."""
    dictionary = build_dictionary(
        select_hits(read_table(spark, data_dir, "search_log")), "seq"
    )
    entries = dictionary.withColumnRenamed("first_seen", "first_seq")
    return write_table(entries, output_path(spark, output_dir, "dictionary"))


DICT_BUILD_SQL = f"WITH {_DICTIONARY} SELECT * FROM entry"


def dict_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the dictionary-encoded log (epoch second, URL ID) and return its rows with their display text."""
    hits = select_hits(read_table(spark, data_dir, "search_log"))
    encoded = encode(
        hits.select("seq", "epoch_s", "url"), build_dictionary(hits, "seq")
    )
    stored = write_table(encoded, output_path(spark, output_dir, "encoded"))
    return stored.withColumn(
        "display_text", display_text(col("epoch_s"), col("url_id"))
    )


DICT_ENCODE_SQL = f"""
WITH {_DICTIONARY}
SELECT seq, epoch(ts)::BIGINT AS epoch_s, url_id, '[ts:' || epoch_s || ',id:' || url_id || ']' AS display_text
FROM hit JOIN entry USING (url)
"""


def sorted_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the log into runs of 250,000 hits in arrival order and sort each run by timestamp."""
    return sort_runs(read_table(spark, data_dir, "search_log"))


SORTED_RUNS_SQL = f"""
WITH {HITS}
SELECT seq, ts, run_id, row_number() OVER (run ORDER BY ts, seq) - 1 AS pos,
       min(ts) OVER run AS run_min_ts, max(ts) OVER run AS run_max_ts
FROM (SELECT *, (row_number() OVER (ORDER BY seq) - 1) // 250000 AS run_id FROM hit)
WINDOW run AS (PARTITION BY run_id)
"""


def merge_logs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the store, the typed log and the raw files into one table, globally sorted by timestamp."""
    raw_hits = kept_lines(
        parse_lines(read_table(spark, data_dir, "log_lines"))
    ).selectExpr("line_id AS seq", "ts", "url")
    logs = {
        "store": decode_log(import_store(spark, data_dir)).withColumnRenamed(
            "row_id", "seq"
        ),
        "log": read_table(spark, data_dir, "search_log"),
        "files": materialize_columns(
            raw_hits
        ),  # Materialize because a range sort scans its input twice
    }
    return write_table(
        merge_in_time_order(logs), output_path(spark, output_dir, "merged")
    )


MERGE_LOGS_SQL = f"""
WITH {HITS}, {LINES}
SELECT row_number() OVER (ORDER BY ts, source_no, source_id) - 1 AS pos, source_name, source_id, ts, url
FROM (
    SELECT 1 AS source_no, 'store' AS source_name, row_id AS source_id, make_timestamp(epoch_s * 1000000) AS ts,
           coalesce(url, 'ERROR') AS url
    FROM store_hits LEFT JOIN store_urls USING (url_id)
    UNION ALL SELECT 2, 'log', seq, ts, url FROM hit
    UNION ALL SELECT 3, 'files', line_id, ts, url FROM kept
)
"""


def clustered_write(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the log as time-clustered files of bounded size, then read them back and compute daily totals."""
    clustered_dir = output_path(spark, output_dir, "clustered")
    write_clustered(read_table(spark, data_dir, "search_log"), clustered_dir)
    return daily_totals(read_clustered(spark, clustered_dir))


CLUSTERED_WRITE_SQL = f"""
WITH {HITS}
SELECT ts::DATE AS hit_day, count(*) AS hits, count(DISTINCT url) AS distinct_urls,
       sum(strlen(url))::BIGINT AS url_bytes,
       min(ts) AS min_ts, max(ts) AS max_ts
FROM hit GROUP BY 1
"""


def zone_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each chunk's time range and row count for the time-sorted log, at the default size and at 1,000 rows."""
    return zone_maps(read_table(spark, data_dir, "search_log"), (CHUNK_ROWS, 1000))


ZONE_MAP_SQL = f"""
WITH {HITS}
SELECT chunk_rows::BIGINT AS chunk_rows, place // chunk_rows AS chunk_id, count(*) AS n_rows,
       min(ts) AS min_ts, max(ts) AS max_ts, arg_min(seq, place) AS first_seq, count(DISTINCT url) AS distinct_urls
FROM (
    SELECT *, unnest([250001, 1000]) AS chunk_rows
    FROM (SELECT *, row_number() OVER (ORDER BY ts, seq) - 1 AS place FROM hit)
)
GROUP BY 1, 2
"""


def chunk_prune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chunks to scan for each report range, pruning on the min/max times in the chunk headers only."""
    ranges = read_table(spark, data_dir, "report_ranges").select(
        "range_id", "lo_s", "hi_s"
    )
    return chunks_to_read(read_table(spark, data_dir, "store_chunks"), ranges).drop(
        "lo_s", "hi_s"
    )


CHUNK_PRUNE_SQL = """
SELECT range_id, chunk_id, min_time >= lo_s AND max_time < hi_s AS fully_inside
FROM report_ranges JOIN store_chunks ON max_time >= lo_s AND min_time < hi_s
WHERE lo_s < hi_s AND min_time <= max_time
"""
