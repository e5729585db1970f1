"""Query plans for reading, validating and loading raw log files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from logtally.functions.lines import decode_line, parse_lines, strip_carriage_return
from logtally.ingest import quality
from logtally.ingest.loads import (
    load_new_files,
    build_reconciliation_report,
    load_file_batch,
    load_strict,
)
from logtally.ingest.quarantine import QUARANTINE, kept_lines, screen_lines
from logtally.ingest.rollup import (
    ingest_new_files,
    create_rollup,
    read_rollup,
    diff_rollups,
)
from logtally.plans.shared_sql import HITS, LINES
from logtally.plans.staging import deliver_log_files, output_path, unpack_log_files
from logtally.sources.scratch import create_scratch_folder
from logtally.sources.snapshots import drafting, updating
from logtally.sources.tables import read_table
from logtally.sources.text import read_lines


def read_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every line from a directory of plain and compressed log files, with its file name and line number."""
    raw_line = col("raw_line")
    return read_lines(spark, unpack_log_files(spark, data_dir)).select(
        "file_name",
        "line_no",
        length(strip_carriage_return(raw_line)).cast("bigint").alias("n_bytes"),
        decode_line(raw_line).alias("line_text"),
    )


READ_LOG_FILES_SQL = f"""
WITH {LINES}
SELECT file_name, line_no, octet_length(raw_line) - ends_with(hex(raw_line), '0D')::INT AS n_bytes, line_text FROM line
"""


def log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw lines and return the timestamp and URL of each valid line."""
    return kept_lines(parse_lines(read_table(spark, data_dir, "log_lines"))).select(
        "line_id", "ts", "epoch_s", "url"
    )


LOG_PARSE_SQL = f"WITH {LINES} SELECT line_id, ts, epoch_s, url FROM kept"


def log_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine malformed lines with their raw bytes and rejection reason, then list the quarantined lines."""
    with updating(spark, output_path(spark, output_dir, "quarantine")) as update:
        screen_lines(
            parse_lines(read_table(spark, data_dir, "log_lines")),
            update,
            on_bad_line="quarantine",
        )
    n_bytes = length("raw_line").cast("bigint")
    return update.read(QUARANTINE).select(
        "line_id", "file_name", n_bytes.alias("n_bytes"), "reason"
    )


LOG_QUARANTINE_SQL = f"""
WITH {LINES} SELECT line_id, file_name, octet_length(raw_line) AS n_bytes, reason FROM line WHERE reason IS NOT NULL
"""


def log_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's rejected lines and the irregular lines that the lenient parser silently accepted."""
    return quality.build_quality_report(read_table(spark, data_dir, "log_lines"))


LOG_QUALITY_REPORT_SQL = f"""
WITH {LINES}
SELECT line.file_name, count(*) AS n_lines, count(ts) AS kept,
       count(*) FILTER (reason = 'bad_encoding') AS bad_encoding,
       count(*) FILTER (reason = 'missing_url') AS missing_url,
       count(*) FILTER (reason = 'bad_date') AS bad_date, count(*) FILTER (reason = 'bad_time') AS bad_time,
       count(*) FILTER (kept.fields[1] <> strftime(ts, '%Y-%m-%d %H:%M:%S')) AS irregular_time,
       count(*) FILTER (len(kept.fields) > 2) AS extra_fields, count(*) FILTER (url = '') AS empty_urls
FROM line LEFT JOIN kept USING (line_id) GROUP BY 1
"""


def duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag files whose content duplicates an earlier file with a different name."""
    return quality.duplicate_files(read_table(spark, data_dir, "log_lines"))


DUPLICATE_FILES_SQL = """
SELECT file_name, n_lines, n_bytes,
       nullif(first_value(file_name) OVER (PARTITION BY content ORDER BY first_line), file_name) AS copy_of
FROM (
    SELECT file_name, count(*) AS n_lines, sum(octet_length(raw_line))::BIGINT AS n_bytes, min(line_id) AS first_line,
           string_agg(hex(raw_line), ',' ORDER BY line_id) AS content
    FROM log_lines GROUP BY file_name
)
"""


def ingest_strict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load or reject each log file as a whole, and report the first malformed line of each rejected file."""
    return load_strict(
        spark,
        unpack_log_files(spark, data_dir),
        output_path(spark, output_dir, "strict-load"),
    )


INGEST_STRICT_SQL = f"""
WITH {LINES}
SELECT file_name, count(*) AS n_lines, count(reason) = 0 AS accepted,
       min(line_no) FILTER (reason IS NOT NULL) AS first_bad_line, arg_min(reason, line_no) AS reason,
       if(accepted, n_lines, 0) AS rows_loaded
FROM line GROUP BY file_name
"""


def ingest_resume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load two batches with a simulated crash between writing rows and recording their files, then reconcile.

    The crash is simulated by an update that is never committed. The final load is a no-op.
    """
    landing_dir = create_scratch_folder(spark, "deliveries")
    target_dir = output_path(spark, output_dir, "resumed-load")
    for batch_no in deliver_log_files(spark, data_dir, landing_dir, 2):
        if batch_no == 1:
            with drafting(spark, target_dir) as uncommitted_update:
                load_file_batch(uncommitted_update, landing_dir, n_files=2)
        load_new_files(spark, landing_dir, target_dir)
    load_new_files(spark, landing_dir, target_dir)
    return build_reconciliation_report(spark, target_dir)


INGEST_RESUME_SQL = f"""
WITH {LINES}
SELECT line.file_name, count(ts) AS rows_loaded, count(reason) AS rows_quarantined, min(ts) AS min_ts,
       max(ts) AS max_ts,
       1::BIGINT AS ledger_entries
FROM line LEFT JOIN kept USING (line_id) GROUP BY 1
"""


def rollup_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a daily rollup of the typed log, upsert the raw lines twice to exercise idempotency, and return the diff."""
    rollup_dir = output_path(spark, output_dir, "rollup")
    raw_lines = read_table(spark, data_dir, "log_lines")
    create_rollup(read_table(spark, data_dir, "search_log"), rollup_dir)
    initial_rollup = read_rollup(spark, rollup_dir)
    for _ in range(2):
        ingest_new_files(spark, raw_lines, rollup_dir)
    return diff_rollups(initial_rollup, read_rollup(spark, rollup_dir))


ROLLUP_UPSERT_SQL = f"""
WITH {HITS}, {LINES}
SELECT ts::DATE AS hit_day, url, count(*) AS hits,
       CASE WHEN bool_and(delivered) THEN 'inserted'
            WHEN bool_or(delivered) THEN 'updated' ELSE 'unchanged' END AS change_kind
FROM (SELECT ts, url, false AS delivered FROM hit UNION ALL SELECT ts, url, true FROM kept) GROUP BY 1, 2
"""
