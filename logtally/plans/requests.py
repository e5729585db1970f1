"""Query plans for parsing and answering API requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtally.functions.requests import parse_requests
from logtally.functions.responses import JSON
from logtally.functions.times import from_epoch
from logtally.operators.answers import (
    answer_counts,
    answer_popular,
    counts_as_of_receipt,
    respond,
    validate_requests,
)
from logtally.operators.precomputed import PrecomputedLog, precompute_answers
from logtally.plans.shared_sql import ANSWERS, HITS, LINES, REQUESTS
from logtally.plans.staging import output_path, unpack_log_files
from logtally.reports.workload import requested_periods, workload_profile
from logtally.service import ingest_and_answer, write_answers
from logtally.sources.tables import read_table, write_json, write_table


def _read_log_and_requests(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "search_log"), read_table(
        spark, data_dir, "api_requests"
    )


def period_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each requested date prefix to its time range."""
    return requested_periods(read_table(spark, data_dir, "api_requests"))


PERIOD_BOUNDS_SQL = f"WITH {REQUESTS} SELECT * FROM period"


def request_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each request into a status and, if valid, its kind, time range and top-N limit."""
    parsed = parse_requests(
        read_table(spark, data_dir, "api_requests").select("request_id", "request_path")
    )
    lo = from_epoch("lo_s").alias("lo")
    hi = from_epoch("hi_s").alias("hi")
    return parsed.select("request_id", "status", "kind", lo, hi, "top_n")


REQUEST_PARSE_SQL = f"WITH {REQUESTS} SELECT * EXCLUDE received_at FROM request"


def request_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the request workload by status, kind and period length."""
    return workload_profile(read_table(spark, data_dir, "api_requests"))


REQUEST_MIX_SQL = f"""
WITH {REQUESTS}
SELECT status, coalesce(kind, 'none') AS kind, coalesce(date_diff('second', lo, hi), 0) AS span_s,
       count(*) AS deliveries, count(DISTINCT request_id) AS n_requests, count(DISTINCT lo) AS distinct_ranges,
       max(same_range) AS top_range_requests
FROM (SELECT *, count(lo) OVER (PARTITION BY kind, lo, hi) AS same_range FROM request)
JOIN api_requests USING (request_id)
GROUP BY 1, 2, 3
"""


def batch_count(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Answer all ``count`` requests in one job and write the results.

    Invalid requests are recorded separately with their status.
    """
    return write_answers(
        *_read_log_and_requests(spark, data_dir),
        output_path(spark, output_dir, "batch"),
        answer_counts,
    )


BATCH_COUNT_SQL = f"WITH {HITS}, {REQUESTS}, {ANSWERS} SELECT * FROM count_answer"


def batch_popular(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Answer all ``popular`` requests in one job and write the results.

    Invalid requests are recorded separately with their status.
    """
    return write_answers(
        *_read_log_and_requests(spark, data_dir),
        output_path(spark, output_dir, "batch"),
        answer_popular,
    )


BATCH_POPULAR_SQL = f"WITH {HITS}, {REQUESTS}, {ANSWERS} SELECT * FROM popular_answer"


def batch_json_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a well-formed JSON response body for each valid request and write the responses as JSON files."""
    log, requests = _read_log_and_requests(spark, data_dir)
    responses = respond(log, validate_requests(requests).filter("status = 'ok'"), JSON)
    output_df = responses.select("request_id", "kind", "n_results", "body")
    return write_json(output_df, output_path(spark, output_dir, "responses"))


def answer_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the service end to end: ingest the raw log files into a store, then answer each request from it as text."""
    requests = read_table(spark, data_dir, "api_requests")
    return ingest_and_answer(
        unpack_log_files(spark, data_dir),
        requests,
        output_path(spark, output_dir, "service"),
    )


ANSWER_REQUESTS_SQL = f"""
WITH {LINES}, hit AS (SELECT ts, url FROM kept), {REQUESTS}, {ANSWERS} SELECT request_id, status, body FROM response
"""


def precomputed_answers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Materialize results for all standard periods and serve requests from them, falling back to a log scan."""
    log, requests = _read_log_and_requests(spark, data_dir)
    precomputed = write_table(
        precompute_answers(log), output_path(spark, output_dir, "precomputed")
    )
    return PrecomputedLog(log, precomputed).respond(validate_requests(requests))


PRECOMPUTED_ANSWERS_SQL = f"""
WITH {HITS}, {REQUESTS}, {ANSWERS}
SELECT request_id,
       if(coalesce(top_n, 0) <= 100 AND (lo = date_trunc('hour', lo) AND hi = lo + INTERVAL 1 HOUR
                                         OR lo = date_trunc('day', lo) AND hi = lo + INTERVAL 1 DAY
                                         OR lo = date_trunc('month', lo) AND hi = lo + INTERVAL 1 MONTH
                                         OR lo = date_trunc('year', lo) AND hi = lo + INTERVAL 365 DAY),
          'precomputed', 'log') AS served_from,
       body
FROM response WHERE status = 'ok'
"""


def count_as_of_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ``count`` request's distinct URL count as of its receipt time and for the complete period."""
    log, requests = _read_log_and_requests(spark, data_dir)
    return counts_as_of_receipt(log, validate_requests(requests))


COUNT_AS_OF_REQUEST_SQL = f"""
WITH {HITS}, {REQUESTS},
first_hit AS (
    SELECT lo, hi, url, min(ts) AS ts FROM (SELECT DISTINCT lo, hi FROM request)
    JOIN hit ON ts >= lo AND ts < hi GROUP BY ALL
)
SELECT request_id, if(received_at IS NULL, NULL, count(*) FILTER (ts < received_at)) AS distinct_then,
       count(ts) AS distinct_final
FROM request LEFT JOIN first_hit USING (lo, hi) WHERE kind = 'count' GROUP BY request_id, received_at
"""
