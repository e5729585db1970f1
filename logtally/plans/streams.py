"""Streaming jobs, backfilled from the stored tables and restarted from their checkpoint for each batch."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logtally.ingest.loads import build_outcome_report
from logtally.operators.precomputed import PrecomputedLog, precompute_answers
from logtally.plans.shared_sql import (
    ANSWERS,
    BOTH_LOGS,
    DAILY_HITS,
    HITS,
    LINES,
    REQUESTS,
)
from logtally.plans.staging import deliver_log_files, output_path
from logtally.service import RESPONSES
from logtally.sources.scratch import materialize, create_scratch_folder
from logtally.sources.snapshots import TableSet
from logtally.sources.tables import read_table
from logtally.streaming import counts, ingest, repeats, shifts, urls
from logtally.streaming.replay import DEFAULT_NUM_BATCHES, replay, replay_streams
from logtally.streaming.requests import start_responding


def _backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    start: Callable[..., StreamingQuery],
) -> str:
    """Replay ``search_log`` through a streaming job in arrival order and return the job's output directory."""
    sink_dir = output_path(spark, output_dir, "stream")
    replay(
        read_table(spark, data_dir, "search_log"),
        "seq",
        partial(start, folder=sink_dir),
    )
    return sink_dir


def stream_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest log files as they arrive and count the rows written to the hit and quarantine tables."""
    landing_dir = create_scratch_folder(spark, "deliveries")
    sink_dir = output_path(spark, output_dir, "stream")
    for _ in deliver_log_files(spark, data_dir, landing_dir, DEFAULT_NUM_BATCHES):
        ingest.start_file_ingest(spark, landing_dir, sink_dir).awaitTermination()
    return build_outcome_report(spark, sink_dir)


STREAM_INGEST_SQL = f"""
WITH {LINES}
SELECT line.file_name, coalesce(reason, 'kept') AS outcome, count(*) AS n_lines,
       nullif(count(DISTINCT url), 0) AS distinct_urls, min(ts) AS min_ts, max(ts) AS max_ts
FROM line LEFT JOIN kept USING (line_id) GROUP BY 1, 2
"""


def stream_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the streamed log on timestamp and URL."""
    sink_dir = _backfill(spark, data_dir, output_dir, ingest.start_dedup)
    return TableSet(spark, sink_dir).read(ingest.UNIQUE_HITS).drop("hit_day")


STREAM_DEDUP_SQL = (
    f"WITH {HITS} SELECT min(seq) AS seq, ts, url FROM hit GROUP BY ts, url"
)


def stream_dictionary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Dictionary-encode the streamed log and return each dictionary entry with its usage in the encoded rows."""
    sink_dir = _backfill(spark, data_dir, output_dir, ingest.start_encoding)
    return ingest.read_dictionary_usage(spark, sink_dir)


STREAM_DICTIONARY_SQL = f"""
WITH {HITS}
SELECT row_number() OVER (ORDER BY min(seq)) - 1 AS url_id, url, min(seq) AS first_seq, count(*) AS hits
FROM hit GROUP BY url
"""


def stream_count_hours(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return exact hourly hit and distinct URL counts, updated incrementally from the streamed log."""
    sink_dir = _backfill(spark, data_dir, output_dir, counts.start_hourly_counts)
    return TableSet(spark, sink_dir).read(counts.HOURLY_COUNTS)


STREAM_COUNT_HOURS_SQL = f"""
WITH {HITS}
SELECT date_trunc('hour', ts) AS hour_start, count(*) AS hits, count(DISTINCT url) AS distinct_urls FROM hit GROUP BY 1
"""


def stream_closed_hours(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return hourly counts finalized with a ten-minute watermark, along with the number of late hits."""
    sink_dir = _backfill(spark, data_dir, output_dir, counts.start_closing_hours)
    return counts.read_hour_status(spark, sink_dir)


STREAM_CLOSED_HOURS_SQL = f"""
WITH {HITS}
SELECT hour_start, count(*) FILTER (NOT late) AS hits, count(DISTINCT url) FILTER (NOT late) AS distinct_urls,
       count(*) FILTER (late) AS late_hits, (SELECT max(ts) FROM hit) >= hour_start + INTERVAL 70 MINUTE AS is_closed
FROM (
    SELECT url, date_trunc('hour', ts) AS hour_start,
           max(ts) OVER (ORDER BY seq) >= hour_start + INTERVAL 70 MINUTE AS late
    FROM hit
)
GROUP BY hour_start
"""


def stream_approx_count(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct URLs over 24-hour windows that slide every six hours, using fixed-size state."""
    sink_dir = _backfill(spark, data_dir, output_dir, counts.start_window_estimates)
    return TableSet(spark, sink_dir).read(counts.WINDOW_ESTIMATES)


def stream_popular_days(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the top ten URLs per day, updated incrementally from the streamed log."""
    sink_dir = _backfill(
        spark, data_dir, output_dir, partial(urls.start_daily_top, size=10)
    )
    return TableSet(spark, sink_dir).read(urls.DAILY_TOP)


STREAM_POPULAR_DAYS_SQL = f"""
WITH {DAILY_HITS}
SELECT hit_day, row_number() OVER (PARTITION BY hit_day ORDER BY hits DESC, url) - 1 AS rank_no, url, hits
FROM daily QUALIFY rank_no < 10
"""


def stream_url_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return total hits and first-seen and last-seen timestamps per URL, maintained by upserts."""
    sink_dir = _backfill(spark, data_dir, output_dir, urls.start_url_totals)
    return urls.read_url_totals(spark, sink_dir)


STREAM_URL_TOTALS_SQL = f"""
WITH {HITS} SELECT url, count(*) AS hits, min(ts) AS first_ts, max(ts) AS last_ts, max(seq) AS last_seq
FROM hit GROUP BY url
"""


def stream_spike_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the current alerts for URLs with more hits in one hour than in the preceding 24 hours."""
    sink_dir = _backfill(spark, data_dir, output_dir, urls.start_spike_alerts)
    return TableSet(spark, sink_dir).read(urls.ALERTS).drop("hit_day")


STREAM_SPIKE_ALERTS_SQL = f"""
WITH {HITS},
busy AS (SELECT date_trunc('hour', ts) AS hour_start, url, count(*) AS hits FROM hit GROUP BY ALL HAVING hits >= 5)
SELECT busy.*, count(ts) AS hits_before
FROM busy LEFT JOIN hit ON hit.url = busy.url AND ts >= hour_start - INTERVAL 24 HOUR AND ts < hour_start
GROUP BY ALL HAVING hits > hits_before
"""


def stream_level_shifts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect days on which a URL's hits shifted above or below its baseline, emitted as each day is finalized."""
    return TableSet(
        spark, _backfill(spark, data_dir, output_dir, shifts.start_level_shifts)
    ).read(shifts.SHIFTS)


# Both CUSUM statistics are back at 0 two weeks after a URL's last hit, so further days without hits can be skipped.
STREAM_LEVEL_SHIFTS_SQL = f"""
WITH RECURSIVE {HITS},
daily AS (
    SELECT url, ts::DATE AS hit_day, count(*) AS hits
    FROM (FROM hit QUALIFY max(ts) OVER (ORDER BY seq) < ts::DATE + INTERVAL 25 HOUR) GROUP BY ALL
),
day AS MATERIALIZED (
    SELECT url, hit_day, coalesce(hits, 0) AS n, row_number() OVER so_far AS step,
           list_sort(list_resize(coalesce(list(n) OVER week_before, []), 7, 0))[4] AS usual
    FROM (SELECT DISTINCT url, hit_day + unnest(range(15))::INTEGER AS hit_day FROM daily)
    LEFT JOIN daily USING (url, hit_day)
    WHERE hit_day + INTERVAL 25 HOUR <= (SELECT max(ts) FROM hit)
    WINDOW so_far AS (PARTITION BY url ORDER BY hit_day),
           week_before AS (PARTITION BY url ORDER BY hit_day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
),
sums AS (
    SELECT DISTINCT url, 0::BIGINT AS step, 0::BIGINT AS bar, 0::DOUBLE AS up, 0::DOUBLE AS down FROM day
    UNION ALL
    SELECT day.url, day.step, usual + 5, greatest(0, if(up > bar, 0, up) + n - 1.5 * usual - 1),
           greatest(0, if(down > bar, 0, down) + 0.5 * usual - n - 1)
    FROM sums JOIN day ON day.url = sums.url AND day.step = sums.step + 1
)
SELECT url, hit_day, direction, n AS hits, usual AS usual_hits, score
FROM (SELECT *, unnest(['up', 'down']) AS direction, unnest([up, down]) AS score FROM sums) JOIN day USING (url, step)
WHERE score > bar
"""


def stream_gateway_repeats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the site and gateway log streams to find site searches that the gateway repeated within a minute."""
    sink_dir = output_path(spark, output_dir, "stream")
    log_dfs = [
        read_table(spark, data_dir, table_name)
        for table_name in ("search_log", "gateway_log")
    ]
    replay_streams(log_dfs, "seq", partial(repeats.start_repeats, folder=sink_dir))
    return repeats.read_repeated_searches(spark, sink_dir)


STREAM_GATEWAY_REPEATS_SQL = f"""
WITH {BOTH_LOGS},
timely AS (
    SELECT log_name, url, ts, count(*) AS hits
    FROM (FROM hit QUALIFY max(ts) OVER (PARTITION BY log_name ORDER BY seq) <= ts + INTERVAL 24 HOUR) GROUP BY ALL
)
SELECT site.url, site.ts, site.hits AS site_hits, sum(gateway.hits)::BIGINT AS gateway_hits,
       min(gateway.ts) AS first_repeat_ts
FROM (SELECT *, ts + to_seconds(unnest(range(61))) AS later FROM timely WHERE log_name = 'site') AS site
JOIN timely AS gateway ON gateway.log_name = 'gateway' AND gateway.url = site.url AND gateway.ts = later
GROUP BY ALL
"""


def stream_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one text response per streamed API request, computed from the full ``search_log`` table."""
    sink_dir = output_path(spark, output_dir, "stream")
    log_df = read_table(spark, data_dir, "search_log")
    start = partial(
        start_responding,
        log=PrecomputedLog(log_df, materialize(precompute_answers(log_df))),
        folder=sink_dir,
    )
    replay(read_table(spark, data_dir, "api_requests"), "request_id", start)
    return TableSet(spark, sink_dir).read(RESPONSES)


STREAM_REQUESTS_SQL = (
    f"WITH {HITS}, {REQUESTS}, {ANSWERS} SELECT request_id, status, body FROM response"
)
