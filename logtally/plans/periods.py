"""Query plans for counts, top-N rankings and rollups of the typed log by calendar period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtally.functions.periods import Period, parse_period
from logtally.operators.hits import filter_by_periods, select_hits
from logtally.operators.periods import (
    count_periods,
    popular,
    popular_periods,
    rank_urls,
    scan_range,
)
from logtally.operators.rollups import (
    counts_by_period,
    top_by_period,
    url_hits_by_period,
)
from logtally.plans.shared_sql import HITS
from logtally.plans.staging import output_path
from logtally.reports.traffic import summarize
from logtally.sources.tables import read_table, write_table

COUNTED_PREFIXES = (
    "2024",
    "2025",
    "2024-12",
    "2024-12-31",
    "2024-12-12 14",
    "2024-12-12 14:05",
    "2024-12-12 14:05:30",
    "2024-12 10",
    "2023-06",
)
LIST_SIZES = {
    "2024": 3,
    "2024-12": 10,
    "2024-12-31": 10,
    "2024-12-12 14": 5,
    "2024-12-12 14:05": 5,
    "2024-12-12 14:05:30": 4294967295,
    "2025": 0,
    "2023-06": 3,
}

PERIODS = """period(prefix, lo, hi, size) AS (VALUES
    ('2024', TIMESTAMP '2024-01-01', TIMESTAMP '2024-12-31', 3),
    ('2025', TIMESTAMP '2025-01-01', TIMESTAMP '2026-01-01', 0),
    ('2024-12', TIMESTAMP '2024-12-01', TIMESTAMP '2025-01-01', 10),
    ('2024-12-31', TIMESTAMP '2024-12-31', TIMESTAMP '2025-01-01', 10),
    ('2024-12-12 14', TIMESTAMP '2024-12-12 14:00:00', TIMESTAMP '2024-12-12 15:00:00', 5),
    ('2024-12-12 14:05', TIMESTAMP '2024-12-12 14:05:00', TIMESTAMP '2024-12-12 14:06:00', 5),
    ('2024-12-12 14:05:30', TIMESTAMP '2024-12-12 14:05:30', TIMESTAMP '2024-12-12 14:05:31', 4294967295),
    ('2024-12 10', TIMESTAMP '2024-12-01 10:00:00', TIMESTAMP '2024-12-02 10:00:00', NULL),
    ('2023-06', TIMESTAMP '2023-06-01', TIMESTAMP '2023-07-01', 3)
)"""

_PERIOD_HITS = f"""{HITS}, period_url AS (
    SELECT grain, date_trunc(grain, ts)::TIMESTAMP AS period_start, url, count(*) AS hits
    FROM (SELECT *, unnest(['year', 'month', 'day', 'hour', 'minute', 'second']) AS grain FROM hit) GROUP BY ALL
)"""


def count_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct URLs for periods from a year down to a second, including an unaligned and an empty period."""
    return count_periods(read_table(spark, data_dir, "search_log"), COUNTED_PREFIXES)


COUNT_PERIOD_SQL = f"""
WITH {HITS}, {PERIODS}
SELECT prefix, lo, hi, count(DISTINCT url) AS distinct_urls
FROM period LEFT JOIN hit ON ts >= lo AND ts < hi GROUP BY ALL
"""


def count_calendar_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct URLs per full calendar year, including 31 December in leap years."""
    return count_periods(
        read_table(spark, data_dir, "search_log"), ("2024", "2025"), calendar_years=True
    )


COUNT_CALENDAR_YEARS_SQL = f"""
WITH {HITS}
SELECT y::VARCHAR AS prefix, make_date(y, 1, 1)::TIMESTAMP AS lo, make_date(y + 1, 1, 1)::TIMESTAMP AS hi,
       count(DISTINCT url) AS distinct_urls
FROM (VALUES (2024), (2025)) AS years(y) LEFT JOIN hit ON year(ts) = y GROUP BY y
"""


def popular_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top N URLs for periods from a year down to a second, with N set per period."""
    return popular_periods(read_table(spark, data_dir, "search_log"), LIST_SIZES)


POPULAR_PERIOD_SQL = f"""
WITH {HITS}, {PERIODS}
SELECT prefix, row_number() OVER (PARTITION BY prefix ORDER BY count(*) DESC, url) - 1 AS rank_no, url,
       count(*) AS hits,
       least(size, count(*) OVER (PARTITION BY prefix)) AS n_results
FROM period JOIN hit ON ts >= lo AND ts < hi GROUP BY prefix, size, url QUALIFY rank_no < size
"""


def popular_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 3 URLs of 2024. This is the single request that scans the most data."""
    return popular(read_table(spark, data_dir, "search_log"), "2024", 3)


POPULAR_YEAR_SQL = (
    f"SELECT * EXCLUDE prefix FROM ({POPULAR_PERIOD_SQL}) WHERE prefix = '2024'"
)


def range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hits from the log's busiest second (inclusive) to the start of 2025 (exclusive)."""
    period = Period(parse_period("2024-12-12 14:05:30").lo_s, parse_period("2025").lo_s)
    return scan_range(read_table(spark, data_dir, "search_log"), period)


RANGE_SCAN_SQL = f"WITH {HITS} SELECT * FROM hit WHERE ts >= '2024-12-12 14:05:30' AND ts < '2025-01-01'"


def hits_per_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all URLs searched in December 2024 by hit count."""
    return rank_urls(
        filter_by_periods(
            select_hits(read_table(spark, data_dir, "search_log")),
            parse_period("2024-12"),
        )
    )


HITS_PER_URL_SQL = f"""
WITH {HITS}
SELECT url, count(*) AS hits, row_number() OVER (ORDER BY count(*) DESC, url) - 1 AS rank_no
FROM hit WHERE ts >= '2024-12-01' AND ts < '2025-01-01' GROUP BY url
"""


def log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the full log: row count, null counts, distinct URLs and time range."""
    return summarize(read_table(spark, data_dir, "search_log"))


LOG_SUMMARY_SQL = f"""
WITH {HITS}
SELECT (SELECT count(*) FROM search_log) AS n_rows,
       (SELECT count(*) FROM search_log WHERE ts IS NULL) AS null_ts,
       (SELECT count(*) FROM search_log WHERE url IS NULL) AS null_url,
       count(*) AS hits, count(DISTINCT url) AS distinct_urls, count(*) - count(DISTINCT (ts, url)) AS repeated_hits,
       min(ts) AS min_ts, max(ts) AS max_ts
FROM hit
"""


def hits_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write hit counts per URL for every year, month, day, hour and minute to a table partitioned by grain."""
    rollup = url_hits_by_period(
        read_table(spark, data_dir, "search_log"),
        ("year", "month", "day", "hour", "minute"),
    )
    return write_table(
        rollup, output_path(spark, output_dir, "rollup"), partition_by="grain"
    )


HITS_ROLLUP_SQL = (
    f"WITH {_PERIOD_HITS} SELECT * FROM period_url WHERE grain <> 'second'"
)


def count_every_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits and distinct URLs per calendar period at all six grains."""
    return counts_by_period(read_table(spark, data_dir, "search_log"))


COUNT_EVERY_PERIOD_SQL = f"""
WITH {_PERIOD_HITS}
SELECT grain, period_start, sum(hits)::BIGINT AS hits, count(*) AS distinct_urls FROM period_url GROUP BY ALL
"""


def popular_every_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 3 URLs per calendar period at all six grains."""
    return top_by_period(read_table(spark, data_dir, "search_log"), 3)


POPULAR_EVERY_PERIOD_SQL = f"""
WITH {_PERIOD_HITS}
SELECT grain, period_start, row_number() OVER (PARTITION BY grain, period_start ORDER BY hits DESC, url) - 1 AS rank_no,
       url, hits
FROM period_url QUALIFY rank_no < 3
"""
