"""Query plans for the standard reports on the typed log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtally.plans.shared_sql import (
    DAILY_HITS,
    HITS,
    HOURS_OF_ACTIVE_DAYS,
    NORMAL_FORMS,
)
from logtally.reports import popularity, searches, traffic, turnover
from logtally.sources.tables import read_table


def rolling_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct URLs over trailing 1-, 7- and 28-day windows for each day."""
    return turnover.rolling_distinct_urls(
        read_table(spark, data_dir, "search_log"), (1, 7, 28)
    )


ROLLING_DISTINCT_SQL = f"""
WITH {DAILY_HITS}
SELECT days.hit_day, count(DISTINCT url) FILTER (daily.hit_day = days.hit_day) AS distinct_1d,
       count(DISTINCT url) FILTER (daily.hit_day > days.hit_day - 7) AS distinct_7d, count(DISTINCT url) AS distinct_28d
FROM (SELECT DISTINCT hit_day FROM daily) AS days JOIN daily ON daily.hit_day BETWEEN days.hit_day - 27 AND days.hit_day
GROUP BY 1
"""


def new_urls_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and returning URLs per day, with a running total of distinct URLs."""
    return turnover.daily_new_and_returning_urls(
        read_table(spark, data_dir, "search_log")
    ).drop("total_hits")


NEW_URLS_PER_DAY_SQL = f"""
WITH {DAILY_HITS}
SELECT hit_day, count(*) FILTER (hit_day = first_day) AS new_urls,
       count(*) FILTER (hit_day > first_day) AS returning_urls,
       (sum(new_urls) OVER (ORDER BY hit_day))::BIGINT AS total_urls
FROM daily JOIN (SELECT url, min(hit_day) AS first_day FROM daily GROUP BY url) USING (url) GROUP BY hit_day
"""


def period_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shared URL count and Jaccard similarity for each pair of weeks."""
    return turnover.weekly_overlap(read_table(spark, data_dir, "search_log"))


PERIOD_OVERLAP_SQL = f"""
WITH {HITS}, weekly AS (SELECT date_trunc('week', ts)::DATE AS week, list(DISTINCT url) AS urls FROM hit GROUP BY 1)
SELECT a.week AS week_a, b.week AS week_b, len(a.urls) AS urls_a, len(b.urls) AS urls_b,
       len(list_intersect(a.urls, b.urls)) AS shared_urls, shared_urls / (urls_a + urls_b - shared_urls) AS jaccard
FROM weekly AS a JOIN weekly AS b ON a.week < b.week
"""


def url_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each URL's total hits, first and last timestamps, active days and peak day."""
    return turnover.url_histories(read_table(spark, data_dir, "search_log"))


URL_PROFILES_SQL = f"""
WITH {DAILY_HITS}
SELECT * FROM (SELECT url, count(*) AS hits, min(ts) AS first_ts, max(ts) AS last_ts FROM hit GROUP BY url)
JOIN (
    SELECT url, count(*) AS active_days, first(hit_day ORDER BY hits DESC, hit_day) AS peak_day, max(hits) AS peak_hits
    FROM daily GROUP BY url
) USING (url)
"""


def rolling_popular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 URLs for each 24-hour sliding window, advancing on the hour."""
    return popularity.rolling_top(read_table(spark, data_dir, "search_log"), 10)


ROLLING_POPULAR_SQL = f"""
WITH {HITS}
SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY count(*) DESC, url) - 1 AS rank_no, url,
       count(*) AS hits
FROM (SELECT url, date_trunc('hour', ts) + to_hours(unnest(range(1, 25))) AS window_end FROM hit)
GROUP BY window_end, url QUALIFY rank_no < 10
"""


def popular_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 URLs per day, including ties, with each URL's share of daily traffic."""
    return popularity.daily_top_with_ties(read_table(spark, data_dir, "search_log"), 10)


POPULAR_WITH_TIES_SQL = f"""
WITH {DAILY_HITS}
SELECT hit_day, url, rank() OVER (PARTITION BY hit_day ORDER BY hits DESC) - 1 AS rank_no, hits,
       hits / sum(hits) OVER (PARTITION BY hit_day) AS hit_share
FROM daily QUALIFY rank_no < 10
"""


def trending_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 URLs per day by day-over-day increase in hits."""
    return popularity.daily_gainers(read_table(spark, data_dir, "search_log"), 10)


TRENDING_URLS_SQL = f"""
WITH {DAILY_HITS}
SELECT hit_day, row_number() OVER (PARTITION BY hit_day ORDER BY gain DESC, url) - 1 AS rank_no, url, hits,
       hits_before, gain
FROM (
    SELECT today.*, coalesce(earlier.hits, 0) AS hits_before, today.hits - hits_before AS gain
    FROM daily AS today LEFT JOIN daily AS earlier ON earlier.url = today.url AND earlier.hit_day = today.hit_day - 1
)
WHERE gain > 0 QUALIFY rank_no < 10
"""


def popular_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the week-over-week rank changes of the top 20 URLs."""
    return popularity.weekly_rank_changes(read_table(spark, data_dir, "search_log"), 20)


POPULAR_RANK_CHANGES_SQL = f"""
WITH {HITS},
ranked AS (
    SELECT date_trunc('week', ts)::DATE AS week_start, url,
           row_number() OVER (PARTITION BY week_start ORDER BY count(*) DESC, url) - 1 AS rank_no
    FROM hit GROUP BY 1, 2
)
SELECT week_start, url, rank_no, previous_rank_no,
       CASE WHEN rank_no < 20 AND previous_rank_no < 20 THEN 'stayed'
            WHEN rank_no < 20 THEN 'entered' ELSE 'left' END AS movement
FROM ranked
FULL JOIN (SELECT week_start + 7 AS week_start, url, rank_no AS previous_rank_no FROM ranked) USING (week_start, url)
WHERE least(rank_no, previous_rank_no) < 20 AND week_start IN (SELECT week_start FROM ranked)
"""


def traffic_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the top URLs needed to cover 50%, 80% and 95% of each month's traffic."""
    return popularity.monthly_concentration(
        read_table(spark, data_dir, "search_log"), (50, 80, 95)
    )


TRAFFIC_CONCENTRATION_SQL = f"""
WITH {HITS},
monthly AS (SELECT date_trunc('month', ts)::DATE AS month_start, url, count(*) AS n FROM hit GROUP BY ALL),
running AS (
    SELECT *, sum(n) OVER (PARTITION BY month_start ORDER BY n DESC, url) - n AS ahead,
           sum(n) OVER (PARTITION BY month_start) AS total
    FROM monthly
)
SELECT month_start, sum(n)::BIGINT AS hits, count(*) AS distinct_urls, count(*) FILTER (n = 1) AS single_hit_urls,
       count(*) FILTER (100 * ahead < 50 * total) AS urls_for_50,
       count(*) FILTER (100 * ahead < 80 * total) AS urls_for_80,
       count(*) FILTER (100 * ahead < 95 * total) AS urls_for_95
FROM running GROUP BY month_start
"""


def popular_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 searches per month after normalizing encoding, case, quotes and whitespace."""
    return searches.monthly_top_normalized(
        read_table(spark, data_dir, "search_log"), 20
    )


POPULAR_NORMALIZED_SQL = f"""
WITH {NORMAL_FORMS}
SELECT date_trunc('month', ts)::DATE AS month_start,
       row_number() OVER (PARTITION BY month_start ORDER BY count(*) DESC, normal_url) - 1 AS rank_no,
       normal_url, count(*) AS hits, count(DISTINCT url) AS spellings
FROM normal_hit GROUP BY month_start, normal_url QUALIFY rank_no < 20
"""


def popular_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 hosts per day by hit count."""
    return searches.daily_top_hosts(read_table(spark, data_dir, "search_log"), 10)


POPULAR_HOSTS_SQL = f"""
WITH {NORMAL_FORMS},
link AS (
    SELECT ts::DATE AS hit_day, normal_url,
           regexp_replace(regexp_split_to_array(normal_url, '[/?#: ]')[4], '^www[.]', '') AS host_name
    FROM normal_hit WHERE is_link
)
SELECT hit_day, row_number() OVER (PARTITION BY hit_day ORDER BY count(*) DESC, host_name) - 1 AS rank_no, host_name,
       count(*) AS hits, count(DISTINCT normal_url) AS distinct_links
FROM link WHERE host_name <> '' GROUP BY hit_day, host_name QUALIFY rank_no < 10
"""


def prefix_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an autocomplete table of the top 5 phrases for each prefix of up to 10 characters."""
    return searches.autocomplete_table(
        read_table(spark, data_dir, "search_log"), size=5, max_typed=10
    )


PREFIX_SUGGESTIONS_SQL = f"""
WITH {NORMAL_FORMS}
SELECT typed_text, row_number() OVER (PARTITION BY typed_text ORDER BY hits DESC, phrase) - 1 AS rank_no, phrase, hits
FROM (SELECT DISTINCT left(phrase, unnest(range(1, 11))) AS typed_text, phrase, hits FROM phrases) QUALIFY rank_no < 5
"""


def traffic_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits and distinct URLs per hour, zero-filling hours with no traffic."""
    return traffic.hourly_series(read_table(spark, data_dir, "search_log"))


TRAFFIC_SERIES_SQL = f"""
WITH {HOURS_OF_ACTIVE_DAYS}
SELECT *, (sum(hits) OVER (ORDER BY hour_start RANGE INTERVAL 23 HOUR PRECEDING))::BIGINT AS hits_24h FROM hourly
"""


def traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each hour's traffic against the median for the same weekday and hour, using a modified z-score."""
    return traffic.hourly_anomalies(read_table(spark, data_dir, "search_log"))


TRAFFIC_ANOMALIES_SQL = f"""
WITH {HOURS_OF_ACTIVE_DAYS}
SELECT hour_start, hits, median(hits::DOUBLE) OVER peers AS usual_hits,
       (hits - usual_hits) / greatest(1.4826 * mad(hits::DOUBLE) OVER peers, 1) AS score,
       CASE WHEN score > 3.5 THEN 'high' WHEN score < -3.5 THEN 'low' ELSE 'normal' END AS verdict
FROM hourly WINDOW peers AS (PARTITION BY dayofweek(hour_start), hour(hour_start))
"""


def log_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than 15 minutes between consecutive hits."""
    return traffic.find_traffic_gaps(read_table(spark, data_dir, "search_log"))


LOG_GAPS_SQL = f"""
WITH {HITS}
SELECT lag(ts) OVER (ORDER BY ts) AS last_before, ts AS first_after, date_diff('second', last_before, ts) AS gap_s
FROM hit QUALIFY gap_s > 900
"""


def url_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bursts of five or more hits on one URL, with at most 60 seconds between consecutive hits."""
    return traffic.find_bursts(read_table(spark, data_dir, "search_log"))


URL_BURSTS_SQL = f"""
WITH {HITS},
second AS (
    SELECT url, ts, count(*) AS n, ts > lag(ts) OVER (PARTITION BY url ORDER BY ts) + INTERVAL 60 SECOND AS after_gap
    FROM hit GROUP BY url, ts
)
SELECT url, min(ts) AS first_ts, max(ts) AS last_ts, sum(n)::BIGINT AS hits, max(n) AS peak_per_second
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY url ORDER BY ts) AS run_no FROM second)
GROUP BY url, run_no HAVING sum(n) >= 5
"""


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize late-arriving hits per day, measuring lateness against the maximum event time seen so far."""
    return traffic.daily_lateness(read_table(spark, data_dir, "search_log"))


ARRIVAL_LATENESS_SQL = f"""
WITH {HITS}
SELECT ts::DATE AS hit_day, count(*) AS hits, count(*) FILTER (late > 0) AS late_hits,
       count(*) FILTER (late > 60) AS late_over_minute, count(*) FILTER (late > 3600) AS late_over_hour,
       count(*) FILTER (late > 86400) AS late_over_day, max(late) AS max_lateness_s
FROM (SELECT ts, date_diff('second', ts, max(ts) OVER (ORDER BY seq)) AS late FROM hit) GROUP BY 1
"""
