"""Query plans for as-of joins across logs, URL set operations, substring matching and traffic segmentation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from logtally.operators.as_of import join_next_hits, join_previous_hits
from logtally.operators.dictionary import decode
from logtally.plans.shared_sql import BOTH_LOGS, HITS, NORMAL_URLS
from logtally.plans.staging import output_path
from logtally.reports.lags import LAG_BUCKET_BOUNDS, lag_profile
from logtally.reports.segments import heavy_traffic_cells, watch_list_hits
from logtally.sources.tables import read_table
from logtally.store.url_sets import (
    add_url_sets,
    compute_cohort_retention,
    count_sets,
    get_urls_in_set,
)

BACK_AFTER_A_MONTH = "([2024-10] AND [2024-12]) EXCEPT [2024-11]"
SET_EXPRESSIONS = (
    "[2024]",
    "[2024-10] AND [2024-11] AND [2024-12]",
    "[2024-12] EXCEPT ([2024-10] OR [2024-11])",
    BACK_AFTER_A_MONTH,
    "[2024-12-31] EXCEPT [2024]",
    "([2024-12-12 14] OR [2024-12-12 15]) EXCEPT [2024-12-11]",
    "([2024-11] EXCEPT [2024-12 10]) OR ([2024-12 10] EXCEPT [2024-11])",
    "[2024-11] AND [2023-06]",
)
ALWAYS_WATCHED = ["", "%", "//", "%2F", ".example", "?ref=feed"]
HEAVY_SHARE = 0.001


def previous_site_hit(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each gateway hit to the latest strictly earlier site search for its URL to measure gateway lag."""
    return join_previous_hits(
        read_table(spark, data_dir, "gateway_log"),
        read_table(spark, data_dir, "search_log"),
        "site",
    )


PREVIOUS_SITE_HIT_SQL = f"""
WITH {HITS}, site AS (SELECT url, ts AS site_ts, max(seq) AS site_seq FROM hit GROUP BY ALL)
SELECT seq, ts, gateway_log.url, site_seq, site_ts, date_diff('second', site_ts, ts) AS gap_s
FROM gateway_log ASOF LEFT JOIN site ON gateway_log.url = site.url AND ts > site_ts
WHERE ts IS NOT NULL AND gateway_log.url IS NOT NULL
"""


def next_gateway_hit(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each site search to the first gateway hit for its URL at or after it to measure coverage and lag."""
    site_log, gateway_log = (
        read_table(spark, data_dir, name) for name in ("search_log", "gateway_log")
    )
    return join_next_hits(site_log, gateway_log, "gateway")


_GATEWAY_SECONDS = """gateway AS (
    SELECT url, ts AS gateway_ts, min(seq) AS gateway_seq FROM gateway_log
    WHERE ts IS NOT NULL AND url IS NOT NULL GROUP BY ALL
)"""

NEXT_GATEWAY_HIT_SQL = f"""
WITH {HITS}, {_GATEWAY_SECONDS}
SELECT seq, ts, hit.url, gateway_seq, gateway_ts, date_diff('second', ts, gateway_ts) AS gap_s
FROM hit ASOF LEFT JOIN gateway ON hit.url = gateway.url AND ts <= gateway_ts
"""


def gateway_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket each day's site searches by the direction and size of the lag to the nearest gateway hit for their URL."""
    return lag_profile(
        read_table(spark, data_dir, "search_log"),
        read_table(spark, data_dir, "gateway_log"),
    )


GATEWAY_LAG_PROFILE_SQL = f"""
WITH {HITS}, {_GATEWAY_SECONDS},
gaps AS (
    SELECT ts, hit.url, date_diff('second', earlier.gateway_ts, ts) AS back,
           date_diff('second', ts, later.gateway_ts) AS ahead, least(back, ahead) AS gap
    FROM hit ASOF LEFT JOIN gateway AS earlier ON hit.url = earlier.url AND ts >= earlier.gateway_ts
    ASOF LEFT JOIN gateway AS later ON hit.url = later.url AND ts <= later.gateway_ts
)
SELECT ts::DATE AS hit_day,
       CASE gap WHEN 0 THEN 'same' WHEN back THEN 'earlier' WHEN ahead THEN 'later' ELSE 'never' END AS side,
       [bound FOR bound IN {list(LAG_BUCKET_BOUNDS)} IF gap <= bound][1]::BIGINT AS within_s,
       count(*) AS hits, count(DISTINCT url) AS distinct_urls
FROM gaps GROUP BY 1, 2, 3
"""


def _write_url_sets(spark: SparkSession, data_dir: str, output_dir: str | None) -> str:
    url_sets_dir = output_path(spark, output_dir, "url_sets")
    add_url_sets(read_table(spark, data_dir, "store_hits"), url_sets_dir)
    return url_sets_dir


def period_set_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write hourly URL sets, then count retained, new, churned and returning URLs using only those sets."""
    return count_sets(
        spark, _write_url_sets(spark, data_dir, output_dir), SET_EXPRESSIONS
    )


PERIOD_SET_COUNTS_SQL = """
WITH hit AS (SELECT url_id, make_timestamp(epoch_s * 1000000)::VARCHAR AS ts FROM store_hits),
year AS (SELECT DISTINCT url_id FROM hit WHERE ts >= '2024' AND ts < '2024-12-31'),
oct AS (SELECT url_id FROM hit WHERE ts LIKE '2024-10%'),
nov AS (SELECT url_id FROM hit WHERE ts LIKE '2024-11%'),
dec AS (SELECT url_id FROM hit WHERE ts LIKE '2024-12%'),
from_ten AS (SELECT url_id FROM hit WHERE ts >= '2024-12-01 10' AND ts < '2024-12-02 10')
SELECT 1::BIGINT AS expression_no, count(*) AS distinct_urls FROM year
UNION ALL SELECT 2, count(*) FROM (FROM oct INTERSECT FROM nov INTERSECT FROM dec)
UNION ALL SELECT 3, count(*) FROM (FROM dec EXCEPT (FROM oct UNION FROM nov))
UNION ALL SELECT 4, count(*) FROM ((FROM oct INTERSECT FROM dec) EXCEPT FROM nov)
UNION ALL SELECT 5, count(*) FROM (SELECT url_id FROM hit WHERE ts LIKE '2024-12-31%' EXCEPT FROM year)
UNION ALL SELECT 6, count(*) FROM (SELECT url_id FROM hit WHERE ts >= '2024-12-12 14' AND ts < '2024-12-12 16'
                                   EXCEPT SELECT url_id FROM hit WHERE ts LIKE '2024-12-11%')
UNION ALL SELECT 7, count(*) FROM ((FROM nov EXCEPT FROM from_ten) UNION (FROM from_ten EXCEPT FROM nov))
UNION ALL SELECT 8, count(*) FROM (FROM nov INTERSECT SELECT url_id FROM hit WHERE ts LIKE '2023-06%')
"""


def period_set_members(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the URLs searched in October and December but not November, using the stored sets and the dictionary."""
    url_ids = get_urls_in_set(
        spark, _write_url_sets(spark, data_dir, output_dir), BACK_AFTER_A_MONTH
    )
    return decode(url_ids, read_table(spark, data_dir, "store_urls"))


PERIOD_SET_MEMBERS_SQL = """
WITH member AS (
    SELECT url_id FROM (SELECT url_id, strftime(make_timestamp(epoch_s * 1000000), '%Y-%m') AS month FROM store_hits)
    GROUP BY url_id HAVING bool_or(month = '2024-10') AND bool_or(month = '2024-12') AND bool_and(month <> '2024-11')
)
SELECT url_id, coalesce(store_urls.url, 'ERROR') AS url, store_urls.url IS NOT NULL AS is_known
FROM member LEFT JOIN store_urls USING (url_id)
"""


def url_cohorts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute daily retention for URL cohorts grouped by first-seen date, using only the stored sets."""
    return compute_cohort_retention(spark, _write_url_sets(spark, data_dir, output_dir))


URL_COHORTS_SQL = """
WITH seen AS (SELECT DISTINCT url_id, make_timestamp(epoch_s * 1000000)::DATE AS hit_day FROM store_hits),
cohort AS (
    SELECT url_id, min(hit_day) AS cohort_day, count(*) OVER (PARTITION BY min(hit_day)) AS cohort_urls
    FROM seen GROUP BY url_id
)
SELECT cohort_day, hit_day - cohort_day AS age_days, count(*) AS returning_urls, cohort_urls
FROM seen JOIN cohort USING (url_id) GROUP BY ALL
"""


def substring_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct URLs and hits that contain each reviewed URL or default watchlist pattern as a substring."""
    reviewed_urls = read_table(spark, data_dir, "url_reviews").select(
        col("url").alias("pattern_text")
    )
    patterns = reviewed_urls.union(spark.range(1).select(explode(lit(ALWAYS_WATCHED))))
    return watch_list_hits(read_table(spark, data_dir, "search_log"), patterns)


SUBSTRING_HITS_SQL = f"""
WITH {HITS}, counted AS (SELECT url, count(*) AS n FROM hit GROUP BY url),
pattern AS (SELECT url AS pattern_text FROM url_reviews WHERE url IS NOT NULL UNION SELECT unnest({ALWAYS_WATCHED}))
SELECT pattern_text, count(url) AS distinct_urls, coalesce(sum(n), 0)::BIGINT AS hits,
       first(url ORDER BY n DESC, url) AS top_url
FROM pattern LEFT JOIN counted ON contains(url, pattern_text) GROUP BY pattern_text
"""


def heavy_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an iceberg cube over log, host, weekday and hour, keeping cells with at least 0.1% of all hits."""
    logs = {
        "site": read_table(spark, data_dir, "search_log"),
        "gateway": read_table(spark, data_dir, "gateway_log"),
    }
    return heavy_traffic_cells(logs, HEAVY_SHARE)


HEAVY_CELLS_SQL = f"""
WITH {BOTH_LOGS}, {NORMAL_URLS},
placed AS (
    SELECT log_name AS log, url, isodow(ts) AS weekday, hour(ts) AS hour,
           if(is_link, regexp_replace(regexp_split_to_array(normal_url, '[/?#: ]')[4], '^www[.]', ''), '') AS host
    FROM normal_hit
)
SELECT coalesce(log, 'ALL') AS log_name, coalesce(host, 'ALL') AS host_name, coalesce(weekday, -1) AS weekday_no,
       coalesce(hour, -1) AS hour_of_day, count(*) AS hits, count(DISTINCT url) AS distinct_urls
FROM placed GROUP BY CUBE (log, host, weekday, hour) HAVING hits > 0 AND 1000 * hits >= (SELECT count(*) FROM hit)
"""
