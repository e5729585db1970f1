"""Check that each approximate query stays within its error bound of the exact result."""

import math
from collections import defaultdict
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from logtally.plans import estimates, periods, store, streams
from logtally.plans.shared_sql import DAILY_HITS, HITS
from tests.odd_tables import write_edge_case_tables
from tests.support import run_duckdb, rows, to_tuples


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write tables with far more distinct URLs than any sketch can hold and near-threshold heavy hitters at the end."""
    data_dir = write_edge_case_tables(tmp_path_factory.mktemp("crowded"))
    log_sql = """
        SELECT n AS seq, TIMESTAMP '2024-11-30' + to_seconds(n * 7919 % 259200) AS ts,
               if(n < 200000, 'rare ' || n % 150000, 'frequent ' || floor(sqrt(n - 200000) / 8)) AS url
        FROM range(300000) AS numbers(n)"""
    hits_sql = f"""
        SELECT seq AS row_id, 0::BIGINT AS chunk_id, epoch(ts)::BIGINT AS epoch_s, seq % 170000 AS url_id
        FROM ({log_sql})"""
    for name, sql in (("search_log", log_sql), ("store_hits", hits_sql)):
        pq.write_table(
            run_duckdb(data_dir, sql),
            f"{data_dir}/{name}.parquet",
            row_group_size=40_000,
        )
    return data_dir


@pytest.fixture(params=["odd_dir", "sample_dir", "crowded_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_mostly_within_limits(errors_and_limits):
    assert sum(error <= limit for error, limit in errors_and_limits) >= 0.99 * len(
        errors_and_limits
    )
    assert all(error <= 2 * limit for error, limit in errors_and_limits)


def assert_close_counts(estimated, exact):
    """Assert that the last column, a distinct count, is within tolerance and all other columns match exactly."""
    exact = sorted(to_tuples(exact))
    assert [row[:-1] for row in estimated] == [row[:-1] for row in exact]
    assert_mostly_within_limits(
        [
            (abs(a[-1] - b[-1]), max(2, 0.05 * b[-1]) if b[-1] else 0)
            for a, b in zip(estimated, exact)
        ]
    )


def test_approx_distinct_urls_per_period(spark, data_dir):
    exact = run_duckdb(
        data_dir,
        f"FROM ({periods.COUNT_EVERY_PERIOD_SQL}) WHERE grain NOT IN ('minute', 'second')",
    )
    assert_close_counts(rows(estimates.approx_count_periods(spark, data_dir)), exact)


def test_approx_distinct_urls_per_arbitrary_range(spark, data_dir):
    exact = run_duckdb(
        data_dir, f"SELECT range_id, distinct_urls FROM ({store.STORE_COUNT_SQL})"
    )
    assert_close_counts(rows(estimates.approx_count_ranges(spark, data_dir)), exact)


def test_approx_distinct_urls_per_sliding_window(spark, data_dir):
    sql = f"""
        WITH {HITS}
        SELECT window_start, count(*), count(DISTINCT url)
        FROM (SELECT url, ts::DATE + to_hours(hour(ts) // 6 * 6 - unnest([0, 6, 12, 18])) AS window_start FROM hit)
        GROUP BY 1"""
    assert_close_counts(
        rows(streams.stream_approx_count(spark, data_dir)), run_duckdb(data_dir, sql)
    )


def test_approx_url_overlap_between_days(spark, data_dir):
    urls_by_day = sorted(
        to_tuples(
            run_duckdb(
                data_dir,
                f"WITH {DAILY_HITS} SELECT hit_day, list(url) FROM daily GROUP BY 1",
            )
        )
    )
    day_pairs = list(combinations([(day, set(urls)) for day, urls in urls_by_day], 2))
    estimated = rows(estimates.approx_period_overlap(spark, data_dir))
    errors_and_limits = []
    assert [row[:2] for row in estimated] == [(a[0], b[0]) for a, b in day_pairs]
    for (_, _, union, intersection), ((_, a), (_, b)) in zip(estimated, day_pairs):
        assert 0 <= intersection <= union
        errors_and_limits.append(
            (
                max(abs(union - len(a | b)), abs(intersection - len(a & b))),
                max(3, 0.05 * len(a | b)),
            )
        )
    assert_mostly_within_limits(errors_and_limits)


def test_approx_heavy_hitters_per_month(spark, data_dir):
    sql = f"WITH {HITS} SELECT date_trunc('month', ts)::DATE, url, count(*) FROM hit GROUP BY ALL"
    exact = {
        (month, url): hits for month, url, hits in to_tuples(run_duckdb(data_dir, sql))
    }
    monthly_totals = defaultdict(int)
    for (month, _), hits in exact.items():
        monthly_totals[month] += hits
    estimated = rows(estimates.approx_popular(spark, data_dir))
    assert {
        key for key, hits in exact.items() if hits >= 0.005 * monthly_totals[key[0]]
    } <= {row[:2] for row in estimated}
    for month, url, est_hits, month_hits in estimated:
        assert month_hits == monthly_totals[month]
        assert exact[month, url] >= 0.003 * month_hits
        assert abs(est_hits - exact[month, url]) <= 0.001 * month_hits


def test_approx_hits_per_url(spark, data_dir):
    sql = f"""
        WITH {HITS}
        SELECT url_id, count(ts), (SELECT count(*) FROM hit) FROM store_urls LEFT JOIN hit USING (url) GROUP BY 1"""
    exact = sorted(to_tuples(run_duckdb(data_dir, sql)))
    estimated = rows(estimates.approx_url_hits(spark, data_dir))
    assert [row[0] for row in estimated] == [row[0] for row in exact]
    overcounts = [a[1] - b[1] for a, b in zip(estimated, exact)]
    assert min(overcounts) >= 0
    assert sum(
        error <= math.ceil(0.0001 * exact[0][2]) for error in overcounts
    ) >= 0.99 * len(overcounts)


def test_approx_quantiles_of_hits_per_url(spark, data_dir):
    sql = f"WITH {DAILY_HITS} SELECT hit_day, list(hits ORDER BY hits) FROM daily GROUP BY 1"
    exact = dict(to_tuples(run_duckdb(data_dir, sql)))
    estimated = rows(estimates.approx_hits_quantiles(spark, data_dir))
    assert [row[:2] for row in estimated] == [
        (day, len(exact[day])) for day in sorted(exact)
    ]
    for day, n, *values in estimated:
        assert values == sorted(values)
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            ranks = [rank for rank, hits in enumerate(exact[day], 1) if hits == value]
            assert any(abs(rank - quantile * n) <= 0.005 * n + 1 for rank in ranks)
