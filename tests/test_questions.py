"""Tests for distinct-count and top-N queries over a single prefix, multiple ranges and request tables."""

import json
import random

import pytest
from pyspark.sql.functions import col, timestamp_seconds

import logtally
from logtally.operators.hits import merge_periods
from logtally.operators.periods import count_periods, popular_periods
from logtally.operators.precomputed import PrecomputedLog, precompute_answers
from logtally.plans import requests as request_plans
from logtally.sources.scratch import materialize
from tests.support import run_duckdb, make_log_df, rows, to_epoch_seconds, to_tuples


@pytest.fixture
def log(spark):
    return make_log_df(
        spark,
        [
            ("2023-12-31 23:59:59", "before"),
            ("2024-01-01 00:00:00", "b"),
            ("2024-01-01 00:00:00", "b"),
            ("2024-03-10 02:30:00", ""),
            ("2024-06-01 12:00:00", "\U0001f600"),
            ("2024-06-01 12:00:00", "￮"),
            ("2024-12-30 23:59:59", "B"),
            ("2024-12-31 00:00:00", "leap"),
            ("2024-06-01 12:00:00", None),
            (None, "b"),
        ],
    )


def test_count_returns_distinct_urls_in_period(log):
    assert rows(logtally.count(log, "2024")) == [(5,)]
    assert rows(logtally.count(log, "2024", calendar_years=True)) == [(6,)]
    assert rows(logtally.count(log, "2024-03-10 02")) == [(1,)]
    assert rows(logtally.count(log, "2020")) == [(0,)]


@pytest.mark.parametrize("size", [0, 2, 100, 2**32 - 1])
def test_popular_breaks_ties_by_utf8_bytes(log, size):
    top_urls = [("b", 2), ("", 1), ("B", 1), ("￮", 1), ("\U0001f600", 1)][:size]
    assert rows(logtally.popular(log, "2024", size)) == [
        (rank, *entry, len(top_urls)) for rank, entry in enumerate(top_urls)
    ]


def test_timezone_aware_timestamps_are_treated_as_instants(spark):
    log_df = spark.range(
        to_epoch_seconds("2024-06-01 11:59:58"), to_epoch_seconds("2024-06-01 12:00:03")
    ).select(timestamp_seconds("id").alias("ts"), col("id").cast("string").alias("url"))
    assert rows(
        count_periods(log_df, ["2024-06-01 11", "2024-06-01 12"]), "distinct_urls"
    ) == [(2,), (3,)]


def test_rejects_invalid_arguments(log):
    with pytest.raises(logtally.MalformedPeriod, match="'2024-13'"):
        logtally.count(log, "2024-13")
    with pytest.raises(logtally.MalformedPeriod):
        popular_periods(log, {"2024": 1, "soon": 1})
    with pytest.raises(ValueError, match="negative"):
        logtally.popular(log, "2024", -1)


def test_precomputed_results_match_direct_queries(log):
    precomputed = PrecomputedLog(log, materialize(precompute_answers(log, 3)), 3)
    for prefix in (
        "2024",
        "2024-12",
        "2024-06-01",
        "2024-03-10 02",
        "2024 01",
        "2024-01-01 00:00",
        "2020",
    ):
        assert rows(precomputed.count(prefix)) == rows(logtally.count(log, prefix))
        assert rows(precomputed.popular(prefix, 3)) == rows(
            logtally.popular(log, prefix, 3)
        )
    assert precomputed.popular("2024", 4).count() == 4


def test_merge_periods_closes_smallest_gaps_first():
    periods = [
        logtally.Period(*bounds)
        for bounds in [(50, 60), (0, 10), (5, 8), (10, 12), (14, 20), (100, 101)]
    ]
    assert merge_periods(periods) == [(0, 12), (14, 20), (50, 60), (100, 101)]
    assert merge_periods(periods, at_most=3) == [(0, 20), (50, 60), (100, 101)]
    assert merge_periods(periods, at_most=1) == [(0, 101)]


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_json_responses_match_batch_results(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    valid_requests = run_duckdb(
        data_dir,
        f"SELECT request_id, kind FROM ({request_plans.REQUEST_PARSE_SQL}) WHERE status = 'ok'",
    )
    expected = {
        request_id: {"queries": []} for request_id, _ in to_tuples(valid_requests)
    }
    for request_id, _, _, distinct_urls in to_tuples(
        run_duckdb(data_dir, request_plans.BATCH_COUNT_SQL)
    ):
        expected[request_id] = {"count": distinct_urls}
    for request_id, _, url, hits, _ in sorted(
        to_tuples(run_duckdb(data_dir, request_plans.BATCH_POPULAR_SQL))
    ):
        expected[request_id]["queries"].append({"query": url, "count": str(hits)})

    responses = rows(request_plans.batch_json_responses(spark, data_dir))
    assert [response[:2] for response in responses] == sorted(to_tuples(valid_requests))
    for request_id, kind, n_results, body in responses:
        assert json.loads(body) == expected[request_id]
        assert n_results == (
            len(expected[request_id]["queries"]) if kind == "popular" else None
        )
