"""Scalability tests: physical plan shape, fault tolerance and correctness of the large-table code paths."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

import logtally
from logtally.plans.catalog import get_reference_sql, discover_queries
from logtally.sources.tables import read_table
from tests.support import assert_same_table, run_duckdb, get_executed_plan

QUERIES = discover_queries()

# Queries whose strategy depends on input size: broadcast vs. shuffle, or short vs. long list.
SIZE_DEPENDENT_QUERIES = [
    *("popular_period", "batch_count", "batch_popular", "answer_requests"),
    *("precomputed_answers", "count_as_of_request"),
    *(
        "read_log_files",
        "duplicate_files",
        "ingest_strict",
        "dict_encode",
        "merge_logs",
        "zone_map",
        "chunk_prune",
    ),
    *(
        "ingest_log",
        "store_count",
        "store_popular",
        "store_audit",
        "store_append",
        "store_compact",
        "dict_compact",
    ),
    *(
        "rolling_popular",
        "popular_rank_changes",
        "stream_dictionary",
        "stream_dedup",
        "stream_spike_alerts",
    ),
]

# Methods with more bytecode than this are never JIT-compiled, so the JVM always interprets them.
MAX_COMPILED_METHOD_BYTES = 8000


def test_large_table_code_paths_match_reference_sql(
    spark, odd_dir, as_if_large, subtests
):
    def run_query(name):
        return QUERIES[name](spark, odd_dir).toArrow()

    with ThreadPoolExecutor(max_workers=6) as pool:
        futures = {
            name: pool.submit(run_query, name) for name in SIZE_DEPENDENT_QUERIES
        }
    for name, future in futures.items():
        with subtests.test(name):
            assert_same_table(
                future.result(), run_duckdb(odd_dir, get_reference_sql(QUERIES[name]))
            )


@pytest.mark.parametrize(
    "name", ["hits_per_url", "zone_map", "arrival_lateness", "store_popular"]
)
def test_partially_executed_query_recovers_from_shuffle_and_cache_loss(
    spark, odd_dir, name
):
    result_df = QUERIES[name](spark, odd_dir)
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert_same_table(
        result_df.toArrow(), run_duckdb(odd_dir, get_reference_sql(QUERIES[name]))
    )


def test_period_filter_and_projection_are_pushed_down(spark, sample_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(
        logtally.popular(read_table(spark, sample_dir, "search_log"), "2024-12", 3)
    )
    assert (
        "GreaterThanOrEqual(ts,2024-12-01T00:00), LessThan(ts,2025-01-01T00:00)" in plan
    )
    assert "ReadSchema: struct<ts:timestamp_ntz,url:string>" in plan
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize(
    "name",
    ["popular_every_period", "trending_urls", "popular_hosts", "prefix_suggestions"],
)
def test_top_n_limit_is_applied_before_shuffle(spark, odd_dir, name):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_executed_plan(QUERIES[name](spark, odd_dir))
    )


@pytest.mark.parametrize(
    "name",
    ["chunk_prune", "approx_count_ranges", "period_overlap", "approx_period_overlap"],
)
def test_range_and_pair_joins_are_equi_joins(spark, odd_dir, name):
    assert not re.search(
        "NestedLoop|Cartesian", get_executed_plan(QUERIES[name](spark, odd_dir))
    )


@pytest.mark.parametrize(
    "name", ["log_parse", "log_quality_report", "count_period", "count_every_period"]
)
def test_codegen_methods_stay_below_jit_size_limit(
    spark, odd_dir, settings, capsys, name
):
    settings({"spark.sql.adaptive.enabled": "false"})
    QUERIES[name](spark, odd_dir).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < MAX_COMPILED_METHOD_BYTES
    )
