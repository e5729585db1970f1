"""Tests comparing ordering, ranking, joins and connected components with brute-force results on skewed data."""

import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import array, asc, collect_list, desc, sort_array, struct
from logtally.operators.components import connected_components
from logtally.operators.joins import is_broadcastable, join_lookup
from logtally.operators.ordering import (
    with_row_number,
    with_group_row_number,
    with_running_max,
    with_slices,
)
from logtally.operators.ranking import top_per_group
from tests.support import get_executed_plan, make_df, largest_partition_share, rows


@pytest.fixture
def skewed(spark):
    """Return 900 rows as a list and a DataFrame: a unique id, a key that is 0 in about half, and a value with many ties."""
    rng = random.Random(3)
    data = [
        (i**3 - 5000, rng.choice([0, rng.randrange(40)]), rng.randrange(-20, 20))
        for i in range(900)
    ]
    return data, make_df(
        spark, "id bigint, key bigint, value bigint", rng.sample(data, len(data))
    ).repartition(5)


def test_row_number_follows_global_sort_order(skewed, as_if_large):
    data, df = skewed
    numbered_df = with_row_number(df, ["key", desc("id")], "place", start=7)
    sorted_data = sorted(data, key=lambda row: (row[1], -row[0]))
    assert [tuple(row) for row in numbered_df.collect()] == [
        (*row, row_number) for row_number, row in enumerate(sorted_data, 7)
    ]
    assert largest_partition_share(numbered_df) < 0.25


def test_group_row_number_handles_groups_spanning_partitions(skewed, either_route):
    data, df = skewed
    groups = {key: [row for row in data if row[1] == key] for _, key, _ in data}
    expected = [(*row, groups[row[1]].index(row), len(groups[row[1]])) for row in data]
    assert rows(with_group_row_number(df, ["key"], ["id"], "place")) == expected


@pytest.mark.parametrize("size", [0, 2, 30])
def test_top_per_group(skewed, as_if_large, size):
    data, df = skewed
    groups = {
        key: sorted((-value, id_) for id_, row_key, value in data if row_key == key)
        for _, key, _ in data
    }
    expected = sorted(
        (key, rank, id_)
        for key, group in groups.items()
        for rank, (_, id_) in enumerate(group[:size])
    )
    assert (
        rows(
            top_per_group(df, ["key"], [desc("value"), asc("id")], size),
            "key",
            "rank_no",
            "id",
        )
        == expected
    )


@pytest.mark.parametrize("initial", [None, 300])
def test_running_max_propagates_across_slices(spark, initial):
    rng = random.Random(4)
    keys = [i**2 for i in range(600)] + [2**62, 2**62 + 1]
    values = [rng.randrange(-100, i + 1) for i in range(len(keys))]
    df = make_df(spark, "key bigint, value bigint", list(zip(keys, values))[::-1])
    expected = list(accumulate(values, max, initial=initial))[-len(keys) :]
    assert rows(
        with_running_max(df, "key", "value", "top", initial), "key", "top"
    ) == list(zip(keys, expected))


@pytest.mark.parametrize("n_rows", [1200, 3600])
def test_running_max_scales_partition_count_with_row_count(spark, settings, n_rows):
    settings({"spark.logtally.rowsPerTask": "100"})
    rng = random.Random(6)
    values = [rng.randrange(i + 1) for i in range(n_rows)]
    result_df = with_running_max(
        make_df(spark, "key bigint, value bigint", enumerate(values)),
        "key",
        "value",
        "top",
    )
    partitions = result_df.select("key", "top").rdd.glom().collect()
    assert sorted(row for partition in partitions for row in partition) == list(
        enumerate(accumulate(values, max))
    )
    assert max(map(len, partitions)) <= 110


def test_slices_are_balanced_for_non_uniform_keys(skewed):
    sizes = [
        size
        for _, size in rows(
            with_slices(skewed[1], "id", "slice").groupBy("slice").count()
        )
    ]
    assert max(sizes) < 0.06 * sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, skewed, either_route, how):
    df = skewed[1].union(
        make_df(
            spark,
            "id bigint, key bigint, value bigint",
            [(n, None, 0) for n in range(20)],
        )
    )
    labels = [(0, "again"), (None, "none")] + [
        (key, str(key)) for key in range(0, 60, 2)
    ]
    lookup_df = make_df(spark, "key int, label string", labels)
    assert rows(join_lookup(df, lookup_df, ["key"], how)) == rows(
        df.join(lookup_df, "key", how)
    )


def test_lookup_join_mitigates_skew_when_lookup_is_too_large_to_broadcast(
    spark, skewed, as_if_large
):
    lookup_df = make_df(
        spark, "key bigint, label string", [(key, str(key)) for key in range(40)]
    )
    assert largest_partition_share(skewed[1].join(lookup_df, "key")) > 0.45
    joined_df = join_lookup(skewed[1], lookup_df, ["key"])
    assert largest_partition_share(joined_df) < 0.25
    assert "SortMergeJoin" in get_executed_plan(joined_df)


def test_is_broadcastable_accounts_for_byte_size(spark, settings):
    settings({"spark.logtally.broadcastBytes": "1000"})
    long_text_df = make_df(spark, "url string", [("x" * 2000,)])
    assert is_broadcastable(make_df(spark, "url string", [("x",), (None,)]))
    assert not is_broadcastable(long_text_df)
    assert not is_broadcastable(
        long_text_df.select(array(struct("url")).alias("results"))
    )


def test_connected_components_of_chain_star_and_cycle(spark, either_route):
    chain = range(60)
    star = range(100, 140)
    cycle = range(-5, 0)
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, 120) for leaf in star),
        *zip(cycle, [*cycle[1:], cycle[0]]),
        (3, 2),
    ]
    components_df = connected_components(make_df(spark, "a bigint, b bigint", edges))
    grouped_df = components_df.groupBy("component").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    assert rows(grouped_df, "nodes") == [(list(cycle),), (list(chain),), (list(star),)]
