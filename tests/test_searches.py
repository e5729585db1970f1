"""Test as-of joins, set expressions, substring joins and iceberg cubes against pure Python references."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import product

import pytest

from logtally.functions.periods import MalformedPeriod, parse_period
from logtally.functions.sets import MalformedExpression, parse_expression
from logtally.functions.times import DAY
from logtally.operators.as_of import as_of_join
from logtally.operators.cubes import iceberg_cube
from logtally.operators.substrings import join_containing
from logtally.reports.lags import lag_profile
from logtally.reports.segments import heavy_traffic_cells, watch_list_hits
from logtally.store.url_sets import (
    add_url_sets,
    compute_cohort_retention,
    count_sets,
    get_urls_in_set,
)
from tests.support import (
    get_executed_plan,
    make_df,
    largest_partition_share,
    make_log_df,
    moment,
    rows,
    to_epoch_seconds,
)

EVENTS_SCHEMA = "id bigint, key string, time bigint"
ENCODED_SCHEMA = "epoch_s bigint, url_id bigint"


@pytest.mark.parametrize("direction", ["backward", "forward", "nearest"])
@pytest.mark.parametrize(("allow_equal", "tolerance"), [(False, None), (True, 3)])
def test_as_of_join_matches_brute_force(
    spark, either_route, allow_equal, tolerance, direction
):
    rng = random.Random(1)
    keys = ["hot"] * 20 + ["", None, *"abcdefghijklmnop"]
    times = [None, -(2**61), 2**61, *[7] * 20, *range(-40, 40)]
    left, right = (
        [(row_id, rng.choice(keys), rng.choice(times)) for row_id in range(n)]
        for n in (500, 90)
    )

    def find_match(key, time):
        candidates = [
            (r_time, r_id)
            for r_id, r_key, r_time in right
            if None not in (key, time, r_time) and r_key == key
        ]
        earlier = [
            candidate for candidate in candidates if candidate[0] < time + allow_equal
        ]
        later = [
            candidate for candidate in candidates if candidate[0] > time - allow_equal
        ]
        eligible = {"backward": earlier, "forward": later, "nearest": earlier + later}[
            direction
        ]
        best = min(
            eligible,
            key=lambda candidate: (
                abs(candidate[0] - time),
                candidate[0],
                -candidate[1],
            ),
            default=None,
        )
        return (
            best
            if best and (tolerance is None or abs(time - best[0]) <= tolerance)
            else (None, None)
        )

    input_dfs = make_df(spark, EVENTS_SCHEMA, left), make_df(
        spark, EVENTS_SCHEMA, right
    )
    joined_df = as_of_join(
        *input_dfs, ["key"], "time", allow_equal, tolerance, direction
    )
    assert rows(joined_df, "id", "key", "time", "match.*") == [
        (*row, *find_match(*row[1:])) for row in left
    ]


def test_as_of_join_handles_skew_on_single_key_and_timestamp(spark, settings):
    settings(
        {
            "spark.logtally.rowsPerSalt": "500",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    left_df = spark.range(20_000).selectExpr(
        "id", "'hot' AS key", "1700000009L AS time"
    )
    right_df = spark.range(20_000).selectExpr(
        "id", "'hot' AS key", "1700000008L + id % 2 AS time"
    )
    joined_df = as_of_join(left_df, right_df, ["key"], "time").filter(
        "match.id = 19998"
    )
    assert joined_df.count() == 20_000 and largest_partition_share(joined_df) < 0.4


def test_lag_profile_matches_known_values(spark):
    site_df = make_log_df(
        spark,
        [
            *((time, "a") for time in (100, 100, 110, 115, 900)),
            (95, ""),
            (100, "b"),
            (None, "a"),
        ],
    )
    gateway_df = make_log_df(
        spark, [(100, "a"), (120, "a"), (120, "a"), (100, ""), (100, None)]
    )
    assert rows(lag_profile(site_df, gateway_df, [10, 0]).drop("hit_day")) == [
        ("earlier", None, 1, 1),
        ("earlier", 10, 1, 1),
        ("later", 10, 2, 2),
        ("never", None, 1, 1),
        ("same", 0, 2, 1),
    ]
    with pytest.raises(ValueError, match="unknown direction"):
        as_of_join(site_df, gateway_df, ["url"], "seq", direction="sideways")


@pytest.mark.parametrize("key", ["id % 999", "if(id % 3 = 0, 0, id % 999)"])
def test_as_of_join_scales_beyond_session_shuffle_partitions_for_large_tables(
    spark, settings, key
):
    settings({"spark.logtally.rowsPerSalt": "200", "spark.logtally.rowsPerTask": "500"})
    events_df = spark.range(6000).selectExpr("id", f"{key} AS key", "id AS time")
    partitions = (
        as_of_join(events_df, events_df, ["key"], "time")
        .select("id", "key", "match.id")
        .rdd.glom()
        .collect()
    )
    last_id_by_key, expected = {}, []
    for row_id, join_key in rows(events_df, "id", "key"):
        expected.append((row_id, join_key, last_id_by_key.get(join_key)))
        last_id_by_key[join_key] = row_id
    assert sorted(row for partition in partitions for row in partition) == expected
    assert max(map(len, partitions)) <= 500


def test_lag_profile_is_independent_of_partitioning(spark, settings):
    rng = random.Random(7)
    urls = ["hot"] * 20 + ["", None, *"abcdefghijklmnop"]
    hits = [
        (rng.choice([DAY, rng.randrange(3 * DAY)]), rng.choice(urls))
        for _ in range(1500)
    ]
    site_df = make_log_df(spark, hits[:1000])
    gateway_df = make_log_df(spark, hits[1000:])
    expected = rows(lag_profile(site_df, gateway_df))
    settings({"spark.logtally.rowsPerSalt": "50", "spark.logtally.rowsPerTask": "50"})
    assert rows(lag_profile(site_df, gateway_df)) == expected


def test_cohort_retention_matches_reference_with_out_of_order_hits(spark, tmp_path):
    rng = random.Random(5)
    folder = str(tmp_path / "sets")
    hits = [
        (
            rng.randrange(-9 * DAY, 9 * DAY),
            rng.choice([-(2**63), 2**63 - 1, *range(-70, 90)]),
        )
        for _ in range(600)
    ]
    for batch in (hits[:400], hits[300:]):
        add_url_sets(make_df(spark, ENCODED_SCHEMA, batch), folder)
    day_url_pairs = sorted(
        {(time // DAY, url_id) for time, url_id in hits}, reverse=True
    )
    first_day = {url_id: day for day, url_id in day_url_pairs}
    retention = Counter(
        (first_day[url_id], day - first_day[url_id]) for day, url_id in day_url_pairs
    )
    expected = [
        (moment(cohort * DAY).date(), age, n, retention[cohort, 0])
        for (cohort, age), n in retention.items()
    ]
    assert rows(compute_cohort_retention(spark, folder)) == sorted(expected)


def test_set_expressions_match_python_sets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("logtally.store.url_sets.PERIODS_PER_PASS", 9)
    rng = random.Random(2)
    folder = str(tmp_path / "sets")
    ids = [
        -(2**63),
        2**63 - 1,
        *range(-70, 200),
        *(rng.getrandbits(62) for _ in range(30)),
    ]
    starts = [to_epoch_seconds("2024-11-29"), to_epoch_seconds("2024-12-29"), -2 * DAY]
    hits = [
        (
            rng.choice(starts) + rng.randrange(96) * 3600 - rng.randrange(2),
            rng.choice(ids),
        )
        for _ in range(2500)
    ]
    for batch in (hits[:1500], [*hits[1000:], (None, 1), (0, None)]):
        add_url_sets(make_df(spark, ENCODED_SCHEMA, batch), folder)

    def generate_expr(depth):
        if depth == 0:
            prefixes = "2024,2024-11,2024-12,2024-12-31,2024-12 10,2024-11-30 23,1969,1970 05,1969-12-31 23,2023-06"
            start_s, end_s = parse_period(prefix := rng.choice(prefixes.split(",")))
            return f"[{prefix}]", {
                url_id for time, url_id in hits if start_s <= time < end_s
            }
        (left_expr, left), (right_expr, right) = generate_expr(
            depth - 1
        ), generate_expr(rng.randrange(depth))
        operator, result = rng.choice(
            [("OR", left | right), ("and", left & right), ("EXCEPT", left - right)]
        )
        return f"({left_expr} {operator} {right_expr})", result

    expressions, expected = zip(*(generate_expr(i % 4) for i in range(40)))
    assert rows(count_sets(spark, folder, expressions)) == list(
        enumerate(map(len, expected), 1)
    )
    largest_idx = max(range(3, 40, 4), key=lambda i: len(expected[i]))
    assert rows(get_urls_in_set(spark, folder, expressions[largest_idx])) == list(
        zip(sorted(expected[largest_idx]))
    )
    assert rows(count_sets(spark, folder, [])) == []


def test_and_has_highest_precedence_and_other_operators_are_left_associative():
    assert parse_expression("[1] EXCEPT [2] OR [3] AND [4]") == parse_expression(
        "(([1])EXCEPT[2]) OR ([3] AND [4])"
    )


@pytest.mark.parametrize(
    "text",
    ["", "2024", "[2024", "[2024] AND", "([1]", "[1])", "[1] [2]", "[1] XOR [2]", "()"],
)
def test_malformed_expression_is_rejected(text):
    with pytest.raises(MalformedExpression, match="expected"):
        parse_expression(text)


def test_count_sets_rejects_invalid_periods_and_missing_store(spark, tmp_path):
    with pytest.raises(MalformedPeriod):
        count_sets(spark, str(tmp_path), ["[2024] OR [2024-13]"])
    for prefix in ("2024-12-12 14:00", "2024 10:30"):
        with pytest.raises(ValueError, match="whole hours"):
            count_sets(spark, str(tmp_path), ["[2024]", f"[2024] AND [{prefix}]"])
    with pytest.raises(FileNotFoundError):
        count_sets(spark, str(tmp_path), ["[2024]"])


def test_substring_join_matches_contains_without_nested_loop_join(spark, either_route):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices("aaab%_.é😀 ", k=rng.randrange(50))) for _ in range(200)
    ] + ["ab" * 30_000 + "é!"]
    patterns = [
        text[(start := rng.randrange(9)) : start + rng.randrange(40)] for text in texts
    ]
    patterns += [
        "",
        "A",
        "©",
        "ab" * 20,
        "ab" * 20_000 + "é!",
        "ab" * 30_001,
        *(text + "x" for text in texts[:9]),
    ]
    texts_df = make_df(spark, "id bigint, text string", enumerate([*texts, None]))
    joined_df = join_containing(
        texts_df,
        "text",
        make_df(spark, "pattern string", zip([*patterns, None])),
        "pattern",
    )
    expected = [
        (row_id, pattern)
        for row_id, text in enumerate(texts)
        for pattern in set(patterns)
        if pattern in text
    ]
    assert rows(joined_df, "id", "pattern") == sorted(expected)
    assert not any(
        name in get_executed_plan(joined_df.select("id"))
        for name in ("NestedLoop", "Cartesian")
    )


def test_watch_list_hits_match_known_values(spark):
    log_df = make_log_df(
        spark, [(0, "b a a"), (1, "a"), (2, "c"), (3, "c"), (4, ""), (None, "a")]
    )
    patterns_df = make_df(spark, "pattern_text string", zip(["a", "a", "", "z", None]))
    assert rows(watch_list_hits(log_df, patterns_df)) == [
        ("", 4, 5, "c"),
        ("a", 2, 2, "a"),
        ("z", 0, 0, None),
    ]
    assert rows(watch_list_hits(log_df, patterns_df.limit(0))) == []


@pytest.mark.parametrize("min_share", [0, 0.02])
def test_iceberg_cube_matches_filtered_full_cube(spark, either_route, min_share):
    rng = random.Random(4)
    domains = [
        ["a"] * 30 + [None, *"bcdefghijklmnopqrstuvwxyz"],
        [1, 1, 1, 2, 3],
        range(12),
        "uvwxyz",
        [1, 1, 2, 9],
    ]
    counts = [tuple(map(rng.choice, domains)) for _ in range(400)]
    cells = defaultdict(list)
    for *dimensions, url, hits in counts:
        for cell in set(product(*((value, None) for value in dimensions))):
            cells[cell] += [url] * hits
    min_hits = Fraction(str(min_share)) * len(cells[None, None, None])
    expected = [
        (*cell, len(urls), len(set(urls)))
        for cell, urls in cells.items()
        if len(urls) >= min_hits
    ]
    counts_df = make_df(
        spark, "x string, y bigint, z int, url string, hits bigint", counts
    )
    assert sorted(
        rows(iceberg_cube(counts_df, ["x", "y", "z"], min_share)), key=str
    ) == sorted(expected, key=str)


def test_heavy_traffic_cells_min_share_is_inclusive(spark):
    monday = "2024-01-01 05:00:00"
    logs = {
        "one": make_log_df(spark, [(monday, "HTTP://www.a.test/x")] * 7),
        "two": make_log_df(spark, [(0, "phrase")] * 93),
    }
    cells = rows(heavy_traffic_cells(logs, 0.07))
    assert len(cells) == 31 and {
        ("one", "a.test", 1, 5, 7, 1),
        ("ALL", "ALL", -1, -1, 100, 2),
    } <= set(cells)
    with pytest.raises(ValueError):
        heavy_traffic_cells(logs, 7)
