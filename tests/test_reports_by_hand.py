"""Compare reports over a synthetic nine-hit log with hand-computed results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from logtally.plans.catalog import discover_queries
from tests.odd_tables import write_tables
from tests.support import at, rows, to_epoch_seconds

LINK = "http://www.x.test/1"
MONDAY, TUESDAY, NEXT_MONDAY = (date(2024, 1, day) for day in (1, 2, 8))
START = at("2024-01-01")
BURST_END = at("2024-01-01 00:02:30")
ONE = at("2024-01-01 01:00")
LINKED = at("2024-01-02 00:30")
END = at("2024-01-08")

BURST = [
    (ts, "ab")
    for ts in (START, START, at("2024-01-01 00:01"), at("2024-01-01 00:02"), BURST_END)
]
ARRIVALS = [*BURST, (ONE, "AB"), (LINKED, LINK), (END, "ab"), (ONE, "c"), (None, "ab")]
LINES_BY_FILE = {
    "z": [b"2024-01-01\tline", b"x"],
    "copy": [b"2024-01-01\tline", b"x"],
    "turned": [b"x", b"2024-01-01\tline"],
}
NAMED_LINES = [(name, line) for name, lines in LINES_BY_FILE.items() for line in lines]
TABLES = {
    "search_log": [(seq, *hit) for seq, hit in enumerate(ARRIVALS)],
    "log_lines": [(line_id, *line) for line_id, line in enumerate(NAMED_LINES)],
    "api_requests": [
        *[(1, ONE, "/count/2024-01-01")] * 2,
        (2, None, "/count/2024-01-02"),
        (3, ONE, "no slash"),
    ],
    "report_ranges": [(1, 10, 20, None), (2, 12, 12, None)],
    "store_chunks": [(1, 0, 9), (2, 5, 10), (3, 10, 19), (4, 20, 30), (5, None, 15)],
    "store_hits": [(8, 0, to_epoch_seconds(START), 5)],
}

# Maps each query name to a filter predicate and the rows expected after filtering.
EXPECTED = {
    "rolling_distinct": (
        "true",
        [(MONDAY, 3, 3, 3), (TUESDAY, 1, 4, 4), (NEXT_MONDAY, 1, 2, 4)],
    ),
    "new_urls_per_day": (
        "true",
        [(MONDAY, 3, 0, 3), (TUESDAY, 1, 0, 4), (NEXT_MONDAY, 0, 1, 4)],
    ),
    "period_overlap": ("true", [(MONDAY, NEXT_MONDAY, 4, 1, 1, 0.25)]),
    "url_profiles": ("hits > 1", [("ab", 6, START, END, 2, MONDAY, 5)]),
    "rolling_popular": (
        "window_end = '2024-01-02 01:00:00'",
        [
            (at("2024-01-02 01:00"), rank_no, url, 1)
            for rank_no, url in enumerate(["AB", "c", LINK])
        ],
    ),
    "popular_with_ties": (
        "hit_day = '2024-01-01'",
        [
            (MONDAY, "AB", 1, 1, 1 / 7),
            (MONDAY, "ab", 0, 5, 5 / 7),
            (MONDAY, "c", 1, 1, 1 / 7),
        ],
    ),
    "trending_urls": (
        "url = 'ab'",
        [(MONDAY, 0, "ab", 5, 0, 5), (NEXT_MONDAY, 0, "ab", 1, 0, 1)],
    ),
    "popular_rank_changes": (
        "url IN ('ab', 'c')",
        [
            (MONDAY, "ab", 0, None, "entered"),
            (MONDAY, "c", 2, None, "entered"),
            (NEXT_MONDAY, "ab", 0, 0, "stayed"),
            (NEXT_MONDAY, "c", None, 2, "left"),
        ],
    ),
    "traffic_concentration": ("true", [(MONDAY, 9, 4, 3, 1, 3, 4)]),
    "popular_normalized": (
        "true",
        [(MONDAY, 0, "ab", 7, 2), (MONDAY, 1, "c", 1, 1), (MONDAY, 2, LINK, 1, 1)],
    ),
    "popular_hosts": ("true", [(TUESDAY, 0, "x.test", 1, 1)]),
    "prefix_suggestions": (
        "true",
        [("a", 0, "ab", 7), ("ab", 0, "ab", 7), ("c", 0, "c", 1)],
    ),
    "traffic_series": (
        "hits > 0",
        [(START, 5, 1, 5), (ONE, 2, 2, 7), (at("2024-01-02"), 1, 1, 3), (END, 1, 1, 1)],
    ),
    "traffic_anomalies": (
        "hits = 5",
        [(START, 5, 3.0, pytest.approx(1 / 1.4826), "normal")],
    ),
    "log_gaps": (
        "true",
        [(BURST_END, ONE, 3450), (ONE, LINKED, 84_600), (LINKED, END, 516_600)],
    ),
    "url_bursts": ("true", [("ab", START, BURST_END, 5, 2)]),
    "arrival_lateness": ("late_hits > 0", [(MONDAY, 7, 1, 1, 1, 1, 601_200)]),
    "zone_map": (
        "true",
        [(chunk_rows, 0, 9, START, END, 0, 4) for chunk_rows in (1000, 250_001)],
    ),
    "chunk_prune": ("true", [(1, 2, False), (1, 3, True)]),
    "merge_logs": (
        "pos IN (0, 2, 3)",
        [
            (0, "store", 8, START, "ERROR"),
            (2, "log", 1, START, "ab"),
            (3, "files", 0, START, "line"),
        ],
    ),
    "duplicate_files": (
        "true",
        [("copy", 2, 16, "z"), ("turned", 2, 16, None), ("z", 2, 16, None)],
    ),
    "count_as_of_request": ("true", [(1, 1, 3), (2, None, 1)]),
    "request_mix": (
        "true",
        [("bad_path", "none", 0, 1, 1, 0, 0), ("ok", "count", 86_400, 3, 2, 2, 1)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("by-hand"), TABLES)

    def run_query(name):
        return rows(discover_queries()[name](spark, data_dir).filter(EXPECTED[name][0]))

    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(run_query, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(results, name):
    assert results[name].result() == EXPECTED[name][1]
