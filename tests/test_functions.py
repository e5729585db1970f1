"""Tests for parsing log lines and period prefixes, normalizing URLs and extracting hosts."""

import json
import random
from urllib.parse import unquote_to_bytes

import pytest
from pyspark.sql.functions import col

from logtally.functions.lines import parse_lines
from logtally.functions.periods import MalformedPeriod, parse_period, with_period_bounds
from logtally.functions.urls import extract_host, with_normalized_url
from logtally.plans import loading
from tests.odd_tables import URLS, write_tables
from tests.support import assert_same_table, run_duckdb, make_df, rows, to_epoch_seconds

# The loosely formatted and corrupt lines are synthetic test data.
LINES = [
    (
        b'2015-08-01 00:03:43\thttp://a.test/"q"x',
        "2015-08-01 00:03:43",
        'http://a.test/"q"x',
    ),
    (b"2015-08-01 00:03:43\t", "2015-08-01 00:03:43", ""),
    (b"2015-08-01 00:03:43\t u \r", "2015-08-01 00:03:43", " u "),
    (b"2015-08-01 00:03:43\tu\r\r", "2015-08-01 00:03:43", "u\r"),
    (b"2015-08-01\tu", "2015-08-01 00:00:00", "u"),
    (b"2015-8-1 0:3:43\tu", "2015-08-01 00:03:43", "u"),
    (b"2015-08-01 xx:04:05\tu", "2015-08-01 00:04:05", "u"),
    (b"2015-08-01 +7:-4:4294967296\tu", "2015-08-01 07:00:00", "u"),
    (b"2015-08-01 00:03:43.5\tu", "2015-08-01 00:03:00", "u"),
    (b"2015-08-01 00:03:43 UTC\tu\textra", "2015-08-01 00:03:43", "u"),
    (b"1582-10-10 00:00:00\tu", "1582-10-10 00:00:00", "u"),
    (b"notab", None, "missing_url"),
    (b"", None, "missing_url"),
    (b"2015-08\tu", None, "bad_date"),
    (b"2016-02-30 99:00:00\tu", None, "bad_date"),
    (b"2015-xx-01 00:00:00\tu", None, "bad_date"),
    (b"2015-08-01T00:00:00\tu", None, "bad_date"),
    (b"0000-08-01 00:00:00\tu", None, "bad_date"),
    (b"2015-08-01 12\tu", None, "bad_time"),
    (b"2015-08-01 \tu", None, "bad_time"),
    (b"2015-08-01 24:00:00\tu", None, "bad_time"),
    (b"2015-08-01 00:00:60\tu", None, "bad_time"),
    (b"2015-08-01 00:00:4294967295\tu", None, "bad_time"),
    (b"\xff no tab", None, "bad_encoding"),
    (b"2015-08-01 00:00:00\tu\t\xc0\xaf", None, "bad_encoding"),
]

PERIODS = [
    ("2015", "2015-01-01", "2016-01-01"),
    ("2016", "2016-01-01", "2016-12-31"),
    ("2016-02", "2016-02-01", "2016-03-01"),
    ("2015-12", "2015-12-01", "2016-01-01"),
    ("2015-8-3", "2015-08-03", "2015-08-04"),
    ("2015-08-03 00", "2015-08-03 00:00", "2015-08-03 01:00"),
    ("2015-08-03 00:04", "2015-08-03 00:04", "2015-08-03 00:05"),
    ("2015-08-03 23:59:59", "2015-08-03 23:59:59", "2015-08-04"),
    ("2015-08 10", "2015-08-01 10:00", "2015-08-02 10:00"),
    ("2015 10", "2015-01-01 10:00", "2015-02-01 10:00"),
    ("2015 10:30", "2015-01-01 10:30", "2015-01-02 10:30"),
    ("2015-08-03-09", "2015-08-03", "2015-08-04"),
    ("2015-08-03 00 04", "2015-08-03", "2015-08-04"),
    ("4294969311-+8", "2015-08-01", "2015-09-01"),
]

MALFORMED_PREFIXES = [
    *("", "abc", "0", "9999", "2015-13", "2015-02-30", "2015-1-1-x"),
    *("2015-08-03 24", "2015-08-03 0:0:60", "2015-08-03 "),
]


def test_parse_lines_is_lenient_and_reports_rejection_reason(spark):
    lines_df = make_df(
        spark,
        "line_id bigint, raw_line binary",
        [(line_id, case[0]) for line_id, case in enumerate(LINES)],
    )
    expected = [
        (
            (line_id, to_epoch_seconds(ts), url_or_reason, None)
            if ts
            else (line_id, None, None, url_or_reason)
        )
        for line_id, (_, ts, url_or_reason) in enumerate(LINES)
    ]
    assert (
        rows(parse_lines(lines_df), "line_id", "epoch_s", "url", "reason") == expected
    )


def test_parsing_fuzzed_lines_matches_reference_sql(spark, tmp_path):
    # The corruption is synthetic.
    rng = random.Random(11)
    mutations = [
        b"",
        b"0",
        b"9",
        b"+",
        b"-",
        b":",
        b" ",
        b"\t",
        b"\r",
        b".",
        b"\xc3",
        b"0" * 12,
    ]
    lines = []
    for line_id in range(20_000):
        line = bytearray(
            rng.choice(
                [b"2024-02-29 23:59:09\t\xc3\xa9", b"1-1-1 4294967295:0:429496729\tu"]
            )
        )
        for _ in range(rng.randint(1, 3)):
            offset = rng.randrange(len(line) + 1)
            line[offset : offset + rng.randrange(3)] = rng.choice(mutations)
        lines.append((line_id, "damaged.tsv", bytes(line)))
    data_dir = write_tables(tmp_path, {"log_lines": lines})
    assert_same_table(
        loading.log_parse(spark, data_dir).toArrow(),
        run_duckdb(data_dir, loading.LOG_PARSE_SQL),
    )
    assert_same_table(
        loading.log_quarantine(spark, data_dir).toArrow(),
        run_duckdb(data_dir, loading.LOG_QUARANTINE_SQL),
    )


@pytest.mark.parametrize(("prefix", "lo", "hi"), PERIODS)
def test_parse_period_returns_bounds(prefix, lo, hi):
    assert parse_period(prefix) == (to_epoch_seconds(lo), to_epoch_seconds(hi))


def test_calendar_year_includes_last_day_of_leap_year():
    assert parse_period("2016", calendar_years=True).hi_s == to_epoch_seconds(
        "2017-01-01"
    )
    assert parse_period("2015", calendar_years=True) == parse_period("2015")


@pytest.mark.parametrize("prefix", MALFORMED_PREFIXES)
def test_parse_period_rejects_malformed_prefix(prefix):
    with pytest.raises(MalformedPeriod, match="malformed period"):
        parse_period(prefix)


@pytest.mark.parametrize("calendar_years", [False, True])
def test_with_period_bounds_matches_parse_period(spark, calendar_years):
    rng = random.Random(1)
    edge_case_parts = ["", "-1", "x", "4294967299", "-4294967291", "9" * 19, "1\n", "٣"]
    parts = ["1", "02", "12", "23", "29", "+7", "0", "60"] * 4 + edge_case_parts
    prefixes = {period[0] for period in PERIODS} | set(MALFORMED_PREFIXES)
    for _ in range(3000):
        date = "-".join(
            [
                rng.choice(["2024", "2023", "1", "9998", "1900"]),
                *rng.choices(parts, k=rng.randrange(4)),
            ]
        )
        times = [
            ":".join(rng.choices(parts, k=rng.randint(1, 4)))
            for _ in range(rng.choice([0, 1, 1, 1, 2]))
        ]
        prefixes.add(" ".join([date, *times]))

    def get_expected_bounds(prefix):
        try:
            return parse_period(prefix, calendar_years)
        except MalformedPeriod:
            return None, None

    prefixes_df = make_df(spark, "prefix string", [(prefix,) for prefix in prefixes])
    actual = rows(with_period_bounds(prefixes_df, col("prefix"), calendar_years))
    assert actual == [
        (prefix, *get_expected_bounds(prefix)) for prefix in sorted(prefixes)
    ]


def test_url_normalization_matches_python_reference(spark):
    rng = random.Random(2)
    escapes = [
        "%",
        "%2",
        "%25",
        "%20",
        "%22",
        "%4A",
        "%c3",
        "%A9",
        "%EF",
        "%bf",
        "%BD",
        "%ED%A0%80",
    ]
    tokens = [*escapes, "+", " ", '"', "Z", "İ", "\N{REPLACEMENT CHARACTER}"]
    urls = set(URLS) | {
        "".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(3000)
    }

    def normalize_url(url):
        try:
            url = unquote_to_bytes(url).decode()
        except UnicodeDecodeError:
            pass
        return " ".join(filter(None, url.encode().lower().decode().split(" "))).strip(
            ' "'
        )

    urls_df = make_df(spark, "url string", [(url,) for url in urls])
    assert dict(rows(with_normalized_url(urls_df))) == {
        url: normalize_url(url) for url in urls
    }


def test_extracts_host_from_url(spark):
    host_by_url = {
        "http://www.www.a.test:80/x": "www.a.test",
        "https://a.test?q/": "a.test",
        "http://www.": "",
        "a.test": "",
    }
    urls_df = make_df(spark, "url string", [(url,) for url in host_by_url])
    assert dict(rows(urls_df, "url", extract_host(col("url")))) == host_by_url
