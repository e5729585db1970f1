"""Generators for small edge-case datasets. All rows, including the corrupt lines, are synthetic."""

import random
from datetime import timedelta

import pyarrow.parquet as pq

from logtally.sources.tables import SCHEMAS
from tests.support import make_arrow_table, at, moment, to_epoch_seconds

URLS = [
    *["hot"] * 12,
    *(
        "",
        " ",
        "null",
        "ERROR",
        "Hot",
        '"hot"',
        "h%6Ft",
        "hat",
        "hats",
        "hot  dog",
        "hot+dog",
        "hot%20dog",
    ),
    *(
        "100%",
        "%zz",
        "%FF",
        "%c3%a9",
        "é",
        "é",
        "É",
        "%EF%BF%BD%41",
        "�%FE",
        "%2541",
        "a%0Ab",
    ),
    *("￮", "\U0001f600", "back\\slash", "inner\rreturn", "\x00\x1f", "x" * 5000),
    *("http://", "http://www.", "http://www.www.a.test:80/x", "HTTPS%3A%2F%2FA.test?q"),
    *("https://a.test#f", "http://b c"),
]

TIMESTAMPS = [
    "0999-06-01 12:00:00",
    "1969-12-31 23:59:30",
    "2024-02-29 00:00:00",
    "2024-03-10 02:30:00",
    "2024-11-03 01:30:00",
    "2024-11-15 00:00:00",
    "2024-12-01 10:00:00",
    "2024-12-02 00:00:00",
    "2024-12-12 14:05:30",
    "2024-12-13 14:00:00",
    "2024-12-31 00:00:00",
    "2025-01-01 00:00:00",
]

TIME_FIELDS = [
    *(
        "2024-12-21",
        "2024-12-21 ",
        "2024-1-2 3:4:5",
        "+2024-+12-+21 +1:+2:+3",
        "2024-12-21 10:00:43.5",
    ),
    *(
        "2024-12-21 xx:04:05",
        "2024-12-21 10:00:00 UTC",
        "2024-12-21-07 10:00:00:99",
        "2024-12-21  10:00:00",
    ),
    *(
        "2024-12-21 4294967295:00:00",
        "2024-12-21 4294967296:00:00",
        "2024-12-21 -1:-0:99999999999999999999",
    ),
    *(
        "2024-12-21 ::",
        "2024-12-21 10:00",
        "2024-12-21 24:00:00",
        "2024-12-21 10:00:60",
        "2024-12-21T10:00:00",
    ),
    *(
        "2024-12",
        "2023-02-29 00:00:00",
        "0000-01-01 00:00:00",
        "1-1-1",
        "9999-12-31 23:59:59",
        "10000-01-01",
    ),
    *(
        "",
        " 2024-12-21",
        "2024-12-21 1٠:00:01",
        "2024-12-000000000000000000000021",
        "2024-12-21 1:2:3\r",
    ),
]

PREFIXES = [
    *(
        "2024",
        "2025",
        "1969",
        "999",
        "2024-02",
        "2024-12",
        "2024-12-12",
        "2024-12-31",
        "2024-12-12%2014",
        "+2024-+11",
    ),
    *(
        "2024-12-12 14:05",
        "2024-12-12%2014:05:30",
        "2024-12%2010",
        "2024%2010",
        "2024%2010:30",
        "2024-12 10:00:00",
    ),
    *(
        "2024-12-12-09",
        "2024-12-12%2014%2005",
        "2024-12-12%20-4294967282",
        "4294969320",
        "2024-12-12%2014:05:30:7",
    ),
    *(
        "2024-03-10%2002",
        "1969-12-31%2023:59",
        "9998-12",
        "9999",
        "0",
        "",
        "x",
        "2024-13",
        "2024-12-12%20",
        "2024-",
    ),
    *(
        "2024-12-12-x",
        "2024-12-12%2024",
        "2024-12-12%2014:05:60",
        "9" * 20,
        "2024\n",
        "2024-12-12%2014%3A05",
    ),
]

QUERY_STRINGS = [
    "",
    "?",
    *(f"?size={size}" for size in (0, 2, 100, 101, -1, 1500)),
    "?a=1=7",
    "?3?9",
    "?size=%204",
]


def _random_epoch_seconds(rng):
    offsets = [0, 0, 0, -1, 1, 30, 60, 61, -60, 120, 900, 1801, 3599, 3600, 4200]
    return to_epoch_seconds(rng.choice(TIMESTAMPS)) + rng.choice(offsets)


def _generate_search_log(rng):
    hits = sorted((_random_epoch_seconds(rng), rng.choice(URLS)) for _ in range(700))
    for _ in range(40):
        hits.insert(rng.randrange(len(hits)), hits.pop(rng.randrange(200)))
    data = [(moment(epoch_s), url) for epoch_s, url in hits] + [
        (None, "hot"),
        (at(TIMESTAMPS[3]), None),
        (None, None),
    ]
    return [(i**3 - 1000, *row) for i, row in enumerate(data)]


def _generate_log_lines(rng):
    def make_valid_lines(n):
        return [
            f"{moment(_random_epoch_seconds(rng)).isoformat(' ')}\t{rng.choice(URLS)}".encode()
            for _ in range(n)
        ]

    irregular_time_lines = [f"{field}\tsloppy".encode() for field in TIME_FIELDS]
    malformed_lines = [
        b"",
        b"\r",
        b"no tab",
        b"\t",
        b"\xff\xfe",
        b"2024-12-21\tok\t\xc3",
        b"2024-12-21\t\xed\xa0\x80",
    ]
    irregular_delimiter_lines = [
        b"2024-12-21\t",
        b"2024-12-21\t\r",
        b"2024-12-21\tu\r\r",
        b"2024-12-21\tu\t",
        b"2024-12-21\t\tu",
    ]
    base_lines = make_valid_lines(30)
    files = {
        "m.tsv": base_lines,
        "b.tsv.gz": make_valid_lines(60)
        + irregular_time_lines
        + malformed_lines
        + irregular_delimiter_lines,
        "a copy+100%.tsv": base_lines,
        "z[1].tsv.gz": base_lines,
        "reordered.tsv": base_lines[::-1],
        "short.tsv": base_lines[:-1],
        "é.tsv": [line + b"\r" for line in base_lines],
        "blank.tsv": [b""],
        "broken.tsv": malformed_lines[2:],
        **dict.fromkeys(
            ["marked.tsv", "marked.tsv.gz"],
            [b"\xef\xbb\xbf2024-01-01 00:00:00\tu", *make_valid_lines(3)],
        ),
        **{
            name: make_valid_lines(2)
            for name in (
                "_a.tsv",
                ".a.tsv.gz",
                "2024-12-21T10:00.tsv",
                "escaped~a%41",
                "plain.bz2",
            )
        },
    }
    lines = ((name, line) for name, content in files.items() for line in content)
    return [(i * 500 - 7000, *line) for i, line in enumerate(lines)]


def _generate_api_requests(rng):
    paths = [None, "", "count", "/", "/count/", "/count/2024/", "/2024"]
    paths += ["count/2024", "/COUNT/2024", "/top/x", "/a?b/count/2024"]
    for prefix in PREFIXES:
        paths += [f"/v1/count/{prefix}"] * 3 + [
            f"/popular/{prefix}{query_string}"
            for query_string in rng.sample(QUERY_STRINGS, 5)
        ]
    data = [
        (
            i,
            (
                None
                if i % 11 == 0
                else moment(_random_epoch_seconds(rng))
                + timedelta(microseconds=i % 3 - 1)
            ),
            path,
        )
        for i, path in enumerate(paths)
    ]
    return data + data[::7]


def _generate_report_ranges(rng):
    bounds = [
        (None, 5),
        (5, None),
        (7, 7),
        (-(2**63), 2**63 - 1),
        (2**62, 2**63 - 1),
        (-86400, 0),
        (0, 4102444800),
    ]
    bounds += [
        (_random_epoch_seconds(rng), _random_epoch_seconds(rng)) for _ in range(50)
    ]
    sizes = [None, 0, -1, -2, 1, 3, 10]
    return [
        (i, *pair, rng.choice(sizes)) for i, pair in enumerate(bounds + bounds[3:12])
    ]


def _generate_store_tables(rng):
    urls = [
        (2 * i, url) for i, url in enumerate(sorted(set(URLS))[::2] + ["never hit"])
    ]
    chunk_ids = [0, 0, 0, 1, 2, 3, 5, 8]
    hits = [
        (3 * i, rng.choice(chunk_ids), _random_epoch_seconds(rng), rng.randrange(30))
        for i in range(400)
    ]
    hits += [
        (5000, 9, to_epoch_seconds(TIMESTAMPS[1]), 77),
        (5001, 10, to_epoch_seconds(TIMESTAMPS[5]), 0),
        (5002, 10, to_epoch_seconds(TIMESTAMPS[6]), 0),
    ]

    def get_time_range(chunk_id):
        times = [
            epoch_s for _, hit_chunk_id, epoch_s, _ in hits if hit_chunk_id == chunk_id
        ]
        return min(times), max(times)

    headers = [
        (0, *get_time_range(0)),
        (1, get_time_range(1)[0] - 1, get_time_range(1)[1]),
        (2, get_time_range(2)[0], get_time_range(2)[1] - 1),
        (3, None, 0),
        (5, get_time_range(5)[1], get_time_range(5)[0]),
        (6, -(2**63), 2**63 - 1),
        (7, 2**62, 2**62),
        (10, *get_time_range(10)),
    ]
    return {"store_urls": urls, "store_hits": hits, "store_chunks": headers}


def _generate_url_reviews(rng):
    reviews = [
        (rng.choice([*URLS, None]), rng.choice([True, False, None])) for _ in range(60)
    ]
    reviews += [(url, True) for url in ("", "ERROR", "never hit", None)]
    return [(i, url, None, is_scripted) for i, (url, is_scripted) in enumerate(reviews)]


def write_tables(folder, tables):
    """Write one Parquet file per table in SCHEMAS. Tables missing from `tables` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_edge_case_tables(folder, seed=5):
    rng = random.Random(seed)
    tables = {
        "search_log": _generate_search_log(rng),
        "log_lines": _generate_log_lines(rng),
        "api_requests": _generate_api_requests(rng),
        "report_ranges": _generate_report_ranges(rng),
        **_generate_store_tables(rng),
        "url_reviews": _generate_url_reviews(rng),
        "gateway_log": _generate_search_log(rng),
    }
    return write_tables(
        folder, {name: rng.sample(data, len(data)) for name, data in tables.items()}
    )
