"""Tests for writing, normalising and reading WARC archives. All pages and corrupt files are synthetic."""

import base64
import gzip
import hashlib
import json
import zlib

import pytest
from pyspark.sql.functions import col, isnotnull

from logtally.llm.warc import (
    list_archives,
    normalise_archives,
    extract_page_id,
    read_index,
    fetch_records,
    write_pages,
)
from tests.llm.support import WordGenerator, make_docs_df, sort_rows
from tests.support import rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
DATE = "2024-01-01T00:00:00Z"


def make_warc_record(block, record_type="resource"):
    return (
        b"WARC/1.0\r\nwarc-type: %s\r\nX-Folded: a\r\n b\r\nCONTENT-LENGTH:%d\r\n\r\n%s\r\n\r\n"
        % (
            record_type.encode(),
            len(block),
            block,
        )
    )


def iter_gzip_members(data):
    while data:
        decompressor = zlib.decompressobj(31)
        yield decompressor.decompress(data)
        data = decompressor.unused_data


def test_round_trip_preserves_pages(spark, tmp_path, either_route):
    record_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    htmls = [
        "<p>é</p>",
        None,
        "",
        "<p>é</p>",
        record_like_html,
        WordGenerator(12).text(400_000),
        "twice",
    ]
    pages = [(9 - i, f"http://a.example/{i}", html) for i, html in enumerate(htmls)]
    pages += [
        pages[-1],
        (None, None, "twice"),
        (-1, "http://a.example/\r\nWARC-Type: x y", "odd url"),
    ]
    archives_df = write_pages(
        make_docs_df(spark, pages, PAGES_SCHEMA), str(tmp_path / "whole files"), DATE
    )
    assert all(
        len(list(iter_gzip_members(path.read_bytes()))) == 1
        for path in (tmp_path / "whole files").iterdir()
    )

    assert (
        normalise_archives(archives_df, str(tmp_path / "members"))
        .filter("error IS NOT NULL")
        .isEmpty()
    )
    records_df = fetch_records(read_index(spark, str(tmp_path / "members")))
    id_cols = [
        extract_page_id(col(name)).alias(name) for name in ("record_id", "refers_to")
    ]
    original_ids, expected = {9: 6, 8: 7, None: 3}, []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        is_revisit = page_id in original_ids
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_payload = ("revisit", None) if is_revisit else ("response", payload)
        expected.append(
            (
                page_id,
                original_ids.get(page_id),
                len(payload),
                digest,
                *type_and_payload,
            )
        )
    assert rows(
        records_df,
        *id_cols,
        "payload_bytes",
        "payload_digest",
        "record_type",
        "payload",
    ) == sort_rows(expected)
    assert {("about:blank",), ("http://a.example/%0D%0AWARC-Type:%20x%20y",)} < set(
        rows(records_df, "url")
    )


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    pages = [
        (page_id, "http://a.example/", html)
        for page_id, html in enumerate(["tiny", "tiny", "large", "large"])
    ]
    write_pages(
        make_docs_df(spark, pages, PAGES_SCHEMA),
        str(tmp_path),
        DATE,
        min_revisit_bytes=5,
    )
    assert (
        sum(
            gzip.decompress(path.read_bytes()).count(b"WARC-Type: revisit")
            for path in tmp_path.iterdir()
        )
        == 1
    )


def test_normalise_writes_one_indexed_gzip_member_per_record(spark, tmp_path):
    records = [
        make_warc_record(b"software: none", "warcinfo"),
        make_warc_record(b""),
        make_warc_record(bytes(range(256)) * 9000),
    ]
    warc_bytes = b"".join(records)
    source_dir = tmp_path / "in"
    target_dir = tmp_path / "out"
    (source_dir / "below").mkdir(parents=True)
    (source_dir / "one stream.warc.gz").write_bytes(gzip.compress(warc_bytes))
    (source_dir / "below" / "one stream.warc.gz").write_bytes(
        gzip.compress(warc_bytes[:100]) + gzip.compress(warc_bytes[100:])
    )
    (source_dir / "plain.warc").write_bytes(warc_bytes)
    assert (
        rows(
            normalise_archives(list_archives(spark, str(source_dir)), str(target_dir)),
            "n_records",
        )
        == [(3,)] * 3
    )

    archives = list(target_dir.glob("*.warc.gz"))
    assert len(archives) == 3
    for archive in archives:
        data = archive.read_bytes()
        entries = map(
            json.loads,
            (target_dir / f"{archive.name}.index.jsonl").read_text().splitlines(),
        )
        assert list(iter_gzip_members(data)) == records
        assert [
            gzip.decompress(data[entry["offset"] :][: entry["length"]])
            for entry in entries
        ] == records
    fetched_df = fetch_records(
        read_index(spark, str(target_dir)).filter("record_type = 'warcinfo'")
    )
    assert rows(fetched_df, "payload") == [(b"software: none",)] * 3


def test_corrupt_archives_keep_valid_records_and_report_errors(spark, tmp_path):
    valid_record = make_warc_record(b"sound")
    large_record = make_warc_record(WordGenerator(13).randbytes(300_000))
    files = {
        "cut.warc.gz": gzip.compress(valid_record + large_record)[:-500],
        "empty.warc": b"",
        "garbage.warc": valid_record + b"not a record\r\n",
        "no length.warc": valid_record + b"WARC/1.1\r\n\r\n",
        "short.warc": valid_record + large_record[:999],
    }
    for name, data in files.items():
        (tmp_path / name).write_bytes(data)
    paths_df = make_docs_df(
        spark,
        [(None,), *((str(tmp_path / name),) for name in [*files, "empty.warc"])],
        "path string",
    )
    report = rows(
        normalise_archives(paths_df, str(tmp_path / "out")),
        "source",
        "n_records",
        isnotnull("error"),
    )
    assert [row[1:] for row in report] == [
        (1, True),
        (0, False),
        (1, True),
        (1, True),
        (1, True),
    ]
    assert (
        rows(fetch_records(read_index(spark, str(tmp_path / "out"))), "payload")
        == [(b"sound",)] * 4
    )


def test_handles_empty_input_and_rejects_non_empty_output_dir(spark, tmp_path):
    archives_df = write_pages(
        make_docs_df(spark, [], PAGES_SCHEMA), str(tmp_path / "whole"), DATE
    )
    assert rows(normalise_archives(archives_df, str(tmp_path / "members"))) == []
    assert rows(fetch_records(read_index(spark, str(tmp_path / "members")))) == []
    with pytest.raises(FileExistsError):
        normalise_archives(archives_df, str(tmp_path))
