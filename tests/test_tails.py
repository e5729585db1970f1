"""Test tailing of append-only log files. The malformed lines are synthetic test data."""

import gzip
import random
from itertools import accumulate

import pytest
from pyspark.errors import StreamingQueryException

from logtally.sources.tail import TailReader
from logtally.streaming.tails import (
    read_file_positions,
    load_tails,
    read_loaded_lines,
    start_tailing,
)
from tests.support import (
    get_file_mtimes,
    rows,
    crash_before_and_after_commit,
    to_tuples,
)


def append_to_files(folder, data_by_file):
    folder.mkdir(exist_ok=True)
    for name, data in data_by_file.items():
        with (folder / name).open("ab") as file:
            file.write(data)


@pytest.mark.parametrize("name", ["a.tsv", "a.tsv.gz"])
@pytest.mark.parametrize("seed", range(10))
def test_each_line_is_read_once_across_append_split_and_block_boundaries(
    tmp_path, monkeypatch, name, seed
):
    rng = random.Random(seed)
    monkeypatch.setattr("logtally.sources.tail._BLOCK_BYTES", rng.randint(1, 30))
    monkeypatch.setattr("logtally.sources.tail._LOOK_BACK_BYTES", rng.randint(1, 30))
    lines = [
        b"\xef\xbb\xbfmarked",
        *rng.choices(
            [b"", b"\r", b"\xff", "é😀".encode(), b"a\rb", b"long" * 40], k=40
        ),
    ]
    content = b"".join(line + b"\n" for line in lines) + b"unfinished"
    file_bytes = (
        gzip.compress(content[:100]) + gzip.compress(content[100:])
        if name.endswith(".gz")
        else content
    )

    reader = TailReader(str(tmp_path), split_bytes=rng.randint(1, 50))
    actual = []
    size = 0
    offset = reader.initialOffset()
    while size < len(file_bytes):
        append_to_files(
            tmp_path,
            {
                name: file_bytes[size : (size := size + rng.randint(0, 40))],
                "_hidden": b"line\n",
            },
        )
        partitions = reader.partitions(offset, offset := reader.latestOffset())
        actual += [
            line
            for partition in partitions
            for batch in reader.read(partition)
            for line in to_tuples(batch)
        ]
        assert name.endswith(".gz") or len(actual) == content[:size].count(b"\n")
    line_offsets = accumulate((len(line) + 1 for line in lines), initial=0)
    assert actual == [
        (name, byte_offset, line) for byte_offset, line in zip(line_offsets, lines)
    ]


def test_partial_lines_are_deferred_and_loading_is_exactly_once_across_crashes(
    spark, tmp_path
):
    log_dir = tmp_path / "logs"
    folder = str(tmp_path / "tables")

    def load():
        load_tails(spark, str(log_dir), folder)

    def append_and_load(data_by_file):
        append_to_files(log_dir, data_by_file)
        load()

    batches = [
        {"a.tsv": b"2024-01-01\tx\n2024-01-01\t\xc3"},
        {
            "a.tsv": b"\xa9\n\n2024-01-01\tx",
            "b.gz": gzip.compress(b"2024-01-02\tpacked\r\n"),
        },
        {"a.tsv": b"\n2024-01"},
    ]
    crash_before_and_after_commit(append_and_load, load, batches)
    assert rows(read_loaded_lines(spark, folder).drop("ts")) == [
        ("a.tsv", 0, 1, "kept", "x"),
        ("a.tsv", 13, 2, "kept", "é"),
        ("a.tsv", 27, 2, "missing_url", None),
        ("a.tsv", 28, 3, "kept", "x"),
        ("b.gz", 0, 2, "kept", "packed"),
    ]
    assert rows(read_file_positions(spark, folder)) == [
        ("a.tsv", 4, 41),
        ("b.gz", 1, 19),
    ]
    mtimes_before = get_file_mtimes(folder)
    load()
    assert get_file_mtimes(folder) == mtimes_before


def test_running_stream_tails_file_and_fails_on_truncation(spark, tmp_path):
    log_dir = tmp_path / "logs"
    folder = str(tmp_path / "tables")
    with pytest.raises(FileNotFoundError):
        load_tails(spark, str(log_dir), folder)
    log_dir.mkdir()
    query = start_tailing(spark, str(log_dir), folder, "100 milliseconds")
    try:
        for chunk in (b"2024-01-01", b"\tu\n"):
            append_to_files(log_dir, {"a.tsv": chunk})
            query.processAllAvailable()
        assert rows(read_loaded_lines(spark, folder), "byte_offset", "url") == [
            (0, "u")
        ]
        with (log_dir / "a.tsv").open("ab") as file:
            file.truncate(3)
        with pytest.raises(StreamingQueryException, match="has shrunk"):
            query.awaitTermination(60)
    finally:
        query.stop()
