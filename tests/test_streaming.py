"""Test streaming recovery from crashes around commits, and handling of late or duplicate rows in later batches."""

import os
from functools import partial

import pytest

from logtally.functions.times import DAY, HOUR
from logtally.ingest.loads import build_outcome_report
from logtally.service import RESPONSES
from logtally.sources.snapshots import TableSet
from logtally.streaming import counts, ingest, sink, urls
from logtally.streaming.requests import start_responding
from tests.support import (
    make_log_df,
    moment,
    make_requests_df,
    rows,
    crash_before_and_after_commit,
    write_files,
)


class StreamRunner:
    """Write input batches for a streaming job and run it until all available data is processed."""

    def __init__(self, spark, root, start):
        self.spark = spark
        self.start = start
        self.inbox = str(root / "inbox")
        self.folder = str(root / "tables")
        self.next_seq = 0

    def deliver(self, batch):
        if isinstance(batch, list):
            batch, self.next_seq = make_log_df(
                self.spark, batch, self.next_seq
            ), self.next_seq + len(batch)
        self.schema = batch.schema
        batch.write.parquet(self.inbox, mode="append")
        self.run()

    def run(self):
        self.start(
            self.spark.readStream.schema(self.schema).parquet(self.inbox),
            folder=self.folder,
        ).awaitTermination()

    def table(self, table, *columns):
        return rows(TableSet(self.spark, self.folder).read(table), *columns)


@pytest.fixture
def feed_to(spark, tmp_path):
    return partial(StreamRunner, spark, tmp_path)


@pytest.mark.parametrize(
    ("start", "table", "columns", "expected"),
    [
        (counts.start_hourly_counts, counts.HOURLY_COUNTS, [], [(moment(0), 5, 3)]),
        (
            partial(counts.start_window_estimates, slide="24 hours"),
            counts.WINDOW_ESTIMATES,
            [],
            [(moment(0), 5, 3)],
        ),
        (
            ingest.start_dedup,
            ingest.UNIQUE_HITS,
            ["seq"],
            [(0,), (1,), (2,), (3,), (4,)],
        ),
        (
            ingest.start_encoding,
            ingest.ENCODED_HITS,
            ["seq", "url_id"],
            [(0, 0), (1, 1), (2, 0), (3, 2), (4, 2)],
        ),
        (
            partial(urls.start_daily_top, size=3),
            urls.DAILY_TOP,
            ["url", "hits"],
            [("", 1), ("a", 2), ("b", 2)],
        ),
        (
            urls.start_url_totals,
            urls.URL_TOTALS,
            ["url", "hits"],
            [("", 1), ("a", 2), ("b", 2)],
        ),
        (
            partial(urls.start_spike_alerts, min_hits=2),
            urls.ALERTS,
            ["url", "hits"],
            [("a", 2), ("b", 2)],
        ),
    ],
)
def test_output_is_exactly_once_with_crash_before_or_after_commit(
    feed_to, start, table, columns, expected
):
    runner = feed_to(start)
    batches = [[(1, "a"), (2, "")], [(3, "a"), (4, "b")], [(5, "b"), (None, "c")]]
    crash_before_and_after_commit(runner.deliver, runner.run, batches)
    assert runner.table(table, *columns) == expected


def test_restarted_stream_finalizes_each_hour_once(feed_to):
    runner = feed_to(counts.start_closing_hours)
    crash_before_and_after_commit(
        runner.deliver,
        runner.run,
        [[(1, "a")], [(2, "b"), (2 * HOUR, "a")], [(3, "late")]],
    )
    assert runner.table(counts.CLOSED_HOURS) == [(moment(0), 2, 2)]


def test_restarted_stream_responds_to_each_request_once(spark, feed_to):
    runner = feed_to(partial(start_responding, log=make_log_df(spark, [(1, "a")])))
    batches = [
        make_requests_df(spark, ["/count/1970"] * n_requests)
        for n_requests in (1, 2, 3)
    ]
    crash_before_and_after_commit(runner.deliver, runner.run, batches)
    assert runner.table(RESPONSES) == [
        (request_id, "ok", "{ count: 1 }\n") for request_id in range(3)
    ]


def test_restarted_stream_ingests_each_file_once(spark, tmp_path):
    def write_and_ingest(files):
        input_dir = write_files(tmp_path / "inbox", files)
        ingest.start_file_ingest(
            spark, input_dir, str(tmp_path / "tables")
        ).awaitTermination()

    crash_before_and_after_commit(
        write_and_ingest,
        partial(write_and_ingest, {}),
        [{name: "2024-01-01\tu\n"} for name in "abc"],
    )
    report_df = build_outcome_report(spark, str(tmp_path / "tables"))
    assert rows(report_df, "file_name", "outcome", "n_lines") == [
        (name, "kept", 1) for name in "abc"
    ]


def test_new_file_with_old_mtime_is_ingested(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    folder = str(tmp_path / "tables")
    for name, file_times in (
        ("recent.tsv", None),
        ("from the archive.tsv", (DAY, DAY)),
    ):
        write_files(input_dir, {name: "2024-01-01\tu\n"})
        os.utime(input_dir / name, file_times)
        ingest.start_file_ingest(spark, str(input_dir), folder).awaitTermination()
    assert (
        rows(build_outcome_report(spark, folder), "outcome", "n_lines")
        == [("kept", 1)] * 2
    )


def test_late_hits_do_not_update_finalized_hour(spark, feed_to):
    runner = feed_to(counts.start_closing_hours)
    runner.deliver(
        [
            (10, "a"),
            (HOUR + 599, "a"),
            (20, "b"),
            (HOUR + 600, "a"),
            (30, "late in the same batch"),
        ]
    )
    runner.deliver([(None, "no hit")])
    runner.deliver([(40, "late"), (-1, "late and alone"), (HOUR, "b")])
    assert runner.table(counts.CLOSED_HOURS) == [(moment(0), 2, 2)]
    assert rows(counts.read_hour_status(spark, runner.folder)) == [
        (moment(-HOUR), 0, 0, 1, True),
        (moment(0), 2, 2, 2, True),
        (moment(HOUR), 3, 2, 0, False),
    ]


def test_late_hits_update_and_retract_alerts(feed_to):
    runner = feed_to(urls.start_spike_alerts)
    runner.deliver(
        [(DAY + HOUR, url) for url in ("corrected", "withdrawn", "untouched") * 5]
    )
    runner.deliver(
        [
            (HOUR, "corrected"),
            (HOUR - 1, "corrected"),
            *[(HOUR, "withdrawn")] * 3,
            *[(DAY, "withdrawn")] * 2,
        ]
    )
    assert runner.table(urls.ALERTS, "url", "hits", "hits_before") == [
        ("corrected", 5, 1),
        ("untouched", 5, 0),
    ]


def test_url_reentering_daily_top_retains_hit_count(feed_to):
    runner = feed_to(partial(urls.start_daily_top, size=1))
    runner.deliver([(1, "a"), (1, "a"), (1, "b"), (DAY, "c")])
    runner.deliver([(None, "no hit")])
    runner.deliver([(2, "b"), (2, "b")])
    assert runner.table(urls.DAILY_TOP, "url", "hits") == [("b", 3), ("c", 1)]


def test_small_upserts_are_visible_before_they_are_merged(spark, feed_to):
    runner = feed_to(urls.start_url_totals)
    runner.deliver([(10, url) for url in "abcd"])
    runner.deliver([(5, "a")])
    assert runner.table(urls.PENDING_TOTALS, "url") == [("a",)]
    assert rows(urls.read_url_totals(spark, runner.folder))[0] == (
        "a",
        2,
        moment(5),
        moment(10),
        4,
    )

    runner.deliver([(20, "a")])
    assert runner.table(urls.PENDING_TOTALS) == []
    assert rows(urls.read_url_totals(spark, runner.folder))[0] == (
        "a",
        3,
        moment(5),
        moment(20),
        5,
    )


def test_duplicates_are_dropped_regardless_of_lateness(feed_to):
    runner = feed_to(ingest.start_dedup)
    runner.deliver([(1, "a"), (1, "a"), (900 * DAY, "a")])
    runner.deliver([(1, "a"), (1, "A")])
    assert runner.table(ingest.UNIQUE_HITS, "seq") == [(0,), (2,), (4,)]


def test_small_file_compaction_preserves_url_ids(spark, feed_to, monkeypatch):
    monkeypatch.setattr(sink, "BATCHES_PER_CONSOLIDATION", 2)
    runner = feed_to(ingest.start_encoding)
    for url in "baba":
        runner.deliver([(1, url)])
    assert rows(ingest.read_dictionary_usage(spark, runner.folder)) == [
        (0, "b", 0, 2),
        (1, "a", 1, 2),
    ]
    assert (
        len(TableSet(spark, runner.folder).read(ingest.ENCODED_HITS).inputFiles()) == 2
    )


def test_redelivered_requests_are_deduplicated_across_batches(spark, feed_to):
    runner = feed_to(partial(start_responding, log=make_log_df(spark, [(1, "a")])))
    runner.deliver(make_requests_df(spark, ["/count/1970", None]))
    runner.deliver(make_requests_df(spark, ["/count/1970", None, "/count/1971"]))
    assert runner.table(RESPONSES) == [
        (0, "ok", "{ count: 1 }\n"),
        (1, "bad_path", None),
        (2, "ok", "{ count: 0 }\n"),
    ]
