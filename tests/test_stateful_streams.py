"""Test stateful streaming queries against pure Python references, across restarts and crashes."""

import random
from collections import Counter
from statistics import median

import pytest
from pyspark.errors import StreamingQueryException

from logtally.functions.times import DAY, HOUR
from logtally.models.cusum import CusumState, CusumConfig
from logtally.models.level_history import detect_historical_level_shifts
from logtally.sources.files import list_names
from logtally.sources.snapshots import TableSet
from logtally.sources.tables import SCHEMAS
from logtally.streaming import gate, repeats, shifts
from tests.support import (
    make_log_df,
    moment,
    rows,
    to_epoch_seconds,
    stop_before_publishing,
)

START = to_epoch_seconds("2024-01-01")


class StreamInputFolder:
    """A Parquet directory used as the streaming source for a search log."""

    def __init__(self, spark, path):
        path.mkdir()
        self.spark = spark
        self.path = str(path)
        self.hits = []

    def add(self, hits):
        make_log_df(self.spark, hits, len(self.hits)).coalesce(1).write.parquet(
            self.path, mode="append"
        )
        self.hits += hits

    def stream(self):
        return self.spark.readStream.schema(SCHEMAS["search_log"]).parquet(self.path)


@pytest.fixture(autouse=True)
def few_state_stores(settings):
    settings({"spark.sql.streaming.internal.stateStore.partitions": "2"})


@pytest.fixture
def site(spark, tmp_path):
    return StreamInputFolder(spark, tmp_path / "site")


@pytest.fixture
def gateway(spark, tmp_path):
    return StreamInputFolder(spark, tmp_path / "gateway")


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "tables")


def split_by_lateness(hits, get_cutoff):
    """Return the on-time hits and the sequence numbers of the late hits."""
    on_time_hits = []
    late_seqs = []
    max_event_time = hits[0][0]
    for seq, (time, url) in enumerate(hits):
        max_event_time = max(max_event_time, time)
        if max_event_time >= get_cutoff(time):
            late_seqs.append((seq,))
        else:
            on_time_hits.append((time, url))
    return on_time_hits, late_seqs


def reference_shifts(daily_hits):
    """Yield the CUSUM level shifts in one URL's hit counts on consecutive days."""
    history = [0] * 7 + daily_hits
    cusums = {"up": 0, "down": 0}
    for day, hits in enumerate(daily_hits):
        baseline = median(history[day : day + 7])
        for direction, increment in (
            ("up", hits - 1.5 * baseline - 1),
            ("down", 0.5 * baseline - hits - 1),
        ):
            cusums[direction] = max(0, cusums[direction] + increment)
            if cusums[direction] > baseline + 5:
                yield day, direction, hits, baseline, cusums[direction]
                cusums[direction] = 0


def reference_repeats(site_hits, gateway_hits):
    site, gateway = (
        split_by_lateness(hits, lambda time: time + DAY + 1)[0]
        for hits in (site_hits, gateway_hits)
    )
    matches = []
    for (time, url), hits in Counter(site).items():
        if repeat_times := [
            gw_time
            for gw_time, gw_url in gateway
            if gw_url == url and time <= gw_time <= time + 60
        ]:
            matches.append(
                (url, moment(time), hits, len(repeat_times), moment(min(repeat_times)))
            )
    return sorted(matches)


def test_timer_driven_cusum_evaluation_matches_daily_evaluation():
    rng, config = random.Random(1), CusumConfig()
    for _ in range(300):
        peaks = rng.choices([0, 0, 1, 4, 90], k=6)
        daily_hits = [
            rng.randint(0, peak) for peak in peaks for _ in range(rng.randint(1, 16))
        ] + [0] * 20
        actual, state, timer_day = [], None, None
        for day, hits in enumerate(daily_hits):
            if hits:
                state = state or CusumState(day)
                state.hits[day] = hits
            if hits or day == timer_day:
                new_shifts = state.judge_until(day + 1, config)
                assert all(shift.day == day for shift in new_shifts)
                actual += new_shifts
                state, timer_day = (
                    (None, None)
                    if state.is_idle
                    else (state, state.next_eventful_day(config))
                )
        assert (actual, state) == (list(reference_shifts(daily_hits)), None)


def test_backtest_matches_streaming_detector_for_each_config(spark):
    rng = random.Random(4)
    configs = {
        "usual": CusumConfig(),
        "short": CusumConfig(1, 0, 0.25, 6),
        "even": CusumConfig(4, 0.125, 0.5, 0),
    }
    peaks = {f"url {i}": rng.choices([0, 0, 0, 1, 3, 12], k=6) for i in range(40)}
    daily_hits = {
        url: [
            rng.randint(0, peak)
            for peak in peaks[url]
            for _ in range(rng.randint(1, 14))
        ]
        for url in peaks
    }
    daily_hits |= {
        "": [1],
        "slow to fade": [5, *[0] * 11, 5],
        "still open": [*[0] * 90, 99],
    }
    counts = {url: dict(enumerate(hits, -30)) for url, hits in daily_hits.items()}
    hits = [
        (day * DAY + n, url)
        for url in counts
        for day in counts[url]
        for n in range(counts[url][day])
    ]
    expected = [
        (name, url, moment(day * DAY).date(), *shift)
        for name, config in configs.items()
        for url in counts
        for day, *shift in CusumState(-30, hits=dict(counts[url])).judge_until(
            60, config
        )
    ]
    assert {(row[0], row[3]) for row in expected} == {
        (name, direction) for name in configs for direction in ("up", "down")
    }
    assert rows(
        detect_historical_level_shifts(make_log_df(spark, hits), configs)
    ) == sorted(expected)


def test_level_shifts_match_reference_after_either_query_crashes(spark, site, folder):
    rng = random.Random(2)
    traffic_patterns = {
        "drifts": lambda day: int(2 * 1.2**day),
        "": lambda day: 40 * (day < 9),
        "rare": lambda day: day % 11 == 0,
    }
    hits = sorted(
        (START + day * DAY + rng.randrange(DAY), url)
        for url, get_hit_count in traffic_patterns.items()
        for day in range(24)
        for _ in range(get_hit_count(day))
    )
    for _ in range(30):
        hits.insert(rng.randrange(len(hits)), hits.pop(rng.randrange(50)))
    for batch_idx, batch in enumerate([hits[:300], hits[300:700], hits[700:]]):
        site.add(batch)
        if batch_idx < 2:
            # First the watermark gate crashes after writing its batch; then it recovers and the downstream query crashes.
            with stop_before_publishing(
                after=2 * batch_idx, error=StreamingQueryException
            ):
                shifts.start_level_shifts(site.stream(), folder).awaitTermination()
    shifts.start_level_shifts(site.stream(), folder).awaitTermination()

    on_time_hits, late_seqs = split_by_lateness(
        hits, lambda time: time - time % DAY + DAY + HOUR
    )
    counts = Counter(((time - START) // DAY, url) for time, url in on_time_hits)
    expected = [
        (url, moment(START + day * DAY).date(), *shift)
        for url in traffic_patterns
        for day, *shift in reference_shifts([counts[day, url] for day in range(23)])
    ]
    assert {(row[0], row[2]) for row in expected} == {
        ("drifts", "up"),
        ("", "up"),
        ("", "down"),
    }
    assert rows(TableSet(spark, folder).read(shifts.SHIFTS)) == sorted(expected)
    assert rows(shifts.late_hits(spark, folder), "seq") == late_seqs != []


def test_running_stream_finalizes_day_at_exact_cutoff_and_evicts_idle_urls(
    spark, site, folder
):
    def process_batch(*hits):
        site.add([(START + time, url) for time, url in hits])
        query.processAllAvailable()
        committed_shifts = rows(
            TableSet(spark, folder).read(shifts.SHIFTS), "url", "hits"
        )
        return committed_shifts, "".join(
            url for (url,) in rows(shifts.read_tracked_urls(spark, folder), "url")
        )

    query = shifts.start_level_shifts(site.stream(), folder, every="0 seconds")
    try:
        assert process_batch(*[(5, "a")] * 6, (DAY + HOUR - 1, "b")) == ([], "ab")
        assert process_batch((6, "a")) == ([], "ab")
        assert process_batch((DAY + HOUR, "b"), (7, "a")) == ([("a", 7)], "ab")
        assert process_batch((8 * DAY + HOUR, "c")) == ([("a", 7)], "bc")
        assert process_batch((9000 * DAY, "d")) == ([("a", 7)], "d")
        assert set(list_names(spark, f"{folder}/gate/journal")) <= {"5"}
    finally:
        query.stop()
    assert list_names(spark, f"{folder}/gate/journal") == []
    site.add([(START, "e")])
    with pytest.raises(StreamingQueryException, match="started with the settings"):
        shifts.start_level_shifts(site.stream(), folder, grace_s=0).awaitTermination()


def test_urls_sharing_a_state_shard_are_evaluated_independently(spark, site, folder):
    rng = random.Random(5)
    peaks = {f"url {i}": rng.choices([0, 0, 1, 2, 14], k=4) for i in range(120)}
    daily_hits = {
        url: [rng.randint(peak // 2, peak) for peak in peaks[url] for _ in range(9)]
        for url in peaks
    }
    counts = (
        (url, day, count)
        for url in daily_hits
        for day, count in enumerate(daily_hits[url])
    )
    hits = sorted(
        (START + day * DAY + n * 600, url)
        for url, day, count in counts
        for n in range(count)
    )
    grace_period_idx = hits.index(
        next(hit for hit in hits if hit[0] == START + 20 * DAY + 600)
    )
    for batch in (
        hits[:grace_period_idx],
        [*hits[grace_period_idx:], (START + 36 * DAY + HOUR, "last")],
    ):
        site.add(batch)
        query = shifts.start_level_shifts(site.stream(), folder, shards=4)
        query.awaitTermination()

    url_shifts = (
        (url, *shift)
        for url in daily_hits
        for shift in reference_shifts(daily_hits[url])
    )
    expected = [
        (url, moment(START + day * DAY).date(), *shift)
        for url, day, *shift in url_shifts
    ]
    assert rows(TableSet(spark, folder).read(shifts.SHIFTS)) == sorted(expected) != []
    assert query.queries[-1].lastProgress["stateOperators"][0]["numRowsTotal"] == 4
    active_urls = ["last", *(url for url in daily_hits if any(daily_hits[url][-7:]))]
    assert rows(shifts.read_tracked_urls(spark, folder), "url") == sorted(
        zip(active_urls)
    )
    site.add([(START + 37 * DAY, "last")])
    with pytest.raises(StreamingQueryException, match="started with the settings"):
        shifts.start_level_shifts(site.stream(), folder, shards=5).awaitTermination()


def test_repeats_match_reference_join_regardless_of_stream_interleaving(
    spark, site, gateway, folder
):
    rng = random.Random(3)

    def generate_hits():
        times = sorted(
            rng.randrange(-3, 4) * DAY + rng.choice([0, 1, 2, 59, 60, 61, 62, 121])
            for _ in range(300)
        )
        for _ in range(60):
            times.insert(rng.randrange(150, len(times)), times.pop(rng.randrange(150)))
        return [(time, rng.choice(["hot", "hot", "Hot", ""])) for time in times]

    def run_query():
        repeats.start_repeats(
            site.stream(), gateway.stream(), folder
        ).awaitTermination()

    site_hits = generate_hits()
    gateway_hits = generate_hits()
    gateway.add(gateway_hits[:200])
    run_query()
    site.add(site_hits[:130])
    with stop_before_publishing(after=1, error=StreamingQueryException):
        run_query()
    site.add(site_hits[130:])
    gateway.add(gateway_hits[200:])
    run_query()
    assert (
        rows(repeats.read_repeated_searches(spark, folder))
        == reference_repeats(site_hits, gateway_hits)
        != []
    )
    for log_name, hits in zip(repeats.LOG_NAMES, (site_hits, gateway_hits)):
        late_df = repeats.late_hits(spark, folder).filter(f"log_name = '{log_name}'")
        assert (
            rows(late_df, "seq")
            == split_by_lateness(hits, lambda time: time + DAY + 1)[1]
            != []
        )


def test_join_state_retains_only_rows_that_on_time_hits_can_match(
    spark, site, gateway, folder
):
    def process_and_count_state(site_hits, gateway_hits):
        site.add([(START + time, url) for time, url in site_hits])
        gateway.add([(START + time, url) for time, url in gateway_hits])
        query.processAllAvailable()
        return query.queries[-1].lastProgress["stateOperators"][0]["numRowsTotal"]

    old_hits = [(time, "old") for time in range(-2000, -1000)]
    query = repeats.start_repeats(
        site.stream(), gateway.stream(), folder, every="0 seconds"
    )
    try:
        assert (
            process_and_count_state(
                [*old_hits, (-60, "a"), (DAY, "x")], [*old_hits, (0, "b"), (DAY, "y")]
            )
            == 2 + 2 * 2
        )
        process_and_count_state([(0, "b"), (-1, "b")], [(0, "a"), (-1, "a")])
        assert process_and_count_state([(5 * DAY, "z")], [(5 * DAY, "z")]) == 1 + 2
    finally:
        query.stop()
    assert rows(repeats.read_repeated_searches(spark, folder)) == reference_repeats(
        site.hits, gateway.hits
    )
    assert {row[0] for row in reference_repeats(site.hits, gateway.hits)} == {
        "old",
        "a",
        "b",
        "z",
    }


def test_release_deletes_only_committed_batches_owned_by_current_process(
    spark, site, folder, monkeypatch
):
    def process_batch():
        site.add([(START, "a")])
        watermark_gate.start(site.stream()).awaitTermination()

    watermark_gate = gate.WatermarkGate(folder)
    process_batch()
    monkeypatch.delitem(
        gate._own_deliveries, f"{folder}/journal"
    )  # Simulate a process restart
    process_batch()
    with stop_before_publishing(error=StreamingQueryException):
        process_batch()
    watermark_gate.release(spark, [1, 2, 3])
    assert list_names(spark, f"{folder}/journal") == ["1", "3"]
