"""Tests for tailing log files that are renamed, truncated and compressed. All log lines are synthetic."""

import gzip
import json
import random
from collections import defaultdict

import pytest

from logtally.sources.rotation import RotatingReader
from logtally.streaming.tails import read_file_positions, load_tails, read_loaded_lines
from tests.support import rows, crash_before_and_after_commit, to_tuples


class RotatedLog:
    """Writes ``site.log`` and rotates it by rename or copy-truncate, with optional gzip compression."""

    def __init__(self, folder):
        folder.mkdir(exist_ok=True)
        self.folder = folder
        self.live = folder / "site.log"

    def write(self, data):
        with self.live.open("ab") as file:
            file.write(data)

    def rotate(self, by_copy=False):
        for index in range(len(list(self.folder.iterdir())), 0, -1):
            for suffix in ("", ".gz"):
                if (old_path := self.folder / f"site.log.{index}{suffix}").exists():
                    old_path.rename(self.folder / f"site.log.{index + 1}{suffix}")
        if by_copy:
            (self.folder / "site.log.1").write_bytes(self.live.read_bytes())
        else:
            self.live.rename(self.folder / "site.log.1")
        self.live.write_bytes(b"")

    def compress(self):
        uncompressed_path = self.folder / "site.log.1"
        (self.folder / "site.log.1.gz").write_bytes(
            gzip.compress(uncompressed_path.read_bytes())
        )
        uncompressed_path.unlink()


def read_lines_between(reader, start, end):
    return [
        line
        for partition in reader.partitions(start, end)
        for batch in reader.read(partition)
        for line in to_tuples(batch)
    ]


@pytest.mark.parametrize("seed", range(20))
def test_reads_each_line_exactly_once_regardless_of_rotation_timing(tmp_path, seed):
    rng = random.Random(seed)
    log = RotatedLog(tmp_path)
    written_lines = []

    def simulate_writes_and_rotations():
        for generation in range(6):
            written_lines.append(
                [
                    b"header",
                    b"first of %d" % generation,
                    *rng.choices([b"", b"\xff", b"x" * 30], k=8),
                ]
            )
            content = b"".join(line + b"\n" for line in written_lines[-1])
            while content:
                log.write(content[: (chunk_size := rng.randint(1, 90))])
                content = content[chunk_size:]
                yield
            log.rotate(by_copy=rng.random() < 0.5)
            yield
            if rng.random() < 0.6:
                log.compress()

    reader = RotatingReader(str(tmp_path), split_bytes=rng.randint(5, 60), head_lines=2)
    records = []
    start = end = reader.initialOffset()
    for _ in simulate_writes_and_rotations():
        if rng.random() < 0.4:
            # Each batch is read only after the files have changed again.
            records += read_lines_between(reader, start, end)
            start = end
            end = json.loads(json.dumps(reader.latestOffset()))
    records += read_lines_between(reader, start, end) + read_lines_between(
        reader, end, reader.latestOffset()
    )

    lines_by_generation = defaultdict(list)
    for generation, byte_offset, line in records:
        assert byte_offset == sum(
            len(previous_line) + 1 for previous_line in lines_by_generation[generation]
        )
        lines_by_generation[generation].append(line)
    assert sorted(lines_by_generation.values()) == written_lines


def test_skips_partial_copies_but_not_other_logs_with_same_content(tmp_path):
    content = b"".join(b"line %d\n" % i for i in range(500))
    files = {
        "a.log": content,
        "a.log.1": content[:99],
        "a.log-20240101.gz": gzip.compress(content)[:-200],
    }
    for name, data in {**files, "b.log": content}.items():
        (tmp_path / name).write_bytes(data)
    latest_offset = RotatingReader(str(tmp_path)).latestOffset()
    assert list(latest_offset.values()) == [
        ("a.log", len(content)),
        ("b.log", len(content)),
    ]


def test_stream_fails_on_potential_data_loss(tmp_path):
    (tmp_path / "a.log").write_bytes(b"header\nnew\n")
    (tmp_path / "a.log.1").write_bytes(b"header\nold\n")
    with pytest.raises(ValueError, match="start alike but differ"):
        RotatingReader(str(tmp_path)).latestOffset()
    reader = RotatingReader(str(tmp_path), head_lines=2)
    latest_offset = reader.latestOffset()
    (tmp_path / "a.log").replace(tmp_path / "a.log.1")
    with pytest.raises(FileNotFoundError, match="removed before it was loaded"):
        read_lines_between(reader, {}, latest_offset)


def test_loads_each_line_exactly_once_across_rotations_and_crashes(spark, tmp_path):
    log = RotatedLog(tmp_path / "logs")
    output_dir = str(tmp_path / "tables")

    def load():
        load_tails(spark, str(log.folder), output_dir, head_lines=1)

    def rotate_and_load(round_no):
        log.write(b"2024-01-01\tlast %d\n" % round_no)
        log.rotate()
        if round_no == 2:
            log.compress()
        log.write(b"2024-01-01\tfirst %d\n" % round_no)
        load()

    crash_before_and_after_commit(rotate_and_load, load, [1, 2, 3])
    expected = [
        (f"{label} {round_no}", round_no)
        for label in ("first", "last")
        for round_no in (1, 2, 3)
    ]
    assert rows(read_loaded_lines(spark, output_dir), "url", "round_no") == expected
    assert rows(read_file_positions(spark, output_dir), "n_lines") == [
        (1,),
        (1,),
        (2,),
        (2,),
    ]
    with pytest.raises(ValueError, match="head_lines=1"):
        load_tails(spark, str(log.folder), output_dir)
