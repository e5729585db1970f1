"""Test text files, table sets, clustered logs and scratch storage."""

import gzip
import random
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

import logtally
from logtally.sources.clustered import read_clustered, write_clustered
from logtally.sources.scratch import materialize, materialize_columns, scratch_scope
from logtally.sources.snapshots import Table, TableSet, updating
from logtally.sources.tables import write_table
from tests.support import get_file_mtimes, make_log_df, rows, write_files

NUMBERS = Table("numbers", "id bigint")
BY_DAY = Table("by_day", "id bigint, day date", partition_by="day")


def make_daily_df(spark, start, end):
    return spark.range(start, end).selectExpr(
        "id", "date_add('2024-01-01', cast(id % 3 AS int)) AS day"
    )


def test_failed_update_rolls_back_without_orphan_files(spark, tmp_path):
    folder = str(tmp_path)
    with updating(spark, folder) as update:
        update.append(NUMBERS, spark.range(2))
    with pytest.raises(InterruptedError), updating(spark, folder) as update:
        update.append(NUMBERS, spark.range(10, 20))
        update.state["note"] = "lost"
        raise InterruptedError
    assert (
        rows(TableSet(spark, folder).read(NUMBERS)),
        TableSet(spark, folder).state,
    ) == ([(0,), (1,)], {})

    with updating(spark, folder) as update:
        update.append(NUMBERS, spark.range(5, 6))
    assert rows(TableSet(spark, folder).read(NUMBERS)) == [(0,), (1,), (5,)]
    assert rows(spark.read.parquet(f"{folder}/numbers"), "id") == [(0,), (1,), (5,)]


def test_replace_partitions_does_not_modify_existing_files(spark, tmp_path):
    folder = str(tmp_path)
    first_day = date(2024, 1, 1)
    second_day = date(2024, 1, 2)
    with updating(spark, folder) as update:
        update.append(BY_DAY, make_daily_df(spark, 0, 6))
    old_snapshot = TableSet(spark, folder)
    old_mtimes = get_file_mtimes(tmp_path)
    with updating(spark, folder) as update:
        update.replace_partitions(
            BY_DAY, make_daily_df(spark, 9, 10), {first_day, second_day}
        )

    new_snapshot = TableSet(spark, folder)
    assert rows(new_snapshot.read(BY_DAY), "id") == [(2,), (5,), (9,)]
    assert rows(new_snapshot.read(BY_DAY, {first_day, second_day})) == [(9, first_day)]
    assert old_snapshot.read(BY_DAY).count() == 6
    assert old_mtimes.items() <= get_file_mtimes(tmp_path).items()
    [old_version_dir] = (tmp_path / "by_day").glob("version=1_*")
    assert new_snapshot.superseded() == [
        f"{old_version_dir}/day={day}" for day in (first_day, second_day)
    ]


def test_reclaim_deletes_only_unreferenced_directories_owned_by_current_process(
    spark, tmp_path
):
    folder = str(tmp_path)
    with updating(spark, folder) as update:
        update.append(BY_DAY, make_daily_df(spark, 0, 6))
    other_process_dir = write_files(
        tmp_path / "by_day" / "version=1_other", {"notes": "of another process"}
    )
    with updating(spark, folder, reclaim=True) as update:
        update.replace_partitions(
            BY_DAY, make_daily_df(spark, 9, 10), {date(2024, 1, 1)}
        )
    on_disk_df = spark.read.parquet(f"{folder}/by_day/*/day=*")
    assert (
        rows(on_disk_df, "id")
        == rows(TableSet(spark, folder).read(BY_DAY), "id")
        == [(1,), (2,), (4,), (5,), (9,)]
    )
    assert TableSet(spark, folder).superseded() == [other_process_dir]


def test_concurrent_write_conflict_fails_later_commit_without_corrupting_table(
    spark, tmp_path
):
    folder = str(tmp_path)
    with pytest.raises(FileExistsError), updating(spark, folder) as slow_writer:
        with updating(spark, folder) as fast_writer:
            fast_writer.append(NUMBERS, spark.range(1))
        slow_writer.append(NUMBERS, spark.range(5, 9))
    [orphan_dir] = TableSet(spark, folder).superseded()
    assert (
        rows(TableSet(spark, folder).read(NUMBERS)),
        spark.read.parquet(orphan_dir).count(),
    ) == ([(0,)], 4)


def test_write_table_fails_if_path_exists(spark, tmp_path):
    write_table(spark.range(1), str(tmp_path / "table"))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_table(spark.range(2), str(tmp_path / "table"))


def test_scratch_scope_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    paths_before = set(checkpoint_dir.iterdir())
    with scratch_scope():
        assert materialize_columns(materialize(spark.range(5))).count() == 5
        assert len(set(checkpoint_dir.iterdir()) - paths_before) == 2
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert outer_df.count() == 3


def test_clustered_files_are_bounded_sorted_and_disjoint(spark, tmp_path, as_if_large):
    rng = random.Random(7)
    log_df = make_log_df(
        spark,
        [
            (rng.choice([500, rng.randrange(1000)]), rng.choice(["a", "", None]))
            for _ in range(900)
        ],
    )
    write_clustered(make_log_df(spark, [(1, "earlier run")]), str(tmp_path))
    file_stats = rows(
        write_clustered(log_df, str(tmp_path), file_rows=40),
        "min_ts",
        "max_ts",
        "n_rows",
        "file_path",
    )

    assert rows(read_clustered(spark, str(tmp_path))) == rows(log_df.dropna())
    assert spark.read.parquet(str(tmp_path / "log")).count() == log_df.dropna().count()
    assert all(
        earlier[1] <= later[0] for earlier, later in zip(file_stats, file_stats[1:])
    )
    for min_ts, max_ts, n_rows, path in file_stats:
        timestamps = pq.read_table(urlparse(path).path)["ts"].to_pylist()
        assert timestamps == sorted(timestamps)
        assert (timestamps[0], timestamps[-1], len(timestamps)) == (
            min_ts,
            max_ts,
            n_rows,
        )
        assert n_rows <= 40
