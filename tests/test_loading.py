"""Tests for load recovery, idempotency and handling of malformed lines."""

from datetime import date

import pytest

import logtally
from logtally.ingest.loads import (
    HIT_TABLE,
    load_new_files,
    build_reconciliation_report,
    load_strict,
)
from logtally.ingest.rollup import ingest_new_files, create_rollup, read_rollup
from logtally.sources.snapshots import TableSet
from tests.support import (
    get_file_mtimes,
    make_log_df,
    rows,
    stop_before_publishing,
    write_files,
)


def test_interrupted_load_resumes_without_data_loss_or_duplicates(spark, tmp_path):
    # The malformed line is synthetic test data.
    content = "2024-01-01\tu\n2024-01-01\tu\nbroken\n2024-01-02\tv\n"
    input_dir = write_files(
        tmp_path / "in", dict.fromkeys(["a.tsv", "b{1}.tsv", "c.tsv"], content)
    )
    output_dir = str(tmp_path / "out")
    with stop_before_publishing(after=1):
        load_new_files(spark, input_dir, output_dir, files_per_step=1)
    assert build_reconciliation_report(spark, output_dir).count() == 1

    assert load_new_files(spark, input_dir, output_dir, files_per_step=2) == 1
    assert (
        rows(
            build_reconciliation_report(spark, output_dir),
            "rows_loaded",
            "rows_quarantined",
            "ledger_entries",
        )
        == [(3, 1, 1)] * 3
    )
    assert rows(
        logtally.popular(TableSet(spark, output_dir).read(HIT_TABLE), "2024-01-01", 5)
    ) == [(0, "u", 6, 1)]

    mtimes_before = get_file_mtimes(output_dir)
    assert load_new_files(spark, input_dir, output_dir) == 0
    assert get_file_mtimes(output_dir) == mtimes_before


def test_rollup_ingest_is_idempotent_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    rollup_dir = str(tmp_path / "rollup")
    create_rollup(
        make_log_df(
            spark, [("2024-01-01", "u"), ("2024-01-02", "u"), ("2024-01-02", "v")]
        ),
        rollup_dir,
    )
    input_dir = write_files(
        tmp_path / "in", {"late.tsv": "2024-01-02 23:59:59\tu\n2023-05-05\t\n"}
    )
    with stop_before_publishing():
        ingest_new_files(spark, input_dir, rollup_dir)
    for _ in range(2):
        ingest_new_files(spark, input_dir, rollup_dir)

    assert rows(read_rollup(spark, rollup_dir)) == [
        (date(2023, 5, 5), "", 1),
        (date(2024, 1, 1), "u", 1),
        (date(2024, 1, 2), "u", 2),
        (date(2024, 1, 2), "v", 1),
    ]
    rewritten_path, *orphaned_paths = TableSet(spark, rollup_dir).superseded()
    assert "/version=1_" in rewritten_path and rewritten_path.endswith(
        "/hit_day=2024-01-02"
    )
    assert ["/version=2_" in path for path in orphaned_paths] == [True] * 4


def test_empty_file_is_recorded_once(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {"rotated.gz": "", "a.tsv": "2024-01-01\tu\n"}
    )
    output_dir = str(tmp_path / "out")
    assert [load_new_files(spark, input_dir, output_dir) for _ in range(2)] == [1, 0]
    report = rows(
        build_reconciliation_report(spark, output_dir),
        "file_name",
        "rows_loaded",
        "ledger_entries",
    )
    assert report == [("a.tsv", 1, 1), ("rotated.gz", 0, 1)]


def test_strict_load_rejects_file_and_reports_first_malformed_line(spark, tmp_path):
    # The malformed lines are synthetic test data.
    files = {
        "bad.tsv": "2024-01-01\tu\n2024-01-01 25:00:00\tu\nno tab\n",
        "good.tsv": "2024-01-01\tu\n" * 2,
    }
    report_df = load_strict(
        spark, write_files(tmp_path / "in", files), str(tmp_path / "out")
    )
    assert rows(report_df) == [
        ("bad.tsv", 3, False, 2, "bad_time", 0),
        ("good.tsv", 2, True, None, None, 2),
    ]
