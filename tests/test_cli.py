"""End-to-end CLI tests, from log ingestion to query results."""

import json

import pytest

from logtally.cli import main
from logtally.ingest.loads import HIT_TABLE
from logtally.sources.snapshots import TableSet
from tests.support import make_requests_df, rows, write_files


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, exit_code=0):
        assert main([str(arg) for arg in args]) == exit_code
        output = capsys.readouterr()
        return output.err if exit_code else output.out

    return run_command


def test_ingest_query_and_maintenance_commands(spark, run, tmp_path):
    logs_dir = write_files(
        tmp_path / "logs",
        {"a.tsv": "2024-03-01 10:00:00\tb\n2024-03-02\ta\n2024-12-31\tc\n"},
    )
    store_dir = tmp_path / "store"
    assert (
        run("ingest", logs_dir, store_dir, "--chunk-rows", 2)
        == "added 3 rows in 2 chunks, with 3 new urls\n"
    )
    assert run("count", store_dir, "2024") == "{ count: 2 }\n"
    assert json.loads(
        run("count", store_dir, "2024", "--calendar-years", "--json")
    ) == {"count": 3}
    expected_body = '{\n\t "queries": [\n\t   { "query": "c","count":"1"}\n\t]\n}\n'
    assert run("popular", store_dir, "2024-12", "--size", 3) == expected_body
    assert (
        run("get", store_dir, "/1/queries/popular/2024-12-31%2000?size=3")
        == expected_body
    )
    assert "bad_period" in run("get", store_dir, "/favicon.ico", exit_code=1)
    assert "malformed period '2024-13'" in run(
        "count", store_dir, "2024-13", exit_code=1
    )

    run("expire", store_dir, "2024-03-02")
    run("compact", store_dir, "--dictionary")
    assert "ok" in run("audit", store_dir)
    assert f"{store_dir}/headers/version=2_" in run("superseded", store_dir)

    make_requests_df(spark, ["/count/2024-03"]).write.parquet(
        str(tmp_path / "requests")
    )
    run("answer", store_dir, tmp_path / "requests", tmp_path / "responses")
    assert rows(spark.read.parquet(str(tmp_path / "responses"))) == [
        (0, "ok", "{ count: 1 }\n")
    ]


@pytest.mark.parametrize(
    "command", [["load"], ["load", "--strict"], ["watch"], ["tail"]], ids=" ".join
)
def test_load_commands_populate_hit_table(spark, run, tmp_path, command):
    run(
        *command,
        write_files(tmp_path / "logs", {"a.tsv": "2024-03-01\tu\n"}),
        tmp_path / "tables",
    )
    assert rows(
        TableSet(spark, str(tmp_path / "tables")).read(HIT_TABLE), "file_name", "url"
    ) == [("a.tsv", "u")]


def test_rotated_file_is_not_reloaded(spark, run, tmp_path):
    logs_dir = tmp_path / "logs"
    tables_dir = tmp_path / "tables"
    run(
        "tail",
        write_files(logs_dir, {"site.log": "2024-03-01\tu\n"}),
        tables_dir,
        "--rotated",
        1,
    )
    (logs_dir / "site.log").rename(logs_dir / "site.log.1")
    (logs_dir / "site.log").write_text("2024-03-02\tv\n")
    run("tail", logs_dir, tables_dir, "--rotated", 1)
    assert rows(TableSet(spark, str(tables_dir)).read(HIT_TABLE), "url") == [
        ("u",),
        ("v",),
    ]


def test_exploration_and_response_validation_commands(spark, run, tmp_path):
    logs_dir = write_files(
        tmp_path / "logs",
        {"a.tsv": "2024-03-01\thot dog\n2024-03-01\thot dog\n2024-04-01\tdogma\n"},
    )
    store_dir = tmp_path / "store"
    sets_dir = tmp_path / "sets"
    requests_dir = tmp_path / "requests"
    run("ingest", logs_dir, store_dir)
    assert "|second|2024-03-0100:00:00|2|1|0|2|hotdog|" in run(
        "drill", store_dir
    ).replace(" ", "")
    assert "|dog|2|3|hotdog|" in run("find", store_dir, "dog", "cat").replace(" ", "")
    run("add-sets", store_dir, sets_dir)
    assert (
        run("count-sets", sets_dir, "[2024]", "[2024] EXCEPT [2024-04]")
        == "2\t[2024]\n1\t[2024] EXCEPT [2024-04]\n"
    )
    run("cohorts", sets_dir, tmp_path / "cohorts")
    assert rows(
        spark.read.parquet(str(tmp_path / "cohorts")), "age_days", "returning_urls"
    ) == [(0, 1), (0, 1)]
    assert "malformed expression" in run(
        "count-sets", sets_dir, "[2024] XOR [2025]", exit_code=1
    )

    make_requests_df(spark, ["/count/2024"]).write.parquet(str(requests_dir))
    run("answer", store_dir, requests_dir, tmp_path / "parts", "--parts")
    assert rows(spark.read.parquet(str(tmp_path / "parts"))) == [
        (0, "ok", 0, "{ count: 2 }\n")
    ]
    run("answer", store_dir, requests_dir, tmp_path / "responses", "--json")
    assert "|ok|1|" in run(
        "check", store_dir, requests_dir, tmp_path / "responses", tmp_path / "audit"
    ).replace(" ", "")


def test_invalid_arguments_fail_without_creating_store(run, tmp_path):
    store_dir = tmp_path / "typo"
    for command in (
        ["count", store_dir, "2024"],
        ["compact", store_dir],
        ["expire", store_dir, "2024"],
    ):
        assert "there is no store" in run(*command, exit_code=1)
    assert "Path does not exist" in run(
        "ingest", tmp_path / "no logs", store_dir, exit_code=1
    )
    assert "at least one row" in run(
        "ingest", tmp_path, store_dir, "--chunk-rows", 0, exit_code=1
    )
    assert not store_dir.exists()


def test_runs_predefined_query_by_name(run, odd_dir):
    assert "distinct_urls" in run("run", "log_summary", odd_dir)


def test_keep_option_persists_query_output_tables(run, odd_dir, tmp_path):
    run("run", "store_compact", odd_dir, "--keep", tmp_path)
    store_dir = tmp_path / "store"
    assert run("popular", store_dir, "2024", "--size", -1) == run(
        "get", store_dir, "/popular/2024?size=999"
    )
    assert "exists already" in run(
        "run", "store_compact", odd_dir, "--keep", tmp_path, exit_code=1
    )
    assert "writes nothing" in run(
        "run", "log_summary", odd_dir, "--keep", tmp_path, exit_code=1
    )
