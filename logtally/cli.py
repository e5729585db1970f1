"""Command-line interface: ``python -m logtally <command>`` or ``spark-submit logtally/__main__.py <command>``."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from logtally.functions.periods import UINT32_MODULUS, Period, parse_period
from logtally.functions.requests import parse_requests
from logtally.functions.responses import JSON, TEXT, Format, unanswered_body
from logtally.ingest.loads import load_new_files, load_strict
from logtally.ingest.quarantine import POLICIES
from logtally.operators.answers import validate_requests
from logtally.operators.layout import CHUNK_ROWS
from logtally.operators.rendering import stream_list
from logtally.plans.catalog import discover_queries, writes_tables
from logtally.reports.responses import audit_responses
from logtally.reports.segments import watch_list_hits
from logtally.session import build_session
from logtally.sources.snapshots import TableSet
from logtally.sources.tables import SCHEMAS, write_table
from logtally.store import build, maintenance, queries
from logtally.store.audit import audit
from logtally.store.reader import StoreReader
from logtally.store.tables import open_store
from logtally.store.url_sets import add_url_sets, compute_cohort_retention, count_sets
from logtally.streaming.ingest import start_file_ingest
from logtally.streaming.tails import load_tails, start_tailing

Arguments = argparse.Namespace


def _get_output_format(args: Arguments) -> Format:
    return JSON if args.json else TEXT


def _cmd_build(spark: SparkSession, args: Arguments) -> None:
    load_fn = build.ingest if args.command == "ingest" else build.append
    added = load_fn(spark, args.logs, args.store, args.chunk_rows, args.on_bad_line)
    print(
        f"added {added.rows} rows in {added.chunks} chunks, with {added.urls} new urls"
    )


def _load(spark: SparkSession, args: Arguments) -> None:
    if args.strict:
        load_strict(spark, args.logs, args.output).groupBy(
            "accepted", "reason"
        ).count().show()
    else:
        print(
            f"loaded the new files in {load_new_files(spark, args.logs, args.output)} steps"
        )


def _cmd_watch(spark: SparkSession, args: Arguments) -> None:
    start_file_ingest(spark, args.logs, args.output, args.every).awaitTermination()


def _cmd_tail(spark: SparkSession, args: Arguments) -> None:
    if args.every:
        start_tailing(
            spark, args.logs, args.output, args.every, args.rotated
        ).awaitTermination()
    else:
        load_tails(spark, args.logs, args.output, head_lines=args.rotated)


def _print_query_result(
    spark: SparkSession, args: Arguments, period: Period, size: int | None
) -> None:
    """Print the period's top ``size`` URLs, or its distinct URL count if ``size`` is None."""
    store = StoreReader(spark, args.store).chunks_of(period)
    if size is None:
        count_df = queries.count_in_period(store, period)
        sys.stdout.write(
            count_df.select(
                _get_output_format(args).count_body(col("distinct_urls"))
            ).first()[0]
        )
    else:
        sys.stdout.writelines(
            stream_list(
                queries.get_popular_in_period(store, period, size),
                _get_output_format(args),
            )
        )


def _cmd_count(spark: SparkSession, args: Arguments) -> None:
    _print_query_result(
        spark, args, parse_period(args.prefix, args.calendar_years), None
    )


def _cmd_popular(spark: SparkSession, args: Arguments) -> None:
    _print_query_result(
        spark,
        args,
        parse_period(args.prefix, args.calendar_years),
        args.size % UINT32_MODULUS,
    )


def _cmd_get(spark: SparkSession, args: Arguments) -> None:
    request = parse_requests(
        spark.range(1).select(lit(args.path).alias("request_path")), args.calendar_years
    )
    request = request.withColumn("body", unanswered_body()).first()
    if request.status == "ok":
        _print_query_result(
            spark, args, Period(request.lo_s, request.hi_s), request.top_n
        )
    elif request.body is None:
        raise ValueError(f"cannot read {args.path!r}: {request.status}")


def _cmd_answer(spark: SparkSession, args: Arguments) -> None:
    requests = spark.read.schema(SCHEMAS["api_requests"]).parquet(args.requests)
    validated = validate_requests(requests, args.calendar_years)
    respond_fn, body_cols = (
        (queries.respond_in_parts, ["part_no", "text"])
        if args.parts
        else (queries.respond, ["body"])
    )
    responses = respond_fn(
        open_store(spark, args.store), validated, _get_output_format(args)
    )
    write_table(responses.select("request_id", "status", *body_cols), args.output)


def _cmd_check_responses(spark: SparkSession, args: Arguments) -> None:
    responses = spark.read.parquet(args.responses)
    requests = spark.read.parquet(args.requests)
    log = queries.decode_log(open_store(spark, args.store))
    audit_responses(responses, requests, log, args.output, args.calendar_years).groupBy(
        "verdict"
    ).count().show()


def _cmd_drill(spark: SparkSession, args: Arguments) -> None:
    StoreReader(spark, args.store).drill_down().filter("is_chosen").drop(
        "is_chosen"
    ).show(truncate=60)


def _cmd_find(spark: SparkSession, args: Arguments) -> None:
    patterns = spark.range(1).select(explode(lit(args.texts)).alias("pattern_text"))
    watch_list_hits(queries.decode_log(open_store(spark, args.store)), patterns).show(
        len(args.texts), truncate=60
    )


def _cmd_add_sets(spark: SparkSession, args: Arguments) -> None:
    add_url_sets(open_store(spark, args.store).hits, args.sets)


def _cmd_count_sets(spark: SparkSession, args: Arguments) -> None:
    for expression_no, size in sorted(
        count_sets(spark, args.sets, args.expressions, args.calendar_years).collect()
    ):
        print(f"{size}\t{args.expressions[expression_no - 1]}")


def _cmd_cohorts(spark: SparkSession, args: Arguments) -> None:
    write_table(compute_cohort_retention(spark, args.sets), args.output)


def _cmd_audit(spark: SparkSession, args: Arguments) -> None:
    count_cols = ("n_rows", "rows_outside", "order_breaks", "unknown_rows")
    by_state = audit(open_store(spark, args.store)).groupBy("header_state")
    by_state.agg(
        F.count("*").alias("chunks"), *(F.sum(name).alias(name) for name in count_cols)
    ).show()


def _cmd_compact(spark: SparkSession, args: Arguments) -> None:
    maintenance.compact(spark, args.store, args.chunk_rows)
    if args.dictionary:
        maintenance.compact_dictionary(spark, args.store)


def _cmd_expire(spark: SparkSession, args: Arguments) -> None:
    maintenance.expire(spark, args.store, parse_period(args.before).lo_s)
    _report_superseded_folders(TableSet(spark, args.store).superseded())


def _cmd_erase(spark: SparkSession, args: Arguments) -> None:
    _report_superseded_folders(
        maintenance.erase(
            spark, args.store, spark.read.schema("url string").parquet(args.urls)
        )
    )


def _report_superseded_folders(folders: list[str]) -> None:
    if folders:
        print(
            f"{len(folders)} unused folders of earlier runs still hold old rows; 'superseded' lists them for deletion"
        )


def _cmd_superseded(spark: SparkSession, args: Arguments) -> None:
    for folder in TableSet(spark, args.folder).superseded():
        print(folder)


def _cmd_run(spark: SparkSession, args: Arguments) -> None:
    query = discover_queries()[args.query]
    if args.keep and not writes_tables(query):
        raise ValueError(f"{args.query} writes nothing that could be kept")
    result = (
        query(spark, args.data_dir, output_dir=args.keep)
        if args.keep
        else query(spark, args.data_dir)
    )
    if args.output:
        write_table(result, args.output)
    else:
        result.show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="logtally", description="Statistics over time-stamped search logs."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str,
        action: Callable[[SparkSession, Arguments], None],
        help_text: str,
        *positional: str,
    ):
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(action=action)
        for argument in positional:
            subparser.add_argument(argument)
        return subparser

    ingest = add_command(
        "ingest",
        _cmd_build,
        "build a store from a folder of log files",
        "logs",
        "store",
    )
    append = add_command(
        "append",
        _cmd_build,
        "add the new files of a folder to a store",
        "logs",
        "store",
    )
    count = add_command(
        "count", _cmd_count, "count the distinct urls of a period", "store", "prefix"
    )
    popular = add_command(
        "popular",
        _cmd_popular,
        "list the most searched urls of a period",
        "store",
        "prefix",
    )
    get = add_command(
        "get",
        _cmd_get,
        "answer one request path, such as /popular/2024-12?size=3",
        "store",
        "path",
    )
    answer = add_command(
        "answer",
        _cmd_answer,
        "answer a Parquet table of requests",
        "store",
        "requests",
        "output",
    )
    add_command(
        "drill",
        _cmd_drill,
        "drill down from a store's busiest year to its busiest second",
        "store",
    )
    find = add_command(
        "find",
        _cmd_find,
        "count the urls that contain each of some texts, and their hits",
        "store",
    )
    add_command(
        "add-sets",
        _cmd_add_sets,
        "add a store's urls to the stored sets of each hour",
        "store",
        "sets",
    )
    sets = add_command(
        "count-sets",
        _cmd_count_sets,
        "count expressions such as '[2024-12] EXCEPT [2024-11]'",
        "sets",
    )
    add_command(
        "cohorts",
        _cmd_cohorts,
        "count how many of each day's new urls return on each later day",
        "sets",
        "output",
    )
    check = add_command(
        "check",
        _cmd_check_responses,
        "audit JSON responses",
        "store",
        "requests",
        "responses",
        "output",
    )
    compact = add_command(
        "compact",
        _cmd_compact,
        "merge a store's chunks into full, sorted ones",
        "store",
    )
    add_command(
        "expire",
        _cmd_expire,
        "delete the rows before the start of a period",
        "store",
        "before",
    )
    add_command(
        "erase",
        _cmd_erase,
        "delete the hits and text of the urls in a Parquet table",
        "store",
        "urls",
    )
    add_command("audit", _cmd_audit, "check a store's headers, order and ids", "store")
    add_command(
        "superseded",
        _cmd_superseded,
        "list the folders that are no longer in use",
        "folder",
    )
    load = add_command(
        "load",
        _load,
        "load the new files of a folder into a hit table split by day",
        "logs",
        "output",
    )
    watch = add_command(
        "watch",
        _cmd_watch,
        "stream files into a hit table as they land",
        "logs",
        "output",
    )
    tail = add_command(
        "tail",
        _cmd_tail,
        "load the new lines of files that are still being written",
        "logs",
        "output",
    )
    run = add_command("run", _cmd_run, "run a ready-made query over a data folder")

    for subparser in (ingest, append, compact):
        subparser.add_argument("--chunk-rows", type=int, default=CHUNK_ROWS)
    for subparser in (ingest, append):
        subparser.add_argument("--on-bad-line", choices=POLICIES, default="quarantine")
    for subparser in (count, popular, get, answer):
        subparser.add_argument(
            "--json",
            action="store_true",
            help="answer in valid JSON instead of the text form",
        )
    for subparser in (count, popular, get, answer, sets, check):
        subparser.add_argument(
            "--calendar-years",
            action="store_true",
            help="let a leap year last 366 days",
        )
    for subparser in (watch, tail):
        subparser.add_argument(
            "--every", help="interval such as '1 minute'; without it, catch up and end"
        )
    tail.add_argument(
        "--rotated",
        type=int,
        metavar="LINES",
        help="know rotated files by so many first lines",
    )
    popular.add_argument(
        "--size", type=int, required=True, help="how many urls to list; -1 for all"
    )
    compact.add_argument(
        "--dictionary",
        action="store_true",
        help="also drop unused urls and renumber the ids",
    )
    load.add_argument(
        "--strict",
        action="store_true",
        help="reload all files, refusing any with a malformed line",
    )
    answer.add_argument(
        "--parts",
        action="store_true",
        help="write each response as ordered parts, of any total size",
    )
    find.add_argument("texts", nargs="+")
    sets.add_argument("expressions", nargs="+")
    run.add_argument("query", choices=discover_queries(), metavar="query")
    run.formatter_class = argparse.RawDescriptionHelpFormatter
    run.epilog = "\n".join(
        f"{name:25}{query.__doc__.splitlines()[0]}"
        for name, query in discover_queries().items()
    )
    run.add_argument("data_dir")
    run.add_argument(
        "--output",
        help="write the result as a new Parquet table instead of showing its first rows",
    )
    run.add_argument(
        "--keep",
        metavar="FOLDER",
        help="keep the stores and tables that the query writes in this folder",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    try:
        args.action(SparkSession.getActiveSession() or build_session(), args)
    except (ValueError, OSError, AnalysisException) as error:
        print(f"logtally: {error}", file=sys.stderr)
        return 1
    return 0
