"""Test helpers for building small inputs, injecting job failures and comparing results."""

import gzip
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import spark_partition_id

from logtally.sources.snapshots import Update
from logtally.sources.tables import SCHEMAS

EPOCH = datetime(1970, 1, 1)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(text):
    return datetime.fromisoformat(text)


def to_epoch_seconds(timestamp):
    return (
        (at(timestamp) if isinstance(timestamp, str) else timestamp) - EPOCH
    ) // timedelta(seconds=1)


def moment(epoch_s):
    return EPOCH + timedelta(seconds=epoch_s)


def make_arrow_table(schema, data):
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[type_name])
        for name, type_name in map(str.split, schema.split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in data], arrow_schema
    )


def make_df(spark, schema, data):
    return spark.createDataFrame(make_arrow_table(schema, data), schema)


def make_log_df(spark, hits, first_seq=0):
    """Build a search log from (time, url) pairs in arrival order. A time is an ISO string, epoch seconds or None."""
    converters = {str: at, int: moment, type(None): lambda _: None}
    data = [
        (seq, converters[type(time)](time), url)
        for seq, (time, url) in enumerate(hits, first_seq)
    ]
    return make_df(spark, SCHEMAS["search_log"], data)


def make_requests_df(spark, paths):
    return make_df(
        spark,
        SCHEMAS["api_requests"],
        [(request_id, None, path) for request_id, path in enumerate(paths)],
    )


def to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def rows(df, *columns):
    """Collect the rows of a DataFrame as tuples, sorted with nulls first."""
    data = to_tuples((df.select(*columns) if columns else df).toArrow())
    return sorted(data, key=lambda row: [(value is not None, value) for value in row])


def rank_by_hits(urls):
    """Return (url, hits) pairs sorted by hits descending, then by the URL's UTF-8 bytes."""
    return sorted(
        Counter(urls).items(), key=lambda entry: (-entry[1], entry[0].encode())
    )


def write_files(folder, files):
    """Write files from a mapping of name to bytes or text, gzipping those whose name ends in .gz."""
    Path(folder).mkdir(exist_ok=True)
    for name, content in files.items():
        data = content.encode() if isinstance(content, str) else content
        (Path(folder) / name).write_bytes(
            gzip.compress(data) if name.endswith(".gz") else data
        )
    return str(folder)


def get_file_mtimes(folder):
    """Return the modification time of every file under a directory, keyed by path."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


@contextmanager
def stop_before_publishing(after=0, error=InterruptedError):
    """Simulate a kill after `after` successful updates, leaving files written but unpublished, and expect `error`."""
    original_publish = Update.publish
    allowed_publishes = iter(range(after))

    def publish_or_fail(update):
        if next(allowed_publishes, None) is None:
            raise InterruptedError
        original_publish(update)

    with patch.object(Update, "publish", publish_or_fail), patch.object(
        Update, "discard"
    ), pytest.raises(error):
        yield


def crash_before_and_after_commit(process_batch, resume, batches):
    """Fail the first batch just before it is published and the second just after, then run the third normally."""
    original_publish = Update.publish

    def publish_then_fail(update):
        original_publish(update)
        raise InterruptedError

    with stop_before_publishing(error=StreamingQueryException):
        process_batch(batches[0])
    resume()
    with patch.object(Update, "publish", publish_then_fail), pytest.raises(
        StreamingQueryException
    ):
        process_batch(batches[1])
    process_batch(batches[2])


def run_duckdb(data_dir, sql):
    """Run a DuckDB statement against the tables in a data directory."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual, expected):
    def to_multiset(table):
        return Counter(
            tuple(round(v, 6) if isinstance(v, float) else v for v in row)
            for row in to_tuples(table)
        )

    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    assert (
        list(actual_rows - expected_rows)[:3],
        list(expected_rows - actual_rows)[:3],
    ) == ([], [])


def get_executed_plan(df):
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def largest_partition_share(df):
    sizes = [size for _, size in rows(df.groupBy(spark_partition_id()).count())]
    return max(sizes) / sum(sizes)


@contextmanager
def recorded_plans(spark):
    """Capture the DataFrames checkpointed inside the block so that their executed plans can be inspected."""
    df_class = type(spark.range(0))
    checkpointed_dfs = []
    original_checkpoint = df_class.checkpoint

    def record_checkpoint(df):
        checkpointed_dfs.append(df)
        return original_checkpoint(df)

    with patch.object(df_class, "checkpoint", record_checkpoint):
        yield checkpointed_dfs


def get_broadcast_row_counts(df):
    """Return the row count of each broadcast exchange in the plan of an already executed DataFrame."""

    def iter_row_counts(node):
        if node.nodeName() == "BroadcastExchange":
            yield node.metrics().apply("numOutputRows").value()
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from iter_row_counts(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from iter_row_counts(node.plan())
        for i in range(node.children().size()):
            yield from iter_row_counts(node.children().apply(i))

    return list(iter_row_counts(df._jdf.queryExecution().executedPlan()))
