"""Exactly-once incremental ingestion of log files that are still being written.

The stream's checkpoint stores each file's read offset (see :mod:`logtally.sources.tail`). A batch's hits,
quarantined lines and file positions are committed atomically, so an interruption never loses or duplicates data.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit
from pyspark.sql.streaming import StreamingQuery

from logtally.functions.times import day_of
from logtally.ingest.quarantine import kept_lines, parse_compactly
from logtally.sources.rotation import follow_rotating_files
from logtally.sources.scratch import materialize
from logtally.sources.sizes import measure_size
from logtally.sources.snapshots import Table, TableSet, Update
from logtally.sources.tail import follow_files
from logtally.streaming.sink import start_updates

_LINEAGE_SCHEMA = "file_name string, byte_offset bigint, round_no bigint"

TAIL_HITS = Table(
    "hits",
    f"{_LINEAGE_SCHEMA}, ts timestamp_ntz, url string, hit_day date",
    partition_by="hit_day",
)
TAIL_QUARANTINE = Table(
    "quarantine", f"{_LINEAGE_SCHEMA}, raw_line binary, reason string"
)
POSITIONS = Table(
    "positions",
    "file_name string, round_no bigint, n_lines bigint, loaded_bytes bigint",
)

_TABLES = (TAIL_HITS, TAIL_QUARANTINE, POSITIONS)


def load_tails(
    spark: SparkSession,
    source_folder: str,
    folder: str,
    round_no: int | None = None,
    head_lines: int | None = None,
) -> None:
    """Run one ingestion round, loading every newline-terminated line that has not been loaded yet.

    Lines are tagged with ``round_no``, which defaults to the 1-based batch number. An interrupted round is
    recovered first. A round with no new bytes is a no-op. Rotated files require ``head_lines``, the number
    of leading lines used to identify a file (see :mod:`logtally.sources.rotation`).
    """
    query = _start_tail_query(spark, source_folder, folder, None, round_no, head_lines)
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def start_tailing(
    spark: SparkSession,
    source_folder: str,
    folder: str,
    every: str,
    head_lines: int | None = None,
) -> StreamingQuery:
    """Run a round of :func:`load_tails` at the trigger interval ``every``, such as ``"10 seconds"``."""
    return _start_tail_query(spark, source_folder, folder, every, None, head_lines)


def _start_tail_query(
    spark: SparkSession,
    source: str,
    folder: str,
    every: str | None,
    round_no: int | None,
    head_lines: int | None,
) -> StreamingQuery:
    # Changing how files are identified would cause every file to be treated as new.
    state = TableSet(spark, folder).state
    if state and state.get("head_lines") != head_lines:
        raise ValueError(
            f"the files in {folder} were loaded with head_lines={state.get('head_lines')}"
        )

    def process_batch(lines: DataFrame, update: Update) -> None:
        update.state["head_lines"] = head_lines
        load_lines(lines, update, round_no)

    tail_fn = (
        follow_files
        if head_lines is None
        else partial(follow_rotating_files, head_lines=head_lines)
    )
    return start_updates(
        tail_fn(spark, source, once=every is None),
        folder,
        process_batch,
        every or "0 seconds",
        _TABLES,
    )


def load_lines(lines: DataFrame, update: Update, round_no: int | None = None) -> None:
    """Parse one batch of tailed lines and append its hits, quarantined lines and file positions to ``update``."""
    round_no = update.state.get("batch_id", -1) + 2 if round_no is None else round_no
    metadata_cols = {
        "round_no": lit(round_no),
        "line_end": col("byte_offset") + length("raw_line") + 1,
    }
    parsed = materialize(parse_compactly(lines.withColumns(metadata_cols)))
    if measure_size(parsed).rows:
        hits = kept_lines(parsed).withColumn("hit_day", day_of("epoch_s"))
        update.append(
            TAIL_HITS, TAIL_HITS.rebalanced(hits).sortWithinPartitions("hit_day", "ts")
        )
        update.append(
            TAIL_QUARANTINE,
            TAIL_QUARANTINE.rebalanced(parsed.filter("reason IS NOT NULL")),
        )
        by_file = parsed.groupBy("file_name", "round_no")
        update.append(
            POSITIONS,
            by_file.agg(
                count("*").alias("n_lines"), F.max("line_end").alias("loaded_bytes")
            ),
        )


def read_loaded_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each line's lineage, ``outcome`` (``kept`` or a quarantine reason) and, if valid, its parsed hit."""
    tables = TableSet(spark, folder)
    valid = tables.read(TAIL_HITS).withColumn("outcome", lit("kept"))
    quarantined = tables.read(TAIL_QUARANTINE).withColumnRenamed("reason", "outcome")
    lines = valid.unionByName(quarantined, allowMissingColumns=True)
    return lines.select("file_name", "byte_offset", "round_no", "outcome", "ts", "url")


def read_file_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each file's ingestion progress: ``n_lines``, and ``loaded_bytes`` through the last loaded newline."""
    by_file = TableSet(spark, folder).read(POSITIONS).groupBy("file_name")
    return by_file.agg(
        F.sum("n_lines").alias("n_lines"), F.max("loaded_bytes").alias("loaded_bytes")
    )
