"""Streaming jobs that store the log: raw file ingestion, deduplication and dictionary encoding.

Jobs that depend on arrival order expect batches to arrive in ``seq`` order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logtally.functions.times import day_of, to_epoch
from logtally.ingest.loads import HIT_TABLE, to_hit_rows
from logtally.ingest.quarantine import QUARANTINE, read_parsed, screen_lines
from logtally.operators.dictionary import encode
from logtally.operators.hits import hit_count, select_hits
from logtally.operators.joins import filter_new_rows
from logtally.sources.log_files import report_hidden_files, watch_log_files
from logtally.sources.scratch import materialize
from logtally.sources.snapshots import Table, TableSet, Update
from logtally.store.build import extend_dictionary
from logtally.store.tables import URLS
from logtally.streaming.sink import start_updates

UNIQUE_HITS = Table(
    "unique_hits",
    "seq bigint, ts timestamp_ntz, url string, hit_day date",
    partition_by="hit_day",
)
ENCODED_HITS = Table("encoded_hits", "seq bigint, epoch_s bigint, url_id bigint")


def start_file_ingest(
    spark: SparkSession,
    input_folder: str,
    folder: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Load log files into the hit and quarantine tables of :mod:`logtally.ingest` as they arrive.

    The stream only discovers new files. They are then read as in a batch job, which preserves each
    line's raw bytes and position and lets multiple tasks parse a large compressed file.
    """

    def process_batch(batch: DataFrame, update: Update) -> None:
        report_hidden_files(spark, input_folder)
        if paths := [file.path for file in batch.collect()]:
            update.append(
                HIT_TABLE,
                to_hit_rows(
                    screen_lines(read_parsed(batch.sparkSession, paths), update)
                ),
            )

    files = watch_log_files(spark, input_folder, files_per_batch)
    return start_updates(
        files, folder, process_batch, every, appends_to=[HIT_TABLE, QUARANTINE]
    )


def start_dedup(
    log: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append only the first hit per URL and second to :data:`UNIQUE_HITS`, however late duplicates arrive."""

    def process_batch(batch: DataFrame, update: Update) -> None:
        first_hits = (
            select_hits(batch).groupBy("ts", "url").agg(F.min("seq").alias("seq"))
        )
        first_hits = materialize(
            first_hits.withColumn("hit_day", day_of(to_epoch("ts")))
        )
        existing_hits = update.read(UNIQUE_HITS, UNIQUE_HITS.partitions_of(first_hits))
        update.append(
            UNIQUE_HITS,
            UNIQUE_HITS.rebalanced(
                filter_new_rows(first_hits, existing_hits, ["ts", "url"])
            ),
        )

    return start_updates(log, folder, process_batch, every, appends_to=[UNIQUE_HITS])


def start_encoding(
    log: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Assign each new URL the next ID in a stored dictionary, and append every hit to :data:`ENCODED_HITS`.

    Dictionary reads scale with the number of URLs in the batch, not with the size of the dictionary.
    """

    def process_batch(batch: DataFrame, update: Update) -> None:
        hits = select_hits(batch).select("seq", "epoch_s", "url")
        update.append(
            ENCODED_HITS,
            encode(hits, extend_dictionary(update, hits, "seq", by_hash=True)),
        )

    return start_updates(log, folder, process_batch, every, appends_to=[ENCODED_HITS])


def read_dictionary_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dictionary built by :func:`start_encoding`, with each entry's ``first_seq`` and ``hits``."""
    tables = TableSet(spark, folder)
    usage = (
        tables.read(ENCODED_HITS)
        .groupBy("url_id")
        .agg(F.min("seq").alias("first_seq"), hit_count())
    )
    return tables.read(URLS).join(usage, "url_id", "left")
