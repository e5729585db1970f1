"""Load raw log files into a hit table partitioned by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, min_by

from logtally.functions.times import day_of
from logtally.ingest.ledger import LEDGER, take_new_lines
from logtally.ingest.quarantine import QUARANTINE, kept_lines, read_parsed, screen_lines
from logtally.operators.joins import join_lookup
from logtally.sources.snapshots import Table, TableSet, Update, updating

HIT_TABLE = Table(
    "hits",
    "file_name string, ts timestamp_ntz, url string, hit_day date",
    partition_by="hit_day",
)
VERDICT_TABLE = Table(
    "verdicts",
    "file_name string, n_lines bigint, accepted boolean, first_bad_line bigint, reason string",
)

FILES_PER_BATCH = 10_000


def to_hit_rows(valid_lines: DataFrame) -> DataFrame:
    """Convert valid lines to :data:`HIT_TABLE` rows, sorted by time so a one-hour query can skip the rest of the day."""
    hits = valid_lines.select(
        "file_name", "ts", "url", day_of("epoch_s").alias("hit_day")
    )
    return HIT_TABLE.rebalanced(hits).sortWithinPartitions("hit_day", "ts")


def load_strict(
    spark: SparkSession, input_folder: str, output_folder: str
) -> DataFrame:
    """Load each file atomically: a single malformed line rejects that file without affecting the others.

    Returns one row per file with its validation result, its first malformed line if any, and ``rows_loaded``.
    """
    with updating(spark, output_folder, reclaim=True) as update:
        parsed = read_parsed(spark, input_folder)
        line_counts = parsed.groupBy("file_name").agg(count("*").alias("n_lines"))
        first_errors = (
            parsed.filter("reason IS NOT NULL")
            .groupBy("file_name")
            .agg(
                F.min("line_no").alias("first_bad_line"),
                min_by("reason", "line_no").alias("reason"),
            )
        )
        verdicts = line_counts.join(first_errors, "file_name", "left").withColumn(
            "accepted", col("reason").isNull()
        )
        update.replace(VERDICT_TABLE, verdicts)
        verdicts = update.read(VERDICT_TABLE)
        accepted_lines = join_lookup(
            parsed,
            verdicts.filter("accepted").select("file_name"),
            ["file_name"],
            "left_semi",
        )
        update.replace(HIT_TABLE, to_hit_rows(kept_lines(accepted_lines)))
    loaded_counts = (
        update.read(HIT_TABLE).groupBy("file_name").agg(count("*").alias("rows_loaded"))
    )
    return verdicts.join(loaded_counts, "file_name", "left").fillna(0, ["rows_loaded"])


def load_file_batch(
    update: Update, input_folder: str, n_files: int, on_bad_line: str = "quarantine"
) -> bool:
    """Load up to ``n_files`` new files as part of ``update``; return False if there are no new files."""
    parsed = take_new_lines(update, input_folder, n_files)
    if parsed is not None:
        update.append(HIT_TABLE, to_hit_rows(screen_lines(parsed, update, on_bad_line)))
    return parsed is not None


def load_new_files(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    files_per_step: int = FILES_PER_BATCH,
    on_bad_line: str = "quarantine",
) -> int:
    """Incrementally load all new files in batches and return the number of batches.

    Each batch is committed separately, so an interruption loses at most the batch in progress.
    """
    n_batches = 0
    while True:
        with updating(spark, output_folder) as update:
            if not load_file_batch(update, input_folder, files_per_step, on_bad_line):
                return n_batches
        n_batches += 1


def build_reconciliation_report(spark: SparkSession, output_folder: str) -> DataFrame:
    """Reconcile per-file row counts across the hit, quarantine and ledger tables."""
    tables = TableSet(spark, output_folder)
    loaded_stats = (
        tables.read(HIT_TABLE)
        .groupBy("file_name")
        .agg(
            count("*").alias("rows_loaded"),
            F.min("ts").alias("min_ts"),
            F.max("ts").alias("max_ts"),
        )
    )
    rejected_counts = (
        tables.read(QUARANTINE)
        .groupBy("file_name")
        .agg(count("*").alias("rows_quarantined"))
    )
    ledger_counts = (
        tables.read(LEDGER).groupBy("file_name").agg(count("*").alias("ledger_entries"))
    )
    report = (
        loaded_stats.join(rejected_counts, "file_name", "full")
        .join(ledger_counts, "file_name", "full")
        .fillna(0)
    )
    return report.select(
        "file_name",
        "rows_loaded",
        "rows_quarantined",
        "min_ts",
        "max_ts",
        "ledger_entries",
    )


def build_outcome_report(spark: SparkSession, output_folder: str) -> DataFrame:
    """Count lines by file and ``outcome`` (``kept`` or a reject reason), with distinct URLs and time range for ``kept``."""
    tables = TableSet(spark, output_folder)
    loaded_stats = (
        tables.read(HIT_TABLE)
        .groupBy("file_name", lit("kept").alias("outcome"))
        .agg(
            count("*").alias("n_lines"),
            count_distinct("url").alias("distinct_urls"),
            F.min("ts").alias("min_ts"),
            F.max("ts").alias("max_ts"),
        )
    )
    quarantined = tables.read(QUARANTINE).withColumnRenamed("reason", "outcome")
    rejected_counts = quarantined.groupBy("file_name", "outcome").agg(
        count("*").alias("n_lines")
    )
    return loaded_stats.unionByName(rejected_counts, allowMissingColumns=True)
