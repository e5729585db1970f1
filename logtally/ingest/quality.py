"""Data quality checks on raw log files, given as rows of ``line_id``, ``file_name`` and ``raw_line``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    count,
    count_if,
    length,
    lit,
    min_by,
    sha2,
    substring_index,
    unhex,
    when,
    xxhash64,
)

from logtally.functions.lines import (
    REJECT_REASONS,
    STANDARD_TIMESTAMP_PATTERN,
    parse_lines,
)
from logtally.operators.joins import join_lookup
from logtally.operators.ordering import with_group_row_number
from logtally.sources.scratch import materialize


def build_quality_report(lines: DataFrame) -> DataFrame:
    """Count each file's valid lines, rejected lines by reason, and valid lines with non-fatal quality warnings."""
    text = col("raw_line").cast("string")
    reason = col("reason")
    warning_checks = {
        "irregular_time": ~substring_index(text, "\t", 1).rlike(
            STANDARD_TIMESTAMP_PATTERN
        ),
        "extra_fields": substring_index(text, "\t", 2) != text,
        "empty_urls": col("url") == "",
    }
    return (
        parse_lines(lines)
        .groupBy("file_name")
        .agg(
            count("*").alias("n_lines"),
            count_if(reason.isNull()).alias("kept"),
            *(count_if(reason == name).alias(name) for name in REJECT_REASONS),
            *(
                count_if(when(reason.isNull(), condition)).alias(name)
                for name, condition in warning_checks.items()
            ),
        )
    )


def duplicate_files(lines: DataFrame) -> DataFrame:
    """Return each file's size and, for duplicates, ``copy_of``: the earliest file with identical lines in the same order.

    The first pass shuffles one row per file and compares sizes and order-independent checksums. Only
    the resulting duplicate candidates have their lines numbered and hashed with their positions.
    """
    signature_cols = ["n_lines", "n_bytes", "checksum"]
    file_stats = materialize(
        lines.groupBy("file_name").agg(
            count("*").alias("n_lines"),
            F.sum(length("raw_line")).alias("n_bytes"),
            bit_xor(xxhash64("raw_line")).alias("checksum"),
            F.min("line_id").alias("first_line"),
        )
    )
    candidates = file_stats.join(
        file_stats.groupBy(*signature_cols).count().filter("count > 1"), signature_cols
    ).select("file_name", "first_line")
    candidates = materialize(candidates)
    fingerprints = _compute_file_fingerprints(
        join_lookup(lines, candidates.select("file_name"), ["file_name"], "left_semi")
    )
    fingerprints = materialize(fingerprints.join(candidates, "file_name"))
    originals = fingerprints.groupBy("fingerprint").agg(
        min_by("file_name", "first_line").alias("copy_of")
    )
    duplicates = join_lookup(fingerprints, originals, ["fingerprint"]).filter(
        "file_name != copy_of"
    )
    return file_stats.join(duplicates, "file_name", "left").select(
        "file_name", "n_lines", "n_bytes", "copy_of"
    )


def _compute_file_fingerprints(lines: DataFrame) -> DataFrame:
    """Compute an order-sensitive 192-bit digest of each file's lines that can be aggregated in parallel across tasks."""
    digests = lines.select(
        "file_name", "line_id", unhex(sha2("raw_line", 256)).alias("digest")
    )
    numbered = with_group_row_number(digests, ["file_name"], ["line_id"], "position")
    hash_parts = (
        F.hex(bit_xor(xxhash64(lit(seed), "position", "digest"))) for seed in range(3)
    )
    return numbered.groupBy("file_name").agg(
        concat_ws("-", *hash_parts).alias("fingerprint")
    )
