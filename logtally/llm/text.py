"""Utilities for splitting text into words and working with text positions."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    get,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    struct,
    transform,
    zip_with,
)

from logtally.functions.columns import bind_once

BLOCK_BYTES = 2**19

_WHITESPACE_PATTERN = re.compile(rb"\s")


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace. Null text counts as 0."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "bigint"
    )


def normalized_words(text: Column) -> Column:
    """Extract lowercase alphanumeric words, ignoring punctuation and whitespace. Null gives an empty array."""
    return regexp_extract_all(
        lower(coalesce(text, lit(""))), lit(r"[\p{L}\p{N}\p{M}]+"), 0
    )


def group_into_runs(positions: Column, max_gap: int = 0) -> Column:
    """Group sorted, distinct positions into runs (``first``, ``last``, ``n``).

    A new run starts wherever more than ``max_gap`` consecutive positions are missing.
    """

    def split_runs(sorted_positions: Column) -> Column:
        def is_boundary(index: Column) -> Column:
            return coalesce(
                get(sorted_positions, index) - get(sorted_positions, index - 1)
                > max_gap + 1,
                lit(True),
            )

        def build_run(start: Column, end: Column) -> Column:
            return struct(
                sorted_positions[start].alias("first"),
                sorted_positions[end].alias("last"),
                (end - start + 1).alias("n"),
            )

        indexes = transform(sorted_positions, lambda _, index: index)
        return zip_with(
            F.filter(indexes, is_boundary),
            F.filter(indexes, lambda index: is_boundary(index + 1)),
            build_run,
        )

    return bind_once(positions, split_runs)


def to_utf8_bytes(text: Column) -> Column:
    """Cast text to binary, treating null as empty. Unlike strings, bytes reach a Python worker even if not valid UTF-8."""
    return coalesce(text, lit("")).cast("binary")


def each_value(values: pa.Array) -> Iterator:
    """Lazily convert Arrow array values to Python objects, so that a batch is never held in memory twice."""
    return (value.as_py() for value in values)


def iter_text_blocks(text: bytes) -> Iterator[bytes]:
    """Yield blocks of about ``BLOCK_BYTES``, split at whitespace, to bound memory use when extracting words."""
    start = 0
    while start < len(text):
        match = _WHITESPACE_PATTERN.search(text, start + BLOCK_BYTES)
        end = match.end() if match else len(text)
        yield text[start:end]
        start = end
