"""Remove duplicate lines and passages from documents, using only DataFrame functions.

Duplicates are detected by winnowing over line, clause and word hashes (see
:mod:`logtally.llm.winnowing`). Detection always runs on the original text, so removing one duplicate
never hides another. The resulting spans are then merged and removed from each text in a single pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_except,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    endswith,
    lit,
    make_valid_utf8,
    octet_length,
    replace,
    shiftleft,
    size,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from logtally.functions.columns import bind_once
from logtally.llm.corpus import document_key
from logtally.llm.spans import convert_span_units, merge_spans
from logtally.llm.text_units import CLAUSES, LINES, WORDS, RunThreshold, to_byte_spans
from logtally.llm.winnowing import find_duplicate_spans
from logtally.operators.joins import join_lookup

MIN_LINES = 3
MIN_WRAPPED_LINES = 16
MIN_CHARS = 200
MIN_WORDS = 51


def remove_repeated_runs(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    min_chars: int = MIN_CHARS,
    boilerplate_docs: int | None = None,
) -> DataFrame:
    """Remove duplicate runs of lines that are at least ``min_lines`` lines or ``min_chars`` characters long.

    A run is a duplicate if it also starts earlier in the same document or in one with a smaller ``doc_id``
    (nulls last), so the first occurrence of a line is always kept. Lines are split on line feeds, trimmed
    and compared by 64-bit hash. Blank lines neither count toward a run nor break it, and are removed only
    when inside one. If ``boilerplate_docs`` is set, a line that appears in at least that many documents
    counts as a run on its own, regardless of length.

    Returns one row per row of ``docs`` (``doc_id``, ``text``) with ``doc_id``, the cleaned ``text``,
    the original ``n_lines``, ``removed_lines``, and ``removed_runs``, which holds each run's zero-based
    ``first`` and ``last`` line numbers and line count ``n``. Null text stays null with 0 lines, and text
    with all lines removed becomes empty. Rows with the same id and text are treated as one document and
    get the same result; different texts with the same id are ordered by hash. Long texts are searched in
    full, so all units of a text must fit in one task's memory. Empty input returns no rows.
    """
    cleaned = _remove_duplicate_spans(
        docs, [RunThreshold(LINES, min_lines, min_chars)], boilerplate_docs
    )
    return cleaned.drop("removed_passages", "removed_chars")


def remove_repeated_passages(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    min_chars: int = MIN_CHARS,
    min_wrapped_lines: int = MIN_WRAPPED_LINES,
    min_words: int = MIN_WORDS,
    boilerplate_docs: int | None = None,
) -> DataFrame:
    """Like :func:`remove_repeated_runs`, but also remove duplicate passages that start or end mid-line.

    Web text often has a whole paragraph per line, so line matching misses passages pasted into one. Every
    duplicate run of at least ``min_words`` words is removed, from its first matching word to its last. Words
    are split on whitespace or East Asian punctuation, and matching is case- and punctuation-sensitive.

    A shorter passage is removed if its complete clauses total at least ``min_chars`` characters or
    ``min_wrapped_lines`` clauses. To find these, lines are wrapped after each clause and searched again.

    The result adds ``removed_passages`` (the count, excluding whole-line runs) and the total
    ``removed_chars``, both 0 for null text. Null ids and duplicate rows are handled as for whole lines.
    The space following a passage is removed with it, but a line break is kept.
    """
    thresholds = [
        RunThreshold(LINES, min_lines, min_chars),
        RunThreshold(CLAUSES, min_wrapped_lines, min_chars),
        RunThreshold(WORDS, min_words),
    ]
    return _remove_duplicate_spans(docs, thresholds, boilerplate_docs)


def _remove_duplicate_spans(
    docs: DataFrame, thresholds: list[RunThreshold], boilerplate_docs: int | None
) -> DataFrame:
    duplicate_spans = find_duplicate_spans(
        docs.select(document_key(), "text"), thresholds, boilerplate_docs
    )
    joined = join_lookup(
        docs.select("doc_id", "text", document_key()), duplicate_spans, ["key"], "left"
    )

    text = col("text")
    cleaned_text = col("kept")
    removed_spans = col("cuts")
    terminated_text = concat(
        text, lit("\n")
    )  # Lines are removed with their line feed, so the last needs one too
    with_byte_spans = joined.withColumns(
        {
            threshold.name: to_byte_spans(
                terminated_text, threshold.kind, col(threshold.name)
            )
            for threshold in thresholds
        }
    )
    all_spans = concat(*(threshold.name for threshold in thresholds))
    cleaned = with_byte_spans.withColumns(
        {"lines": merge_spans(col("lines")), "cuts": merge_spans(all_spans)}
    ).withColumns(
        {
            "kept": when(
                size(removed_spans) > 0,
                bind_once(
                    terminated_text.cast("binary"),
                    lambda text_bytes: _remove_spans(text_bytes, removed_spans),
                ),
            ),
            "removed_runs": bind_once(
                terminated_text.cast("binary"),
                lambda text_bytes: _spans_to_line_ranges(text_bytes, col("lines")),
            ),
        }
    )
    removed_bytes = octet_length(text) - octet_length(cleaned_text)
    removed_chars = removed_bytes - bind_once(
        text.cast("binary"),
        lambda text_bytes: _count_continuation_bytes(text_bytes, removed_spans),
    )
    return cleaned.select(
        "doc_id",
        coalesce(cleaned_text, text).alias("text"),
        coalesce(_count_lines(text), lit(0)).alias("n_lines"),
        aggregate("removed_runs.n", lit(0), lambda acc, n: acc + n).alias(
            "removed_lines"
        ),
        "removed_runs",
        size(array_except(_pack_spans(removed_spans), _pack_spans(col("lines")))).alias(
            "removed_passages"
        ),
        when(cleaned_text.isNotNull(), removed_chars)
        .otherwise(0)
        .alias("removed_chars"),
    )


def _count_lines(text: Column) -> Column:
    return octet_length(text) - octet_length(replace(text, lit("\n"))) + 1


def _count_continuation_bytes(text_bytes: Column, spans: Column) -> Column:
    """Count the UTF-8 continuation bytes in the spans, i.e. their byte length minus their character length."""

    def accumulate(acc: Column, span: Column) -> Column:
        segment = substring(
            text_bytes, span["start"] + 1, span["end"] - span["start"]
        ).cast("string")
        return acc + octet_length(segment) - F.length(make_valid_utf8(segment))

    return aggregate(spans, lit(0), accumulate)


def _pack_spans(spans: Column) -> Column:
    """Pack each span into a bigint. Spark uses a hash set for numbers but compares structs pairwise."""
    return transform(
        spans, lambda span: shiftleft(span["start"].cast("bigint"), 32) + span["end"]
    )


def _spans_to_line_ranges(text_bytes: Column, byte_spans: Column) -> Column:
    """Convert whole-line byte spans to their ``first`` and ``last`` line numbers and line count ``n``."""

    def to_line_range(span: Column) -> Column:
        start, end = span["start"], span["end"]
        return struct(
            start.alias("first"), (end - 1).alias("last"), (end - start).alias("n")
        )

    line_spans = convert_span_units(
        byte_spans,
        lambda start, length: _count_lines(
            substring(text_bytes, start + 1, length).cast("string")
        )
        - 1,
    )
    return transform(line_spans, to_line_range)


def _remove_spans(text_bytes: Column, spans: Column) -> Column:
    """Remove the spans from the text and strip the line feed that was appended to its last line."""

    def strip_trailing_newline(remaining: Column) -> Column:
        return substring(
            remaining,
            1,
            F.length(remaining) - endswith(remaining, lit(b"\n")).cast("int"),
        ).cast("string")

    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], F.length(text_bytes))
    segments = zip_with(
        starts,
        ends,
        lambda start, end: substring(text_bytes, start + 1, end - start).cast("string"),
    )
    return bind_once(array_join(segments, "").cast("binary"), strip_trailing_newline)
