"""Find duplicate runs of lines, clauses or words across a corpus by winnowing.

Each window (see :mod:`logtally.llm.windows`) selects its minimum hash as a fingerprint (Schleimer,
Wilkerson and Aiken, 2003). A duplicate run contains a full window, so all its occurrences share a fingerprint.

Positions are never self-joined on fingerprint, since that would be quadratic for common lines. Instead, each
position is expanded in both directions to a *context* covering the windows that selected it, and identical
contexts are joined to their earliest occurrence. Unit-by-unit extension and comparison is only needed when
a fingerprint has differing contexts, such as at the boundaries of a duplicate.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    expr,
    floor,
    inline,
    lit,
    log2,
    shiftleft,
    shiftright,
    size,
    struct,
    transform,
    when,
)

from logtally.functions.columns import bind_once
from logtally.llm.spans import span, merge_spans
from logtally.llm.text_units import LINES, RunThreshold, split_units
from logtally.llm.windows import fingerprint_all_runs, hash_units, winnow
from logtally.operators.joins import join_lookup
from logtally.operators.ordering import with_row_number
from logtally.sources.scratch import (
    materialize,
    materialize_columns,
    scratch_scope,
    create_scratch_folder,
)
from logtally.sources.tables import write_table

_SINGLE_LINE = -1
_RUN_COLUMNS = ["key", "kind", "start", "end"]
_RUN_MATCH_KEYS = ["fingerprint", "content"]

# The "place" column bit-packs, from high to low bits, a run's text number, its kind, and start + end.
# The sum cannot overflow its field, since an array holds fewer than 2**28 hashes.
_KIND_BITS, _RUN_BITS = 2, 29


def find_duplicate_spans(
    texts: DataFrame, rules: Sequence[RunThreshold], boilerplate_docs: int | None = None
) -> DataFrame:
    """Return the unit spans of duplicate runs for each ``key`` whose ``text`` has any, with one column per rule.

    A run is a duplicate if it also starts under a smaller key or earlier in the same text. If ``boilerplate_docs``
    is set, any single line found under at least that many keys also counts as a run. All scratch data except
    the result is deleted before returning.
    """

    def classify_contexts() -> DataFrame:
        contexts = _materialize_with_cleanup(
            texts, lambda: _find_candidate_contexts(texts, rules, boilerplate_docs)
        )
        position = struct("key", "start")
        grouped = contexts.groupBy(*_RUN_MATCH_KEYS)
        duplicate_groups = (
            grouped.agg(F.min(position).alias("earliest"), count("*").alias("n"))
            .filter("n > 1")
            .drop("n")
        )
        joined = join_lookup(
            contexts, materialize_columns(duplicate_groups), _RUN_MATCH_KEYS, "left"
        )
        is_duplicate = coalesce(position > col("earliest"), lit(False))
        return joined.filter(col("differs") | is_duplicate).select(
            *_RUN_COLUMNS, is_duplicate.alias("later")
        )

    def compute_spans() -> DataFrame:
        classified = _materialize_with_cleanup(texts, classify_contexts)
        windows = _find_duplicate_windows(texts, classified.filter("NOT later"), rules)
        return _merge_spans_by_rule(
            windows.union(classified.filter("later").select(_RUN_COLUMNS)), rules
        )

    return _materialize_with_cleanup(texts, compute_spans)


def _materialize_with_cleanup(
    texts: DataFrame, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate scratch data it created."""
    path = f"{create_scratch_folder(texts.sparkSession, 'repeats')}/rows"
    with scratch_scope():
        return write_table(compute(), path)


def _build_contexts(
    texts: DataFrame, rules: Sequence[RunThreshold], include_single_lines: bool
) -> Iterator[DataFrame]:
    for rule in rules:
        tokenized = texts.select(
            "key", split_units(col("text"), rule.kind).alias("units")
        )
        hashes = tokenized.select(
            "key", lit(rule.kind).alias("kind"), *hash_units(col("units"), rule)
        )
        if rule.kind == LINES and include_single_lines:
            hashes = materialize(hashes)
            lines = hashes.selectExpr(
                "key", f"{_SINGLE_LINE} AS kind", "posexplode(hashes) AS (start, line)"
            )
            lines = lines.withColumns(
                {"end": col("start") + 1, **dict.fromkeys(_RUN_MATCH_KEYS, col("line"))}
            )
            yield lines.drop("line").withColumn("stutter", lit(False))
        yield winnow(hashes, rule)


def _find_candidate_contexts(
    texts: DataFrame, rules: Sequence[RunThreshold], boilerplate_docs: int | None
) -> DataFrame:
    """Return the contexts that may contain a duplicate, setting ``differs`` if their fingerprint has differing contexts.

    Tandem repeats always set ``differs``, since their windows can duplicate each other within a single context.
    """
    contexts = materialize_columns(
        reduce(
            DataFrame.union, _build_contexts(texts, rules, boilerplate_docs is not None)
        )
    )
    is_single_line = col("kind") == _SINGLE_LINE
    differs = ((F.min("content") != F.max("content")) | bool_or("stutter")).alias(
        "differs"
    )
    counts = contexts.groupBy("fingerprint", "kind").agg(count("*").alias("n"), differs)
    is_frequent = col("n") >= when(is_single_line, boilerplate_docs).otherwise(2)
    candidates = materialize_columns(counts.filter(is_frequent | col("differs")))
    if boilerplate_docs is not None:
        # Count distinct documents only for lines whose total count already meets the threshold.
        lines = join_lookup(
            contexts.filter(is_single_line),
            candidates.filter(is_single_line),
            ["fingerprint"],
            "left_semi",
        )
        rare_lines = (
            lines.groupBy("fingerprint")
            .agg(count_distinct("key").alias("n"))
            .filter(col("n") < boilerplate_docs)
        )
        candidates = join_lookup(
            candidates, materialize_columns(rare_lines), ["fingerprint"], "left_anti"
        )
    matched = join_lookup(
        contexts, candidates.select("fingerprint", "differs"), ["fingerprint"]
    )
    return matched.replace(_SINGLE_LINE, LINES, "kind")


def _find_duplicate_windows(
    texts: DataFrame, unresolved_contexts: DataFrame, rules: Sequence[RunThreshold]
) -> DataFrame:
    """Return the runs within the given contexts that duplicate an earlier run.

    The first position of each distinct run is encoded in bitmaps that are joined back to the runs.
    The bitmaps are far smaller than a lookup table of run hashes would be.
    """
    numbered = with_row_number(
        materialize_columns(_merge_spans_by_rule(unresolved_contexts, rules)),
        ["key"],
        "text_no",
    )
    candidate_texts = join_lookup(texts, numbered, ["key"])
    hashed_spans = materialize(
        candidate_texts.select(
            "key", "text_no", inline(concat(*map(_extract_hashed_spans, rules)))
        )
    )
    runs = reduce(
        DataFrame.union,
        (
            fingerprint_all_runs(hashed_spans.filter(col("kind") == rule.kind), rule)
            for rule in rules
        ),
    )
    runs = runs.withColumns(
        {bound: col("offset") + col(bound) for bound in ("start", "end")}
    )
    position_prefix = shiftleft("text_no", _KIND_BITS) + col("kind")
    runs = runs.withColumn(
        "place", shiftleft(position_prefix, _RUN_BITS) + col("start") + col("end")
    )

    word_index = shiftright("place", 6).alias("word")
    bit_mask = expr("shiftleft(1L, int(place & 63))")
    first_occurrences = runs.groupBy(*_RUN_MATCH_KEYS).agg(
        F.min("place").alias("place")
    )
    bitmaps = materialize_columns(
        first_occurrences.groupBy(word_index).agg(bit_or(bit_mask).alias("bits"))
    )
    joined = join_lookup(
        runs.select(*_RUN_COLUMNS, "place", word_index), bitmaps, ["word"], "left"
    )
    return joined.filter(coalesce("bits", lit(0)).bitwiseAND(bit_mask) == 0).select(
        _RUN_COLUMNS
    )


def _extract_hashed_spans(rule: RunThreshold) -> Column:
    """Return the hashed units of each span in the rule's column, with the span's ``kind`` and ``offset`` in the text."""

    def hash_spans(all_units: Column) -> Column:
        def hash_span(bounds: Column) -> Column:
            metadata = lit(rule.kind).alias("kind"), bounds["start"].alias("offset")
            span_units = F.slice(
                all_units, bounds["start"] + 1, bounds["end"] - bounds["start"]
            )
            return bind_once(
                span_units, lambda units: struct(*metadata, *hash_units(units, rule))
            )

        return transform(rule.name, hash_span)

    return when(
        size(rule.name) > 0, bind_once(split_units(col("text"), rule.kind), hash_spans)
    ).otherwise(array())


def _merge_spans_by_rule(runs: DataFrame, rules: Sequence[RunThreshold]) -> DataFrame:
    """Merge overlapping runs into spans per ``key``, with one column per rule.

    Runs covering the same multiple of a power of two must overlap, so most are merged map-side before the shuffle.
    """
    power = floor(log2(col("end") - col("start"))).cast("int")
    aligned_position = call_function(
        "shiftleft", call_function("shiftright", col("end") - 1, power), power
    )
    merged = runs.groupBy("key", "kind", aligned_position).agg(
        span(F.min("start"), F.max("end")).alias("span")
    )
    spans_by_rule = {
        rule.name: collect_list(when(col("kind") == rule.kind, col("span")))
        for rule in rules
    }
    columns = (
        merge_spans(spans, min_overlap=1).alias(name)
        for name, spans in spans_by_rule.items()
    )
    return merged.repartition("key").groupBy("key").agg(*columns)
