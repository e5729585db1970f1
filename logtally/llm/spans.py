"""Column functions for arrays of half-open spans ``[start, end)``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    flatten,
    get,
    length,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)

from logtally.functions.columns import bind_once


def span(start: Column, end: Column) -> Column:
    """Build a struct with ``start`` and ``end`` fields."""
    return struct(start.alias("start"), end.alias("end"))


def merge_spans(spans: Column, min_overlap: int = 0) -> Column:
    """Sort spans and merge those that overlap by at least ``min_overlap``. At 0, adjacent spans are merged too."""

    def merge_sorted_bounds(starts: Column, ends: Column) -> Column:
        def starts_new_span(index: Column) -> Column:
            return coalesce(
                get(starts, index) + min_overlap > get(ends, index - 1), lit(True)
            )

        return zip_with(
            F.filter(starts, lambda _, i: starts_new_span(i)),
            F.filter(ends, lambda _, i: starts_new_span(i + 1)),
            span,
        )

    def sort_and_merge(input_spans: Column) -> Column:
        starts = sort_array(input_spans["start"])
        ends = sort_array(input_spans["end"])
        return bind_once(
            starts,
            lambda sorted_starts: bind_once(
                ends,
                lambda sorted_ends: merge_sorted_bounds(sorted_starts, sorted_ends),
            ),
        )

    return bind_once(spans, sort_and_merge)


def convert_span_units(
    spans: Column, count_units: Callable[[Column, Column], Column]
) -> Column:
    """Convert sorted, disjoint spans to another unit. ``count_units(start, length)`` counts that unit in a range."""

    def convert_bounds(bounds: Column) -> Column:
        def count_since_previous(bound: Column, index: Column) -> Column:
            prev_bound = coalesce(get(bounds, index - 1), lit(0))
            return count_units(prev_bound, bound - prev_bound)

        return bind_once(transform(bounds, count_since_previous), _prefix_sums)

    def bounds_to_spans(bounds: Column) -> Column:
        return transform(spans, lambda _, i: span(bounds[2 * i], bounds[2 * i + 1]))

    return bind_once(
        bind_once(
            flatten(transform(spans, lambda s: array(s["start"], s["end"]))),
            convert_bounds,
        ),
        bounds_to_spans,
    )


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums with a Hillis-Steele scan. Appending them one at a time would take quadratic time."""

    def scan_step(sums: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            sums, lambda total, i: total + coalesce(get(sums, i - stride), lit(0))
        )

    return aggregate(
        sequence(lit(0), length(F.bin(size(values))) - 1), values, scan_step
    )
