"""Small helpers for building projections."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    expr,
    inline,
    lit,
    regexp_replace,
    split,
    struct,
    transform,
)


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns behind a predicate pushdown barrier, so downstream filters reuse their values.

    Spark pushes a filter below a projection by inlining the projected expressions into it, which
    would parse every row several times. It does not push filters below a generator.
    """
    struct_col = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(struct_col)))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` references it inside a lambda."""
    return transform(array(value), lambda x: func(x))[0]


def long_array(values: Iterable[int]) -> Column:
    """Build an ``array<bigint>`` literal in a single JVM call, regardless of its length."""
    return expr(f"array({', '.join(f'{value}L' for value in values)})").cast(
        "array<bigint>"
    )


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating towards zero."""
    return call_function("div", dividend, lit(divisor))


def split_integers(text: Column, separator: str) -> Column:
    """Split a string into 64-bit integers; an element is null unless it is ASCII digits with an optional sign.

    Other characters are masked first, because the cast would ignore whitespace around a number.
    """
    masked = regexp_replace(text, f"[^0-9{re.escape(separator)}+-]", "?")
    return split(masked, re.escape(separator)).try_cast("array<bigint>")
