"""How large a table is: measured by a job, unless that was done while the table was being stored."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

FIELD_BYTES = 8

_METRIC = "logtally_size"


class TableSize(NamedTuple):
    """A table's rows, and the bytes of its texts and nested values beyond one fixed slot per column."""

    rows: int
    variable_bytes: int


_size_cache: WeakKeyDictionary[DataFrame, TableSize] = WeakKeyDictionary()


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _variable_bytes_sql(value: str, kind: DataType) -> str:
    """SQL for the bytes that a value takes outside its own slot."""
    if isinstance(kind, (StringType, BinaryType)):
        return f"coalesce(octet_length({value}), 0L)"
    if isinstance(kind, ArrayType):
        item = _variable_bytes_sql("item", kind.elementType)
        if item == "0L":
            return f"coalesce({FIELD_BYTES}L * array_size({value}), 0L)"
        return f"coalesce(aggregate({value}, 0L, (total, item) -> total + {FIELD_BYTES} + {item}), 0L)"
    if isinstance(kind, MapType):
        keys = _variable_bytes_sql(f"map_keys({value})", ArrayType(kind.keyType))
        return f"{keys} + {_variable_bytes_sql(f'map_values({value})', ArrayType(kind.valueType))}"
    if isinstance(kind, StructType):
        fields = (
            _variable_bytes_sql(
                f"{value}.{_quote_identifier(field.name)}", field.dataType
            )
            for field in kind
        )
        return " + ".join([f"{FIELD_BYTES * len(kind)}L", *fields])
    return "0L"


def _size_aggregates(df: DataFrame) -> list[Column]:
    row_bytes = " + ".join(
        _variable_bytes_sql(_quote_identifier(field.name), field.dataType)
        for field in df.schema
    )
    return [expr("count(1)"), expr(f"coalesce(sum({row_bytes}), 0L)")]


def measure_size(df: DataFrame) -> TableSize:
    """The size of a table that no longer changes. Only the first call on a DataFrame can cost a job."""
    if df not in _size_cache:
        _size_cache[df] = TableSize(*df.select(_size_aggregates(df)).first())
    return _size_cache[df]


def propagate_size(source: DataFrame, result: DataFrame) -> DataFrame:
    """Return ``result``, noting that it has the rows of ``source`` and no text that ``source`` lacks."""
    if source in _size_cache:
        _size_cache[result] = _size_cache[source]
    return result


def store_and_measure(
    df: DataFrame, store: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return ``store(df)``, and note its size for :func:`measure` from the rows as they go by."""
    observed = df.observe(_METRIC, *_size_aggregates(df))
    stored = store(observed)
    # Read from the finished plan: an Observation would wait for an event that a busy application may drop.
    metrics = observed._jdf.queryExecution().observedMetrics().get(_METRIC)
    if metrics.isDefined():
        totals = metrics.get()
        _size_cache[stored] = TableSize(totals.getLong(0), totals.getLong(1))
    return stored
