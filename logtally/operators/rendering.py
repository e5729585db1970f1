"""Render responses to requests, supporting result lists of any length.

Each distinct range and size is rendered once, in parallel, as ordered *parts* of bounded length, which
can represent a response of any size. A ``body`` is always the full concatenation of its parts. If that is
too large for a single value, the request gets a null body and the status :data:`TOO_LARGE`.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    isnull,
    lit,
    nullif,
    octet_length,
    sort_array,
    struct,
    when,
)

from logtally.functions.columns import int_div
from logtally.functions.responses import Format, unanswered_body, with_bodies
from logtally.operators.joins import join_lookup
from logtally.operators.ranges import RANGE, RangeScan
from logtally.sources.scratch import materialize
from logtally.sources.sizes import measure_size, propagate_size

# Session config key for the maximum body size. The default is just under the 2 GiB limit for a single value.
BODY_BYTES = "spark.logtally.bodyBytes"
TOO_LARGE = "too_large"
RESULTS_PER_PART = 500

_DEFAULT_BODY_BYTES = 2 * 10**9
_REQUEST_KEY = [*RANGE, "size"]
_NO_LIST_SIZE = -1


class BodiesTooLarge(UserWarning):
    """Some responses exceed the body size limit and are only available as parts."""


def with_response_parts(
    hits: DataFrame,
    validated_requests: DataFrame,
    fmt: Format,
    dictionary: DataFrame | None = None,
) -> DataFrame:
    """Return one row per request and response part, adding ``n_results``, a zero-based ``part_no`` and ``text``.

    If ``dictionary`` is given, ``hits`` contains URL IDs instead of URLs.
    """
    parts = _render_response_parts(hits, validated_requests, fmt, dictionary)
    joined = join_lookup(
        validated_requests.select("*", _list_size()), parts, _REQUEST_KEY, "left"
    ).fillna({"part_no": 0})
    text = coalesce("text", unanswered_body()).alias("text")
    return joined.select(*validated_requests.columns, "n_results", "part_no", text)


def with_responses(
    hits: DataFrame,
    validated_requests: DataFrame,
    fmt: Format,
    dictionary: DataFrame | None = None,
) -> DataFrame:
    """Add ``n_results`` and ``body``, the concatenated parts of :func:`with_response_parts`, to validated requests.

    A request whose body would exceed :data:`BODY_BYTES` gets a null body and the status :data:`TOO_LARGE`,
    and a warning is issued. This prevents one oversized request from failing the whole batch.
    """
    parts = _render_response_parts(hits, validated_requests, fmt, dictionary)
    max_bytes = int(hits.sparkSession.conf.get(BODY_BYTES, str(_DEFAULT_BODY_BYTES)))
    if measure_size(parts).variable_bytes > max_bytes:
        parts = _clear_oversized_responses(parts, max_bytes)
    body = nullif(_concat_in_order("part_no", col("text")), lit("")).alias("body")
    bodies = propagate_size(parts, parts.groupBy(*_REQUEST_KEY, "n_results").agg(body))
    joined = join_lookup(
        validated_requests.select("*", _list_size()), bodies, _REQUEST_KEY, "left"
    )
    status = when((col("status") == "ok") & isnull("body"), TOO_LARGE).otherwise(
        col("status")
    )
    responses = joined.withColumns(
        {"status": status, "body": coalesce("body", unanswered_body())}
    )
    return responses.select(*validated_requests.columns, "n_results", "body")


def render_list_parts(
    results: DataFrame, group_cols: Sequence[str], fmt: Format
) -> DataFrame:
    """Render ranked rows into response parts (``part_no`` and ``text``), with one top-N list per ``group_cols`` key."""
    rank_no = col("rank_no")
    prefix = when(rank_no == 0, fmt.opening).otherwise(fmt.separator)
    suffix = when(
        rank_no == col("n_results") - 1, fmt.after_entries + fmt.closing
    ).otherwise("")
    text = _concat_in_order(
        "rank_no", concat(prefix, fmt.entry(col("url"), col("hits")), suffix)
    ).alias("text")
    return results.groupBy(
        *group_cols, "n_results", int_div(rank_no, RESULTS_PER_PART).alias("part_no")
    ).agg(text)


def stream_list(results: DataFrame, fmt: Format) -> Iterator[str]:
    """Yield the body of one top-N list in chunks, fetching one partition at a time."""
    parts = (
        part.text
        for part in render_list_parts(results, [], fmt)
        .orderBy("part_no")
        .toLocalIterator()
    )
    yield next(parts, fmt.opening + fmt.closing)
    yield from parts


def _list_size() -> Column:
    return coalesce("top_n", lit(_NO_LIST_SIZE)).alias("size")


def _concat_in_order(order_col: str, text: Column) -> Column:
    return array_join(
        sort_array(collect_list(struct(order_col, text.alias("text"))))["text"], ""
    )


def _render_response_parts(
    hits: DataFrame,
    validated_requests: DataFrame,
    fmt: Format,
    dictionary: DataFrame | None,
) -> DataFrame:
    """Render the response parts for each distinct valid request. A count or a short list is a single part."""
    distinct_requests = materialize(
        validated_requests.filter("status = 'ok'")
        .select(*RANGE, "top_n", _list_size())
        .distinct()
    )
    scan = RangeScan(
        hits, distinct_requests, "url" if dictionary is None else "url_id", dictionary
    )
    parts = with_bodies(scan.answers(), fmt).selectExpr(
        *_REQUEST_KEY, "n_results", "0L AS part_no", "body AS text"
    )
    if scan.has_long_lists:
        long_list_parts = materialize(
            render_list_parts(scan.long_list_rows(), _REQUEST_KEY, fmt)
        )
        parts = parts.join(
            long_list_parts.filter("part_no = 0").select(_REQUEST_KEY),
            _REQUEST_KEY,
            "left_anti",
        ).unionByName(long_list_parts)
    return materialize(parts)


def _clear_oversized_responses(parts: DataFrame, max_bytes: int) -> DataFrame:
    """Set ``text`` to an empty string in all parts of any response larger than ``max_bytes``."""
    sizes = parts.groupBy(*_REQUEST_KEY).agg(
        F.sum(octet_length("text")).alias("n_bytes")
    )
    oversized = materialize(sizes.filter(col("n_bytes") > max_bytes))
    if not measure_size(oversized).rows:
        return parts
    warnings.warn(
        f"{measure_size(oversized).rows} responses can only be had in parts",
        BodiesTooLarge,
        stacklevel=3,
    )
    text = when(isnull("n_bytes"), col("text")).otherwise("")
    return propagate_size(
        parts,
        join_lookup(parts, oversized, _REQUEST_KEY, "left").withColumn("text", text),
    )
