"""Dictionary encoding of urls: a lookup table of ``url_id`` and ``url`` that lets a log be stored as integer pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit

from logtally.operators.joins import join_lookup, filter_by_keys
from logtally.operators.ordering import with_row_number
from logtally.sources.scratch import materialize
from logtally.sources.sizes import propagate_size

# Placeholder url for ids that are missing from the dictionary.
UNKNOWN_URL = "ERROR"


def build_dictionary(hits: DataFrame, order_col: str, first_id: int = 0) -> DataFrame:
    """Assign consecutive ids to urls in order of first appearance, according to the unique column ``order_col``.

    Returns ``url_id``, ``url`` and ``first_seen``, the url's minimum ``order_col`` value.
    """
    first_seen = hits.groupBy("url").agg(F.min(order_col).alias("first_seen"))
    numbered = with_row_number(first_seen, ["first_seen"], "url_id", first_id)
    return propagate_size(numbered, numbered.select("url_id", "url", "first_seen"))


def encode(hits: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Replace ``url`` with ``url_id``. The dictionary must contain every url."""
    return join_lookup(hits, _select_entries(dictionary), ["url"]).drop("url")


def decode(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add ``url`` and ``is_known`` to rows with a ``url_id``; unmatched ids decode to :data:`UNKNOWN_URL`."""
    return _mark_unknown(
        join_lookup(df, _select_entries(dictionary), ["url_id"], "left"), df.columns
    )


def decode_small(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Like :func:`decode`, for expensive results with few ids.

    Filters the dictionary to those ids first, to avoid shuffling or broadcasting all of it.
    """
    df = materialize(df)
    entries = filter_by_keys(
        _select_entries(dictionary), propagate_size(df, df.select("url_id"))
    )
    return decode(df, materialize(entries))


def look_up(dictionary: DataFrame, url_ids: Sequence[int]) -> list[str]:
    """Return the urls for a short list of ids. Predicate pushdown lets the scan skip nearly all of the dictionary."""
    url_by_id = dict(
        _select_entries(dictionary).filter(col("url_id").isin(list(url_ids))).collect()
    )
    return [url_by_id.get(url_id, UNKNOWN_URL) for url_id in url_ids]


def _select_entries(dictionary: DataFrame) -> DataFrame:
    return propagate_size(dictionary, dictionary.select("url_id", "url"))


def _mark_unknown(joined: DataFrame, columns: list[str]) -> DataFrame:
    url = coalesce("url", lit(UNKNOWN_URL))
    return joined.select(*columns, url.alias("url"), isnotnull("url").alias("is_known"))
