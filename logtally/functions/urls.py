"""URL normalization, web URL detection and host extraction for search queries."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    col,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    translate,
    url_decode,
    when,
)

from logtally.functions.columns import with_columns_no_pushdown

_REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"


def _percent_decode(text: Column) -> Column:
    """Decode ``%XX`` escapes once. Plus signs and bare percent signs are escaped first to preserve them."""
    escaped = regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25")
    return url_decode(replace(escaped, lit("+"), lit("%2B")))


def _has_invalid_bytes(url: Column) -> Column:
    """Check whether decoding introduces replacement characters, ignoring literal or encoded ones already in the URL."""
    masked = regexp_replace(url, f"(?i)%EF%BF%BD|{_REPLACEMENT_CHARACTER}", "_")
    return _percent_decode(masked).contains(_REPLACEMENT_CHARACTER)


def _lower_ascii(text: Column) -> Column:
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def with_normalized_url(df: DataFrame) -> DataFrame:
    """Add ``normal_url``, a normalized form of ``url`` under which equivalent searches compare equal.

    Percent escapes are decoded unless that yields invalid UTF-8, ASCII letters are lowercased, repeated
    spaces are collapsed, and spaces and double quotes are trimmed from both ends. This is expensive
    per row, so aggregate hits by raw URL first.
    """
    url, decoded = col("url"), col("_decoded")
    is_invalid_utf8 = decoded.contains(_REPLACEMENT_CHARACTER) & _has_invalid_bytes(url)
    decoded_df = df.withColumn(
        "_decoded", when(url.contains("%"), _percent_decode(url)).otherwise(url)
    )
    decoded_df = decoded_df.withColumn(
        "_decoded", when(is_invalid_utf8, url).otherwise(decoded)
    )
    normalized = btrim(regexp_replace(_lower_ascii(decoded), " {2,}", " "), lit(' "'))
    return with_columns_no_pushdown(decoded_df, normal_url=normalized).drop("_decoded")


def is_web_url(normalized_url: Column) -> Column:
    """Check whether a normalized URL is an HTTP(S) address rather than a search phrase."""
    return normalized_url.startswith("http://") | normalized_url.startswith("https://")


def extract_host(normalized_url: Column) -> Column:
    """Extract the host without its port or leading ``www.``; return an empty string for non-HTTP(S) values."""
    return regexp_extract(normalized_url, r"^https?://(?:www\.)?([^/?#: ]*)", 1)
