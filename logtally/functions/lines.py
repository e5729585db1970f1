"""Lenient parser for ``YYYY-MM-DD HH:MM:SS<TAB>url`` log lines, shared by all ingest jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    endswith,
    get,
    isnull,
    length,
    lit,
    octet_length,
    regexp_replace,
    split,
    split_part,
    substring,
    substring_index,
    try_validate_utf8,
    when,
)

from logtally.functions.columns import with_columns_no_pushdown
from logtally.functions.times import (
    time_parts_to_seconds,
    date_parts_to_epoch,
    to_epoch,
)

# Reasons for rejecting a line, in the order they are checked.
REJECT_REASONS = ("bad_encoding", "missing_url", "bad_date", "bad_time")

# Matches a well-formed timestamp field.
STANDARD_TIMESTAMP_PATTERN = (
    r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)

_UINT32_MAX = 2**32 - 1


def strip_carriage_return(raw_line: Column) -> Column:
    """Remove one trailing carriage return, if present, from a binary line."""
    stripped = substring(raw_line, 1, length(raw_line) - 1)
    return when(endswith(raw_line, lit(b"\r")), stripped).otherwise(raw_line)


def decode_line(raw_line: Column) -> Column:
    """Decode a line as UTF-8, dropping one trailing carriage return; return null for invalid UTF-8."""
    return try_validate_utf8(strip_carriage_return(raw_line).cast("string"))


def format_line(ts: Column, url: Column) -> Column:
    """Format a hit as a log line that round-trips. An empty third field preserves a URL's trailing carriage return."""
    suffix = when(url.endswith("\r"), "\t").otherwise("")
    return concat(ts.cast("string"), lit("\t"), url, suffix)


def _parse_numeric_parts(text: Column, separator: str) -> Column:
    """Split a date or time into integers. A part becomes 0 unless it is up to ten digits with an optional plus sign."""
    part_start = f"(?<![^{separator}])"
    part_end = f"(?![^{separator}])"
    invalid_part_pattern = (
        rf"{part_start}(?!\+?0*[0-9]{{1,10}}{part_end})[^{separator}]*"
    )
    return split(regexp_replace(text, invalid_part_pattern, "0"), separator).cast(
        "array<bigint>"
    )


def _first_three_parts(array_col: str) -> list[Column]:
    """Return the first three array elements, substituting 0 for any that is missing or exceeds 32 bits."""
    parts = (get(array_col, index) for index in range(3))
    return [when(part <= _UINT32_MAX, part).otherwise(0) for part in parts]


def _extract_second_field(text: Column, first_field: Column) -> Column:
    """Extract the second tab-separated field, slicing by byte offset to avoid scanning a long line's characters."""
    rest = substring(
        text.cast("binary"), octet_length(first_field) + 2, octet_length(text)
    ).cast("string")
    return when(rest.contains("\t"), substring_index(rest, "\t", 1)).otherwise(rest)


def _with_parsed_time(lines: DataFrame) -> DataFrame:
    """Parse ``_time_field`` into ``_seconds``. If both it and ``_midnight`` are null, the date part is invalid."""
    time_field = col("_time_field")
    standard_epoch = col("_regular")
    date_str = substring_index(time_field, " ", 1)
    time_str = when(
        time_field.contains(" "), split_part(time_field, lit(" "), lit(2))
    ).otherwise("0:0:0")
    seconds_of_day = when(
        array_size("_clock") >= 3, time_parts_to_seconds(*_first_three_parts("_clock"))
    )
    return (
        lines.withColumn(
            "_regular",
            when(
                time_field.rlike(STANDARD_TIMESTAMP_PATTERN),
                to_epoch(time_field.try_cast("timestamp_ntz")),
            ),
        )
        .withColumn(
            "_date", when(standard_epoch.isNull(), _parse_numeric_parts(date_str, "-"))
        )
        .withColumn(
            "_clock", when(standard_epoch.isNull(), _parse_numeric_parts(time_str, ":"))
        )
        .withColumn("_midnight", date_parts_to_epoch(*_first_three_parts("_date")))
        .withColumn(
            "_seconds", coalesce(standard_epoch, col("_midnight") + seconds_of_day)
        )
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse the binary ``raw_line`` column, adding ``epoch_s``, ``url`` and ``reason``.

    ``reason`` is null for a valid line and one of :data:`REJECT_REASONS` otherwise. The URL is the
    second field verbatim, and may be empty. Timestamps are parsed leniently: a missing time defaults
    to midnight, zero-padding is optional, an unparseable number becomes 0, and extra parts, tokens
    and fields are ignored. Well-formed timestamps, the common case, take a single-cast fast path.
    """
    text = col("_text")
    time_field = col("_time_field")
    decoded = lines.withColumn("_text", decode_line(col("raw_line")))
    parsed = _with_parsed_time(
        decoded.withColumn("_time_field", substring_index(text, "\t", 1))
    )
    reason = (
        when(text.isNull(), "bad_encoding")
        .when(time_field == text, "missing_url")
        .when(
            isnull("_seconds"),
            when(isnull("_midnight"), "bad_date").otherwise("bad_time"),
        )
    )
    is_valid = isnull("reason")
    return with_columns_no_pushdown(
        parsed, epoch_s=col("_seconds"), reason=reason
    ).select(
        *lines.columns,
        when(is_valid, col("epoch_s")).alias("epoch_s"),
        when(is_valid, _extract_second_field(text, time_field)).alias("url"),
        "reason",
    )
