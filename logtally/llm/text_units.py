"""Split text into units (lines, clauses or words) and map them to byte spans."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    decode,
    encode,
    is_valid_utf8,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    transform,
    when,
    zip_with,
)

from logtally.functions.columns import bind_once
from logtally.llm.spans import convert_span_units, span

LINES, CLAUSES, WORDS = range(3)

# ASCII delimiters end a clause only when followed by a space. CJK delimiters end both a clause and a word without one.
_CLAUSE_DELIMITERS = ".,;:!?"
_CJK_DELIMITERS = [delimiter.encode() for delimiter in "。、，！？"]

_SINGLE_BYTE_CHARSET = "ISO-8859-1"


@dataclass(frozen=True)
class RunThreshold:
    """Minimum length for a run of one ``kind`` of unit: at least ``min_units`` units or ``min_chars`` characters."""

    kind: int
    min_units: int
    min_chars: int | None = None

    def __post_init__(self) -> None:
        if self.min_units < 1:
            raise ValueError("a run must have at least one line, clause or word")

    @property
    def name(self) -> str:
        """The name of the unit kind, also used for the column that holds its spans."""
        return ("lines", "clauses", "words")[self.kind]


def split_units(text: Column, kind: int) -> Column:
    """Split text into units, trimming surrounding whitespace and dropping blank units."""
    if kind != WORDS:
        return _extract_matches(text, kind, 1)
    normalized = replace(text, lit("\n"), lit(" "))
    for whitespace in "\t\v\f\r":
        # contains() is several times faster than replace(), and replace() is a no-op for an empty search string.
        normalized = replace(
            normalized,
            when(text.contains(whitespace), whitespace).otherwise(""),
            lit(" "),
        )
    words = array_remove(split(normalized, " "), "")
    return when(_can_match_as_string(text, kind), words).otherwise(
        _extract_matches_bytewise(text, kind, 1)
    )


def to_byte_spans(text: Column, kind: int, runs: Column) -> Column:
    """Convert sorted, disjoint unit spans to byte spans. The text must end with a line feed."""

    def compute_byte_spans(matches: Column) -> Column:
        def trim_leading_gap(run: Column, byte_span: Column) -> Column:
            gap = regexp_extract(matches[run["start"]], f"^{_gap_pattern(kind)}", 0)
            return span(byte_span["start"] + octet_length(gap), byte_span["end"])

        untrimmed_spans = convert_span_units(
            runs,
            lambda start, n: octet_length(
                array_join(F.slice(matches, start + 1, n), "")
            ),
        )
        return zip_with(runs, untrimmed_spans, trim_leading_gap)

    return when(
        size(runs) > 0, bind_once(_extract_matches(text, kind, 0), compute_byte_spans)
    ).otherwise(array())


def _gap_pattern(kind: int) -> str:
    """Return a regex for the leading whitespace that is preserved when a unit is removed."""
    return r"\s*+" if kind == WORDS else r"(?:\s*\n)?+"


def _unit_pattern(kind: int, delimiters: Sequence[str] = ()) -> str:
    """Build a regex for the next gap and the full span of the unit after it. Group 1 captures the unit itself.

    A unit is matched in segments, each extending to the next character that could end it.
    """
    delimiter_ends = "".join(delimiter[-1] for delimiter in delimiters)
    after_delimiter = f"(?<={'|'.join(delimiters)})" if delimiters else "(?!)"
    if kind == LINES:
        unit, tail = r"[^\n]*\S", r"[^\n]*+\n?"
    elif kind == CLAUSES:
        segment = rf"[^\n{_CLAUSE_DELIMITERS}{delimiter_ends}]*\S"
        end = f"(?<=[{_CLAUSE_DELIMITERS}]) |{after_delimiter}"
        unit = f"{segment}(?:(?!{end}){segment})*+"
        tail = rf"{end}|[^\n]*+"
    else:
        segment = rf"[^\s{delimiter_ends}]*\S"
        tail = rf"{after_delimiter}|[^\S\r\n]?"
        unit = (
            f"{segment}(?:(?!{after_delimiter}){segment})*+" if delimiters else r"\S++"
        )
    return rf"\G{_gap_pattern(kind)}\s*+({unit})(?:{tail})"


def _can_match_as_string(text: Column, kind: int) -> Column:
    """Check that the text is valid UTF-8 and cannot contain a CJK delimiter that ends this kind of unit."""
    can_match = is_valid_utf8(text)
    for prefix in sorted(
        {delimiter[:2] for delimiter in _CJK_DELIMITERS if kind != LINES}
    ):
        can_match &= ~text.contains(lit(prefix).cast("string"))
    return can_match


def _extract_matches(text: Column, kind: int, group: int) -> Column:
    string_matches = regexp_extract_all(text, lit(_unit_pattern(kind)), group)
    return when(_can_match_as_string(text, kind), string_matches).otherwise(
        _extract_matches_bytewise(text, kind, group)
    )


def _extract_matches_bytewise(text: Column, kind: int, group: int) -> Column:
    """Extract matches with each byte decoded as one character, which also preserves invalid UTF-8."""
    pattern = _unit_pattern(
        kind, [delimiter.decode(_SINGLE_BYTE_CHARSET) for delimiter in _CJK_DELIMITERS]
    )
    matches = regexp_extract_all(
        decode(text.cast("binary"), _SINGLE_BYTE_CHARSET), lit(pattern), group
    )
    return transform(
        matches, lambda match: encode(match, _SINGLE_BYTE_CHARSET).cast("string")
    )
