"""Sliding windows over hashed text units, and fingerprint selection by winnowing.

A *window* is the shortest run of units from a given position that meets the duplicate length threshold.
Windows are exploded rather than mapped with a higher-order function so that Spark generates code for the loop.
Do not add a higher-order function between the explode and the point where the arrays are dropped, or the
arrays will be copied for every window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    explode,
    get,
    greatest,
    least,
    lit,
    octet_length,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    transform,
    try_add,
    when,
    xxhash64,
    zip_with,
)

from logtally.llm.text_units import WORDS, RunThreshold

_GRAM_WORDS = 6
_FIRST_LOOK, _SECOND_LOOK = 6, 20
_TANDEM_REPEAT_WINDOWS = 32


def hash_units(units: Column, rule: RunThreshold) -> list[Column]:
    """Return the ``hashes`` and ``lengths`` columns for an array of units. ``lengths`` is null without ``min_chars``.

    Short lines and clauses often match by chance, so the top three bits of their hashes decrease with every
    16 bytes of length. This makes winnowing prefer longer units.
    """

    def unit_hash(unit: Column) -> Column:
        if rule.kind == WORDS:
            return xxhash64(unit)
        length_penalty = greatest(3 - shiftright(octet_length(unit), 4), lit(-4)).cast(
            "bigint"
        )
        return shiftleft(length_penalty, 61).bitwiseOR(
            shiftrightunsigned(xxhash64(unit), 3)
        )

    lengths = (
        lit(None).cast("array<int>")
        if rule.min_chars is None
        else transform(units, F.length)
    )
    return [transform(units, unit_hash).alias("hashes"), lengths.alias("lengths")]


def winnow(texts: DataFrame, rule: RunThreshold) -> DataFrame:
    """Select the minimum hash in each window of texts hashed by :func:`hash_units`, taking the leftmost on ties.

    Each selection produces a ``fingerprint``, plus the ``start``, ``end`` and ``content`` hash of a *context*:
    the span covering all windows that could select it. Word fingerprints cover the n-gram starting at the selected word.

    In a tandem repeat (the same word three or more times in a row), every window would select its own first word.
    These windows are instead collapsed into shared contexts, flagged as ``stutter`` and fingerprinted on that word alone.
    """
    start = col("start")
    anchor = col("anchor")
    hashes = col("hashes")
    is_tandem_repeat = col("stutter")
    ngram_size = min(_GRAM_WORDS, rule.min_units) if rule.min_chars is None else 1
    windows = _build_windows(texts, rule)
    if rule.min_chars is None:
        anchored = _with_anchor(
            windows.filter(_is_new_minimum(rule.min_units - ngram_size)), ngram_size
        )
        anchored = _collapse_tandem_repeats(anchored, ngram_size)
        last_start = when(
            is_tandem_repeat, anchor + (_TANDEM_REPEAT_WINDOWS - 1)
        ).otherwise(anchor)
    else:
        windows = _with_anchor(
            _with_window_end(windows, rule, start - 1, "end_before"), ngram_size
        )
        is_new_anchor = (
            (start == 0)
            | (anchor >= col("end_before"))
            | (get(hashes, start - 1) <= get(hashes, anchor))
        )
        # Filter with explode, because predicate pushdown would recompute these columns at every reference.
        selected = when((col("end") <= size(hashes)) & is_new_anchor, array(anchor))
        anchored = windows.withColumn("anchor", explode(selected)).withColumn(
            "stutter", lit(False)
        )
        last_start = anchor + min(
            rule.min_units - 1, 1
        )  # The next window covers all extensions of this one
    contexts = _with_window_end(anchored, rule, last_start, "end").withColumn(
        "end", least("end", size(hashes))
    )
    ngram_hashes = (
        F.slice(hashes, anchor + 1, when(is_tandem_repeat, 1).otherwise(ngram_size))
        if ngram_size > 1
        else get(hashes, anchor)
    )
    return contexts.select(
        *_fingerprint_columns(texts, rule, ngram_hashes), is_tandem_repeat
    )


def fingerprint_all_runs(texts: DataFrame, rule: RunThreshold) -> DataFrame:
    """Fingerprint every window and its extensions in texts hashed by :func:`hash_units`.

    The output has the same schema as :func:`winnow`, without ``stutter``. Each window is extended up to just
    before the end of the next window, since a duplicate may end before that point. Extensions reach at least
    the next unit, so that blank lines between two long lines are included.
    """
    start = col("start")
    end = col("end")
    n_units = size("hashes")
    runs = _build_windows(texts, rule)
    if rule.min_chars is not None:
        max_end = least(
            greatest(end, col("next_end") - 1, start + min(rule.min_units, 2)), n_units
        )
        ends = when(end <= n_units, sequence(end, max_end))
        runs = _with_window_end(runs, rule, start + 1, "next_end").withColumn(
            "end", explode(ends)
        )
    sampled_hashes = (
        get("hashes", index) for index in (start, shiftright(start + end, 1), end - 1)
    )
    return runs.select(_fingerprint_columns(texts, rule, *sampled_hashes))


def _fingerprint_columns(
    texts: DataFrame, rule: RunThreshold, *hash_inputs: Column
) -> list[Column | str]:
    start, end = col("start"), col("end")
    return [
        *texts.drop("hashes", "lengths").columns,
        start,
        end,
        xxhash64(lit(rule.kind), *hash_inputs).alias("fingerprint"),
        xxhash64(F.slice("hashes", start + 1, end - start)).alias("content"),
    ]


def _build_windows(texts: DataFrame, rule: RunThreshold) -> DataFrame:
    """Explode texts into windows with ``start`` and ``end``. With ``min_chars``, incomplete windows end past the text."""
    for width in _search_widths(rule)[1:]:
        half_sums = col(_length_column_name(width // 2))
        sums = zip_with(
            half_sums,
            F.slice(half_sums, width // 2 + 1, size(half_sums)),
            lambda left, right: left + right,
        )
        texts = texts.withColumn(_length_column_name(width), sums)
    last_start = size("hashes") - (rule.min_units if rule.min_chars is None else 1)
    starts = explode(when(last_start >= 0, sequence(lit(0), last_start.cast("int"))))
    return _with_window_end(
        texts.withColumn("start", starts), rule, col("start"), "end"
    )


def _search_widths(rule: RunThreshold) -> list[int]:
    """Return the power-of-two step sizes for the binary search that sizes windows by character count."""
    return (
        []
        if rule.min_chars is None
        else [2**power for power in range((rule.min_units - 1).bit_length())]
    )


def _length_column_name(width: int) -> str:
    """Return the name of the column holding rolling character counts over ``width`` units."""
    return "lengths" if width == 1 else f"lengths_of_{width}"


def _with_window_end(
    df: DataFrame, rule: RunThreshold, start: Column, output_col: str
) -> DataFrame:
    """Add the end of the window at ``start``, using binary search for the longest run still below ``min_chars``."""
    if rule.min_chars is None:
        return df.withColumn(output_col, start + rule.min_units)
    consumed_units = col("too_few")
    remaining_chars = col("missing")
    df = df.withColumns({"too_few": lit(0), "missing": lit(rule.min_chars)})
    for width in reversed(_search_widths(rule)):
        length = get(_length_column_name(width), start + consumed_units)
        df = df.withColumns(
            {
                "too_few": when(
                    length < remaining_chars, consumed_units + width
                ).otherwise(consumed_units),
                "missing": when(
                    length < remaining_chars, remaining_chars - length
                ).otherwise(remaining_chars),
            }
        )
    return df.withColumn(
        output_col, start + least(consumed_units + 1, lit(rule.min_units))
    ).drop("too_few", "missing")


def _with_anchor(windows: DataFrame, ngram_size: int) -> DataFrame:
    start = col("start")
    windows = windows.withColumn(
        "choices", F.slice("hashes", start + 1, col("end") - start - (ngram_size - 1))
    )
    return windows.withColumn(
        "anchor",
        start + array_position("choices", array_min("choices")).cast("int") - 1,
    )


def _collapse_tandem_repeats(anchored: DataFrame, ngram_size: int) -> DataFrame:
    """Flag anchors in a tandem repeat as ``stutter``, and drop most windows that only advance within the repeat."""
    start, anchor = col("start"), col("anchor")
    previous, current, second, third = (
        get("hashes", anchor + offset) for offset in range(-1, 3)
    )
    is_tandem_repeat = (
        lit(ngram_size >= 3) & (second == current) & (third == current)
    )  # Must fit in every window that selects it
    is_redundant = (
        is_tandem_repeat
        & (anchor == start)
        & (start % _TANDEM_REPEAT_WINDOWS != 0)
        & (previous == current)
    )
    return anchored.withColumn(
        "stutter", explode(when(~is_redundant, array(is_tandem_repeat)))
    )


def _is_new_minimum(n_overlap: int) -> Column:
    """Check whether the hash that just left or just entered a fixed-size sliding window is the minimum."""
    if not n_overlap:
        return lit(True)
    start, hashes = col("start"), col("hashes")
    boundary_min = least(
        get(hashes, start - 1), try_add(get(hashes, start + n_overlap), lit(1))
    )
    # Compare with the overlapping hashes in stages, since the first two short-circuit nearly all windows.
    first_hashes = [
        get(hashes, start + offset) for offset in range(min(n_overlap, _FIRST_LOOK))
    ]
    is_minimum = boundary_min <= (
        least(*first_hashes) if len(first_hashes) > 1 else first_hashes[0]
    )
    for n_checked, width in (
        (_FIRST_LOOK, min(n_overlap, _SECOND_LOOK)),
        (_SECOND_LOOK, n_overlap),
    ):
        if width > n_checked:
            is_minimum &= boundary_min <= array_min(
                F.slice(hashes, start + (n_checked + 1), width - n_checked)
            )
    return (start == 0) | is_minimum
