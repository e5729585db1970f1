"""Weighted MinHash fingerprints via consistent weighted sampling (Ioffe, 2010), using only DataFrame functions.

For each sample, every term draws ``r`` and ``c`` from Gamma(2, 1) and a uniform ``beta``, seeded by
the term alone. A term of weight ``w`` is quantized to step ``t = floor(ln w / r + beta)`` and scored as
``c / exp(r * (t - beta + 1))``; the term with the minimum score is selected. Two documents select the same
term and step with probability equal to their generalised Jaccard similarity: the sum of the per-term
minimum weights divided by the sum of the per-term maximum weights.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_size,
    coalesce,
    col,
    expr,
    get,
    inline_outer,
    length,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from logtally.functions.columns import bind_once
from logtally.llm.text import normalized_words

N_SAMPLES = 32

_DIGITS_PER_SAMPLE = 4


def fingerprint_texts(
    docs: DataFrame,
    passthrough_cols: Sequence[str] = ("doc_id",),
    n_samples: int = N_SAMPLES,
) -> DataFrame:
    """Return ``passthrough_cols`` and a weighted MinHash ``fingerprint`` of each full ``text``.

    Terms are words normalized for case and punctuation, weighted by term frequency. They are counted
    within each row, so only the samples are shuffled. Null texts and texts without words (e.g. symbols
    only) get an all-zero fingerprint. Rows with the same text and passthrough columns are deduplicated.
    All words of a text are held in one task's memory, however long it is. Empty input returns no rows.
    """
    rows = docs.select(
        struct(*passthrough_cols).alias("carried"),
        xxhash64("text").alias("text_hash"),
        "text",
    )
    terms = rows.select("carried", "text_hash", inline_outer(_term_counts(col("text"))))
    fingerprints = weighted_minhash(terms, ["carried", "text_hash"], n_samples)
    return fingerprints.select("carried.*", "fingerprint")


def weighted_minhash(
    terms: DataFrame,
    group_cols: Sequence[str],
    n_samples: int = N_SAMPLES,
    seed: int = 0,
) -> DataFrame:
    """Compute a ``fingerprint`` per group from rows of distinct ``term`` values with a real-valued ``weight``.

    The fingerprint has four hex digits per sample. Terms with a null or non-positive weight are ignored.
    """
    rng = random.Random(seed)
    weight = col("weight").cast("double")
    hashed_terms = terms.select(
        *group_cols,
        xxhash64("term").alias("term"),
        when(weight > 0, weight).alias("weight"),
    )
    score_exprs = (
        _sample_score_sql(rng.getrandbits(63), rng.getrandbits(63))
        for _ in range(n_samples)
    )
    min_scores = hashed_terms.groupBy(*group_cols).agg(
        expr(f"array({', '.join(f'min({score})' for score in score_exprs)})").alias(
            "bids"
        )
    )

    def encode_sample(score: Column) -> Column:
        """Hash a score to hex digits. The score depends only on the term and its step, so it identifies that pair."""
        code = when(
            score.isNotNull(), pmod(xxhash64(score), 16**_DIGITS_PER_SAMPLE)
        ).otherwise(0)
        return lpad(lower(F.hex(code)), _DIGITS_PER_SAMPLE, "0")

    return min_scores.select(
        *group_cols,
        array_join(transform("bids", encode_sample), "").alias("fingerprint"),
    )


def estimate_jaccard_similarity(left: Column, right: Column) -> Column:
    """Estimate the generalised Jaccard similarity as the fraction of matching samples in two fingerprints."""
    starts = sequence(lit(1), length(left), lit(_DIGITS_PER_SAMPLE))
    width = lit(_DIGITS_PER_SAMPLE)
    matches = F.filter(
        starts, lambda start: left.substr(start, width) == right.substr(start, width)
    )
    return array_size(matches) / array_size(starts)


def _term_counts(text: Column) -> Column:
    """Return an array of structs with each distinct word's hash as ``term`` and its count as ``weight``."""

    def run_length_encode(terms: Column) -> Column:
        def build_counts(ends: Column) -> Column:
            def count_run(end: Column, run_index: Column) -> Column:
                weight = end - coalesce(get(ends, run_index - 1), lit(-1))
                return struct(terms[end].alias("term"), weight.alias("weight"))

            return transform(ends, count_run)

        run_ends = transform(
            terms,
            lambda term, index: when(~term.eqNullSafe(get(terms, index + 1)), index),
        )
        return bind_once(array_compact(run_ends), build_counts)

    return bind_once(
        sort_array(transform(normalized_words(text), lambda word: xxhash64(word))),
        run_length_encode,
    )


def _sample_score_sql(step_salt: int, score_salt: int) -> str:
    """Build the SQL expression that scores ``term`` and ``weight`` for one sample, using four uniform variates.

    ``r = -ln(u1 * u2)`` and ``c = -ln(u3 * u4)`` are Gamma(2, 1), and ``beta = -ln(u2) / r`` is uniform
    and independent of ``r``. The score simplifies to ``c * u1 * (u1 * u2) ** t``. Most terms are at step 0,
    so a fast path detects that with two comparisons and evaluates only one logarithm.
    """
    u1, u2, u3, u4 = (
        f"(((shiftright(xxhash64(term ^ {salt}L), {shift}) & {2**32 - 1}L) + 0.5D) * {2.0**-32}D)"
        for salt in (step_salt, score_salt)
        for shift in (0, 32)
    )
    step = f"floor(ln(weight / {u2}) / -ln({u1} * {u2}))"
    return f"-ln({u3} * {u4}) * {u1} * if({u2} <= weight AND weight * {u1} < 1, 1D, pow({u1} * {u2}, {step}))"
