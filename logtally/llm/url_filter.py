"""Classify URLs as allowed or blocked using rules, falling back to two character-level language models.

One variable-order Markov model is trained on allowed URLs and another on blocked URLs. Both interpolate
across all context lengths with Witten-Bell smoothing, so rarely observed contexts carry little weight.
A URL's score is its per-character log-likelihood ratio, which is calibrated to a block probability by
Platt scaling on held-out URLs.

The n-gram counts are computed without downsampling and stay in a table that is joined to the URLs being scored.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exp,
    explode,
    isnotnull,
    left,
    lit,
    log,
    regexp_extract,
    regexp_extract_all,
    right,
    sequence,
    size,
    struct,
    transform,
    translate,
    try_divide,
    when,
)

from logtally.functions.columns import bind_once
from logtally.llm.corpus import uniform_hash
from logtally.llm.logistic import fit_logistic
from logtally.operators.joins import join_lookup, repartition_by_key
from logtally.sources.scratch import materialize_columns

ALLOW, BLOCK = "allow", "block"
CONTEXT_CHARS = 4
CALIBRATION_SHARE = 0.2

_START, _END = "\x02", "\x03"
_UNSEEN_CHAR_PROBABILITY = 1 / 256
_SCORE_DECIMALS = 2


class UrlRule(NamedTuple):
    """An allow or block rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    context_chars: int = CONTEXT_CHARS,
    calibration_share: float = CALIBRATION_SHARE,
    threshold: float = 0.5,
    examples: DataFrame | None = None,
) -> DataFrame:
    """Return an allow or block ``verdict`` for each row of ``pages`` (``page_id``, ``url``).

    The longest matching ``rule`` applies, with ties broken by input order. URLs that match a rule are used
    as training data, and any other URL is blocked if its ``block_probability`` exceeds ``threshold``.
    The output also includes ``page_id``, ``host``, ``path`` and the uncalibrated ``log_ratio``.

    ``examples`` (``url``, ``verdict``) supplies extra training data, such as a blocklist and an allowlist.
    Rules take precedence over examples for a page's URL, a URL with both verdicts is treated as blocked,
    and examples with a null URL or an unknown verdict are ignored.

    Null URLs are treated as empty strings, and URLs without ``://`` get an empty host and path. Duplicate
    rows are preserved in the output but deduplicated for training. With no training data, all URLs are
    allowed. Empty input returns no rows.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict must be {ALLOW} or {BLOCK}")
    labeled_pages = _apply_rules(
        pages.select("page_id", coalesce("url", lit("")).alias("url")), rules
    )
    urls = (
        labeled_pages.select("url", "label").distinct()
        if examples is None
        else _merge_labeled_examples(labeled_pages, examples)
    )
    scores = score_urls(urls, context_chars, calibration_share)
    model_verdict = when(col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    verdict = coalesce("label", model_verdict).alias("verdict")
    scored_pages = join_lookup(labeled_pages, scores, ["url"])
    return scored_pages.select(
        "page_id", "host", "path", "rule", verdict, "log_ratio", "block_probability"
    )


def score_urls(
    urls: DataFrame,
    context_chars: int = CONTEXT_CHARS,
    calibration_share: float = CALIBRATION_SHARE,
) -> DataFrame:
    """Train on ``label`` and return ``log_ratio`` and ``block_probability`` for each distinct, non-null ``url``.

    ``label`` is allow, block or null. A ``calibration_share`` fraction of the labeled URLs is held out
    for calibration, and the rest are used for the n-gram counts.
    """
    is_held_out = uniform_hash("url") < calibration_share
    label = col("label")
    split_labels = when(~is_held_out, label).alias("counted_as"), when(
        is_held_out, label
    ).alias("held_out_as")
    urls = materialize_columns(urls.select("url", *split_labels))
    ngrams = repartition_by_key(urls, "url").select(
        "*", explode(_char_ngrams(col("url"), context_chars)).alias("gram")
    )
    class_counts = (
        count_if(col("counted_as") == class_name).alias(class_name)
        for class_name in (ALLOW, BLOCK)
    )
    counts = materialize_columns(ngrams.groupBy("gram").agg(*class_counts))
    log_ratios = materialize_columns(_compute_log_ratios(counts, context_chars))

    per_url = join_lookup(ngrams, log_ratios, ["gram"]).groupBy("url", "held_out_as")
    scores = materialize_columns(per_url.agg(avg("log_ratio").alias("log_ratio")))
    slope, intercept = _calibrate(scores)
    probability = 1 / (1 + exp(-(slope * col("log_ratio") + intercept)))
    return scores.select("url", "log_ratio", probability.alias("block_probability"))


def _apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add ``host``, ``path``, the longest matching ``rule`` and its verdict as ``label``."""
    url_pattern = r"://([^/?#]*)([^?#]*)"
    host = translate(
        regexp_extract("url", url_pattern, 1), ascii_uppercase, ascii_lowercase
    )
    parsed = pages.withColumns(
        {"host": host, "path": regexp_extract("url", url_pattern, 2)}
    )

    def match_rule(rule: UrlRule) -> Column:
        host_matches = concat(lit("."), "host").endswith(f".{rule.host}")
        outcome = struct(
            lit(rule.host + rule.path).alias("rule"), lit(rule.verdict).alias("label")
        )
        return when(host_matches & col("path").startswith(rule.path), outcome)

    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    decision = coalesce(
        *map(match_rule, longest_first),
        lit(None).cast("struct<rule: string, label: string>"),
    )
    return parsed.withColumn("decision", decision).select(*parsed.columns, "decision.*")


def _merge_labeled_examples(labeled_pages: DataFrame, examples: DataFrame) -> DataFrame:
    """Union the pages and examples into one ``label`` per distinct ``url``, preferring rule labels."""
    valid_examples = examples.select("url", "verdict").filter(
        isnotnull("url") & col("verdict").isin(ALLOW, BLOCK)
    )
    combined = labeled_pages.select("url", "label").unionByName(
        valid_examples, allowMissingColumns=True
    )
    return combined.groupBy("url").agg(
        coalesce(F.max("label"), F.max("verdict")).alias("label")
    )


def _char_ngrams(url: Column, context_chars: int) -> Column:
    """Return the character n-grams of length ``context_chars + 1`` of a URL padded with start and end markers."""

    def build_ngrams(chars: Column) -> Column:
        starts = sequence(lit(1), size(chars) - context_chars)
        return transform(
            starts,
            lambda start: array_join(F.slice(chars, start, context_chars + 1), ""),
        )

    return bind_once(
        regexp_extract_all(
            concat(lit(_START * context_chars), url, lit(_END)), lit("(?s)."), 0
        ),
        build_ngrams,
    )


def _compute_log_ratios(counts: DataFrame, context_chars: int) -> DataFrame:
    """Compute the block-to-allow ``log_ratio`` of the probability of each ``gram``'s last character.

    Uses Witten-Bell smoothing: for a context seen ``n`` times with ``t`` distinct successors, a character seen
    ``c`` times has probability ``(c + t * p) / (n + t)``, where ``p`` is its probability under the next shorter context.
    """
    lengths = range(1, context_chars + 2)
    suffixes = counts.withColumn(
        "suffix", explode(array([right("gram", lit(n)) for n in lengths]))
    )
    totals = suffixes.groupBy("suffix").agg(
        *(F.sum(class_name).alias(class_name) for class_name in (ALLOW, BLOCK))
    )
    context_window = Window.partitionBy(
        left("suffix", F.length("suffix") - 1)
    )  # At most one row per character in each partition

    def smoothing_columns(class_name: str) -> list[Column]:
        n_successors = count_if(col(class_name) > 0).over(context_window)
        denominator = F.sum(class_name).over(context_window) + n_successors
        return [
            coalesce(try_divide(class_name, denominator), lit(0.0)).alias(
                f"{class_name}_seen"
            ),
            coalesce(try_divide(n_successors, denominator), lit(1.0)).alias(
                f"{class_name}_escape"
            ),
        ]

    def probability(class_name: str) -> Column:
        estimate = lit(_UNSEEN_CHAR_PROBABILITY)
        for length in lengths:
            has_length = F.length("suffix") == length
            seen, escape = (
                F.max(when(has_length, col(f"{class_name}_{part}")))
                for part in ("seen", "escape")
            )
            estimate = seen + escape * estimate
        return estimate

    smoothed = materialize_columns(
        totals.select("suffix", *smoothing_columns(ALLOW), *smoothing_columns(BLOCK))
    )
    per_ngram = join_lookup(
        suffixes.select("gram", "suffix"), smoothed, ["suffix"]
    ).groupBy("gram")
    return per_ngram.agg(
        log(probability(BLOCK) / probability(ALLOW)).alias("log_ratio")
    )


def _calibrate(scores: DataFrame) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept, defaulting to 1 and 0 unless the held-out set has both classes.

    All held-out URLs are aggregated into a histogram, which is safe to collect because the score range bounds its size.
    """
    held_out = scores.filter("held_out_as IS NOT NULL").groupBy(
        F.round("log_ratio", _SCORE_DECIMALS)
    )
    histogram = sorted(
        held_out.agg(count_if(col("held_out_as") == BLOCK), count("*")).collect()
    )
    score, n_blocked, n_urls = np.array(histogram, float).reshape(-1, 3).T
    if not 0 < n_blocked.sum() < n_urls.sum():
        return 1.0, 0.0
    weights, intercept = fit_logistic(
        [(np.arange(len(score)), score)], n_blocked / n_urls, n_urls, l2=0.1
    )
    return float(weights[0]), intercept
