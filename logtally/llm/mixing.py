"""Resample sources to target weights by entropy balancing, using only DataFrame functions.

Among all sampling rates that give each source its target word count, entropy balancing
(Hainmueller, 2012) picks those closest in relative entropy to sampling every document once. They have
the form ``min(max_copies, exp(tilt * size))``, where ``tilt`` is the Lagrange multiplier of the source's
constraint. The tilts are solved by Newton's method on the convex dual, with one aggregation per iteration.

Per-source state stays in DataFrames, so the number of sources is not limited.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count,
    exp,
    explode,
    floor,
    least,
    lit,
    log,
    struct,
    try_divide,
    when,
)

from logtally.functions.columns import with_columns_no_pushdown
from logtally.llm.corpus import uniform_hash
from logtally.llm.text import word_count
from logtally.operators.joins import join_lookup
from logtally.operators.ordering import with_row_number
from logtally.sources.scratch import materialize, materialize_columns

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weights = Callable[[DataFrame], DataFrame]

_TOLERANCE = 1e-6
_MAX_ITERATIONS = 200
_TICKET_BINS = 4096
_MAX_BINS = 2**48
_SORTED_ROWS = 200_000


def weights_by_name(weights: Mapping[str | None, float]) -> Weights:
    """Assign weights by source name. Unlisted sources get weight 0 and are excluded from the mix."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_cases = (
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", coalesce(*weight_cases, lit(0.0)))

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> Weights:
    """Assign weights round-robin to the sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = with_row_number(sources, [asc_nulls_last("source")], "place")
        weight_array = lit([float(weight) for weight in weights])
        return numbered.withColumn(
            "weight", weight_array[col("place") % len(weights)]
        ).drop("place")

    return add_weights


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``volume`` times the corpus word count, split across sources by ``weights``.

    Each document is sampled at most ``max_copies`` times. Any resulting shortfall in a source is
    redistributed to the others by weight. Sampling rates increase or decrease with document length; if
    ``tilt_by_size`` is false, entropy is measured per word and all documents in a source share one rate.
    """

    weights: Weights
    volume: float = 1.0
    max_copies: int = 2
    tilt_by_size: bool = True
    seed: int = 0

    def __post_init__(self) -> None:
        if self.volume < 0 or self.max_copies < 1:
            raise ValueError(
                "volume must not be negative, and max_copies must be at least 1"
            )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many times to sample each row of ``docs`` (``doc_id``, ``text``, ``source``).

    Returns ``doc_id``, ``source``, ``size`` in words, the source's ``source_size`` and ``target``,
    the sampling ``rate``, and ``copies``: the rate rounded up or down so that every source is
    within half a document of its target. The result is deterministic and independent of partitioning.

    A null source is treated like any other. Null and empty texts have size 0 and are never sampled. Null
    ids are passed through. Duplicate rows are all counted and get the same number of copies. Long
    texts are only scanned to count words. Empty input returns no rows.
    """
    sized_docs = materialize_columns(_prepare_documents(docs, config, "doc_id"))
    plan = _with_copy_counts(
        sized_docs, _fit_sampling_params(sized_docs, config), config
    )
    return plan.select(
        "doc_id", "group.source", "size", "source_size", "target", "rate", "copies"
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Repeat each row of ``docs`` by its copy count from :func:`plan_mix`, preserving all columns."""
    sampling_params = _fit_sampling_params(
        materialize_columns(_prepare_documents(docs, config)), config
    )
    plan = _with_copy_counts(
        _prepare_documents(docs, config, struct("*").alias("row")),
        sampling_params,
        config,
    )
    return plan.select("row", explode(array_repeat(lit(0), col("copies")))).select(
        "row.*"
    )


def _prepare_documents(
    docs: DataFrame, config: MixConfig, *passthrough_cols: Column | str
) -> DataFrame:
    """Compute each row's ``size``, uniform random ``draw``, and ``group``, a null-safe join key for its source."""
    group = struct(col("source").cast("string").alias("source")).alias("group")
    projected = docs.select(
        *passthrough_cols,
        "text",
        group,
        uniform_hash(lit(config.seed), "doc_id", "text").alias("draw"),
    )
    return with_columns_no_pushdown(projected, size=word_count(col("text"))).drop(
        "text"
    )


def _fit_sampling_params(sized_docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute ``source_size``, ``target``, ``tilt`` and the round-up threshold ``last_ticket`` per ``group``."""
    size_histogram = materialize_columns(
        sized_docs.groupBy("group", "size").agg(F.sum("size").alias("words"))
    )
    tilts = _solve_tilts(
        size_histogram, _allocate_targets(size_histogram, config), config
    )
    return materialize(
        tilts.join(
            _find_rounding_thresholds(_with_sampling_rates(sized_docs, tilts, config)),
            "group",
            "left",
        )
    )


def _allocate_targets(size_histogram: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate target word counts by weight, redistributing the shortfall until no more sources reach capacity."""
    source_sizes = (
        size_histogram.groupBy("group")
        .agg(F.sum("words").alias("source_size"))
        .withColumn("source", col("group.source"))
    )
    sources = materialize_columns(config.weights(source_sizes))
    weight = col("weight")
    capacity = col("source_size") * float(config.max_copies)
    words_per_weight = 0.0
    while True:
        is_saturated = weight * words_per_weight >= capacity
        remaining_words = F.sum("source_size") * config.volume - F.sum(
            when(is_saturated, capacity).otherwise(0.0)
        )
        next_words_per_weight = sources.select(
            try_divide(remaining_words, F.sum(when(~is_saturated, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.select(
                "group",
                "source_size",
                least(capacity, weight * words_per_weight).alias("target"),
            )
        words_per_weight = next_words_per_weight


def _tilt_coefficient(config: MixConfig) -> Column:
    """Return the coefficient of the source's tilt in a document's log sampling rate."""
    return col("size") if config.tilt_by_size else lit(1)


def _sampling_rate(config: MixConfig) -> Column:
    capped_rate = least(
        exp(col("tilt") * _tilt_coefficient(config)), lit(float(config.max_copies))
    )
    return when(col("size") > 0, capped_rate).otherwise(0.0)


def _solve_tilts(
    size_histogram: DataFrame, targets: DataFrame, config: MixConfig
) -> DataFrame:
    """Solve the dual by Newton's method. The gradient is each source's excess word count; the Hessian is diagonal.

    The copy limit makes the gradient non-smooth, so a step outside the root's bracket (``low``, ``high``)
    falls back to bisection. Saturated sources have a tilt of +inf and unused sources a tilt of -inf.
    """
    target = col("target")
    tilt = col("tilt")
    excess = col("excess")
    initial_tilt = when(target <= 0, -math.inf).when(
        target >= col("source_size") * config.max_copies, math.inf
    )
    bracket = {
        "low": least(log(try_divide(target, "source_size")), lit(0.0)) - 1,
        "high": lit(math.log(config.max_copies)),
    }
    state = targets.withColumns({"tilt": initial_tilt.otherwise(0.0), **bracket})
    state_cols = state.columns
    expected_words = col("words") * _sampling_rate(config)

    low = when(excess < 0, tilt).otherwise(col("low"))
    high = when(excess > 0, tilt).otherwise(col("high"))
    newton_tilt = tilt - try_divide(excess, "curvature")
    converged = F.abs(excess) <= _TOLERANCE * target
    next_tilt = (
        when(converged, tilt)
        .when((low < newton_tilt) & (newton_tilt < high), newton_tilt)
        .otherwise((low + high) / 2)
    )
    for _ in range(_MAX_ITERATIONS):
        derivatives = (
            join_lookup(size_histogram, state, ["group"])
            .groupBy(*state_cols)
            .agg(
                (F.sum(expected_words) - target).alias("excess"),
                F.sum(
                    when(
                        _sampling_rate(config) < config.max_copies,
                        expected_words * _tilt_coefficient(config),
                    )
                ).alias("curvature"),
            )
        )
        updated = derivatives.withColumns(
            {"tilt": next_tilt, "low": low, "high": high, "settled": converged}
        )
        state = materialize_columns(updated.select(*state_cols, "settled"))
        if state.filter("NOT settled").isEmpty():
            return state.select("group", "source_size", "target", "tilt")
    raise ArithmeticError(f"the tilts did not settle in {_MAX_ITERATIONS} steps")


def _with_sampling_rates(
    sized_docs: DataFrame, sampling_params: DataFrame, config: MixConfig
) -> DataFrame:
    """Add ``rate`` and, for non-integer rates, a sort key ``ticket`` in [0, 1]. Lower keys are rounded up first.

    Uses Pareto order sampling (Rosén, 1997): P(``ticket`` < 1/2) equals the fractional part of the rate.
    """
    with_rates = join_lookup(sized_docs, sampling_params, ["group"]).withColumn(
        "rate", _sampling_rate(config)
    )
    fraction = col("rate") - floor("rate")
    draw = col("draw")
    numerator = draw * (1 - fraction)
    return with_rates.withColumn(
        "ticket", when(fraction > 0, numerator / (numerator + fraction * (1 - draw)))
    )


def _find_rounding_thresholds(with_rates: DataFrame) -> DataFrame:
    """Find the round-up threshold ``last_ticket`` that brings each ``group`` closest to its target word count.

    A histogram of ``ticket`` locates the bin in which the target is reached, and that bin is subdivided while
    it is too large. Only the final bin is sorted, which bounds the rows per task regardless of source size.
    Rows whose ``ticket`` is under that bin's lower bound, ``below``, are also rounded up.
    """
    n_bins, sort_key = _TICKET_BINS, col("ticket")
    while True:
        binned = with_rates.withColumn("bin", floor(sort_key * n_bins))
        threshold_bins = materialize(_find_threshold_bins(binned))
        candidates = join_lookup(binned, threshold_bins, ["group", "bin"])
        if (
            n_bins >= _MAX_BINS
            or threshold_bins.filter(col("n_rows") > _SORTED_ROWS).isEmpty()
        ):
            break
        # The integer parts of the rates have already been subtracted from ``missing``.
        with_rates = candidates.selectExpr(
            "group", "ticket", "size", "missing AS target", "0 AS rate"
        )
        n_bins *= _TICKET_BINS

    words_by_key = candidates.groupBy("group", "bin", "missing", "ticket").agg(
        F.sum("size").alias("words")
    )
    midpoint = (
        F.sum("words").over(Window.partitionBy("group").orderBy("ticket"))
        - col("words") / 2
    )
    flagged = words_by_key.withColumn("helps", midpoint < col("missing"))
    bin_lower_bound = F.max("bin") / n_bins
    threshold_key = F.max(when(col("helps"), sort_key))
    return flagged.groupBy("group").agg(
        struct(bin_lower_bound.alias("below"), threshold_key.alias("ticket")).alias(
            "last_ticket"
        )
    )


def _find_threshold_bins(binned: DataFrame) -> DataFrame:
    """Find the ``bin`` where each ``group`` reaches its target, with its ``n_rows`` and the words still ``missing``."""
    bins = binned.groupBy("group", "target", "bin").agg(
        F.sum(floor("rate") * col("size")).alias("certain"),
        F.sum(when(col("ticket").isNotNull(), col("size"))).alias("optional"),
        count("*").alias("n_rows"),
    )
    source_window = Window.partitionBy("group")
    words_before_bin = (
        F.sum("certain").over(source_window)
        + F.sum("optional").over(source_window.orderBy("bin"))
        - col("optional")
    )
    bins = bins.withColumn("missing", col("target") - words_before_bin).filter(
        "missing > 0"
    )
    last_bin = F.max(struct("bin", "missing", "n_rows")).alias("last")
    return bins.groupBy("group").agg(last_bin).select("group", "last.*")


def _with_copy_counts(
    sized_docs: DataFrame, sampling_params: DataFrame, config: MixConfig
) -> DataFrame:
    sort_key = col("ticket")
    threshold = col("last_ticket")
    should_round_up = (sort_key < threshold["below"]) | (
        sort_key <= threshold["ticket"]
    )
    copies = floor("rate") + when(should_round_up, 1).otherwise(0)
    return _with_sampling_rates(sized_docs, sampling_params, config).withColumn(
        "copies", copies.cast("int")
    )
