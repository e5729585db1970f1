"""Predict which recently searched urls will be searched again next week."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    floor,
    lit,
    ln,
    log2,
    when,
)

from logtally.functions.columns import long_array
from logtally.functions.periods import Period
from logtally.functions.times import DAY, WEEK, floor_to
from logtally.operators.hits import filter_by_periods, hit_count, select_hits
from logtally.sources.scratch import materialize

LOOKBACK = 28 * DAY
HORIZON = WEEK
TRAINING_WEEKS = 3

# Per-url features. All three are small integers, so the number of distinct combinations is bounded.
_FEATURE_COLUMNS = ["active_days", "idle_days", "hit_level"]


def _build_observations(log: DataFrame, cutoffs: Sequence[int]) -> DataFrame:
    """Compute the features and the ``came_back`` label for each cutoff and each url hit in its lookback window."""
    period = Period(min(cutoffs) - LOOKBACK, max(cutoffs) + HORIZON)
    day_s = floor_to(col("epoch_s") - period.lo_s, DAY) + period.lo_s
    daily_hits = (
        filter_by_periods(select_hits(log), period)
        .groupBy("url", day_s.alias("day_s"))
        .agg(hit_count())
        .repartition("url")
    )
    offset = col("day_s") - col("moment")
    is_past = offset < 0
    return (
        daily_hits.withColumn("moment", explode(long_array(cutoffs)))
        .filter((offset >= -LOOKBACK) & (offset < HORIZON))
        .groupBy("url", "moment")
        .agg(
            F.sum(when(is_past, col("hits"))).alias("recent_hits"),
            count_if(is_past).alias("active_days"),
            F.min(when(is_past, -offset / DAY)).alias("idle_days"),
            F.max(~is_past).alias("came_back"),
        )
        .filter("active_days > 0")
        .withColumn("hit_level", floor(2 * log2("recent_hits")))
    )


def _feature_vector() -> Column:
    active_days = col("active_days").cast("double")
    return array_to_vector(
        array(ln(active_days), active_days, ln("idle_days"), "hit_level")
    )


def fit_return_model(
    log: DataFrame, cutoff_s: int, training_weeks: int = TRAINING_WEEKS
) -> LogisticRegressionModel | None:
    """Train on the last ``training_weeks`` weeks before the cutoff, or return ``None`` if there is no training data.

    Each week provides the labels for the urls hit in the preceding 28 days. More weeks give more
    examples, while fewer adapt faster to drift. Urls with the same features and label are aggregated
    into one weighted example. These examples are few and sorted, so training is cheap and deterministic.
    """
    if training_weeks < 1:
        raise ValueError("the model needs at least one training week")
    cutoffs = [cutoff_s - HORIZON - week * WEEK for week in range(training_weeks)]
    counts = (
        _build_observations(log, cutoffs)
        .groupBy(*_FEATURE_COLUMNS, "came_back")
        .count()
    )
    counts = materialize(
        counts.repartition(1).sortWithinPartitions(*_FEATURE_COLUMNS, "came_back")
    )
    if counts.isEmpty():
        return None
    examples = counts.select(
        _feature_vector().alias("features"),
        col("came_back").cast("double").alias("label"),
        "count",
    )
    return LogisticRegression(
        weightCol="count", regParam=1e-3, maxIter=30, tol=1e-5
    ).fit(examples)


def predict_returns(
    log: DataFrame, cutoff_s: int, training_weeks: int = TRAINING_WEEKS
) -> DataFrame:
    """Predict the ``probability`` of a hit in the week after the cutoff for each url hit in the 28 days before it.

    ``came_back`` is the ground truth label, included only for evaluation and never seen by the model.
    See :func:`fit_return_model` for ``training_weeks``.
    """
    model = fit_return_model(log, cutoff_s, training_weeks)
    observations = _build_observations(log, [cutoff_s])
    if model is None:
        scored = observations.withColumn("probability", lit(0.5))
    else:
        scored = model.transform(observations.withColumn("features", _feature_vector()))
        scored = scored.withColumn("probability", vector_to_array("probability")[1])
    return scored.select("url", "recent_hits", "came_back", "probability")
