"""Forecasts of log traffic and url dictionary size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    exp,
    floor,
    greatest,
    least,
    lit,
    ln,
    percentile,
    pmod,
    regr_intercept,
    regr_slope,
    sqrt,
    when,
)

from logtally.functions.columns import int_div
from logtally.functions.periods import Period
from logtally.functions.times import CALENDAR_START, HOUR, WEEK, from_epoch
from logtally.operators.hits import filter_by_periods
from logtally.reports.traffic import hourly_hits
from logtally.reports.turnover import daily_new_and_returning_urls
from logtally.sources.scratch import materialize

SEASONALITY_HALF_LIFE = 8 * WEEK
LEVEL_HALF_LIFE = WEEK

# Maximum deviation of an hourly count from its median before it is clipped as an outlier (an outage
# or a spike): this fraction of the median, plus this many standard deviations of Poisson noise.
_CLIP_SHARE = 0.25
_CLIP_SIGMAS = 2.0


def forecast_week(log: DataFrame, cutoff_s: int) -> DataFrame:
    """Return ``predicted_hits`` for each ``hour_s`` of the week from an hour-aligned cutoff, using only earlier hits.

    The model is current level x hour-of-day factor x weekday factor. For robustness to outages and
    spikes, each historical hour is clipped to a band around the median for that hour of the week and
    down-weighted by how far outside the band it was. The full history is used, with exponential
    decay that is slow for the seasonal factors and fast for the level.
    """
    if cutoff_s % HOUR:
        raise ValueError("the cutoff of a forecast must be a full hour")
    history = hourly_hits(
        filter_by_periods(log, Period(CALENDAR_START, cutoff_s))
    ).filter(col("hour_s") < cutoff_s)
    hits, weight, recent_hits, recent_weight = _weekly_sums(
        materialize(history), cutoff_s
    )
    hourly_mean = _safe_divide(hits.sum(axis=0), weight.sum(axis=0), 0)
    weekday_factor = _safe_divide(
        hits.sum(axis=1) * weight.sum(), weight.sum(axis=1) * hits.sum(), 1
    )
    seasonality = np.outer(weekday_factor, hourly_mean)
    predicted = (
        _safe_divide(recent_hits.sum(), (recent_weight * seasonality).sum(), 0)
        * seasonality
    ).round(6)
    forecast_hours = log.sparkSession.range(cutoff_s, cutoff_s + WEEK, HOUR).toDF(
        "hour_s"
    )
    return forecast_hours.withColumn(
        "predicted_hits", lit(predicted.ravel())[_hour_of_week()]
    )


def _hour_of_week() -> Column:
    return int_div(pmod("hour_s", lit(WEEK)), HOUR)


def _safe_divide(
    dividend: np.ndarray, divisor: np.ndarray, default: float
) -> np.ndarray:
    return np.divide(
        dividend, divisor, out=np.full_like(dividend, default), where=divisor > 0
    )


def _weekly_sums(history: DataFrame, cutoff_s: int) -> np.ndarray:
    """Sum the weighted clipped hits and the weights by weekday and hour, first for seasonality, then for the level."""
    slow_weight, fast_weight = (
        F.pow(0.5, (cutoff_s - col("hour_s")) / half_life)
        for half_life in (SEASONALITY_HALF_LIFE, LEVEL_HALF_LIFE)
    )
    hours = history.withColumn("hour_of_week", _hour_of_week())
    median = col("usual")
    medians = hours.groupBy("hour_of_week").agg(
        percentile("hits", 0.5, floor(1000 * slow_weight) + 1).alias("usual")
    )
    band = _CLIP_SHARE * median + _CLIP_SIGMAS * sqrt(median + 1)
    clipped_hits = greatest(least("hits", median + band), median - band)
    robust_weight = band / greatest(band, F.abs(col("hits") - median))
    slow_weight = slow_weight * robust_weight
    fast_weight = fast_weight * robust_weight
    grouped = hours.join(broadcast(medians), "hour_of_week").groupBy(
        "hour_of_week"
    )  # 168 groups
    sums = np.zeros((4, WEEK // HOUR))
    for hour, *values in grouped.agg(
        *map(
            F.sum,
            (
                slow_weight * clipped_hits,
                slow_weight,
                fast_weight * clipped_hits,
                fast_weight,
            ),
        )
    ).collect():
        sums[:, hour] = values
    return sums.reshape(4, 7, 24)


def backtest_week(log: DataFrame, cutoff_s: int) -> DataFrame:
    """Return the hourly forecast alongside the actual hits and a seasonal naive baseline (the previous week)."""
    after_cutoff = col("hour_s") >= cutoff_s
    observed = (
        hourly_hits(filter_by_periods(log, Period(cutoff_s - WEEK, cutoff_s + WEEK)))
        .groupBy((cutoff_s + pmod(col("hour_s") - cutoff_s, lit(WEEK))).alias("hour_s"))
        .agg(
            F.sum(when(after_cutoff, col("hits"))).alias("actual_hits"),
            F.sum(when(~after_cutoff, col("hits"))).alias("last_week_hits"),
        )
    )
    comparison = forecast_week(log, cutoff_s).join(observed, "hour_s", "left").fillna(0)
    return comparison.select(
        from_epoch("hour_s").alias("hour_start"),
        "actual_hits",
        "last_week_hits",
        "predicted_hits",
    )


def fit_dictionary_growth(log: DataFrame, traffic_factor: float = 10) -> DataFrame:
    """Fit Heaps' law, ln(distinct urls) = intercept + slope x ln(hits), to the cumulative daily totals.

    ``projected_urls`` is the projected dictionary size at ``traffic_factor`` times the current total hits.
    """
    points = daily_new_and_returning_urls(log).select(
        ln("total_hits").alias("x"), ln("total_urls").alias("y")
    )
    slope = regr_slope("y", "x")
    intercept = regr_intercept("y", "x")
    return points.agg(
        count("*").alias("n_days"),
        slope.alias("slope"),
        intercept.alias("intercept"),
        exp(intercept + slope * (F.max("x") + ln(lit(traffic_factor)))).alias(
            "projected_urls"
        ),
    )
