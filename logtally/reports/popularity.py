"""Top-N reports over time: rolling windows, rankings with ties, gainers, rank changes and traffic concentration."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    count,
    datediff,
    desc,
    explode,
    expr,
    lag,
    lit,
    posexplode,
    when,
)

from logtally.functions.columns import int_div
from logtally.functions.times import DAY, HOUR, floor_to, from_epoch, month_of, week_of
from logtally.operators.hits import hit_count, select_hits
from logtally.operators.ordering import with_group_row_number
from logtally.operators.ranking import ranking_order, top_per_group
from logtally.operators.rollups import daily_url_hits
from logtally.sources.scratch import materialize


def rolling_top(log: DataFrame, size: int) -> DataFrame:
    """Return the top ``size`` URLs for the 24-hour window ending at each full hour (``window_end``).

    A URL's 24 window counts for a day are computed as one array. The ``size``-th highest per-URL minimum is a
    lower bound on the top-N cutoff for all of that day's windows, so only URLs that reach this threshold in some
    window are exploded and ranked. This pruning is exact and avoids a 24x row explosion for long-tail URLs.
    """
    day_s = floor_to("epoch_s", DAY)
    end_offsets = range(HOUR, DAY + 1, HOUR)
    count_exprs = (
        expr(f"count_if(epoch_s - day_s BETWEEN {end - DAY} AND {end - 1})")
        for end in end_offsets
    )
    window_counts_df = materialize(
        select_hits(log)
        .select("url", "epoch_s", explode(array(day_s, day_s + DAY)).alias("day_s"))
        .groupBy("day_s", "url")
        .agg(array(*count_exprs).alias("counts"))
    )
    min_counts_df = window_counts_df.select(
        "day_s", array_min("counts").alias("bar")
    ).filter("bar > 0")
    thresholds_df = (
        top_per_group(min_counts_df, ["day_s"], [desc("bar")], size)
        .filter(col("rank_no") == size - 1)
        .drop("rank_no")
    )
    candidates_df = window_counts_df.join(
        broadcast(thresholds_df), "day_s", "left"
    )  # One threshold per day
    counts_df = (
        candidates_df.filter(array_max("counts") >= coalesce("bar", lit(1)))
        .select("day_s", "url", posexplode("counts").alias("hour", "hits"))
        .filter("hits > 0")
        .select(
            from_epoch(col("day_s") + (col("hour") + 1) * HOUR).alias("window_end"),
            "url",
            "hits",
        )
    )
    return top_per_group(counts_df, ["window_end"], ranking_order(), size).select(
        "window_end", "rank_no", "url", "hits"
    )


def _hit_count_histogram(counts_df: DataFrame, period_col: str) -> DataFrame:
    """Count URLs per period and ``hits`` value, with cumulative URL and hit totals for all higher values.

    A period with n hits has fewer than sqrt(2n) distinct hit counts, so window partitions stay small at any scale.
    """
    histogram_df = counts_df.groupBy(period_col, "hits").agg(count("*").alias("n_urls"))
    period_window = Window.partitionBy(period_col)
    cumulative_window = period_window.orderBy(desc("hits"))
    bin_hits = col("hits") * col("n_urls")
    return histogram_df.select(
        "*",
        (F.sum("n_urls").over(cumulative_window) - col("n_urls")).alias("urls_above"),
        (F.sum(bin_hits).over(cumulative_window) - bin_hits).alias("hits_above"),
        F.sum(bin_hits).over(period_window).alias("all_hits"),
    )


def daily_top_with_ties(log: DataFrame, size: int) -> DataFrame:
    """Return each day's top ``size`` URLs, including ties, with their share of daily hits. Tied URLs share a rank."""
    counts_df = daily_url_hits(select_hits(log))
    top_bins_df = _hit_count_histogram(counts_df, "hit_day").filter(
        col("urls_above") < size
    )  # <= size rows per day
    return counts_df.join(broadcast(top_bins_df), ["hit_day", "hits"]).selectExpr(
        "hit_day",
        "url",
        "urls_above AS rank_no",
        "hits",
        "hits / all_hits AS hit_share",
    )


def monthly_concentration(
    log: DataFrame, percentages: Sequence[int] = (50, 80, 95)
) -> DataFrame:
    """Per month, return the minimum number of URLs covering each percentage of hits and the single-hit URL count."""
    counts_df = (
        select_hits(log)
        .groupBy(month_of("epoch_s").alias("month_start"), "url")
        .agg(hit_count())
    )
    hits, n_urls = col("hits"), col("n_urls")
    coverage_exprs = []
    for percentage in percentages:
        scaled_shortfall = percentage * col("all_hits") - 100 * col("hits_above")
        urls_needed = int_div(scaled_shortfall + 100 * hits - 1, 100 * hits)
        reaches_target = (scaled_shortfall > 0) & (urls_needed <= n_urls)
        min_url_count = F.min(when(reaches_target, col("urls_above") + urls_needed))
        coverage_exprs.append(min_url_count.alias(f"urls_for_{percentage}"))
    return (
        _hit_count_histogram(counts_df, "month_start")
        .groupBy("month_start")
        .agg(
            F.max("all_hits").alias("hits"),
            F.sum(n_urls).alias("distinct_urls"),
            F.sum(when(hits == 1, n_urls).otherwise(0)).alias("single_hit_urls"),
            *coverage_exprs,
        )
    )


def daily_gainers(log: DataFrame, size: int) -> DataFrame:
    """Return each day's top ``size`` URLs by increase in hits over the previous calendar day."""
    url_window = Window.partitionBy("url").orderBy("hit_day")
    is_consecutive_day = datediff("hit_day", lag("hit_day").over(url_window)) == 1
    gains_df = (
        daily_url_hits(select_hits(log))
        .withColumn(
            "hits_before",
            when(is_consecutive_day, lag("hits").over(url_window)).otherwise(0),
        )
        .withColumn("gain", col("hits") - col("hits_before"))
        .filter("gain > 0")
    )
    top_df = top_per_group(gains_df, ["hit_day"], ranking_order(measure="gain"), size)
    return top_df.select("hit_day", "rank_no", "url", "hits", "hits_before", "gain")


def weekly_rank_changes(log: DataFrame, size: int) -> DataFrame:
    """Return the URLs that ``entered``, ``stayed`` in or ``left`` each week's top ``size``, with both weeks' ranks.

    A new entry could have had any rank the previous week, so every week is fully ranked with a
    distributed sort. Only URLs that reach the top ``size`` in at least one week are then compared.
    """
    counts_df = (
        select_hits(log)
        .groupBy(week_of("epoch_s").alias("week_start"), "url")
        .agg(hit_count())
    )
    ranked_df = with_group_row_number(
        counts_df, ["week_start"], ranking_order(), "rank_no"
    ).select("week_start", "url", "rank_no")
    is_top = col("rank_no") < size
    was_top = col("previous_rank_no") < size
    top_urls_df = ranked_df.filter(is_top).select("url")  # At most size rows per week
    ranks_df = materialize(ranked_df.join(broadcast(top_urls_df), "url", "left_semi"))

    previous_ranks_df = ranks_df.selectExpr(
        "week_start + 7 AS week_start", "url", "rank_no AS previous_rank_no"
    )
    changes_df = ranks_df.join(previous_ranks_df, ["week_start", "url"], "full").filter(
        is_top | was_top
    )
    active_weeks_df = changes_df.join(
        ranks_df.select("week_start").distinct(), "week_start", "left_semi"
    )
    movement = (
        when(is_top & was_top, "stayed").when(is_top, "entered").otherwise("left")
    )
    return active_weeks_df.withColumn("movement", movement)
