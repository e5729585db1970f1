"""URL turnover reports: new and returning URLs, rolling distinct counts, overlaps and URL histories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    expr,
    floor,
    lead,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)

from logtally.functions.times import DAY, WEEK, day_of
from logtally.operators.hits import hit_count, hit_sum, select_hits
from logtally.operators.rollups import daily_url_hits, period_pairs
from logtally.sources.scratch import materialize

_FIRST_MONDAY = 4 * DAY
_WEEKS_PER_MASK = 32


def url_histories(log: DataFrame) -> DataFrame:
    """Return each URL's hits, first and last timestamps, active day count and peak day (the earliest on a tie)."""
    daily_url_stats = (
        select_hits(log)
        .groupBy("url", day_of("epoch_s").alias("hit_day"))
        .agg(hit_count(), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    )
    return daily_url_stats.groupBy("url").agg(
        hit_sum(),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        count("*").alias("active_days"),
        min_by("hit_day", struct(-col("hits"), "hit_day")).alias("peak_day"),
        F.max("hits").alias("peak_hits"),
    )


def daily_new_and_returning_urls(log: DataFrame) -> DataFrame:
    """Return daily ``new_urls`` and ``returning_urls``, with cumulative ``total_urls`` and ``total_hits``."""
    is_new = col("hit_day") == F.min("hit_day").over(Window.partitionBy("url"))
    daily_counts = (
        daily_url_hits(select_hits(log))
        .withColumn("is_new", is_new)
        .groupBy("hit_day")
        .agg(
            hit_sum(),
            count_if("is_new").alias("new_urls"),
            count_if(~col("is_new")).alias("returning_urls"),
        )
    )
    cumulative_window = Window.orderBy(
        "hit_day"
    )  # Unpartitioned, but there is only one row per day
    return daily_counts.select(
        "hit_day",
        "new_urls",
        "returning_urls",
        F.sum("new_urls").over(cumulative_window).alias("total_urls"),
        F.sum("hits").over(cumulative_window).alias("total_hits"),
    )


def rolling_distinct_urls(
    log: DataFrame, spans: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Count exact distinct URLs over the trailing ``spans`` days, as ``distinct_<n>d``, for each day with a hit.

    Each daily occurrence of a URL is valid until its next occurrence. Occurrences are aggregated by day
    and validity length, and only that small table is exploded over the following days.
    """
    max_span = max(spans)
    days_to_next_hit = datediff(
        lead("hit_day").over(Window.partitionBy("url").orderBy("hit_day")), "hit_day"
    )
    occurrence_counts = (
        daily_url_hits(select_hits(log))
        .select("hit_day", least(days_to_next_hit, lit(max_span)).alias("stands_for"))
        .groupBy("hit_day", "stands_for")
        .agg(count("*").alias("n_urls"))
    )
    age = col("age")
    return (
        occurrence_counts.withColumn(
            "age", explode(sequence(lit(0), col("stands_for") - 1))
        )
        .groupBy(date_add("hit_day", age).alias("hit_day"))
        .agg(
            F.min(age).alias("youngest"),
            *(
                F.sum(when(age < span, col("n_urls"))).alias(f"distinct_{span}d")
                for span in spans
            ),
        )
        .filter("youngest = 0")
        .drop("youngest")
    )


def weekly_overlap(log: DataFrame) -> DataFrame:
    """Return distinct URL counts, the exact shared URL count and the Jaccard index for each pair of weeks with hits."""
    shared_counts = materialize(_shared_url_counts(log))
    weekly_counts = shared_counts.filter("week_a = week_b").selectExpr(
        "week_a AS week", "shared_urls AS urls"
    )
    pairs = (
        period_pairs(weekly_counts, "week")
        .join(shared_counts, ["week_a", "week_b"], "left")
        .fillna(0, ["shared_urls"])
    )
    return pairs.selectExpr(
        "week_a",
        "week_b",
        "urls_a",
        "urls_b",
        "shared_urls",
        "shared_urls / (urls_a + urls_b - shared_urls) AS jaccard",
    )


def _shared_url_counts(log: DataFrame) -> DataFrame:
    """Return the non-zero cells of the week-by-week matrix of shared URL counts, including the diagonal.

    Each URL's active weeks are encoded as bitmasks, and URLs with identical masks are counted
    together. For each week, the masks that include it are then summed per bit position, which
    avoids exploding URLs into pairs of weeks.
    """
    week_no = floor((col("epoch_s") - _FIRST_MONDAY) / WEEK)
    masks = (
        select_hits(log)
        .select(
            "url",
            week_no.alias("week_no"),
            pmod(week_no, lit(_WEEKS_PER_MASK)).cast("int").alias("bit"),
        )
        .groupBy("url", (col("week_no") - col("bit")).alias("base"))
        .agg(expr("bit_or(shiftleft(1L, bit))").alias("mask"))
    )
    masks_by_url = masks.groupBy("url").agg(
        sort_array(collect_list(struct("base", "mask"))).alias("masks")
    )
    bit_sums = (
        masks_by_url.groupBy("masks")
        .count()
        .selectExpr("*", "inline(masks)")
        .selectExpr("*", f"explode(sequence(0, {_WEEKS_PER_MASK - 1})) AS bit")
        .filter("getbit(mask, bit) = 1")
        .selectExpr("base + bit AS week_a", "count", "inline(masks)")
        .groupBy("week_a", "base")
        .agg(
            array(
                *(
                    expr(f"sum(count * getbit(mask, {bit}))")
                    for bit in range(_WEEKS_PER_MASK)
                )
            ).alias("sums")
        )
    )
    cells = bit_sums.select(
        "week_a", "base", posexplode("sums").alias("bit", "shared_urls")
    ).filter("shared_urls > 0")
    return cells.select(
        day_of(col("week_a") * WEEK + _FIRST_MONDAY).alias("week_a"),
        day_of((col("base") + col("bit")) * WEEK + _FIRST_MONDAY).alias("week_b"),
        "shared_urls",
    )
