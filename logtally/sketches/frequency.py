"""URL frequency estimation: heavy hitters, point estimates and quantiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    expr,
    lit,
    percentile_approx,
    pmod,
    trunc,
    xxhash64,
)

from logtally.functions.times import day_of
from logtally.operators.hits import hit_count, hit_sum, select_hits
from logtally.operators.rollups import daily_url_hits

# A frequent-items sketch tracking this many URLs has 8192 slots. Its error is below 3.5 / 8192,
# or 0.043%, of the hits processed, regardless of input order or how it was merged.
TRACKED_URLS = 6000

# A count-min sketch with these dimensions overestimates by more than e / width, or 0.0042%, of all hits
# for fewer than e^-depth, or 0.7%, of the URLs (Cormode and Muthukrishnan, 2005).
COUNT_MIN_DEPTH = 5
COUNT_MIN_WIDTH = 2**16

# The relative rank error of quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def daily_heavy_hitters(log: DataFrame) -> DataFrame:
    """Return one row per ``hit_day`` with its exact ``hits`` and a mergeable ``summary`` of its frequent URLs."""
    summary = expr(f"approx_top_k_accumulate(url, {TRACKED_URLS})").alias("summary")
    return (
        select_hits(log)
        .groupBy(day_of("epoch_s").alias("hit_day"))
        .agg(hit_count(), summary)
    )


def monthly_heavy_hitters(daily: DataFrame, min_share: float) -> DataFrame:
    """Merge daily summaries and return the URLs whose ``est_hits`` are at least ``min_share`` of the month's hits."""
    monthly = daily.groupBy(trunc("hit_day", "month").alias("month_start")).agg(
        hit_sum(),
        expr(f"approx_top_k_combine(summary, {TRACKED_URLS})").alias("summary"),
    )
    estimates = monthly.selectExpr(
        "month_start", "hits", f"inline(approx_top_k_estimate(summary, {TRACKED_URLS}))"
    )
    heavy_hitters = estimates.filter(col("count") >= min_share * col("hits"))
    return heavy_hitters.selectExpr(
        "month_start", "item AS url", "count AS est_hits", "hits AS month_hits"
    )


def _explode_count_min_cells() -> Column:
    """Explode each ``url`` into one row per count-min counter that it hashes to."""
    cells = (
        row * COUNT_MIN_WIDTH + pmod(xxhash64(lit(row), "url"), lit(COUNT_MIN_WIDTH))
        for row in range(COUNT_MIN_DEPTH)
    )
    return explode(array(*cells)).alias("cell")


def count_min_table(log: DataFrame) -> DataFrame:
    """Build a count-min sketch of a log as rows of ``cell`` and ``hits``. Merge sketches by summing per cell."""
    return (
        select_hits(log)
        .select(_explode_count_min_cells())
        .groupBy("cell")
        .agg(hit_count())
    )


def estimate_hits(sketch: DataFrame, urls: DataFrame, id_column: str) -> DataFrame:
    """Return ``est_hits`` for each ID's ``url`` from a count-min sketch. Never underestimates the true count."""
    counters = broadcast(sketch)  # At most depth x width rows
    cell_counts = (
        urls.select(id_column, _explode_count_min_cells())
        .join(counters, "cell", "left")
        .fillna(0, ["hits"])
    )
    return cell_counts.groupBy(id_column).agg(F.min("hits").alias("est_hits"))


def daily_hit_quantiles(
    log: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return each day's exact ``distinct_urls`` and approximate percentiles of hits per URL, as ``p<n>``."""
    quantiles = percentile_approx(
        "hits", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return (
        daily_url_hits(select_hits(log))
        .groupBy("hit_day")
        .agg(
            count("*").alias("distinct_urls"),
            *(
                quantiles[index].alias(f"p{percentile}")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )
