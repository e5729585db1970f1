"""Reports on the time lag between matching hits in two logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit, when

from logtally.functions.times import DAY, HOUR, MINUTE, WEEK, day_of
from logtally.operators.as_of import as_of_join
from logtally.operators.hits import hit_count, hit_sum, select_hits
from logtally.operators.joins import aggregate_with_repartition, repartition_if_large
from logtally.sources.scratch import materialize
from logtally.sources.sizes import measure_size

LAG_BUCKET_BOUNDS = (0, 1, 10, MINUTE, 10 * MINUTE, HOUR, DAY, WEEK)


def lag_profile(
    log: DataFrame, other_log: DataFrame, bounds_s: Sequence[int] = LAG_BUCKET_BOUNDS
) -> DataFrame:
    """Count ``hits`` and ``distinct_urls`` per ``hit_day``, bucketed by lag to the URL's nearest hit in ``other_log``.

    ``side`` locates that match: ``earlier`` (which wins ties), ``same`` (same second), ``later`` or ``never``.
    ``within_s`` is the smallest bound that covers the absolute lag, or null. Coincidental matches split about evenly
    between earlier and later, so an excess of later matches shows that ``other_log`` repeats ``log`` and indicates
    the time window to use when matching repeats.
    """
    counts_df, other_counts_df = (
        materialize(
            aggregate_with_repartition(
                select_hits(df), df.count(), ["url", "epoch_s"], hit_count()
            )
        )
        for df in (log, other_log)
    )
    matched_df = as_of_join(
        counts_df,
        other_counts_df.drop("hits"),
        ["url"],
        "epoch_s",
        allow_equal=True,
        direction="nearest",
    )
    lag = col("match.epoch_s") - col("epoch_s")
    side = (
        when(lag < 0, "earlier")
        .when(lag == 0, "same")
        .when(lag > 0, "later")
        .otherwise("never")
    )
    bucket = coalesce(
        *(when(F.abs(lag) <= bound, bound) for bound in sorted(bounds_s)), lit(None)
    ).cast("bigint")
    classified_df = matched_df.withColumns(
        {"hit_day": day_of("epoch_s"), "side": side, "within_s": bucket}
    )
    grouped = repartition_if_large(
        classified_df, measure_size(counts_df).rows, "url", "hit_day"
    ).groupBy("hit_day", "side", "within_s")
    return grouped.agg(hit_sum(), count_distinct("url").alias("distinct_urls"))
