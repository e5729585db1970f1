"""Cluster urls by their hour-of-day traffic profile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    broadcast,
    col,
    expr,
    lit,
    transform,
    zip_with,
)

from logtally.functions.times import hour_of_day
from logtally.models.clustering import kmeans
from logtally.operators.hits import hit_count, select_hits
from logtally.sources.scratch import materialize

_HOURS = range(24)


def daily_profiles(log: DataFrame, min_hits: int) -> DataFrame:
    """Return the ``profile`` of 24 hourly shares and the earliest ``peak_hour`` per url with at least ``min_hits``."""
    counts = (
        select_hits(log)
        .withColumn("hour", hour_of_day("epoch_s"))
        .groupBy("url")
        .agg(
            hit_count(),
            array(*(expr(f"count_if(hour = {hour})") for hour in _HOURS)).alias(
                "counts"
            ),
        )
    )
    return counts.filter(col("hits") >= min_hits).select(
        "url",
        "hits",
        (array_position("counts", array_max("counts")) - 1).alias("peak_hour"),
        transform("counts", lambda count: count / col("hits")).alias("profile"),
    )


def cluster_daily_profiles(log: DataFrame, k: int = 4, min_hits: int = 20) -> DataFrame:
    """Return each frequent url's ``cluster_no`` and the ``sq_distance`` from its profile to the cluster centroid."""
    members = kmeans(
        materialize(daily_profiles(log, min_hits)), col("profile"), k
    ).members
    mean_profile = array(*(expr(f"avg(profile[{hour}])") for hour in _HOURS))
    centroids = members.groupBy("cluster_no").agg(mean_profile.alias("mean"))
    squared_diffs = zip_with(
        "profile", "mean", lambda share, mean: (share - mean) * (share - mean)
    )
    return members.join(broadcast(centroids), "cluster_no").select(
        "url",
        "hits",
        "peak_hour",
        "cluster_no",
        aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x).alias("sq_distance"),
    )
