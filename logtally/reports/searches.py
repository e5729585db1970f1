"""Reports on search terms, with raw variants grouped by their normalized URL."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    left,
    length,
    lit,
    sequence,
)

from logtally.functions.times import month_of
from logtally.functions.urls import extract_host, is_web_url, with_normalized_url
from logtally.operators.hits import hit_count, hit_sum, select_hits
from logtally.operators.ranking import ranking_order, top_per_group
from logtally.operators.rollups import daily_url_hits


def monthly_top_normalized(log: DataFrame, size: int) -> DataFrame:
    """Return each month's top ``size`` normalized URLs, with the number of raw variants (``spellings``) of each."""
    raw_counts_df = (
        select_hits(log)
        .groupBy(month_of("epoch_s").alias("month_start"), "url")
        .agg(hit_count())
    )
    normalized_df = (
        with_normalized_url(raw_counts_df)
        .groupBy("month_start", "normal_url")
        .agg(hit_sum(), count("*").alias("spellings"))
    )
    top_df = top_per_group(
        normalized_df, ["month_start"], ranking_order("normal_url"), size
    )
    return top_df.select("month_start", "rank_no", "normal_url", "hits", "spellings")


def daily_top_hosts(log: DataFrame, size: int) -> DataFrame:
    """Return each day's ``size`` most searched hosts, with their number of ``distinct_links``."""
    web_urls_df = (
        with_normalized_url(daily_url_hits(select_hits(log)))
        .filter(is_web_url(col("normal_url")))
        .groupBy("hit_day", "normal_url")
        .agg(hit_sum())
    )
    hosts_df = web_urls_df.groupBy(
        "hit_day", extract_host(col("normal_url")).alias("host_name")
    ).agg(hit_sum(), count("*").alias("distinct_links"))
    top_df = top_per_group(
        hosts_df.filter("host_name != ''"),
        ["hit_day"],
        ranking_order("host_name"),
        size,
    )
    return top_df.select("hit_day", "rank_no", "host_name", "hits", "distinct_links")


def phrase_hits(log: DataFrame) -> DataFrame:
    """Count ``hits`` per ``phrase``, a normalized search term that is neither empty nor a web URL."""
    normalized_df = with_normalized_url(
        select_hits(log).groupBy("url").agg(hit_count())
    )
    phrase = col("normal_url")
    return (
        normalized_df.filter((phrase != "") & ~is_web_url(phrase))
        .groupBy(phrase.alias("phrase"))
        .agg(hit_sum())
    )


def autocomplete_table(log: DataFrame, size: int, max_typed: int) -> DataFrame:
    """Return the ``size`` most searched phrases for each prefix (``typed_text``) of up to ``max_typed`` characters."""
    prefix_lengths = sequence(lit(1), least(length("phrase"), lit(max_typed)))
    completions_df = phrase_hits(log).withColumn("typed", explode(prefix_lengths))
    completions_df = completions_df.select(
        left("phrase", "typed").alias("typed_text"), "phrase", "hits"
    )
    top_df = top_per_group(
        completions_df, ["typed_text"], ranking_order("phrase"), size
    )
    return top_df.select("typed_text", "rank_no", "phrase", "hits")
