"""Precomputed results for the most commonly requested periods, served without scanning the log.

Standard periods are calendar hours, days and months, and the 365 days from each 1 January. A standard
period missing from the precomputed table had no hits, so it needs no scan either.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, coalesce, inline, lit, struct

from logtally.functions.periods import FIXED_YEAR_SECONDS, parse_period
from logtally.functions.responses import TEXT, Format, with_bodies
from logtally.functions.times import DAY, HOUR, seconds_in_month, period_start
from logtally.operators import answers, periods
from logtally.operators.hits import hit_count, hit_sum, select_hits
from logtally.operators.joins import join_lookup
from logtally.operators.ranges import RANGE, first_results
from logtally.operators.ranking import ranking_order, collect_ranked_list, top_per_group

STORED_RESULTS = 100


def _standard_periods(epoch_col: str) -> Column:
    """Return the bounds of the standard periods starting at the hour, day, month and year of an epoch second."""
    bounds = []
    for grain, length in (
        ("hour", HOUR),
        ("day", DAY),
        ("month", seconds_in_month(epoch_col)),
        ("year", FIXED_YEAR_SECONDS),
    ):
        start = period_start(epoch_col, grain)
        bounds.append(struct(start.alias("lo_s"), (start + length).alias("hi_s")))
    return array(*bounds)


def precompute_answers(
    log: DataFrame, stored_results: int = STORED_RESULTS
) -> DataFrame:
    """Return one row per non-empty standard period: ``lo_s``, ``hi_s``, ``hits``, ``distinct_urls``, top ``results``."""
    period_hits = (
        select_hits(log)
        .select("url", "epoch_s", inline(_standard_periods("epoch_s")))
        .filter("epoch_s < hi_s")
    )
    counts = period_hits.groupBy(*RANGE, "url").agg(hit_count())
    totals = counts.groupBy(*RANGE).agg(hit_sum(), F.count("*").alias("distinct_urls"))
    top_lists = (
        top_per_group(counts, RANGE, ranking_order(), stored_results)
        .groupBy(*RANGE)
        .agg(collect_ranked_list().alias("results"))
    )
    return totals.join(top_lists, RANGE)


@dataclass(frozen=True)
class PrecomputedLog:
    """A log paired with its stored :func:`precompute_answers` table. Results are identical from either source."""

    log: DataFrame
    table: DataFrame
    stored_results: int = STORED_RESULTS

    def count(self, prefix: str) -> DataFrame:
        """Return the same result as :func:`logtally.count`, using the precomputed table where possible."""
        stored_df = self._stored_row(prefix)
        if stored_df is None:
            return periods.count(self.log, prefix)
        return stored_df.selectExpr("coalesce(max(distinct_urls), 0) AS distinct_urls")

    def popular(self, prefix: str, size: int) -> DataFrame:
        """Return the same result as :func:`logtally.popular`, using the precomputed table where possible."""
        stored_df = self._stored_row(prefix)
        if stored_df is None or not 0 <= size <= self.stored_results:
            return periods.popular(self.log, prefix, size)
        results_expr = f"slice(results, 1, {size})"
        return stored_df.selectExpr(
            f"inline({results_expr})", f"bigint(size({results_expr})) AS n_results"
        )

    def respond(self, validated_requests: DataFrame, fmt: Format = TEXT) -> DataFrame:
        """Return the response ``body`` for each valid request, with ``served_from`` set to ``precomputed`` or ``log``."""
        is_standard = array_contains(_standard_periods("lo_s"), struct(*RANGE))
        is_precomputed = is_standard & (
            coalesce("top_n", lit(0)) <= self.stored_results
        )
        valid_requests = validated_requests.filter("status = 'ok'")
        joined = join_lookup(
            valid_requests.filter(is_precomputed), self.table, RANGE, "left"
        )
        from_table = with_bodies(joined.withColumn("results", first_results()), fmt)
        from_log = answers.respond(
            self.log, valid_requests.filter(~is_precomputed), fmt
        )
        return from_table.selectExpr(
            "request_id", "'precomputed' AS served_from", "body"
        ).union(from_log.selectExpr("request_id", "'log'", "body"))

    def _stored_row(self, prefix: str) -> DataFrame | None:
        """Filter the precomputed table to the period given by ``prefix``, or return ``None`` if it is not standard.

        A period is standard if it is an hour starting on the hour, or a day or more starting at midnight.
        """
        lo_s, hi_s = parse_period(prefix)
        if hi_s - lo_s < HOUR or lo_s % min(hi_s - lo_s, DAY):
            return None
        return self.table.filter(f"lo_s = {lo_s} AND hi_s = {hi_s}")
