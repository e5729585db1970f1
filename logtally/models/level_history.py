"""Batch level shift detection under several configurations at once, for tuning before deployment.

Implements the algorithm of :mod:`logtally.models.cusum` with DataFrame functions. Hits are pre-aggregated by
url and day, so a url's series has at most one entry per day regardless of its traffic. All configurations
share that aggregation and one additional shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    date_from_unix_date,
    floor,
    get,
    greatest,
    inline,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)

from logtally.functions.columns import bind_once
from logtally.functions.times import DAY
from logtally.models.cusum import CusumConfig
from logtally.operators.hits import hit_count, select_hits
from logtally.operators.joins import repartition_by_key
from logtally.sources.scratch import materialize

_DIRECTIONS = ("up", "down")
_SHIFTS_SCHEMA = "array<struct<hit_day: date, direction: string, hits: bigint, usual_hits: bigint, score: double>>"


def detect_historical_level_shifts(
    log: DataFrame, configs: Mapping[str, CusumConfig]
) -> DataFrame:
    """Detect all level shifts in a log under each named configuration.

    Returns ``setting``, ``url``, ``hit_day``, ``direction``, ``hits``, ``usual_hits`` and ``score``. The result
    matches :func:`~logtally.streaming.shifts.start_level_shifts` when there is no late data. The day of the
    log's latest hit may be incomplete and is not evaluated.
    """
    if not configs:
        raise ValueError("name at least one setting")
    daily_hits = (
        select_hits(log)
        .groupBy("url", floor(col("epoch_s") / DAY).cast("int").alias("day"))
        .agg(hit_count())
    )
    series = _build_candidate_series(materialize(daily_hits), list(configs.values()))
    shifts_per_config = (
        struct(
            lit(name).alias("setting"),
            _detect_shifts(col("series"), config).alias("shifts"),
        )
        for name, config in configs.items()
    )
    return series.select("url", inline(array(*shifts_per_config))).select(
        "setting", "url", inline("shifts")
    )


def _build_candidate_series(
    daily_hits: DataFrame, configs: list[CusumConfig]
) -> DataFrame:
    """Build a ``series`` of hits and baselines for each candidate ``url``, covering the days on which it can shift.

    Neither cumulative sum can reach twice a url's total hits minus the slack, which prunes most urls. After
    a full baseline window without hits the sums can only decrease, so the rest of such a gap is omitted.
    """
    url_window = Window.partitionBy("url")
    baseline_lengths = {config.baseline_days for config in configs}
    ordered_window = url_window.orderBy("day")
    day = col("day")
    last_day = daily_hits.agg(F.max("day")).first()[0] or 0
    window_cols = {
        "total": F.sum("hits").over(url_window),
        "next_day": lead("day", default=last_day).over(ordered_window),
    }
    can_shift = (
        2 * col("total") > min(config.alarm + config.slack for config in configs)
    ) & (day < last_day)
    fill_end = least(day + max(baseline_lengths) + 1, col("next_day") - 1)
    candidates = (
        repartition_by_key(daily_hits, "url").withColumns(window_cols).filter(can_shift)
    )
    days = candidates.select(
        "url", "hits", posexplode(sequence(day, fill_end)).alias("days_since", "day")
    )
    days = days.selectExpr("url", "day", "if(days_since = 0, hits, 0) AS hits")

    def rolling_median(n_days: int) -> Column:
        hits_desc = sort_array(
            collect_list("hits").over(ordered_window.rowsBetween(-n_days, -1)),
            asc=False,
        )
        return coalesce(get(hits_desc, n_days // 2), lit(0)).alias(f"usual_{n_days}")

    entries = days.select(
        "url",
        struct("day", "hits", *map(rolling_median, sorted(baseline_lengths))).alias(
            "entry"
        ),
    )
    return entries.groupBy("url").agg(sort_array(collect_list("entry")).alias("series"))


def _detect_shifts(series: Column, config: CusumConfig) -> Column:
    def make_state(day: Column, up: Column, down: Column, shifts: Column) -> Column:
        return struct(
            day.alias("day"), up.alias("up"), down.alias("down"), shifts.alias("shifts")
        )

    def update_state(acc: Column, entry: Column) -> Column:
        day = entry["day"]
        hits = entry["hits"]
        baseline = entry[f"usual_{config.baseline_days}"]
        band = config.tolerance * baseline + config.slack
        threshold = baseline + config.alarm

        def update_sum(direction: str, added: Column, subtracted: Column) -> Column:
            decayed_sum = greatest(
                acc[direction] - config.slack * (day - acc["day"] - 1), lit(0.0)
            )
            return greatest(decayed_sum + added - subtracted - band, lit(0.0)).alias(
                direction
            )

        def apply_threshold(sums: Column) -> Column:
            date = date_from_unix_date(day)
            candidates = (
                struct(
                    date, lit(direction), hits, baseline, sums[direction].alias("score")
                )
                for direction in _DIRECTIONS
            )
            new_shifts = F.filter(
                array(*candidates).cast(_SHIFTS_SCHEMA),
                lambda shift: shift["score"] > threshold,
            )
            reset_sums = (
                when(sums[direction] > threshold, 0.0).otherwise(sums[direction])
                for direction in _DIRECTIONS
            )
            shift_state = make_state(
                day, *reset_sums, concat(acc["shifts"], new_shifts)
            )
            no_shift_state = make_state(day, sums["up"], sums["down"], acc["shifts"])
            return when(
                greatest(sums["up"], sums["down"]) > threshold, shift_state
            ).otherwise(no_shift_state)

        return bind_once(
            struct(
                update_sum("up", hits, baseline), update_sum("down", baseline, hits)
            ),
            apply_threshold,
        )

    initial_state = make_state(
        series[0]["day"] - 1, lit(0.0), lit(0.0), array().cast(_SHIFTS_SCHEMA)
    )
    return aggregate(series, initial_state, update_state)["shifts"]
