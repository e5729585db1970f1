"""As-of joins: match each row to the previous, next or nearest row with the same key in another table.

The tables are unioned, partitioned by key and sorted by time, and the latest right row is forward-filled.
This takes one shuffle and avoids a many-to-many join. To handle skew, each hot key is split into time slices,
sub-second if necessary, that go to different tasks. Each slice is seeded with the latest right row from the
preceding slices. A forward join is a backward join on reversed time, and a nearest join runs both.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    broadcast,
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from logtally.functions.times import from_epoch
from logtally.operators.hits import select_hits
from logtally.operators.joins import (
    content_hash,
    find_hot_keys,
    repartition_if_large,
    estimate_source_rows,
    sample_keys,
)
from logtally.operators.ordering import with_slices
from logtally.sources.scratch import materialize
from logtally.sources.sizes import measure_size


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    time_col: str,
    allow_equal: bool = False,
    tolerance: int | None = None,
    direction: str = "backward",
) -> DataFrame:
    """Add ``match`` to each ``left`` row: the latest earlier ``right`` row with the same join keys.

    With ``direction="forward"``, the earliest later row matches instead. With ``"nearest"``, the closer
    of the two matches, and ties go to the earlier one.

    ``time_col`` is an integer column in both tables. ``match`` is a struct of that column and the other
    non-key columns of ``right``; ties are broken by the largest values of those columns, in order. It is
    null if there is no matching row or the match is more than ``tolerance`` away. With ``allow_equal``,
    equal times also match. Null keys and times never match. Exact duplicate rows cannot be split across
    tasks, so add a unique id to avoid skew.
    """

    def time_gap(match_col: str) -> Column:
        return F.abs(col(time_col) - col(match_col)[time_col])

    if direction == "backward":
        matched = _join_backward(left, right, on, time_col, allow_equal)
    elif direction == "forward":
        matched = _join_forward(left, right, on, time_col, allow_equal)
    elif direction == "nearest":
        backward_df = materialize(
            _join_backward(left, right, on, time_col, allow_equal).withColumnRenamed(
                "match", "_before"
            )
        )
        nearest_match = when(
            time_gap("match") < time_gap("_before"), col("match")
        ).otherwise(coalesce("_before", "match"))
        matched = _join_forward(
            backward_df, right, on, time_col, allow_equal
        ).withColumn("match", nearest_match)
    else:
        raise ValueError(
            f"unknown direction {direction!r}; expected backward, forward or nearest"
        )
    within_tolerance = (
        lit(True) if tolerance is None else time_gap("match") <= tolerance
    )
    return matched.select(
        *left.columns, when(within_tolerance, col("match")).alias("match")
    )


def join_previous_hits(log: DataFrame, other_log: DataFrame, prefix: str) -> DataFrame:
    """Join each hit's ``seq``, ``ts`` and ``url`` to the latest earlier hit on the same url in ``other_log``.

    Adds the match's ``<prefix>_seq`` and ``<prefix>_ts`` and the time difference ``gap_s``; all three are
    null if there is no match. Ties within a second go to the highest ``seq``.
    """
    left, right = (
        select_hits(df).select("url", "epoch_s", "seq") for df in (log, other_log)
    )
    return as_of_join(left, right, ["url"], "epoch_s").select(
        "seq",
        from_epoch("epoch_s").alias("ts"),
        "url",
        col("match.seq").alias(f"{prefix}_seq"),
        from_epoch("match.epoch_s").alias(f"{prefix}_ts"),
        expr("epoch_s - match.epoch_s AS gap_s"),
    )


def join_next_hits(log: DataFrame, other_log: DataFrame, prefix: str) -> DataFrame:
    """Like :func:`join_previous_hits`, but match the first hit in the same second or later (lowest ``seq`` on ties)."""
    left = select_hits(log).select("url", "epoch_s", "seq")
    right = select_hits(other_log).select(
        "url", "epoch_s", bitwise_not("seq").alias("earliness")
    )
    return as_of_join(
        left, right, ["url"], "epoch_s", allow_equal=True, direction="forward"
    ).select(
        "seq",
        from_epoch("epoch_s").alias("ts"),
        "url",
        bitwise_not("match.earliness").alias(f"{prefix}_seq"),
        from_epoch("match.epoch_s").alias(f"{prefix}_ts"),
        expr("match.epoch_s - epoch_s AS gap_s"),
    )


def _join_backward(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    time_col: str,
    allow_equal: bool,
) -> DataFrame:
    payload = struct(time_col, *right.drop(*on, time_col).columns)
    left_events = left.withColumn("_turn", lit(int(allow_equal)))
    right_events = right.dropna(subset=[*on, time_col]).select(
        *on, time_col, payload.alias("_offer")
    )
    events = left_events.unionByName(
        right_events.withColumn("_turn", lit(int(not allow_equal))),
        allowMissingColumns=True,
    )

    window = Window.partitionBy(*on, "_slice").orderBy(time_col, "_turn")
    latest_right = F.max("_offer").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        _slice_hot_keys(events, on, time_col)
        .withColumn("match", latest_right)
        .filter("_offer IS NULL")
        .select(*left.columns, "match")
    )


def _join_forward(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    time_col: str,
    allow_equal: bool,
) -> DataFrame:
    reversed_time, match = bitwise_not(time_col), col(
        "match"
    )  # Unlike negation, bitwise NOT cannot overflow
    matched = _join_backward(
        left.withColumn(time_col, reversed_time),
        right.withColumn(time_col, reversed_time),
        on,
        time_col,
        allow_equal,
    )
    return matched.withColumns(
        {
            time_col: reversed_time,
            "match": match.withField(time_col, bitwise_not(match[time_col])),
        }
    )


def _slice_hot_keys(events: DataFrame, on: Sequence[str], time_col: str) -> DataFrame:
    """Assign each event a ``_slice``, and seed each slice of a hot key with the latest right row before it.

    Hot keys and slice boundaries come from a sample, which affects only partitioning, never which rows match.
    The sample also gives a row count estimate, used to spread a large table over enough partitions.
    """
    jitter = pmod(content_hash(events), 2**20) / 2**20
    positioned = events.withColumn(
        "_place", col(time_col).cast("double") + (col("_turn") + jitter) / 2
    )
    sample = materialize(sample_keys(positioned.dropna(subset=time_col), on, "_place"))
    hot_keys = find_hot_keys(sample)
    n_rows = estimate_source_rows(sample)
    if not measure_size(hot_keys).rows:
        return repartition_if_large(events, n_rows, *on).withColumn("_slice", lit(0))

    flagged = positioned.withColumn("_hot_key", xxhash64(*on)).join(
        broadcast(hot_keys), "_hot_key", "left"
    )
    sliced = with_slices(
        flagged,
        "_place",
        "_slice",
        like=sample.join(broadcast(hot_keys), "_hot_key"),
        n_rows=n_rows,
    )
    sliced = sliced.select(
        *events.columns, when(isnotnull("_salts"), col("_slice")).alias("_slice")
    )

    latest_right = F.max(
        when(isnotnull("_offer"), struct("_offer", time_col, "_turn"))
    ).alias("_last")
    latest_per_slice = (
        sliced.dropna(subset="_slice").groupBy(*on, "_slice").agg(latest_right)
    )
    preceding_window = (
        Window.partitionBy(*on)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = latest_per_slice.withColumn(
        "_last", F.max("_last").over(preceding_window)
    ).dropna(subset="_last")
    seeded = sliced.unionByName(
        seed_rows.select(*on, "_slice", "_last.*"), allowMissingColumns=True
    )
    return repartition_if_large(seeded, n_rows, *on, "_slice")
