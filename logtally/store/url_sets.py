"""Exact hourly sets of URL IDs stored as bitmaps, and cardinality queries over combinations of them.

Each row is one 64-bit word of a set's bitmap. Empty words are not stored, so any 64-bit ID is supported,
and dense dictionary IDs take as little as one bit each. Daily sets are also stored, for long periods.
Sets merge with a bitwise OR, so new hits are simply appended and adding hits is idempotent.

Count queries group by word number. This distributes a set of any size across all tasks, and a set
operation takes one machine instruction per 64 URLs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    date_diff,
    inline,
    lit,
    posexplode,
    shiftright,
    struct,
    when,
)

from logtally.functions.periods import Period
from logtally.functions.sets import (
    SetExpression,
    evaluate_on_bitmaps,
    parse_expression,
    periods_in,
)
from logtally.functions.times import DAY, HOUR, day_of, floor_to
from logtally.operators.hits import merge_periods
from logtally.sources.snapshots import Table, TableSet, updating

_BITMAP_WORD_SCHEMA = "start_s bigint, word_no bigint, bits bigint"

HOUR_SETS = Table("hour_sets", _BITMAP_WORD_SCHEMA)
DAY_SETS = Table("day_sets", _BITMAP_WORD_SCHEMA)

# Expressions share one scan up to this many distinct periods, which Spark can still compile into a single loop.
PERIODS_PER_PASS = 64


def add_url_sets(hits: DataFrame, folder: str) -> None:
    """Add the ``url_id`` of each row with an ``epoch_s`` to the sets in ``folder``, creating them if needed."""
    word_no = shiftright("url_id", 6).alias("word_no")
    bit_mask = F.expr("shiftleft(1L, int(url_id & 63)) AS bits")
    hit_words = hits.dropna(subset=["epoch_s", "url_id"]).select(
        col("epoch_s").alias("start_s"), word_no, bit_mask
    )
    with updating(hits.sparkSession, folder) as update:
        update.append(HOUR_SETS, _roll_up_bitmaps(hit_words, HOUR))
        update.append(DAY_SETS, _roll_up_bitmaps(update.written(HOUR_SETS), DAY))


def count_sets(
    spark: SparkSession,
    folder: str,
    expressions: Sequence[str],
    calendar_years: bool = False,
) -> DataFrame:
    """Return the exact ``distinct_urls`` of each set expression, keyed by 1-based ``expression_no``.

    See :mod:`logtally.functions.sets` for the syntax. Raises ``ValueError`` before reading any data if an
    expression is malformed or contains a period that is not hour-aligned.
    """
    parsed = [
        _parse_hour_aligned_expression(text, calendar_years) for text in expressions
    ]
    tables = _open(spark, folder)
    counts = [spark.range(0).selectExpr("id AS expression_no", "id AS distinct_urls")]
    for batch in _batch_expressions(parsed):
        words = _pivot_bitmap_words(
            tables, set().union(*map(periods_in, batch.values()))
        )
        sizes = (
            coalesce(
                F.sum(bit_count(evaluate_on_bitmaps(expr, _bitmap_column))), lit(0)
            )
            for expr in batch.values()
        )
        batch_counts = words.agg(array(*sizes).alias("sizes")).select(
            posexplode("sizes")
        )
        counts.append(batch_counts.select(col("pos") + min(batch), "col"))
    return reduce(DataFrame.union, counts)


def get_urls_in_set(
    spark: SparkSession, folder: str, expression: str, calendar_years: bool = False
) -> DataFrame:
    """Evaluate a set expression and return each ``url_id`` in the result."""
    parsed = _parse_hour_aligned_expression(expression, calendar_years)
    words = _pivot_bitmap_words(_open(spark, folder), periods_in(parsed)).withColumn(
        "bits", evaluate_on_bitmaps(parsed, _bitmap_column)
    )
    bit_positions = words.filter("bits != 0").selectExpr(
        "word_no", "bits", "explode(sequence(0, 63)) AS place"
    )
    return bit_positions.filter("getbit(bits, place) = 1").selectExpr(
        "shiftleft(word_no, 6) | place AS url_id"
    )


def compute_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Count the ``cohort_urls`` first seen on each ``cohort_day`` and the ``returning_urls`` seen ``age_days`` later.

    Age 0 covers the whole cohort, and ages with no returning URLs are omitted. The 64 URLs of a word
    belong to at most 64 cohorts, so the cost is linear rather than quadratic in the number of days.
    """
    day_sets = _open(spark, folder).read(DAY_SETS).repartition("word_no")
    words = day_sets.groupBy("word_no", day_of("start_s").alias("day")).agg(
        bit_or("bits").alias("bits")
    )
    word_window = Window.partitionBy("word_no").orderBy("day")
    seen_bits = coalesce(
        bit_or("bits").over(word_window.rowsBetween(Window.unboundedPreceding, -1)),
        lit(0),
    )
    with_members = words.withColumn(
        "members", col("bits").bitwiseAND(bitwise_not(seen_bits))
    )
    cohort = when(
        col("members") != 0, struct(col("day").alias("cohort_day"), "members")
    )
    with_cohorts = with_members.withColumn(
        "cohorts", collect_list(cohort).over(word_window)
    )
    active_cohorts = with_cohorts.select("day", "bits", inline("cohorts")).filter(
        "bits & members != 0"
    )
    by_cohort_age = active_cohorts.groupBy(
        "cohort_day", date_diff("day", "cohort_day").cast("bigint").alias("age_days")
    )
    retention = by_cohort_age.agg(
        F.expr("sum(bit_count(bits & members)) AS returning_urls")
    )
    return retention.withColumn(
        "cohort_urls", F.max("returning_urls").over(Window.partitionBy("cohort_day"))
    )


def _roll_up_bitmaps(words: DataFrame, width_s: int) -> DataFrame:
    """Roll up bitmap words into periods of ``width_s``, sorted by time so that scans can skip other periods."""
    by_period = words.groupBy(floor_to("start_s", width_s).alias("start_s"), "word_no")
    return by_period.agg(bit_or("bits").alias("bits")).orderBy("start_s", "word_no")


def _open(spark: SparkSession, folder: str) -> TableSet:
    tables = TableSet(spark, folder)
    if not tables.has(HOUR_SETS):
        raise FileNotFoundError(f"there are no url sets in {folder}")
    return tables


def _parse_hour_aligned_expression(text: str, calendar_years: bool) -> SetExpression:
    expression = parse_expression(text, calendar_years)
    if any(bound % HOUR for period in periods_in(expression) for bound in period):
        raise ValueError(f"{text!r} names a period that is not made of whole hours")
    return expression


def _batch_expressions(
    expressions: Iterable[SetExpression],
) -> Iterator[dict[int, SetExpression]]:
    """Yield batches of consecutive expressions that share one scan, keyed by 1-based expression number."""
    batch, periods = {}, set()
    for expression_no, expression in enumerate(expressions, 1):
        if batch and len(periods | periods_in(expression)) > PERIODS_PER_PASS:
            yield batch
            batch, periods = {}, set()
        batch[expression_no], periods = expression, periods | periods_in(expression)
    if batch:
        yield batch


def _column_name(period: Period) -> str:
    return f"from {period.lo_s} to {period.hi_s}"


def _bitmap_column(period: Period) -> Column:
    return col(_column_name(period))


def _starts_in_periods(periods: Iterable[Period]) -> Column:
    predicates = (
        f"start_s >= {lo_s} AND start_s < {hi_s}"
        for lo_s, hi_s in merge_periods(periods)
        if lo_s < hi_s
    )
    return F.expr(" OR ".join(predicates) or "false")


def _get_whole_days(period: Period) -> Period:
    first_midnight = min(period.lo_s + -period.lo_s % DAY, period.hi_s)
    return Period(first_midnight, max(period.hi_s - period.hi_s % DAY, first_midnight))


def _get_partial_days(period: Period) -> list[Period]:
    """Return the parts of a period before and after its whole days."""
    return [
        Period(period.lo_s, _get_whole_days(period).lo_s),
        Period(_get_whole_days(period).hi_s, period.hi_s),
    ]


def _pivot_bitmap_words(tables: TableSet, periods: set[Period]) -> DataFrame:
    """Pivot the bitmaps to one row per ``word_no`` and one column per period."""
    day_words = tables.read(DAY_SETS).filter(
        _starts_in_periods(map(_get_whole_days, periods))
    )
    hour_words = tables.read(HOUR_SETS).filter(
        _starts_in_periods(
            part for period in periods for part in _get_partial_days(period)
        )
    )
    words = day_words.withColumn("is_day", lit(True)).union(
        hour_words.withColumn("is_day", lit(False))
    )

    def aggregate_period_bits(period: Period) -> Column:
        in_period = when(
            col("is_day"), _starts_in_periods([_get_whole_days(period)])
        ).otherwise(_starts_in_periods(_get_partial_days(period)))
        return bit_or(when(in_period, col("bits")).otherwise(0)).alias(
            _column_name(period)
        )

    return words.groupBy("word_no").agg(*map(aggregate_period_bits, sorted(periods)))
