"""Row-level late data detection, upstream of Spark's stateful operators.

Spark's watermark advances only between batches and silently drops late rows, so results would depend on
batch boundaries. A *gate* is a separate streaming query whose *clock*, the maximum event time seen so far,
advances with every ``seq``. It writes late hits to a side table and on-time hits to a journal, one
*delivery* per batch. On-time hits are pre-aggregated into counts, which also reduces skew from hot URLs.
A downstream stateful job reads the journal as a stream. Its watermark is then only needed to evict state
and never advances past a delivered row.

Once that job has committed a delivery, the process that wrote the delivery deletes it, so the journal of
a running stream stays small. Deliveries left by an earlier process are read but never deleted.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, timestamp_millis, when
from pyspark.sql.streaming import StreamingQuery

from logtally.functions.times import CALENDAR_START, DAY, floor_to, from_epoch
from logtally.operators.hits import hit_count, select_hits
from logtally.operators.ordering import with_running_max
from logtally.sources.files import exists, make_folder, commit_file, remove_own
from logtally.sources.scratch import materialize
from logtally.sources.snapshots import Table, TableSet, Update
from logtally.sources.tables import PARQUET_OPTIONS
from logtally.streaming.sink import BatchStep, start_updates

LATE_HITS = Table(
    "late_hits", "seq bigint, ts timestamp_ntz, url string, clock_ts timestamp_ntz"
)

# Spark watermarks cannot be earlier than 1970, and pandas timestamps cannot be later than 2262. To fit the whole
# calendar in that range, each log second maps to one millisecond of event time, counted from this epoch second.
EVENT_TIME_ORIGIN = CALENDAR_START - DAY

_JOURNAL_SCHEMA = (
    "delivery bigint, clock_s bigint, url string, start_s bigint, hits bigint"
)

# IDs of the deliveries that this process has written and not yet deleted, keyed by journal path.
_own_deliveries: defaultdict[str, set[int]] = defaultdict(set)


def to_event_time(epoch_s: str) -> Column:
    """Convert a column of epoch seconds to the scaled event time used by stateful operators."""
    return timestamp_millis(col(epoch_s) - EVENT_TIME_ORIGIN)


def to_event_interval(seconds: int) -> str:
    """Convert a duration in log seconds to an interval string on the :func:`to_event_time` scale."""
    return f"{seconds} milliseconds"


@dataclass(frozen=True)
class WatermarkGate:
    """Counts hits per URL and ``grain_s`` window. A window closes once the clock is ``grace_s`` past its end."""

    folder: str
    grain_s: int = 1
    grace_s: int = 0

    def start(self, log: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start routing a streaming log to the journal and :data:`LATE_HITS`. Batches must be in ``seq`` order."""
        make_folder(log.sparkSession, self._journal)
        return start_updates(
            log, self.folder, self._admit, every, appends_to=[LATE_HITS]
        )

    def deliveries(self, spark: SparkSession) -> DataFrame:
        """Read the journal as a stream of on-time ``hits`` per ``url`` and window starting at ``start_s``.

        Each log batch is written atomically as one numbered ``delivery``, with ``clock_s`` as of the end of
        that batch. The hits for one URL and window may be split across several deliveries.
        """
        reader = spark.readStream.schema(_JOURNAL_SCHEMA).options(
            recursiveFileLookup=True, maxFileAge="36500d"
        )
        return reader.parquet(self._journal).observe(
            self.folder, collect_set("delivery").alias("numbers")
        )

    def consumed_by(self, query: StreamingQuery) -> set[int]:
        """Return the IDs of the :meth:`deliveries` in a query's recently committed batches."""
        metrics = (
            progress.observedMetrics.get(self.folder)
            for progress in query.recentProgress
        )
        return {
            delivery_id
            for observed in filter(None, metrics)
            for delivery_id in observed["numbers"]
        }

    def release(self, spark: SparkSession, consumed_ids: Collection[int]) -> None:
        """Delete the consumed deliveries written by this process, except any that a batch replay would recreate."""
        owned_ids = _own_deliveries[self._journal]
        if candidate_ids := [
            delivery_id for delivery_id in consumed_ids if delivery_id in owned_ids
        ]:
            committed_version = TableSet(spark, self.folder).version
            for delivery_id in (
                delivery_id
                for delivery_id in candidate_ids
                if delivery_id <= committed_version
            ):
                remove_own(spark, f"{self._journal}/{delivery_id}")
                owned_ids.discard(delivery_id)

    def late_hits(self, spark: SparkSession) -> DataFrame:
        """Return the hits that arrived after their window closed, with the clock at arrival as ``clock_ts``."""
        return TableSet(spark, self.folder).read(LATE_HITS)

    @property
    def _journal(self) -> str:
        return f"{self.folder}/journal"

    def _admit(self, batch: DataFrame, update: Update) -> None:
        check_resume_settings(update, self.grain_s, self.grace_s)
        hits = select_hits(batch).select(
            "seq", "url", "epoch_s", floor_to("epoch_s", self.grain_s).alias("start_s")
        )
        hits_with_clock = with_running_max(
            hits, "seq", "epoch_s", "clock_s", update.state.get("clock_s")
        )
        # Late hits keep their seq and time, so they remain individual rows; on-time hits are aggregated into counts.
        is_late = col("clock_s") >= col("start_s") + self.grain_s + self.grace_s
        grouped = hits_with_clock.groupBy(
            "url",
            "start_s",
            *(when(is_late, col(c)).alias(c) for c in ("seq", "epoch_s")),
        )
        aggregated = materialize(
            grouped.agg(hit_count(), F.max("clock_s").alias("clock_s"))
        )
        clock_s, n_late = aggregated.agg(F.max("clock_s"), count("seq")).first()
        if n_late:
            timestamp_columns = {
                "ts": from_epoch("epoch_s"),
                "clock_ts": from_epoch("clock_s"),
            }
            update.append(
                LATE_HITS,
                LATE_HITS.rebalanced(
                    aggregated.where("seq IS NOT NULL").withColumns(timestamp_columns)
                ),
            )
        if clock_s is not None:
            update.state["clock_s"] = clock_s
            metadata_exprs = f"{update.version}L AS delivery", f"{clock_s}L AS clock_s"
            self._deliver(
                aggregated.where("seq IS NULL").selectExpr(
                    *metadata_exprs, "url", "start_s", "hits"
                ),
                update.version,
            )

    def _deliver(self, counts: DataFrame, delivery_id: int) -> None:
        """Write a delivery before the update commits. Idempotent: a replayed batch skips an existing delivery."""
        spark = counts.sparkSession
        path = f"{self._journal}/{delivery_id}"
        staging_path = f"{self.folder}/_{uuid.uuid4().hex}"
        if not exists(spark, path):
            try:
                counts.write.options(**PARQUET_OPTIONS).parquet(staging_path)
                commit_file(spark, staging_path, path)
                _own_deliveries[self._journal].add(delivery_id)
            finally:
                remove_own(spark, staging_path)


def check_resume_settings(update: Update, *settings: float) -> None:
    """Record a stream's settings on first use, and raise ``ValueError`` if it resumes with different ones.

    The stream may already have closed windows or evicted state under the original settings.
    """
    if update.state.setdefault("settings", list(settings)) != list(settings):
        raise ValueError(
            f"the stream in {update.folder} was started with the settings {update.state['settings']}"
        )


class GatedQuery:
    """Manages the gate queries and their downstream stateful query as a single streaming query.

    ``logs`` maps each gate to its input. ``build_stream`` builds a stream from the gates' deliveries and must be
    their only reader; that stream is passed to :func:`~logtally.streaming.sink.start_updates` with the other
    arguments. Without a trigger interval ``every``, the downstream query starts only after the gates have caught
    up, so that it also processes all available data.
    """

    def __init__(
        self,
        logs: Mapping[WatermarkGate, DataFrame],
        build_stream: Callable[[], DataFrame],
        folder: str,
        step: BatchStep,
        every: str | None,
        appends_to: Sequence[Table],
    ) -> None:
        self.queries: list[StreamingQuery] = []
        self._logs = logs

        def release_and_process_batch(batch: DataFrame, update: Update) -> None:
            self._release()  # Safe to delete here: no file listing of the journals is in progress
            step(batch, update)

        try:
            for gate, log in logs.items():
                self.queries.append(gate.start(log, every))
            if every is None:
                self.awaitTermination()
            self.queries.append(
                start_updates(
                    build_stream(), folder, release_and_process_batch, every, appends_to
                )
            )
        except BaseException:
            self.stop()
            raise

    def awaitTermination(self) -> None:
        """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                pass
        finally:
            self.stop()

    def processAllAvailable(self) -> None:
        """Block until all available data has been processed by every query."""
        for query in self.queries:
            query.processAllAvailable()

    def stop(self) -> None:
        """Stop all queries; they can be resumed from their checkpoints."""
        for query in self.queries:
            query.stop()
        self._release()

    def _release(self) -> None:
        if len(self.queries) > len(self._logs):
            for gate, log in self._logs.items():
                gate.release(log.sparkSession, gate.consumed_by(self.queries[-1]))
