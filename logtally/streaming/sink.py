"""The exactly-once sink shared by all streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from logtally.sources.snapshots import Table, Update, updating

BatchStep = Callable[[DataFrame, Update], None]

# Number of micro-batches between compactions of the small files they append.
BATCHES_PER_CONSOLIDATION = 100


def start_updates(
    stream: DataFrame,
    folder: str,
    step: BatchStep,
    every: str | None = None,
    appends_to: Sequence[Table] = (),
    output_mode: str = "append",
) -> StreamingQuery:
    """Apply ``step`` to each micro-batch of a stream as one atomic update of the tables in ``folder``.

    The batch ID is committed with the output, so a batch that Spark replays after a restart is
    detected and has no effect. ``every`` is the trigger interval, such as ``"1 minute"``; if omitted,
    the query processes all available data and stops. The tables in ``appends_to`` are compacted
    periodically to avoid accumulating one small file per batch.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with updating(batch.sparkSession, folder) as update:
            last_batch_id = update.state.get("batch_id", -1)
            if batch_id < last_batch_id:
                raise RuntimeError(
                    f"the tables in {folder} are ahead of the stream's checkpoint"
                )
            if batch_id == last_batch_id:
                # Stateful operators commit their state only if the batch is evaluated.
                batch.write.format("noop").mode("append").save()
            else:
                step(batch, update)
                update.state["batch_id"] = batch_id

        compacted_version = update.state.get("consolidated_in", 0)
        if (
            appends_to
            and update.version - compacted_version >= BATCHES_PER_CONSOLIDATION
        ):
            with updating(batch.sparkSession, folder) as update:
                for table in appends_to:
                    update.consolidate(table, after_version=compacted_version)
                update.state["consolidated_in"] = update.version

    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{folder}/checkpoint"
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(write_batch).start()
