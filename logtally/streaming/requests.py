"""Streaming job that responds to incoming requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when
from pyspark.sql.streaming import StreamingQuery

from logtally.functions.responses import TEXT, Format, unanswered_body
from logtally.operators.answers import validate_requests
from logtally.operators.joins import filter_new_rows
from logtally.operators.precomputed import PrecomputedLog, precompute_answers
from logtally.operators.rendering import TOO_LARGE
from logtally.service import RESPONSES
from logtally.sources.scratch import materialize
from logtally.sources.snapshots import Update
from logtally.streaming.sink import start_updates


def start_responding(
    requests: DataFrame,
    log: DataFrame | PrecomputedLog,
    folder: str,
    every: str | None = None,
    form: Format = TEXT,
) -> StreamingQuery:
    """Append one response per request to the ``responses`` table, computed from a complete ``log``.

    Redelivered requests are deduplicated, however late they arrive. An invalid request gets an error
    status and does not fail the stream. Standard periods are served from a precomputed table, built at
    startup unless ``log`` already includes it, so a batch scans the log only for other periods.
    When checking earlier responses, a batch reads only the row groups that overlap its request ID range.
    """
    precomputed = (
        log
        if isinstance(log, PrecomputedLog)
        else PrecomputedLog(log, materialize(precompute_answers(log)))
    )

    def process_batch(batch: DataFrame, update: Update) -> None:
        unique_requests = materialize(
            batch.select("request_id", "request_path").distinct()
        )
        in_id_range = col("request_id").between(
            *unique_requests.agg(F.min("request_id"), F.max("request_id")).first()
        )
        validated = validate_requests(
            filter_new_rows(
                unique_requests,
                update.read(RESPONSES).filter(in_id_range),
                ["request_id"],
            )
        )
        status = when(isnull("body"), TOO_LARGE).otherwise("ok")
        answered = precomputed.respond(validated, form).select(
            "request_id", status, "body"
        )
        rejected = validated.filter("status != 'ok'").select(
            "request_id", "status", unanswered_body().alias("body")
        )
        update.append(RESPONSES, rejected.union(answered))

    return start_updates(requests, folder, process_batch, every, appends_to=[RESPONSES])
