"""Batch jobs for the statistics service: answer a table of requests from a log and write the results."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from logtally.functions.responses import TEXT, Format
from logtally.operators.answers import rejected_requests, validate_requests
from logtally.operators.layout import CHUNK_ROWS
from logtally.sources.scratch import scratch_scope
from logtally.sources.snapshots import Table, updating
from logtally.sources.tables import write_table
from logtally.store.build import ingest
from logtally.store.queries import respond
from logtally.store.tables import open_store

RESPONSES = Table(
    "responses",
    "request_id bigint, status string, body string",
    looked_up_by="request_id",
)


def write_answers(
    log: DataFrame,
    requests: DataFrame,
    output_folder: str,
    answer_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Validate requests, write invalid ones to ``rejected``, and write result rows for valid ones to ``answers``.

    ``answer_fn`` is ``answer_counts`` or ``answer_popular`` from :mod:`logtally.operators.answers`.
    Returns the written answers.
    """
    with scratch_scope():
        validated = validate_requests(requests)
        write_table(rejected_requests(validated), f"{output_folder}/rejected")
        return write_table(answer_fn(log, validated), f"{output_folder}/answers")


def ingest_and_answer(
    log_folder: str,
    requests: DataFrame,
    output_folder: str,
    response_format: Format = TEXT,
    chunk_rows: int = CHUNK_ROWS,
    calendar_years: bool = False,
) -> DataFrame:
    """Build a ``store`` under ``output_folder`` from the log files, then write the ``answers`` to all requests.

    Malformed lines are quarantined and invalid requests get an error status; neither fails the job.
    Rerunning rebuilds the store and overwrites the responses. Returns the written responses.
    """
    spark = requests.sparkSession
    store_folder = f"{output_folder}/store"
    ingest(spark, log_folder, store_folder, chunk_rows)
    with updating(spark, f"{output_folder}/answers", reclaim=True) as update:
        validated = validate_requests(requests, calendar_years)
        update.replace(
            RESPONSES,
            respond(open_store(spark, store_folder), validated, response_format),
        )
    return update.read(RESPONSES)
