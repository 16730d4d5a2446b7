"""Ingest job: validate event requests, resolve their orders and upsert into the history table."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame

from orderloom.jobs.runs import RunTables
from orderloom.operators import ingest
from orderloom.operators.history import (
    NATURAL_KEY,
    compute_changed_rows,
    event_outcomes,
)
from orderloom.operators.joins import semi_join, build_prefilter
from orderloom.operators.registry import resolve_events
from orderloom.session import checkpointed
from orderloom.sources.history_table import HistoryTable


@dataclass(frozen=True)
class IngestResult:
    """Outputs of an ingest run other than the history, read back from their tables."""

    rejected_requests: DataFrame
    event_outcomes: DataFrame
    replies: DataFrame


def run_ingest(
    requests: DataFrame,
    registry: DataFrame,
    history: HistoryTable,
    folder: str,
    run_id: str | None = None,
) -> IngestResult:
    """Apply ``requests`` to ``history``, and write rejects, outcomes and replies to ``folder``.

    The history is updated in one atomic commit, so an interrupted run leaves it unchanged.
    Reapplying the same requests is idempotent; with the same ``run_id``, the replies are also
    identical.
    """
    validated_requests = checkpointed(ingest.validate_requests(requests))
    with RunTables(registry.sparkSession, folder, run_id or uuid.uuid4().hex) as tables:
        rejected_future = tables.write_meanwhile(
            "rejected_requests", ingest.rejected_requests(validated_requests)
        )
        outcomes = upsert_events_with_outcomes(
            ingest.extract_accepted_events(validated_requests),
            registry,
            history,
            tables,
        )
        replies = tables.write("replies", ingest.replies(validated_requests, outcomes))
    return IngestResult(rejected_future.result(), outcomes, replies)


def upsert_events_with_outcomes(
    events: DataFrame, registry: DataFrame, history: HistoryTable, tables: RunTables
) -> DataFrame:
    """Upsert ``events`` and return the outcome of each, including skips and tenant mismatches.

    Outcomes are committed before the upsert, so a resumed run can still identify the new events
    even if they are already in the history. ``events`` is evaluated more than once.
    """
    order_ids = events.selectExpr("marketplace_order_id AS order_id")
    registry = registry.transform(build_prefilter(order_ids, ["order_id"]))
    resolved_events = checkpointed(resolve_events(events, registry))
    matched_keys = resolved_events.filter("order_id IS NOT NULL").select(NATURAL_KEY)
    existing_rows = checkpointed(
        semi_join(history.read_for(matched_keys), matched_keys.distinct(), NATURAL_KEY)
    )
    outcomes = tables.write(
        "event_outcomes", event_outcomes(resolved_events, registry, existing_rows)
    )
    history.upsert(compute_changed_rows(outcomes, existing_rows), tables.label)
    return outcomes
