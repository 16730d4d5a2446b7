"""Register orders that exist only in the snapshot log, and replay their skipped events."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame

from orderloom.jobs.ingest import upsert_events_with_outcomes
from orderloom.jobs.runs import RunTables
from orderloom.operators.history import ARRIVAL_ORDER
from orderloom.operators.ingest import tenant_mismatches
from orderloom.operators.joins import anti_join
from orderloom.operators.registry import build_missing_entries
from orderloom.sources.history_table import HistoryTable
from orderloom.sources.inputs import Inputs
from orderloom.sources.tables import Table

_EVENT_KEY = [*ARRIVAL_ORDER, "marketplace_order_id"]
_OUTCOME_COLUMNS = ["order_id", "outcome", "event_id"]


@dataclass(frozen=True)
class ReplayResult:
    """Outputs of a replay other than the history, read back from their tables."""

    new_orders: DataFrame
    event_outcomes: DataFrame
    still_skipped: DataFrame
    tenant_mismatches: DataFrame


def replay_skipped_events(
    inputs: Inputs,
    registry: Table,
    history: HistoryTable,
    ingest_folder: str,
    folder: str,
    run_id: str | None = None,
) -> ReplayResult:
    """Add missing orders to ``registry``, then upsert events skipped by runs in ``ingest_folder``.

    An empty ``registry`` is first seeded from ``order_registry``. Events keep their original
    arrival order and time. Events already processed by a replay in ``folder`` are never reapplied,
    and those skipped again are retried by the next replay. Reusing a ``run_id`` resumes an
    interrupted replay.
    """
    spark = inputs.spark
    label = run_id or uuid.uuid4().hex
    if not registry.live_commits():
        registry.replace(inputs.read("order_registry"))
    snapshots = inputs.read("orders_enriched")
    tenants = inputs.read("tenants")
    new_orders = registry.append(
        build_missing_entries(snapshots, tenants, registry.read()), label
    )

    skipped_events = (
        Table(spark, f"{ingest_folder}/event_outcomes")
        .read()
        .filter("outcome = 'skipped'")
    )
    outcomes_table = Table(spark, f"{folder}/event_outcomes", skipped_events.schema)
    # Only use outcomes from replays that completed the history upsert.
    completed_labels = {
        commit.label for commit in Table(spark, f"{folder}/tenant_mismatches").commits()
    }
    previous_outcomes = outcomes_table.read_commits(
        outcomes_table.commits(lambda commit: commit.label in completed_labels)
    )
    pending_events = anti_join(
        skipped_events, previous_outcomes.filter("outcome != 'skipped'"), _EVENT_KEY
    )
    with RunTables(spark, folder, label) as tables:
        events = tables.write(
            "replayed_events", pending_events.drop(*_OUTCOME_COLUMNS).distinct()
        )
        outcomes = upsert_events_with_outcomes(events, registry.read(), history, tables)
        mismatches = tables.write(
            "tenant_mismatches", tenant_mismatches(events, registry.read())
        )
    unresolved_events = outcomes.filter("outcome = 'skipped'").drop(*_OUTCOME_COLUMNS)
    still_skipped = Table(spark, f"{folder}/still_skipped").replace(
        unresolved_events, label
    )
    return ReplayResult(new_orders, outcomes, still_skipped, mismatches)
