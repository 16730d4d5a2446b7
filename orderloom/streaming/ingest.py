"""Streaming jobs that process the tracking store's ingest requests in arrival order."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from orderloom.jobs.ingest import run_ingest
from orderloom.operators.history import ARRIVAL_ORDER
from orderloom.operators.ingest import extract_accepted_events, validate_requests
from orderloom.sources.history_table import HistoryTable
from orderloom.sources.inputs import Inputs
from orderloom.sources.schemas import EVENT_DETAILS, LONG, STRING, TIMESTAMP, record
from orderloom.sources.tables import Table
from orderloom.streaming.runner import Stream, TableStream, commit_micro_batch
from orderloom.streaming.state import (
    deduplicate_micro_batch,
    apply_watermark,
    with_running_totals,
)

_EVENT_KEY_SCHEMA = record(
    marketplace_order_id=STRING,
    company_id=STRING,
    event_status=STRING,
    event_timestamp=TIMESTAMP,
)
_DEDUPED_EVENT_SCHEMA = record(
    record(_EVENT_KEY_SCHEMA, marketplace=STRING),
    EVENT_DETAILS,
    request_id=LONG,
    received_at=TIMESTAMP,
)


class IngestStream(Stream):
    """Runs the ingest job on each micro-batch of requests. Late events are never dropped."""

    def __init__(self, inputs: Inputs, folder: str, history: HistoryTable):
        super().__init__(inputs, folder)
        self._history = history

    def read(self) -> DataFrame:
        """Return the rows of the history table."""
        return self._history.read()

    def _changes(self) -> DataFrame:
        return self._inputs.stream("ingest_requests")

    def _apply(self, batch_df: DataFrame, label: str) -> None:
        registry = self._inputs.read("order_registry")
        run_ingest(batch_df, registry, self._history, self._folder, label)


class DedupeStream(TableStream):
    """Appends the first occurrence of each event to a table, dropping duplicates however late.

    ``max_lateness`` sets a watermark that bounds the state: events that lag the latest event by
    more than this are ignored.
    """

    def __init__(
        self, inputs: Inputs, folder: str, max_lateness: timedelta | None = None
    ):
        super().__init__(
            inputs,
            folder,
            Table(inputs.spark, f"{folder}/events", _DEDUPED_EVENT_SCHEMA),
        )
        self._max_lateness = max_lateness

    def _changes(self) -> DataFrame:
        events = extract_accepted_events(
            validate_requests(self._inputs.stream("ingest_requests"))
        )
        events = apply_watermark(events, "event_timestamp", self._max_lateness)
        return with_running_totals(events, _EVENT_KEY_SCHEMA.names)

    def _apply(self, batch_df: DataFrame, label: str) -> None:
        value_cols = [*ARRIVAL_ORDER, "marketplace", *EVENT_DETAILS.names]
        events = deduplicate_micro_batch(batch_df, _EVENT_KEY_SCHEMA.names, value_cols)
        commit_micro_batch(
            self.table, events.select(_DEDUPED_EVENT_SCHEMA.names), label
        )
