"""Streaming tracking feed that emits an order's event whenever a newer snapshot arrives."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from orderloom import rules
from orderloom.functions.statuses import BUILT_IN_STATUSES, StatusMapping
from orderloom.operators.batching import (
    TENANT_AND_MARKETPLACE,
    batch_events,
    validate_batch_size,
)
from orderloom.operators.canonical_events import (
    canonical_events,
    validate_events,
    rejected_events,
    with_iso_time,
)
from orderloom.operators.tracking_events import build_event_candidates
from orderloom.operators.versions import SNAPSHOT_PRECEDENCE
from orderloom.sources.feed_log import FeedLog
from orderloom.sources.inputs import Inputs
from orderloom.sources.outboxes import get_event_outbox
from orderloom.sources.receivers import Sender
from orderloom.sources.schemas import BOOLEAN, RAW_EVENT, STRING, record
from orderloom.sources.tables import KeyedTable, Table
from orderloom.streaming.runner import FeedStream
from orderloom.streaming.snapshots import get_latest_snapshot_table
from orderloom.streaming.state import LatestVersionTracker

_ORDER_KEY = ["marketplace_order_id"]
_VALIDATED_EVENT_SCHEMA = record(
    RAW_EVENT, has_event=BOOLEAN, company_uuid=STRING, reason=STRING
)


class TrackingFeedStream(FeedStream):
    """Consumes the snapshot log, tolerating out-of-order rows, and appends events to the outbox.

    Stale snapshots and duplicate rows emit nothing. Outbox batches are numbered within each
    micro-batch. Accepts the same options as the scheduled job.
    """

    def __init__(
        self,
        inputs: Inputs,
        folder: str,
        *,
        batch_size: int = rules.MAX_BATCH_EVENTS,
        by_tenant: bool = False,
        statuses: StatusMapping = BUILT_IN_STATUSES,
        with_aliases: bool = False,
        ladders: Mapping[str, rules.StatusPriority] | None = None,
        sender: Sender | None = None,
        log: FeedLog | None = None,
    ):
        statuses.check()
        validate_batch_size(batch_size)
        super().__init__(inputs, folder, "tracking", sender, log)
        spark = inputs.spark
        self.outbox = get_event_outbox(spark, folder)
        self.rejected_events = Table(spark, f"{folder}/rejected_events")
        self._snapshots = get_latest_snapshot_table(spark, f"{folder}/snapshots")
        self._versions = LatestVersionTracker(self._snapshots, SNAPSHOT_PRECEDENCE)
        self._orders = KeyedTable(
            spark, f"{folder}/orders", _VALIDATED_EVENT_SCHEMA, _ORDER_KEY
        )
        self._batch_size = batch_size
        self._batch_groups = TENANT_AND_MARKETPLACE if by_tenant else ()
        self._statuses = statuses
        self._with_aliases = with_aliases
        self._ladders = ladders

    def read(self) -> DataFrame:
        """Return the canonical event of every order whose latest snapshot has one."""
        return with_iso_time(self._canonical(self._orders.read().filter("has_event")))

    def _changes(self) -> DataFrame:
        return self._versions.follow(self._inputs.stream("orders_enriched"))

    def _fill_outbox(self, micro_batch_df: DataFrame, label: str) -> DataFrame:
        updates_df = self._versions.newer(self._versions.reduce(micro_batch_df), label)
        raw_events_df = build_event_candidates(
            self._snapshots.append(updates_df, label), ladders=self._ladders
        )
        candidates_df = validate_events(raw_events_df, self._inputs.read("tenants"))
        validated_df = self._orders.append(candidates_df, label).filter("has_event")
        self.rejected_events.append(rejected_events(validated_df), label)
        events_df = self._canonical(validated_df)
        batches_df = batch_events(
            events_df, self._batch_size, group_by=self._batch_groups
        )
        return self.outbox.append(batches_df.drop("order_ids"), label)

    def _canonical(self, validated_df: DataFrame) -> DataFrame:
        aliases_df = self._inputs.read("status_aliases") if self._with_aliases else None
        return canonical_events(validated_df, self._statuses, aliases_df)
