"""Tracking job, run every 15 minutes: build and deliver canonical events from recent snapshots."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from orderloom import rules
from orderloom.functions.statuses import BUILT_IN_STATUSES, StatusMapping
from orderloom.functions.times import timestamp_literal
from orderloom.jobs.ingest import upsert_events_with_outcomes
from orderloom.jobs.runs import OutboxDispatcher, RunTables, build_run_label
from orderloom.operators.batching import (
    TENANT_AND_MARKETPLACE,
    batch_events,
    validate_batch_size,
)
from orderloom.operators.canonical_events import (
    canonical_events,
    validate_events,
    rejected_events,
)
from orderloom.operators.delivery import add_batch_send_counts, summarize_sends
from orderloom.operators.delivery_log import find_missed_snapshots
from orderloom.operators.marketplaces import select_marketplaces
from orderloom.operators.tracking_events import get_current_events
from orderloom.operators.versions import processed_between
from orderloom.session import checkpointed
from orderloom.sources.feed_log import FeedLog, FeedRun
from orderloom.sources.history_table import HistoryTable
from orderloom.sources.inputs import Inputs
from orderloom.sources.outboxes import get_event_outbox
from orderloom.sources.receivers import Sender


@dataclass(frozen=True)
class TrackingFeedResult:
    """Outputs of a tracking feed run, read back from their tables."""

    rejected_events: DataFrame
    outbox: DataFrame
    outcomes: DataFrame
    summary: DataFrame


@dataclass(frozen=True)
class SyncResult:
    """Outputs of a history sync run, read back from their tables."""

    rejected_events: DataFrame
    event_outcomes: DataFrame
    summary: DataFrame


def run_tracking_feed(
    inputs: Inputs,
    folder: str,
    *,
    as_of: datetime,
    lookback: timedelta = rules.TRACKING_LOOKBACK,
    marketplaces: Sequence[str] | None = None,
    batch_size: int = rules.MAX_BATCH_EVENTS,
    by_tenant: bool = False,
    statuses: StatusMapping = BUILT_IN_STATUSES,
    with_aliases: bool = False,
    ladders: Mapping[str, rules.StatusPriority] | None = None,
    sender: Sender = Sender(),
    log: FeedLog | None = None,
    run_id: str | None = None,
) -> TrackingFeedResult:
    """Deliver batched events for orders that changed in the ``lookback`` window before ``as_of``.

    Each step appends one commit to a table in ``folder``. Rerunning with the same parameters
    resumes at the first incomplete step, so nothing is written or sent twice; a new ``run_id``
    forces a fresh run. Failed batches and an empty lookback window are not errors.

    ``by_tenant`` batches each tenant and marketplace separately. ``with_aliases`` gives the
    ``status_aliases`` table precedence over ``statuses``. The run and its delivery attempts are
    recorded in ``log``.
    """
    validate_batch_size(batch_size)
    extractor = _EventExtractor(inputs, marketplaces, statuses, with_aliases, ladders)
    label = run_id or extractor.label(as_of, lookback, batch_size, by_tenant)
    return _run_tracking_delivery(
        extractor,
        lambda: extractor.checked_events(
            inputs.read("orders_enriched"), since=as_of - lookback
        ),
        RunTables(inputs.spark, folder, label),
        FeedRun("tracking", as_of, lookback),
        batch_size=batch_size,
        by_tenant=by_tenant,
        sender=sender,
        log=log,
    )


def recover_missed_events(
    inputs: Inputs,
    folder: str,
    *,
    as_of: datetime,
    lookback: timedelta = rules.TRACKING_LOOKBACK,
    since: datetime | None = None,
    batch_size: int = rules.MAX_BATCH_EVENTS,
    statuses: StatusMapping = BUILT_IN_STATUSES,
    with_aliases: bool = False,
    ladders: Mapping[str, rules.StatusPriority] | None = None,
    sender: Sender = Sender(),
    log: FeedLog | None = None,
    run_id: str | None = None,
) -> TrackingFeedResult:
    """Deliver events for snapshots that no run processed, batched by tenant and marketplace.

    A snapshot is missed if it arrived during an outage or was superseded before the next poll. Past
    runs are read from ``log`` if provided, otherwise from the ``feed_runs`` table. Snapshots within
    ``lookback`` are left to the scheduled run, and those before ``since`` are assumed to be covered
    by an earlier recovery. Otherwise behaves like :func:`run_tracking_feed`.
    """
    validate_batch_size(batch_size)
    extractor = _EventExtractor(inputs, None, statuses, with_aliases, ladders)

    def fetch_missed_events() -> DataFrame:
        snapshots = inputs.read("orders_enriched")
        missed_snapshots = find_missed_snapshots(
            snapshots if since is None else processed_between(snapshots, since),
            log.runs.read() if log else inputs.read("feed_runs"),
        ).filter(col("processed_at") < timestamp_literal(as_of - lookback))
        return extractor.checked_events(missed_snapshots, per=["processed_at"])

    label = run_id or extractor.label(as_of, "recovery", lookback, since, batch_size)
    return _run_tracking_delivery(
        extractor,
        fetch_missed_events,
        RunTables(inputs.spark, folder, label),
        FeedRun("tracking", as_of),
        batch_size=batch_size,
        by_tenant=True,
        sender=sender,
        log=log,
    )


def sync_to_history(
    inputs: Inputs,
    history: HistoryTable,
    folder: str,
    *,
    as_of: datetime,
    lookback: timedelta = rules.TRACKING_LOOKBACK,
    marketplaces: Sequence[str] | None = None,
    statuses: StatusMapping = BUILT_IN_STATUSES,
    with_aliases: bool = False,
    ladders: Mapping[str, rules.StatusPriority] | None = None,
    run_id: str | None = None,
) -> SyncResult:
    """Upsert the events of one tracking run directly into ``history``, bypassing the receiver.

    ``received_at`` is set to ``as_of``. Reruns behave as in :func:`run_tracking_feed`.
    """
    extractor = _EventExtractor(inputs, marketplaces, statuses, with_aliases, ladders)
    label = run_id or extractor.label(as_of, lookback)
    validated_events = extractor.checked_events(
        inputs.read("orders_enriched"), since=as_of - lookback
    )
    # A run has one event per order, so the arrival order columns can be constants.
    events = extractor.canonical(validated_events).withColumns(
        {
            "received_at": timestamp_literal(as_of),
            "request_id": lit(0).cast("bigint"),
            "position": lit(0),
        }
    )
    with RunTables(inputs.spark, folder, label) as tables:
        rejected_future = tables.write_meanwhile(
            "rejected_events", rejected_events(validated_events)
        )
        outcomes = upsert_events_with_outcomes(
            events, inputs.read("order_registry"), history, tables
        )
        all_outcomes = outcomes.select("outcome").union(
            rejected_future.result().select(lit(None))
        )
        summary = all_outcomes.selectExpr(
            "count(*) AS fetched",
            "count(outcome) AS valid",
            "count_if(outcome = 'created') AS created",
            "count_if(outcome = 'updated') AS updated",
            "count_if(outcome = 'skipped') AS skipped",
            "count_if(outcome = 'error') AS errors",
        )
        return SyncResult(
            rejected_future.result(), outcomes, tables.write("sync_summary", summary)
        )


class _EventExtractor:
    """Converts snapshots to canonical events using a job's marketplace and status settings."""

    def __init__(
        self,
        inputs: Inputs,
        marketplaces: Sequence[str] | None,
        statuses: StatusMapping,
        with_aliases: bool,
        ladders: Mapping[str, rules.StatusPriority] | None,
    ):
        statuses.check()
        self.marketplaces = select_marketplaces(
            marketplaces, rules.TRACKING_MARKETPLACES
        )
        self._inputs = inputs
        self._statuses = statuses
        self._aliases = inputs.read("status_aliases") if with_aliases else None
        self._ladders = ladders

    def label(self, as_of: datetime, *extra_parameters: object) -> str:
        aliases = self._aliases
        aliases_hash = (
            None
            if aliases is None
            else aliases.selectExpr("bit_xor(xxhash64(*))").first()[0]
        )
        return build_run_label(
            as_of,
            self.marketplaces,
            self._statuses,
            aliases_hash,
            self._ladders,
            *extra_parameters,
        )

    def checked_events(self, snapshots: DataFrame, **options) -> DataFrame:
        raw_events = get_current_events(
            snapshots, marketplaces=self.marketplaces, ladders=self._ladders, **options
        )
        return checkpointed(validate_events(raw_events, self._inputs.read("tenants")))

    def canonical(self, validated_events: DataFrame) -> DataFrame:
        events = canonical_events(validated_events, self._statuses, self._aliases)
        return events if self._aliases is None else checkpointed(events)


def _run_tracking_delivery(
    extractor: _EventExtractor,
    fetch_events: Callable[[], DataFrame],
    tables: RunTables,
    run: FeedRun,
    *,
    batch_size: int,
    by_tenant: bool,
    sender: Sender,
    log: FeedLog | None,
) -> TrackingFeedResult:
    dispatcher = OutboxDispatcher(tables, run, sender, log)
    with dispatcher.fetching():
        validated_events = fetch_events()
    with tables:
        rejected_future = tables.write_meanwhile(
            "rejected_events", rejected_events(validated_events)
        )
        batches = batch_events(
            extractor.canonical(validated_events),
            batch_size,
            group_by=TENANT_AND_MARKETPLACE if by_tenant else (),
            marketplace_order=extractor.marketplaces,
        ).drop("order_ids")
        outbox = get_event_outbox(validated_events.sparkSession, tables.folder).append(
            batches, tables.label
        )
        outcomes = dispatcher.deliver(outbox)
    summary = summarize_sends(add_batch_send_counts(outcomes), [], ["batch_no"]).select(
        (col("total_events") + rejected_future.result().count()).alias("fetched"),
        col("total_events").alias("valid"),
        *("batches", "successful", "skipped", "failed", "errors"),
    )
    summary = tables.write("summary", summary, dispatcher.label)
    return TrackingFeedResult(rejected_future.result(), outbox, outcomes, summary)
