"""Tracking store plans: request ingestion, history upserts and history audits."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from orderloom import rules
from orderloom.jobs.ingest import run_ingest
from orderloom.jobs.tenant_export import TenantExport
from orderloom.jobs.tracking_feed import sync_to_history
from orderloom.operators import history, ingest
from orderloom.operators.canonical_events import with_iso_time
from orderloom.operators.registry import id_bridge, resolve_events
from orderloom.plans.defaults import AS_OF
from orderloom.plans.results import run_stream_to_completion, stored
from orderloom.plans.tracking import load_current_canonical_events
from orderloom.session import checkpointed, new_work_dir
from orderloom.sources.history_table import HistoryTable
from orderloom.sources.inputs import Inputs
from orderloom.sources.schemas import EVENT_DETAILS, HISTORY_ROW
from orderloom.streaming.ingest import DedupeStream, IngestStream


def ingest_request_validation(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return each request's validation result and rejection reason, if any.

    Rejected requests are also written to the table in ``folder``.
    """
    requests = Inputs(spark, data_dir).read_spread("ingest_requests")
    validated_requests = checkpointed(ingest.validate_requests(requests).drop("events"))
    stored(ingest.rejected_requests(validated_requests), "rejected-requests", folder)
    return validated_requests.select("request_id", "event_count", "valid", "reason")


def ingest_event_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted event's dry-run upsert outcome: created, updated, skipped or error."""
    inputs = Inputs(spark, data_dir)
    return _compute_event_outcomes(
        inputs, ingest.validate_requests(inputs.read_spread("ingest_requests"))
    ).select(
        *(
            "request_id",
            "position",
            "marketplace",
            "marketplace_order_id",
            "company_id",
        ),
        *("order_id", "event_status", "event_timestamp", "outcome"),
    )


def ingest_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the response to each request: status, outcome counts and skipped or failed orders."""
    inputs = Inputs(spark, data_dir)
    validated_requests = checkpointed(
        ingest.validate_requests(inputs.read_spread("ingest_requests")).drop("body")
    )
    replies = ingest.replies(
        validated_requests, _compute_event_outcomes(inputs, validated_requests)
    )
    return replies.drop("created_ids", "updated_ids", "reason")


def unmatched_event_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unregistered orders whose events are skipped, flagging those in the snapshot log."""
    inputs = Inputs(spark, data_dir)
    return ingest.find_unmatched_orders(
        _load_accepted_events(inputs),
        inputs.read("order_registry"),
        inputs.read("orders_enriched"),
    )


def tenant_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the security report of events that reference another tenant's order."""
    inputs = Inputs(spark, data_dir)
    return ingest.tenant_mismatches(
        _load_accepted_events(inputs), inputs.read("order_registry")
    )


def tracking_ingest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all pending requests into a copy of the history and return the result."""
    inputs = Inputs(spark, data_dir)
    table = _copy_history_table(inputs)
    requests = inputs.read_spread("ingest_requests")
    registry = inputs.read("order_registry")
    run_ingest(requests, registry, table, new_work_dir(spark, "ingest"))
    return _with_stored_ids(table, inputs)


def tracking_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the requests into a copy of the history and return the result."""
    inputs = Inputs(spark, data_dir)
    table = _copy_history_table(inputs)
    run_stream_to_completion(IngestStream, spark, data_dir, history=table)
    return _with_stored_ids(table, inputs)


def tracking_sync_to_history(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    lookback: timedelta = rules.TRACKING_LOOKBACK,
) -> DataFrame:
    """Run one sync from the snapshot log into a copy of the history and return the result."""
    inputs = Inputs(spark, data_dir)
    table = _copy_history_table(inputs)
    sync_to_history(
        inputs, table, new_work_dir(spark, "sync"), as_of=as_of, lookback=lookback
    )
    return _with_stored_ids(table, inputs)


def dedupe_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the requests and deduplicate events resent by overlapping runs or retries."""
    return run_stream_to_completion(DedupeStream, spark, data_dir).read()


def order_id_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bridge table that maps each order's marketplace, order feed and registry IDs."""
    inputs = Inputs(spark, data_dir)
    table_names = ("orders_enriched", "walm_raw_orders", "tenants", "order_registry")
    return stored(id_bridge(*map(inputs.read, table_names)), "id-bridge")


def tenant_history_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the history to one directory per tenant and return the manifest."""
    inputs = Inputs(spark, data_dir)
    export = TenantExport(spark, new_work_dir(spark, "tenant-export"))
    export.write(inputs.read("shipment_tracking"))
    return export.manifest(inputs.read("tenants"))


def history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the history into a table with one row per natural key."""
    history_df = Inputs(spark, data_dir).read("shipment_tracking")
    return stored(history.compact_history(history_df), "compacted-history")


def history_isolation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored events that violate tenant isolation or reference an unknown order or tenant."""
    table_names = ("shipment_tracking", "order_registry", "tenants")
    return history.find_isolation_violations(
        *map(Inputs(spark, data_dir).read, table_names)
    )


def history_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the history against each order's current event in the snapshot log."""
    inputs = Inputs(spark, data_dir)
    return history.reconcile_history(
        load_current_canonical_events(spark, data_dir),
        inputs.read("order_registry"),
        inputs.read("shipment_tracking"),
    ).drop("company_id")


def history_repair_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical events to resend for registered orders with missing or stale history."""
    inputs = Inputs(spark, data_dir)
    repair_events = history.find_repair_events(
        load_current_canonical_events(spark, data_dir),
        inputs.read("order_registry"),
        inputs.read("shipment_tracking"),
    )
    return with_iso_time(repair_events)


def _load_accepted_events(inputs: Inputs) -> DataFrame:
    return ingest.extract_accepted_events(
        ingest.validate_requests(inputs.read_spread("ingest_requests"))
    )


def _compute_event_outcomes(inputs: Inputs, validated_requests: DataFrame) -> DataFrame:
    events = ingest.extract_accepted_events(validated_requests).drop(
        *EVENT_DETAILS.names
    )
    registry = inputs.read("order_registry")
    resolved_events = checkpointed(resolve_events(events, registry))
    return history.event_outcomes(
        resolved_events, registry, inputs.read("shipment_tracking")
    )


def _copy_history_table(inputs: Inputs) -> HistoryTable:
    table = HistoryTable(inputs.spark, new_work_dir(inputs.spark, "history"))
    table.replace(inputs.read("shipment_tracking"))
    return table


def _with_stored_ids(table: HistoryTable, inputs: Inputs) -> DataFrame:
    """Return the history with ``id`` replaced by ``stored_id``, which is null for inserted rows."""
    existing_ids = inputs.read("shipment_tracking").selectExpr("id", "id AS stored_id")
    return (
        table.read()
        .join(existing_ids, "id", "left")
        .select("stored_id", *HISTORY_ROW.names[1:])
    )
