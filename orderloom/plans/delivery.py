"""Delivery queries and feed health metrics derived from the run and attempt logs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators import delivery, delivery_log
from orderloom.operators.order_documents import to_payloads
from orderloom.plans.orders import order_documents
from orderloom.plans.results import run_stream_to_completion, stored
from orderloom.plans.tracking import event_batches
from orderloom.sources import drills
from orderloom.sources.inputs import Inputs
from orderloom.sources.receivers import Sender
from orderloom.streaming.counts import ErrorAlertStream
from orderloom.streaming.sync_latency import SyncLatencyStream


def deliver_orders(
    spark: SparkSession, data_dir: str, sender: Sender | None = None
) -> DataFrame:
    """Send every current order document, with retries, and return the outcome table.

    If ``sender`` is omitted, this is a dry run against an unreliable mock receiver.
    """
    sender = sender or drills.build_dry_run_sender(drills.unreliable_order_receiver)
    outcomes = delivery.deliver_orders(
        to_payloads(order_documents(spark, data_dir)), sender
    )
    return stored(outcomes, "order-outcomes").select(
        "order_id", "market_place", "attempts", "waited_seconds", "ok", "message"
    )


def deliver_event_batches(
    spark: SparkSession, data_dir: str, sender: Sender | None = None
) -> DataFrame:
    """Send every batch of current events, with retries, and return the outcome table.

    If ``sender`` is omitted, this is a dry run against an unreliable mock receiver.
    """
    sender = sender or drills.build_dry_run_sender(drills.unreliable_batch_receiver)
    outcomes = delivery.deliver_batches(event_batches(spark, data_dir), sender)
    return stored(outcomes, "batch-outcomes").select(
        "batch_no",
        "event_count",
        "attempts",
        "waited_seconds",
        "ok",
        "created",
        "message",
    )


def delivery_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every logged send, classified by its final attempt."""
    return _load_send_outcomes(spark, data_dir).select(
        "send_id",
        "run_id",
        "feed",
        "started_at",
        "attempts",
        "ok",
        "retryable",
        "message",
    )


def order_delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the send, success and failure counts and the first errors for each order run."""
    return delivery_log.summarize_order_runs(_load_send_outcomes(spark, data_dir))


def batch_delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event counts and first errors for each tracking run, from its batch responses."""
    return delivery_log.summarize_tracking_runs(_load_send_outcomes(spark, data_dir))


def order_redelivery_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist and return orders whose last send failed (missing or stale at the receiver)."""
    return stored(
        delivery_log.redelivery_queue(_load_send_outcomes(spark, data_dir)),
        "redelivery-queue",
    )


def order_redelivery_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current documents for orders whose last send failed, ready for redelivery.

    A later run would not pick them up because they fall outside its lookback window.
    """
    queue = delivery_log.redelivery_queue(_load_send_outcomes(spark, data_dir))
    return delivery_log.get_documents_to_redeliver(
        queue, order_documents(spark, data_dir)
    )


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily volume, error rate and slow runs per feed, checked against the SLOs."""
    inputs = Inputs(spark, data_dir)
    return delivery_log.compute_run_metrics(
        inputs.read("feed_runs"), inputs.read("delivery_attempts")
    )


def snapshots_missed_by_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count versions missed by polling per day: not covered by any run, or superseded first."""
    inputs = Inputs(spark, data_dir)
    return delivery_log.count_versions_missed_by_runs(
        inputs.read("orders_enriched"), inputs.read("feed_runs")
    )


def delivery_error_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream delivery attempts to compute per-feed error rates and alerts over a sliding hour."""
    return run_stream_to_completion(ErrorAlertStream, spark, data_dir).read()


def sync_latency_stream(
    spark: SparkSession, data_dir: str, horizon: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Compute each order version's latency to the history table by joining the two streams."""
    return run_stream_to_completion(
        SyncLatencyStream, spark, data_dir, horizon=horizon
    ).read()


def _load_send_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery_log.get_send_outcomes(
        Inputs(spark, data_dir).read("delivery_attempts")
    )
