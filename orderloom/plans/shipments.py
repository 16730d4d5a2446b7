"""Shipment reports built from the tracking history."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators import monitoring, promises, shipments
from orderloom.operators.registry import link_orders
from orderloom.plans.defaults import AS_OF, FIRST_REPORT_DAY, LAST_REPORT_DAY
from orderloom.plans.results import run_stream_to_completion
from orderloom.sources.inputs import Inputs
from orderloom.streaming.counts import StatusCountsStream
from orderloom.streaming.silence import SilentShipmentStream

_HOUR = timedelta(hours=1)


def status_daily_counts(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    period: timedelta = _HOUR,
) -> DataFrame:
    """Count events received in the last ``period`` and their distinct orders, by day and status."""
    return monitoring.count_daily_statuses(_history(spark, data_dir), as_of - period)


def tenant_event_counts(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    period: timedelta = _HOUR,
) -> DataFrame:
    """Count events received in the last ``period``, by tenant."""
    return monitoring.count_tenant_events(_history(spark, data_dir), as_of - period)


def tracking_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of each tenant's active orders that have an event (target: 100%)."""
    inputs = Inputs(spark, data_dir)
    return monitoring.compute_tracking_coverage(
        inputs.read("order_registry"), inputs.read("shipment_tracking")
    )


def order_promise_outcomes(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Classify each registered order against its promised time, e.g. on time, late or overdue."""
    inputs = Inputs(spark, data_dir)
    table_names = ("orders_enriched", "walm_raw_orders", "tenants", "order_registry")
    linked_orders = link_orders(
        *map(inputs.read, table_names), columns=promises.PROMISE_SOURCE_COLUMNS
    )
    return promises.classify_promise_outcomes(
        linked_orders, inputs.read("shipment_tracking"), as_of
    )


def on_time_rate(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the on-time delivery percentage by tenant and marketplace, with all subtotals."""
    return promises.compute_on_time_rate(order_promise_outcomes(spark, data_dir, as_of))


def order_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's events in sequence, with the previous status and time elapsed."""
    return shipments.build_timeline(_history(spark, data_dir))


def orders_in_transit(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return in-transit orders with their courier and hours in transit."""
    return shipments.in_transit(_history(spark, data_dir), as_of)


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return status transition counts and dwell times for each tenant."""
    return shipments.compute_transition_statistics(_history(spark, data_dir))


def courier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery times and failure counts by courier and region."""
    return shipments.build_courier_scorecard(_history(spark, data_dir))


def daily_shipment_backlog(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_REPORT_DAY,
    last_day: date = LAST_REPORT_DAY,
) -> DataFrame:
    """Count open shipments by tenant and status at the start of each local day."""
    return shipments.compute_daily_backlog(
        _history(spark, data_dir), first_day, last_day
    )


def status_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the history and return dashboard counts by 15-minute window, tenant and status."""
    return run_stream_to_completion(StatusCountsStream, spark, data_dir).read()


def silent_shipments_stream(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    patience: timedelta = timedelta(hours=48),
) -> DataFrame:
    """Stream the history and return inactivity alerts for in-transit shipments.

    ``patience`` is the inactivity timeout: how long a shipment may go without a new event.
    """
    return run_stream_to_completion(
        SilentShipmentStream, spark, data_dir, patience=patience
    ).read(as_of)


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).read("shipment_tracking")
