"""Health checks that verify events are reaching the tracking history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    isnull,
    try_divide,
)

from orderloom.functions.times import timestamp_literal, utc_date
from orderloom.operators.history import (
    NATURAL_KEY,
    get_latest_statuses,
    reconcile_history,
)
from orderloom.rules import FINAL_STATUSES

HEALTH_COLUMNS = ["id", "company_id", *NATURAL_KEY, "received_at"]


def count_daily_statuses(history: DataFrame, since: datetime) -> DataFrame:
    """Count events and distinct orders per day and status from ``since`` on, latest day first."""
    return (
        history.filter(col("received_at") >= timestamp_literal(since))
        .groupBy(utc_date("received_at").alias("date_received"), "event_status")
        .agg(
            count("*").alias("total_events"),
            count_distinct("order_id").alias("unique_orders"),
        )
        .orderBy(desc("date_received"), "event_status")
    )


def count_tenant_events(history: DataFrame, since: datetime) -> DataFrame:
    """Count the events received at or after ``since`` for each tenant."""
    recent_events = history.filter(col("received_at") >= timestamp_literal(since))
    return recent_events.groupBy("company_id").agg(count("*").alias("event_count"))


def tenant_health(
    events: DataFrame, registry: DataFrame | None, history: DataFrame, since: datetime
) -> DataFrame:
    """Count each tenant's stored events and orders, events received at or after ``since``, and
    registered orders whose current event in ``events`` is missing from the history.

    ``events`` and ``registry`` are passed to :func:`reconcile_history`. ``history`` is scanned
    twice, and only its ``HEALTH_COLUMNS`` are read.
    """
    event_counts = history.groupBy("company_id").agg(
        count("*").alias("events"),
        count_distinct("order_id").alias("orders"),
        count_if(col("received_at") >= timestamp_literal(since)).alias("recent_events"),
    )
    lagging_orders = (
        reconcile_history(events, registry, history)
        .filter("verdict NOT IN ('unregistered', 'stored')")
        .selectExpr("company_id", "1 AS behind_orders")
    )
    metrics = event_counts.unionByName(lagging_orders, allowMissingColumns=True)
    sum_exprs = (
        expr(f"coalesce(sum({name}), 0) AS {name}") for name in metrics.columns[1:]
    )
    return metrics.groupBy("company_id").agg(*sum_exprs)


def compute_tracking_coverage(registry: DataFrame, history: DataFrame) -> DataFrame:
    """Return the fraction of each tenant's active orders that have at least one event."""
    is_tracked = ~col("last_status").isin(*FINAL_STATUSES)
    return (
        registry.selectExpr("id AS order_id", "company_id")
        .join(get_latest_statuses(history), "order_id", "left")
        .groupBy("company_id")
        .agg(
            count("*").alias("orders"),
            count_if(isnull("last_status") | is_tracked).alias("active_orders"),
            count_if(is_tracked).alias("tracked_orders"),
        )
        .withColumn("coverage", try_divide("tracked_orders", "active_orders"))
    )
