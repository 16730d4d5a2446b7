"""Shipment metrics from the tracking history. An order's events are sorted by time, then id."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    explode,
    expr,
    greatest,
    isnull,
    lead,
    lit,
    lower,
    max_by,
    min_by,
    sequence,
    struct,
    substring_index,
    when,
)

from orderloom import rules
from orderloom.functions.text import trimmed_or_null
from orderloom.functions.times import (
    hours_between,
    timestamp_literal,
    local_date,
    seconds_between,
)
from orderloom.operators.columns import last_non_null
from orderloom.operators.joins import lookup
from orderloom.operators.sequences import (
    collapse_runs,
    add_sequence_columns,
    exact_median,
    value_at_rank,
)
from orderloom.session import checkpointed

EVENT_SORT_COLUMNS = ["event_timestamp", "id"]
TRANSITION_KEY = ["company_id", "from_status", "to_status"]


def build_timeline(history: DataFrame) -> DataFrame:
    """Number each order's events and add the previous event's status and the time since it."""
    events = history.select(
        "id", "order_id", "company_id", "event_status", "event_timestamp"
    )
    return add_sequence_columns(
        events, ["order_id"], EVENT_SORT_COLUMNS, carry=["event_status"]
    ).select(
        "id",
        "order_id",
        "company_id",
        col("position").alias("seq"),
        "event_status",
        "event_timestamp",
        col("previous.event_status").alias("previous_status"),
        seconds_between("previous.event_timestamp", "event_timestamp").alias(
            "seconds_since_previous"
        ),
        isnull("following").alias("is_current"),
    )


def in_transit(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return orders whose latest status is in transit, with their hours in transit at ``as_of``."""
    sort_key = struct(EVENT_SORT_COLUMNS)
    is_in_transit = col("event_status").isin(*rules.IN_TRANSIT_STATUSES)
    return (
        history.groupBy("order_id")
        .agg(
            max_by(
                struct("company_id", "event_status", "event_timestamp"), sort_key
            ).alias("last"),
            last_non_null(trimmed_or_null("courier_name"), sort_key).alias(
                "courier_name"
            ),
            last_non_null(trimmed_or_null("tracking_number"), sort_key).alias(
                "tracking_number"
            ),
            F.min(when(is_in_transit, col("event_timestamp"))).alias("on_road_since"),
        )
        .select(
            "order_id", "last.*", "courier_name", "tracking_number", "on_road_since"
        )
        .filter(is_in_transit)
        .withColumn(
            "hours_on_road", hours_between("on_road_since", timestamp_literal(as_of))
        )
    )


def transitions(history: DataFrame) -> DataFrame:
    """Return each order's status transitions, with the ``hours`` spent in the previous status."""
    events = history.select(
        "id", "order_id", "company_id", "event_status", "event_timestamp"
    )
    status_runs = collapse_runs(
        events, ["order_id"], EVENT_SORT_COLUMNS, "event_status"
    )
    return status_runs.filter("following IS NOT NULL").select(
        "id",
        "order_id",
        "company_id",
        col("event_status").alias("from_status"),
        col("following.event_status").alias("to_status"),
        hours_between("event_timestamp", "following.event_timestamp").alias("hours"),
    )


def compute_transition_statistics(history: DataFrame) -> DataFrame:
    """Count each tenant's transitions, with the exact mean and median of their durations."""
    ranked = add_sequence_columns(
        checkpointed(transitions(history)), TRANSITION_KEY, ["hours", "id"]
    )
    return ranked.groupBy(TRANSITION_KEY).agg(
        count("*").alias("transitions"),
        count_distinct("order_id").alias("orders"),
        avg("hours").alias("mean_hours"),
        exact_median("hours").alias("median_hours"),
    )


def get_dispatched_shipments(history: DataFrame) -> DataFrame:
    """Return each order's first dispatch, the ``hours`` to delivery and a failed-delivery flag."""
    dispatch = struct(
        col("event_timestamp").alias("dispatched_at"),
        "company_id",
        "courier_name",
        "event_location",
    )
    dispatches = (
        history.filter("event_status = 'dispatched'")
        .groupBy("order_id")
        .agg(min_by(dispatch, struct(EVENT_SORT_COLUMNS)).alias("dispatch"))
        .select("order_id", "dispatch.*")
    )
    delivery_events = history.filter(
        "event_status IN ('delivered', 'delivery_failed')"
    ).select("order_id", "event_status", "event_timestamp")
    delivery_outcomes = (
        lookup(
            delivery_events,
            dispatches.select("order_id", "dispatched_at"),
            ["order_id"],
            "inner",
        )
        .filter("event_timestamp >= dispatched_at")
        .groupBy("order_id")
        .agg(
            expr(
                "min(IF(event_status = 'delivered', event_timestamp, NULL)) AS delivered_at"
            ),
            expr("bool_or(event_status = 'delivery_failed') AS has_failed"),
        )
    )
    return dispatches.join(delivery_outcomes, "order_id", "left").select(
        "order_id",
        "company_id",
        "dispatched_at",
        lower(trimmed_or_null("courier_name")).alias("courier"),
        extract_region(col("event_location")).alias("region"),
        hours_between("dispatched_at", "delivered_at").alias("hours"),
        expr("has_failed IS TRUE AS has_failed"),
    )


def extract_region(location: Column) -> Column:
    """Return the text after a location's last comma, or null for a city-only location."""
    return when(
        location.contains(","), trimmed_or_null(substring_index(location, ",", -1))
    )


def build_courier_scorecard(history: DataFrame) -> DataFrame:
    """Return each courier's shipments, failures and exact delivery-time percentiles per region."""
    shipments = get_dispatched_shipments(history).selectExpr(
        "order_id",
        "courier",
        "region",
        "hours",
        "has_failed",
        "hours IS NOT NULL AS is_delivered",
    )
    ranked = add_sequence_columns(
        checkpointed(shipments),
        ["courier", "region", "is_delivered"],
        ["hours", "order_id"],
    )
    return ranked.groupBy("courier", "region").agg(
        count("*").alias("shipments"),
        count_if("is_delivered").alias("delivered"),
        count_if("has_failed").alias("failed"),
        value_at_rank("hours", expr("(group_size + 1) div 2")).alias("p50_hours"),
        value_at_rank("hours", expr("(9 * group_size + 9) div 10")).alias("p90_hours"),
    )


def compute_daily_backlog(
    history: DataFrame,
    first_day: date,
    last_day: date,
    timezone: str = rules.LOCAL_TIMEZONE,
) -> DataFrame:
    """Count each tenant's open orders by status at the start of every day in ``timezone``.

    Only an order's last event before each midnight matters, so events are pre-aggregated before
    the shuffle, leaving at most one row per order and report day.
    """
    next_day = date_add(local_date("event_timestamp", timezone), 1)
    state = struct(*EVENT_SORT_COLUMNS, "company_id", "event_status")
    next_from_day = lead("from_day").over(
        Window.partitionBy("order_id").orderBy("from_day")
    )
    open_intervals = (
        history.withColumn("from_day", greatest(next_day, lit(first_day)))
        .filter(col("from_day") <= last_day)
        .groupBy("order_id", "from_day")
        .agg(F.max(state).alias("state"))
        .withColumn("to_day", coalesce(date_sub(next_from_day, 1), lit(last_day)))
        .filter(~col("state.event_status").isin(*rules.FINAL_STATUSES))
    )
    return (
        open_intervals.select(
            explode(sequence("from_day", "to_day")).alias("day"), "state.*"
        )
        .groupBy("day", "company_id", "event_status")
        .agg(
            count("*").alias("open_orders"),
            F.min("event_timestamp").alias("oldest_event_at"),
        )
    )
