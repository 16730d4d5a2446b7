"""DuckDB reference queries for :mod:`orderloom.plans.shipments`."""

from __future__ import annotations

from orderloom.plans.sql_fragments import (
    AS_OF,
    FINAL_STATUSES,
    IN_TRANSIT_STATUSES,
    blank,
    floor_to_minutes,
    from_millis,
    extract_item_values,
    time,
    trim_whitespace,
    utc_date,
    value,
)
from orderloom.plans.store_sql import LINKED_ORDERS

_EVENT_ORDER_BY = "ORDER BY event_timestamp, id"
_SEQUENCE_WINDOW = f"WINDOW sequence AS (PARTITION BY order_id {_EVENT_ORDER_BY})"
_LAST_HOUR_EVENTS = f"shipment_tracking WHERE received_at >= {AS_OF} - INTERVAL 1 HOUR"


def _hours_between_sql(start: str, end: str) -> str:
    return f"(epoch_us({end}) - epoch_us({start})) / 3.6e9"


STATUS_DAILY_COUNTS = f"""
    SELECT {utc_date("received_at")} AS date_received, event_status, count(*) AS total_events,
        count(DISTINCT order_id) AS unique_orders
    FROM {_LAST_HOUR_EVENTS} GROUP BY ALL"""

TENANT_EVENT_COUNTS = (
    f"SELECT company_id, count(*) AS event_count FROM {_LAST_HOUR_EVENTS} GROUP BY ALL"
)

TRACKING_COVERAGE = f"""
    SELECT *, tracked_orders / nullif(active_orders, 0) AS coverage FROM (
        SELECT company_id, count(*) AS orders,
            count(*) FILTER (status IS NULL OR status NOT IN {FINAL_STATUSES}) AS active_orders,
            count(*) FILTER (status NOT IN {FINAL_STATUSES}) AS tracked_orders
        FROM order_registry
        LEFT JOIN (SELECT order_id AS tracked_id, last(event_status {_EVENT_ORDER_BY}) AS status
                   FROM shipment_tracking GROUP BY order_id) ON tracked_id = id
        GROUP BY company_id)"""

_PROMISED_SHIPPING_TIME = value("shipping", "promised_shipping_time")
ORDER_PROMISE_OUTCOMES = f"""
    WITH promised AS (
        SELECT *, CASE marketplace
            WHEN 'MELI' THEN order_created_at + INTERVAL 48 HOURS
            WHEN 'FALA' THEN
                IF({_PROMISED_SHIPPING_TIME} IS NULL, order_created_at, {time(_PROMISED_SHIPPING_TIME)})
            WHEN 'CENC' THEN
                list_max([{time("arrival")} FOR arrival IN {extract_item_values("arrival_date")}])
            ELSE {from_millis("shippingInfo.estimatedShipDate")} END AS promised_at
        FROM {LINKED_ORDERS} WHERE registry_id IS NOT NULL)
    SELECT marketplace_order_id, lower(marketplace) AS marketplace, company_uuid, registry_id,
        order_created_at, promised_at, delivered_at,
        CASE WHEN promised_at IS NULL THEN 'no_promise'
             WHEN delivered_at <= promised_at THEN 'on_time'
             WHEN delivered_at > promised_at THEN 'late'
             WHEN is_closed THEN 'closed'
             WHEN promised_at < {AS_OF} THEN 'overdue' ELSE 'open' END AS outcome
    FROM promised LEFT JOIN (
        SELECT order_id AS registry_id,
            min(event_timestamp) FILTER (event_status = 'delivered') AS delivered_at,
            bool_or(event_status IN ('cancelled', 'returned')) AS is_closed
        FROM shipment_tracking GROUP BY order_id) USING (registry_id)"""

ON_TIME_RATE = f"""
    SELECT *, 100 * on_time / nullif(on_time + late, 0) AS on_time_percent FROM (
        SELECT company_uuid, marketplace, count(*) AS orders,
            count(*) FILTER (outcome = 'on_time') AS on_time,
            count(*) FILTER (outcome = 'late') AS late,
            count(*) FILTER (outcome = 'overdue') AS overdue
        FROM ({ORDER_PROMISE_OUTCOMES}) GROUP BY CUBE (company_uuid, marketplace))
    WHERE orders > 0"""

ORDER_TIMELINE = f"""
    SELECT id, order_id, company_id, row_number() OVER sequence AS seq, event_status,
        event_timestamp, lag(event_status) OVER sequence AS previous_status,
        (epoch_us(event_timestamp) - epoch_us(lag(event_timestamp) OVER sequence)) / 1e6
            AS seconds_since_previous,
        lead(id) OVER sequence IS NULL AS is_current
    FROM shipment_tracking {_SEQUENCE_WINDOW}"""

ORDERS_IN_TRANSIT = f"""
    SELECT order_id, company_id, event_status, event_timestamp, courier AS courier_name,
        label AS tracking_number, on_road_since, {_hours_between_sql("on_road_since", AS_OF)} AS hours_on_road
    FROM ({ORDER_TIMELINE})
    JOIN (SELECT order_id,
              last({trim_whitespace("courier_name")} {_EVENT_ORDER_BY}) FILTER (NOT {blank("courier_name")})
                  AS courier,
              last({trim_whitespace("tracking_number")} {_EVENT_ORDER_BY}) FILTER (NOT {blank("tracking_number")})
                  AS label,
              min(event_timestamp) FILTER (event_status IN {IN_TRANSIT_STATUSES}) AS on_road_since
          FROM shipment_tracking GROUP BY order_id) USING (order_id)
    WHERE is_current AND event_status IN {IN_TRANSIT_STATUSES}"""

STATUS_TRANSITIONS = f"""
    SELECT company_id, from_status, to_status, count(*) AS transitions,
        count(DISTINCT order_id) AS orders, avg(stay) AS mean_hours, median(stay) AS median_hours
    FROM (SELECT company_id, order_id, event_status AS from_status,
              lead(event_status) OVER sequence AS to_status,
              {_hours_between_sql("event_timestamp", "lead(event_timestamp) OVER sequence")} AS stay
          FROM ({ORDER_TIMELINE}) WHERE previous_status IS DISTINCT FROM event_status {_SEQUENCE_WINDOW})
    WHERE to_status IS NOT NULL GROUP BY ALL"""

DISPATCHED_SHIPMENTS = f"""
    SELECT order_id, dispatched_at, courier, region,
        min({_hours_between_sql("dispatched_at", "event_timestamp")}) FILTER (event_status = 'delivered')
            AS took,
        bool_or(event_status = 'delivery_failed') AS has_failed
    FROM (SELECT order_id, event_timestamp AS dispatched_at,
              nullif(lower({trim_whitespace("courier_name")}), '') AS courier,
              nullif({trim_whitespace("regexp_extract(event_location, ',([^,]*)$', 1)")}, '') AS region
          FROM shipment_tracking WHERE event_status = 'dispatched' {_SEQUENCE_WINDOW}
          QUALIFY row_number() OVER sequence = 1)
    JOIN shipment_tracking USING (order_id)
    WHERE event_timestamp >= dispatched_at GROUP BY order_id, dispatched_at, courier, region"""

COURIER_SCORECARD = f"""
    SELECT courier, region, count(*) AS shipments, count(took) AS delivered,
        count(*) FILTER (has_failed) AS failed,
        list(took ORDER BY took)[ceil(0.5 * count(took))::BIGINT] AS p50_hours,
        list(took ORDER BY took)[ceil(0.9 * count(took))::BIGINT] AS p90_hours
    FROM ({DISPATCHED_SHIPMENTS}) GROUP BY courier, region"""

DAILY_SHIPMENT_BACKLOG = f"""
    WITH cuts AS (
        SELECT midnight::DATE AS day, timezone('America/Santiago', midnight) AS cut
        FROM generate_series(TIMESTAMP '2026-03-10', TIMESTAMP '2026-04-06', INTERVAL 1 DAY)
            AS days(midnight)),
    states AS (
        SELECT * FROM cuts JOIN shipment_tracking ON event_timestamp < cut
        QUALIFY row_number() OVER (
            PARTITION BY day, order_id ORDER BY event_timestamp DESC, id DESC) = 1)
    SELECT day, company_id, event_status, count(*) AS open_orders,
        min(event_timestamp) AS oldest_event_at
    FROM states WHERE event_status NOT IN {FINAL_STATUSES} GROUP BY ALL"""

STATUS_COUNTS = f"""
    SELECT {floor_to_minutes("event_timestamp", 15)} AS window_start, company_id, event_status,
        count(*) AS events, count(DISTINCT order_id) AS orders,
        count(*) FILTER (created_at > event_timestamp + INTERVAL 20 MINUTES) AS late_events
    FROM shipment_tracking GROUP BY ALL"""

SILENT_SHIPMENTS = f"""
    SELECT order_id, event_timestamp AS silent_since, company_id, event_status,
        event_timestamp + INTERVAL 48 HOURS AS deadline,
        lead(event_timestamp) OVER sequence AS resumed_at
    FROM shipment_tracking {_SEQUENCE_WINDOW}
    QUALIFY event_status IN {IN_TRANSIT_STATUSES} AND deadline <= {AS_OF}
        AND (resumed_at IS NULL OR resumed_at > deadline)"""
