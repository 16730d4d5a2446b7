"""DuckDB reference queries for :mod:`orderloom.plans.store`."""

from __future__ import annotations

from orderloom.plans.orders_sql import LATEST_ORDER_SNAPSHOTS, LATEST_WALM_ORDERS
from orderloom.plans.sql_fragments import (
    AS_OF,
    blank,
    try_parse_json,
    elements,
    time,
    value,
)
from orderloom.plans.tracking_sql import (
    CANONICAL_TRACKING_EVENTS,
    CURRENT_PAYLOADS,
    RECENT_CANONICAL_EVENTS,
)

_REQUIRED_FIELDS = (
    "marketplace_order_id",
    "marketplace",
    "company_id",
    "event_status",
    "event_timestamp",
)
_OPTIONAL_FIELDS = ("event_location", "courier_name", "tracking_number", "notes")
_NATURAL_KEY = "order_id, event_status, event_timestamp"
_UUID_PATTERN = "(?i)[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"

_REQUESTS = f"(SELECT *, {elements(try_parse_json('body'), '$.events')} AS events FROM ingest_requests)"
_RAW_REQUEST_EVENTS = f"""(
    SELECT request_id, received_at, "position",
        {", ".join(f"{value('event', name)} AS {name}" for name in (*_REQUIRED_FIELDS, *_OPTIONAL_FIELDS))}
    FROM (SELECT *, unnest(events) AS event, generate_subscripts(events, 1)::INT AS "position"
          FROM {_REQUESTS}))"""

INGEST_REQUEST_VALIDATION = f"""
    SELECT request_id, event_count, reason IS NULL AS valid, reason FROM (
        SELECT request_id, event_count,
            CASE WHEN event_count IS NULL THEN 'bad_payload'
                 WHEN event_count = 0 THEN 'empty'
                 WHEN event_count > 100 THEN 'too_many'
                 WHEN bool_or({" OR ".join(map(blank, _REQUIRED_FIELDS))}) THEN 'missing_field'
                 WHEN bool_or(marketplace NOT IN ('meli', 'fala', 'walm', 'cenc'))
                     THEN 'bad_marketplace'
                 WHEN bool_or(NOT regexp_full_match(company_id, '{_UUID_PATTERN}')) THEN 'bad_company_id'
                 WHEN bool_or({time("event_timestamp")} IS NULL) THEN 'bad_timestamp' END AS reason
        FROM (SELECT request_id, len(events)::INT AS event_count FROM {_REQUESTS})
        LEFT JOIN {_RAW_REQUEST_EVENTS} USING (request_id)
        GROUP BY request_id, event_count)"""

_ACCEPTED_EVENTS = f"""(
    SELECT * REPLACE (lower(company_id) AS company_id, {time("event_timestamp")} AS event_timestamp)
    FROM {_RAW_REQUEST_EVENTS}
    WHERE request_id IN (SELECT request_id FROM ({INGEST_REQUEST_VALIDATION}) WHERE valid))"""


def _resolved_events_sql(events: str) -> str:
    return f"""(
    SELECT *, (
        SELECT min(id) FROM order_registry AS registry
        WHERE registry.order_id = events.marketplace_order_id
            AND registry.company_id = events.company_id) AS order_id
    FROM {events} AS events)"""


INGEST_EVENT_OUTCOMES = f"""
    SELECT request_id, "position", marketplace, marketplace_order_id, company_id, {_NATURAL_KEY},
        CASE WHEN order_id IS NULL THEN
                 IF(marketplace_order_id IN (SELECT order_id FROM order_registry),
                    'error', 'skipped')
             WHEN nth = 1 AND is_stored IS NULL THEN 'created'
             ELSE 'updated' END AS outcome
    FROM (SELECT *, row_number() OVER (
              PARTITION BY {_NATURAL_KEY} ORDER BY received_at, request_id, "position") AS nth
          FROM {_resolved_events_sql(_ACCEPTED_EVENTS)})
    LEFT JOIN (SELECT DISTINCT {_NATURAL_KEY}, true AS is_stored FROM shipment_tracking) USING ({_NATURAL_KEY})"""

INGEST_REPLIES = f"""
    SELECT request_id, IF(valid, 200, 400) AS http_status,
        CASE WHEN NOT valid THEN 'error'
             WHEN count(order_id) = count(outcome) THEN 'success'
             ELSE 'partial_success' END AS status,
        count(outcome) AS processed,
        count(*) FILTER (outcome = 'created') AS created,
        count(*) FILTER (outcome = 'updated') AS updated,
        count(*) FILTER (outcome = 'skipped') AS skipped,
        count(*) FILTER (outcome = 'error') AS errors,
        coalesce(list(marketplace_order_id ORDER BY "position") FILTER (outcome = 'skipped'), [])
            AS skipped_orders,
        coalesce(list(marketplace_order_id ORDER BY "position") FILTER (outcome = 'error'), [])
            AS error_orders
    FROM ({INGEST_REQUEST_VALIDATION}) LEFT JOIN ({INGEST_EVENT_OUTCOMES}) USING (request_id)
    GROUP BY request_id, valid"""

UNMATCHED_EVENT_ORDERS = f"""
    SELECT marketplace, marketplace_order_id, company_id, count(*) AS events,
        count(DISTINCT request_id) AS requests, min(received_at) AS first_received_at,
        max(received_at) AS last_received_at,
        coalesce(marketplace_order_id IN (SELECT marketplace_order_id FROM orders_enriched), false)
            AS in_snapshot_log
    FROM {_ACCEPTED_EVENTS}
    WHERE NOT EXISTS (SELECT 1 FROM order_registry WHERE order_id = marketplace_order_id)
    GROUP BY marketplace, marketplace_order_id, company_id"""

TENANT_MISMATCHES = f"""
    SELECT marketplace_order_id, company_id AS claimed_company_id, owners AS owner_company_ids,
        count(*) AS events, max(received_at) AS last_received_at
    FROM {_ACCEPTED_EVENTS}
    JOIN (SELECT order_id AS marketplace_order_id,
              list_sort(list_distinct(list(company_id))) AS owners
          FROM order_registry GROUP BY order_id) USING (marketplace_order_id)
    WHERE NOT list_contains(owners, company_id)
    GROUP BY marketplace_order_id, company_id, owners"""

FIRST_EVENT_COPIES = f"""
    SELECT marketplace_order_id, company_id, event_status, event_timestamp, marketplace,
        {", ".join(_OPTIONAL_FIELDS)}, request_id, received_at
    FROM {_ACCEPTED_EVENTS}
    QUALIFY row_number() OVER (
        PARTITION BY marketplace_order_id, company_id, event_status, event_timestamp
        ORDER BY received_at, request_id, "position") = 1"""


def _upsert_sql(events: str) -> str:
    arrival_order_by = 'ORDER BY received_at, request_id, "position"'
    return f"""
    WITH incoming AS (
        SELECT {_NATURAL_KEY}, first(company_id {arrival_order_by}) AS company_id,
            {", ".join(f"last({name} {arrival_order_by}) FILTER ({name} IS NOT NULL) AS {name}" for name in _OPTIONAL_FIELDS)},
            first(received_at {arrival_order_by}) AS first_at, last(received_at {arrival_order_by}) AS last_at
        FROM {_resolved_events_sql(events)} WHERE order_id IS NOT NULL GROUP BY {_NATURAL_KEY})
    SELECT id AS stored_id, {_NATURAL_KEY}, coalesce(old.company_id, incoming.company_id) AS company_id,
        {", ".join(f"coalesce(incoming.{name}, old.{name}) AS {name}" for name in _OPTIONAL_FIELDS)},
        coalesce(last_at, old.received_at) AS received_at,
        IF(id IS NULL, first_at, old.created_at) AS created_at
    FROM shipment_tracking AS old FULL JOIN incoming USING ({_NATURAL_KEY})"""


_HISTORY_COLUMNS = f"""stored_id, order_id, company_id, event_status, event_timestamp,
    {", ".join(_OPTIONAL_FIELDS)}, received_at, created_at"""
_SYNCED_EVENTS = f"""(
    SELECT * REPLACE (event_timestamp::TIMESTAMPTZ AS event_timestamp), {AS_OF} AS received_at,
        0 AS request_id, 0 AS "position"
    FROM ({RECENT_CANONICAL_EVENTS}))"""

HISTORY_AFTER_INGEST = (
    f"SELECT {_HISTORY_COLUMNS} FROM ({_upsert_sql(_ACCEPTED_EVENTS)})"
)
HISTORY_AFTER_SYNC = f"SELECT {_HISTORY_COLUMNS} FROM ({_upsert_sql(_SYNCED_EVENTS)})"

REPLAYED_SKIPPED_EVENTS = f"""
    WITH logged AS (
        SELECT marketplace_order_id, company_uuid
        FROM ({LATEST_ORDER_SNAPSHOTS}) JOIN tenants ON company_id = company_name
        WHERE marketplace IN ('MELI', 'FALA', 'WALM', 'CENC')),
    replayed AS (
        SELECT events.*, company_id = company_uuid AS is_own
        FROM {_ACCEPTED_EVENTS} AS events LEFT JOIN logged USING (marketplace_order_id)
        ANTI JOIN order_registry ON order_id = marketplace_order_id)
    SELECT request_id, "position", marketplace_order_id, company_id, event_status, event_timestamp,
        CASE WHEN is_own THEN IF(row_number() OVER copies = 1, 'created', 'updated')
             WHEN NOT is_own THEN 'error' ELSE 'skipped' END AS outcome,
        IF(is_own, last_value(COLUMNS({list(_OPTIONAL_FIELDS)}) IGNORE NULLS) OVER copies, NULL)
    FROM replayed WINDOW copies AS (
        PARTITION BY marketplace_order_id, company_id, event_status, event_timestamp
        ORDER BY received_at, request_id, "position"
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"""

LINKED_ORDERS = f"""(
    SELECT snapshots.*, company_uuid, customerOrderId, shippingInfo, (
        SELECT min(id) FROM order_registry AS registry
        WHERE registry.order_id = marketplace_order_id AND registry.company_id = company_uuid)
        AS registry_id
    FROM {CURRENT_PAYLOADS} AS snapshots
    LEFT JOIN tenants ON company_name = company_id
    LEFT JOIN ({LATEST_WALM_ORDERS}) ON purchaseOrderId = marketplace_order_id
    WHERE marketplace IN ('MELI', 'FALA', 'WALM', 'CENC')
        AND NOT {blank("marketplace_order_id")})"""

ORDER_ID_BRIDGE = f"""
    SELECT marketplace_order_id, lower(marketplace) AS marketplace,
        CASE marketplace
            WHEN 'MELI' THEN coalesce({value("custom", "pack_id")}, marketplace_order_id)
            WHEN 'FALA' THEN {value("custom", "order_number")}
            WHEN 'CENC' THEN marketplace_order_id
            ELSE customerOrderId END AS feed_order_id,
        company_uuid, registry_id
    FROM {LINKED_ORDERS}"""

TENANT_EXPORT_MANIFEST = """
    SELECT company_id,
        (SELECT min(company_name) FROM tenants WHERE company_uuid = company_id) AS company_name,
        count(*) AS events, count(DISTINCT order_id) AS orders,
        min(event_timestamp) AS first_event_at, max(event_timestamp) AS last_event_at
    FROM shipment_tracking GROUP BY company_id"""

_RECENCY_ORDER_BY = "ORDER BY stored.received_at NULLS FIRST, stored.id"
COMPACTED_HISTORY = f"""
    SELECT min(id) AS id, order_id, arg_min(company_id, stored.id) AS company_id, event_status,
        event_timestamp,
        {", ".join(f"last({name} {_RECENCY_ORDER_BY}) FILTER ({name} IS NOT NULL) AS {name}" for name in _OPTIONAL_FIELDS)},
        max(received_at) AS received_at, min(created_at) AS created_at, count(*) AS copies
    FROM shipment_tracking AS stored GROUP BY {_NATURAL_KEY}"""

HISTORY_ISOLATION_AUDIT = """
    SELECT stored.id, stored.order_id, stored.company_id, registry.company_id AS order_company_id,
        CASE WHEN registry.id IS NULL THEN 'unknown_order'
             WHEN registry.company_id IS DISTINCT FROM stored.company_id THEN 'wrong_tenant'
             ELSE 'unknown_tenant' END AS problem
    FROM shipment_tracking AS stored
    LEFT JOIN order_registry AS registry ON registry.id = stored.order_id
    WHERE registry.company_id IS DISTINCT FROM stored.company_id
        OR stored.company_id NOT IN (SELECT company_uuid FROM tenants)"""

HISTORY_RECONCILIATION = f"""
    SELECT marketplace_order_id, marketplace, order_id, event_status AS expected_status,
        stored_status,
        CASE WHEN order_id IS NULL THEN 'unregistered'
             WHEN stored_status IS NULL THEN 'no_history'
             WHEN EXISTS (
                 SELECT 1 FROM shipment_tracking AS stored
                 WHERE stored.order_id = sent.order_id AND stored.event_status = sent.event_status
                     AND stored.event_timestamp = sent.event_timestamp::TIMESTAMPTZ) THEN 'stored'
             WHEN stored_status = event_status THEN 'same_status'
             ELSE 'different_status' END AS verdict
    FROM {_resolved_events_sql(f"({CANONICAL_TRACKING_EVENTS})")} AS sent
    LEFT JOIN (SELECT order_id, last(event_status ORDER BY event_timestamp, id) AS stored_status
               FROM shipment_tracking GROUP BY order_id) USING (order_id)"""

HISTORY_REPAIR_EVENTS = f"""
    SELECT sent.*
    FROM ({CANONICAL_TRACKING_EVENTS}) AS sent
    JOIN ({HISTORY_RECONCILIATION}) AS compared USING (marketplace_order_id)
    WHERE verdict IN ('no_history', 'different_status') AND NOT EXISTS (
        SELECT 1 FROM shipment_tracking AS stored
        WHERE stored.order_id = compared.order_id
            AND stored.event_timestamp >= sent.event_timestamp::TIMESTAMPTZ)"""
