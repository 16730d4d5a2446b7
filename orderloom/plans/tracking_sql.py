"""DuckDB SQL equivalents of the queries in :mod:`orderloom.plans.tracking`."""

from __future__ import annotations

from orderloom.plans.orders_sql import LATEST_ORDER_SNAPSHOTS
from orderloom.plans.sql_fragments import (
    AS_OF,
    CANONICAL_STATUSES,
    blank,
    first,
    try_parse_integer,
    extract_item_values,
    latest,
    parsed,
    join_scheduled_runs,
    trim_whitespace,
    value,
)

CURRENT_PAYLOADS = f"({parsed(f'({LATEST_ORDER_SNAPSHOTS})')})"


def _status_rollup_sql(
    statuses: str, status_patterns: dict[str, str], default_status: str
) -> str:
    cases = (
        f"WHEN len(list_filter({statuses}, lambda s: regexp_matches(lower(s), '{pattern}'))) > 0"
        f" THEN '{label}'"
        for label, pattern in status_patterns.items()
    )
    return f"CASE {' '.join(cases)} ELSE '{default_status}' END"


def walm_status_rollup_sql(statuses: str) -> str:
    """Return SQL that rolls up a list of walm line statuses into one order status."""
    status_patterns = {
        "Delivered": "^(delivered|entregado)$",
        "Shipped": "^(shipped|enviado)$",
        "Acknowledged": "^(acknowledged|confirmado)$",
        "Created": "^(created|creado)$",
        "Cancelled": "^(cancelled|canceled|cancelado)$",
    }
    return _status_rollup_sql(statuses, status_patterns, "Unknown")


_FALA_STATUS_PATTERNS = {
    "delivered": "^delivered$",
    "shipped": "^shipped$",
    "ready_to_ship": "^ready_to_ship$",
    "canceled": "^(canceled|cancelled)$",
    "pending": "^pending$",
}
_CENC_STATUS_PATTERNS = {
    "Entregada": "entregada|delivered",
    "En Tránsito": "tránsito|shipped|transit",
    "Lista para Despacho": "(?s)lista.*despacho|ready",
    "Cancelada": "cancelada|cancelled|deleted",
    "Pendiente": "pendiente|pending",
}
_ROLLED_UP_STATUS = f"""CASE marketplace
    WHEN 'FALA' THEN {_status_rollup_sql(extract_item_values("status"), _FALA_STATUS_PATTERNS, "unknown")}
    WHEN 'WALM' THEN {walm_status_rollup_sql(extract_item_values("status"))}
    WHEN 'CENC' THEN {_status_rollup_sql(extract_item_values("status_name"), _CENC_STATUS_PATTERNS, "Desconocido")} END"""

ITEM_STATUS_ROLLUP = f"""
    SELECT marketplace_order_id, lower(marketplace) AS marketplace,
        len(item_list)::INT AS item_count, {_ROLLED_UP_STATUS} AS event_status
    FROM {CURRENT_PAYLOADS}
    WHERE marketplace IN ('FALA', 'WALM', 'CENC') AND item_list IS NOT NULL"""


def _shipping_value_sql(path: str) -> str:
    return value("shipping", path)


def _first_item_value_sql(path: str) -> str:
    return first(extract_item_values(path))


def _location_sql(city: str, region: str) -> str:
    return f"{city} || coalesce(', ' || {region}, '')"


def _raw_events_sql(snapshots: str, extra_keys: str = "") -> str:
    """Return SQL that extracts raw events and their ``shipment`` ids from the latest snapshots."""
    reason = _first_item_value_sql("cancel_reason")
    detail = _first_item_value_sql("reason_detail")
    note = f"coalesce({value('item', 'status_description')}, {value('item', 'fulfillment.notes')})"
    fala_address = (
        value("buyer", f"shipping_address.{key}") for key in ("City", "State")
    )
    return f"""(
    WITH orders AS MATERIALIZED (
        SELECT *, {_ROLLED_UP_STATUS} AS rolled_up FROM ({parsed(f"({snapshots})")}))
    SELECT {extra_keys} marketplace_order_id, company_id, {_shipping_value_sql("status")} AS event_status,
        processed_at AS event_timestamp,
        {_location_sql(_shipping_value_sql("receiver_address.city"), _shipping_value_sql("receiver_address.state"))}
            AS event_location,
        CASE {_shipping_value_sql("logistic_type")}
            WHEN 'fulfillment' THEN 'Mercado Envíos Full'
            WHEN 'self_service' THEN 'Mercado Envíos Flex'
            WHEN 'cross_docking' THEN 'Mercado Envíos Colecta'
            WHEN 'xd_drop_off' THEN 'Mercado Envíos Centro'
            WHEN 'drop_off' THEN 'Mercado Envíos Drop Off'
            ELSE coalesce({_shipping_value_sql("logistic_type")}, 'Mercado Envíos') END AS courier_name,
        {_shipping_value_sql("tracking_number")} AS tracking_number, {_shipping_value_sql("substatus")} AS notes,
        'meli' AS marketplace, {_shipping_value_sql("shipping_id")} AS shipment
    FROM orders
    WHERE orders.marketplace = 'MELI' AND enrichment_status = 'COMPLETE'
        AND marketplace_order_id IS NOT NULL AND {_shipping_value_sql("shipping_id")} IS NOT NULL
        AND {_shipping_value_sql("status")} NOT IN ('', 'null')
    UNION ALL
    SELECT {extra_keys} marketplace_order_id, company_id, rolled_up, processed_at, {_location_sql(*fala_address)},
        coalesce({_shipping_value_sql("shipping_provider_type")}, {_shipping_value_sql("shipment_provider")},
            'Falabella Logistics'),
        {_shipping_value_sql("tracking_code")}, coalesce({reason} || ' - ' || {detail}, {reason}, {detail}),
        'fala', NULL
    FROM orders
    WHERE marketplace = 'FALA' AND enrichment_status = 'COMPLETE' AND rolled_up != 'unknown'
    UNION ALL
    SELECT {extra_keys} marketplace_order_id, company_id, rolled_up, processed_at,
        {_location_sql(_shipping_value_sql("postal_address.city"), _shipping_value_sql("postal_address.state"))},
        coalesce({_first_item_value_sql("carrier_name")}, {_shipping_value_sql("method_code")}, 'Walmart Logistics'),
        coalesce({_first_item_value_sql("tracking_number")}, {_shipping_value_sql("tracking_number")}),
        {_first_item_value_sql("cancellation_reason")}, 'walm', NULL
    FROM orders
    WHERE marketplace = 'WALM' AND enrichment_status = 'COMPLETE' AND rolled_up != 'Unknown'
    UNION ALL
    SELECT {extra_keys} marketplace_order_id, company_id, rolled_up, processed_at,
        {_location_sql(_first_item_value_sql("shipping_address.city"), _first_item_value_sql("shipping_address.region"))},
        {_shipping_value_sql("carrier")}, {_first_item_value_sql("tracking_number")},
        {first(f"list_transform(item_list, lambda item: {note})")}, 'cenc', {_first_item_value_sql("sub_order_id")}
    FROM orders
    WHERE marketplace = 'CENC' AND enrichment_status IN ('COMPLETE', 'PARTIAL')
        AND rolled_up != 'Desconocido')"""


def _canonical_status_sql(raw_status: str) -> str:
    """Return SQL mapping a trimmed, lowercased status to its canonical status, or null if unmapped.

    The mapping depends on the row's marketplace.
    """
    return f"""CASE
    WHEN marketplace = 'walm' AND {raw_status} = 'acknowledged' THEN 'ready_to_ship'
    WHEN marketplace = 'cenc' AND {raw_status} = 'en tránsito' THEN 'in_transit'
    WHEN {raw_status} IN ('pending', 'pendiente', 'created', 'acknowledged') THEN 'pending'
    WHEN {raw_status} IN ('ready_to_ship', 'lista para despacho', 'handling') THEN 'ready_to_ship'
    WHEN {raw_status} IN ('shipped', 'enviado', 'en tránsito') THEN 'dispatched'
    WHEN {raw_status} IN ('transit', 'in_transit') THEN 'in_transit'
    WHEN {raw_status} IN ('out_for_delivery', 'en reparto') THEN 'out_for_delivery'
    WHEN {raw_status} IN ('delivered', 'entregada', 'entregado') THEN 'delivered'
    WHEN {raw_status} IN ('not_delivered', 'failed_delivery', 'excepción', 'delivery_failed')
        THEN 'delivery_failed'
    WHEN {raw_status} IN ('cancelled', 'canceled', 'cancelada', 'cancelado') THEN 'cancelled'
    WHEN {raw_status} IN ('returned', 'devuelto') THEN 'returned' END"""


def _validated_events_sql(events: str) -> str:
    return f"""(
    SELECT events.*, company_uuid, lower({trim_whitespace("event_status")}) AS word,
        CASE WHEN {blank("marketplace_order_id")} THEN 'missing_order_id'
             WHEN {blank("company_id")} THEN 'missing_company'
             WHEN {blank("event_status")} THEN 'missing_status'
             WHEN event_timestamp IS NULL THEN 'missing_timestamp'
             WHEN company_uuid IS NULL THEN 'unknown_tenant' END AS reason
    FROM {events} AS events LEFT JOIN tenants ON company_id = company_name)"""


def _canonical(events: str, extra_keys: str = "") -> str:
    detail_columns = ("event_location", "courier_name", "tracking_number", "notes")
    return f"""
    SELECT {extra_keys} marketplace_order_id, marketplace, company_uuid AS company_id,
        coalesce({_canonical_status_sql("word")}, 'pending') AS event_status,
        replace(strftime(make_timestamp(epoch_us(event_timestamp)), '%Y-%m-%dT%H:%M:%S.%f+00:00'),
            '.000000', '') AS event_timestamp,
        {", ".join(f"nullif({trim_whitespace(name)}, '') AS {name}" for name in detail_columns)}
    FROM {_validated_events_sql(events)} WHERE reason IS NULL"""


_EVENTS = _raw_events_sql(LATEST_ORDER_SNAPSHOTS)
_RAW_EVENTS = f"SELECT * EXCLUDE (shipment) FROM {_EVENTS}"

MELI_TRACKING_EVENTS = f"{_RAW_EVENTS} WHERE marketplace = 'meli'"
FALA_TRACKING_EVENTS = f"{_RAW_EVENTS} WHERE marketplace = 'fala'"
WALM_TRACKING_EVENTS = f"{_RAW_EVENTS} WHERE marketplace = 'walm'"
CENC_TRACKING_EVENTS = f"{_RAW_EVENTS} WHERE marketplace = 'cenc'"
UNIFIED_TRACKING_EVENTS = (
    f"{_RAW_EVENTS} WHERE event_timestamp >= {AS_OF} - INTERVAL 20 MINUTES"
)

CANONICAL_TRACKING_EVENTS = _canonical(_EVENTS)
RECENT_CANONICAL_EVENTS = _canonical(f"({UNIFIED_TRACKING_EVENTS})")

REJECTED_TRACKING_EVENTS = f"""
    SELECT * EXCLUDE (shipment, company_uuid, word) FROM {_validated_events_sql(_EVENTS)}
    WHERE reason IS NOT NULL"""

TRACKING_FUNNEL = f"""
    WITH checked AS MATERIALIZED {_validated_events_sql(_EVENTS)},
    snapshots AS MATERIALIZED ({LATEST_ORDER_SNAPSHOTS}),
    stages AS (
        SELECT name,
            (SELECT count(*) FROM snapshots WHERE marketplace = upper(name)) AS orders,
            (SELECT count(*) FROM snapshots WHERE marketplace = upper(name) AND (
                enrichment_status = 'COMPLETE' OR name = 'cenc' AND enrichment_status = 'PARTIAL'))
                AS enriched,
            (SELECT count(*) FROM checked WHERE marketplace = name) AS fetched,
            (SELECT count(reason) FROM checked WHERE marketplace = name) AS skipped
        FROM (VALUES ('meli'), ('fala'), ('walm'), ('cenc')) AS known(name))
    SELECT coalesce(name, 'all') AS marketplace, sum(orders)::BIGINT AS orders,
        sum(enriched)::BIGINT AS enriched, sum(fetched)::BIGINT AS fetched,
        sum(fetched - skipped)::BIGINT AS valid, sum(skipped)::BIGINT AS skipped
    FROM stages GROUP BY ROLLUP (name)"""

TRACKING_NUMBER_FALLBACK = f"""
    SELECT marketplace_order_id, marketplace,
        coalesce(nullif(events.tracking_number, ''), shipment, 'N/A') AS tracking_number,
        CASE WHEN events.tracking_number != '' THEN 'tracking_number'
             WHEN shipment IS NOT NULL THEN IF(marketplace = 'meli', 'shipping_id', 'sub_order')
             ELSE 'none' END AS source
    FROM {_EVENTS} AS events"""

CENC_FACILITY_COURIERS = f"""
    SELECT marketplace_order_id, facility_id,
        coalesce(courier_name, CASE facility_id
            WHEN 1 THEN 'Dropshipping' WHEN 3 THEN 'Blue Express'
            WHEN 4 THEN 'Intangibles' WHEN 7 THEN 'Paris Fulfillment' END) AS facility_courier,
        {_shipping_value_sql("carrier")} AS carrier
    FROM (SELECT *, {try_parse_integer(_first_item_value_sql("facility_config_id"))} AS facility_id
          FROM {CURRENT_PAYLOADS} WHERE marketplace = 'CENC')
    LEFT JOIN facilities USING (facility_id)"""


def _raw_statuses_sql(payloads: str) -> str:
    return f"""(
    SELECT *, lower({trim_whitespace("raw_status")}) AS word FROM (
        SELECT marketplace_order_id, lower(marketplace) AS marketplace,
            unnest(statuses) AS raw_status, generate_subscripts(statuses, 1)::INT AS "position"
        FROM (SELECT *, CASE WHEN marketplace = 'MELI' THEN [{_shipping_value_sql("status")}]
                             WHEN marketplace IN ('FALA', 'WALM') THEN {extract_item_values("status")}
                             WHEN marketplace = 'CENC' THEN {extract_item_values("status_name")}
                             END AS statuses
              FROM {payloads}))
    WHERE raw_status IS NOT NULL)"""


_LOGGED_STATUSES = _raw_statuses_sql(f"({parsed('orders_enriched')})")

STATUS_NORMALIZATION = f"""
    SELECT marketplace, raw_status, coalesce({_canonical_status_sql("word")}, 'pending') AS status,
        {_canonical_status_sql("word")} IS NOT NULL AS mapped, count(*) AS occurrences
    FROM {_LOGGED_STATUSES} GROUP BY marketplace, raw_status, word"""

UNMAPPED_STATUS_REPORT = f"""
    SELECT marketplace, word AS raw_status, count(*) AS events,
        count(DISTINCT company_id) AS tenants, min(event_timestamp) AS first_seen,
        max(event_timestamp) AS last_seen
    FROM {_validated_events_sql(_EVENTS)} WHERE word != '' AND {_canonical_status_sql("word")} IS NULL
    GROUP BY marketplace, word"""

STATUS_ALIAS_CATALOG = f"""
    SELECT scope AS marketplace, word AS raw_status,
        arg_min(target, alias_id) FILTER (is_valid) AS status, count(*) AS aliases,
        coalesce(list(DISTINCT target ORDER BY target) FILTER (NOT is_valid), [])
            AS invalid_targets,
        count(DISTINCT target) FILTER (is_valid) > 1 AS conflicting
    FROM (SELECT alias_id, nullif(lower({trim_whitespace("marketplace")}), '') AS scope,
              lower({trim_whitespace("raw_status")}) AS word, status AS target,
              status IN {CANONICAL_STATUSES} AS is_valid
          FROM status_aliases)
    GROUP BY scope, word"""


def _apply_aliases_sql(words: str) -> str:
    return f"""(
    WITH aliases AS ({STATUS_ALIAS_CATALOG})
    SELECT words.*, coalesce(own.status, general.status, built_in, 'pending') AS status,
        CASE WHEN own.status IS NOT NULL THEN 'marketplace_alias'
             WHEN general.status IS NOT NULL THEN 'general_alias'
             WHEN built_in IS NOT NULL THEN 'built_in' ELSE 'default' END AS source
    FROM (SELECT *, {_canonical_status_sql("word")} AS built_in FROM {words}) AS words
    LEFT JOIN aliases AS own ON own.marketplace = words.marketplace AND own.raw_status = word
    LEFT JOIN (SELECT * FROM aliases WHERE marketplace IS NULL) AS general
        ON general.raw_status = word)"""


CUSTOM_STATUS_MAPPING = f"""
    SELECT marketplace_order_id, "position", marketplace, raw_status, status, source
    FROM {_apply_aliases_sql(_raw_statuses_sql(CURRENT_PAYLOADS))}"""


def _assign_batches_sql(events: str, group_keys: str = "") -> str:
    """Return SQL that adds a row number (``turn``) and ``batch_no`` to canonical events.

    A non-empty ``group_keys`` must end with a comma.
    """
    return f"""(
    SELECT *, (turn - 1) // 100 + 1 AS batch_no FROM (
        SELECT *, row_number() OVER (PARTITION BY {group_keys} true ORDER BY
            list_position(['meli', 'fala', 'walm', 'cenc'], marketplace),
            event_timestamp::TIMESTAMPTZ DESC, marketplace_order_id) AS turn
        FROM ({events})))"""


def _batches_sql(group_keys: str = "") -> str:
    event_json = """json_merge_patch('{}', to_json(struct_pack(
        marketplace_order_id, marketplace, company_id, event_status, event_timestamp,
        event_location, courier_name, tracking_number, notes)))"""
    return f"""
    SELECT {group_keys} batch_no, count(*)::INT AS event_count,
        list(marketplace_order_id ORDER BY turn) AS order_ids,
        json_object('events', list({event_json} ORDER BY turn))::VARCHAR AS body
    FROM {_assign_batches_sql(CANONICAL_TRACKING_EVENTS, group_keys)} GROUP BY {group_keys} batch_no"""


EVENT_BATCHES = _batches_sql()
TENANT_EVENT_BATCHES = _batches_sql("company_id, marketplace,")

RECENT_BATCHED_EVENTS = f"""
    SELECT batch_no, * EXCLUDE (turn, batch_no) FROM {_assign_batches_sql(RECENT_CANONICAL_EVENTS)}"""

_LATEST_PER_RUN = latest(
    join_scheduled_runs("orders_enriched", "processed_at", 20, 15), "run_at,"
)
REPLAYED_TRACKING_EVENTS = f"""
    WITH sent AS MATERIALIZED ({_canonical(_raw_events_sql(_LATEST_PER_RUN, "run_at,"), "run_at,")})
    SELECT *, EXISTS (
        SELECT 1 FROM sent AS earlier
        WHERE earlier.run_at = sent.run_at - INTERVAL 15 MINUTES
            AND earlier.marketplace_order_id = sent.marketplace_order_id
            AND earlier.event_timestamp = sent.event_timestamp) AS is_repeat
    FROM sent"""

VERSIONS = """(
    SELECT DISTINCT marketplace_order_id, processed_at FROM orders_enriched
    WHERE marketplace_order_id IS NOT NULL AND processed_at IS NOT NULL)"""

POLLED_VERSIONS = f"""(
    WITH versions AS (
        SELECT *, lead(processed_at) OVER (
            PARTITION BY marketplace_order_id ORDER BY processed_at) AS next_at
        FROM {VERSIONS}),
    polls AS (
        SELECT started_at, started_at - to_minutes(lookback_minutes) AS since FROM feed_runs
        WHERE feed = 'tracking' AND query_error IS NULL)
    SELECT marketplace_order_id, processed_at, count(started_at) > 0 AS is_covered,
        count(started_at) FILTER (next_at IS NULL OR started_at < next_at) > 0 AS is_seen
    FROM versions LEFT JOIN polls ON processed_at BETWEEN since AND started_at
    GROUP BY marketplace_order_id, processed_at)"""

_MISSED_SNAPSHOTS = f"""(
    SELECT * FROM orders_enriched JOIN {POLLED_VERSIONS} USING (marketplace_order_id, processed_at)
    WHERE NOT is_seen AND processed_at < {AS_OF} - INTERVAL 20 MINUTES)"""
_MISSED_EVENTS = _canonical(_raw_events_sql(latest(_MISSED_SNAPSHOTS, "processed_at,")))
RECOVERED_EVENTS = f"""
    SELECT batch_no, * EXCLUDE (turn, batch_no)
    FROM {_assign_batches_sql(_MISSED_EVENTS, "company_id, marketplace,")}"""
