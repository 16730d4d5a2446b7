"""DuckDB SQL reference queries for :mod:`orderloom.plans.audits`.

The ``EXACT_`` statements compute the exact values that the approximate queries estimate.
"""

from __future__ import annotations

from orderloom.plans.orders_sql import (
    CURRENT_ORDER_LINES,
    LATEST_ORDER_SNAPSHOTS,
    LATEST_WALM_ORDERS,
)
from orderloom.plans.sql_fragments import (
    blank,
    extract_item_values,
    parsed,
    trim_whitespace,
    utc_date,
    value,
)
from orderloom.plans.tracking_sql import CURRENT_PAYLOADS, walm_status_rollup_sql

_PARSED_SNAPSHOTS = f"({parsed('orders_enriched')})"

PAYLOAD_KEY_DRIFT = f"""
    SELECT marketplace, json_column, json_key, count(*) AS snapshots,
        min(processed_at) AS first_seen, max(processed_at) AS last_seen
    FROM (SELECT *, unnest(list_distinct(json_keys)) AS json_key FROM (
        SELECT marketplace, processed_at,
            unnest(['items', 'shipping_info', 'buyer_info', 'custom_fields']) AS json_column,
            unnest([flatten([json_keys(item) FOR item IN item_list]), json_keys(shipping),
                    json_keys(buyer), json_keys(custom)]) AS json_keys
        FROM {_PARSED_SNAPSHOTS}))
    GROUP BY ALL"""

ORDER_ID_COLLISIONS = f"""
    SELECT owners.*, owners.marketplace IS DISTINCT FROM winner.marketplace
        OR owners.company_id IS DISTINCT FROM winner.company_id AS hidden
    FROM (SELECT marketplace_order_id, marketplace, company_id, count(*) AS snapshots,
              max(processed_at) AS last_processed_at
          FROM orders_enriched WHERE NOT {blank("marketplace_order_id")}
          GROUP BY marketplace_order_id, marketplace, company_id
          QUALIFY count(*) OVER (PARTITION BY marketplace_order_id) > 1) AS owners
    JOIN ({LATEST_ORDER_SNAPSHOTS}) AS winner USING (marketplace_order_id)"""

_RAW_STATUSES = """flatten([
    [state.status FOR state IN line.orderLineStatuses.orderLineStatus]
    FOR line IN orderLines.orderLine])"""
WALM_SOURCE_RECONCILIATION = f"""
    SELECT purchase_order_id, raw_lines, enriched_lines, raw_status, enriched_status,
        CASE WHEN enriched_status IS NULL THEN 'raw_only'
             WHEN raw_status IS NULL THEN 'enriched_only'
             WHEN raw_lines != enriched_lines THEN 'lines_differ'
             WHEN raw_status != enriched_status THEN 'status_differs' ELSE 'agree' END AS verdict
    FROM (SELECT purchaseOrderId AS purchase_order_id,
              coalesce(len(orderLines.orderLine), 0)::INT AS raw_lines,
              {walm_status_rollup_sql(_RAW_STATUSES)} AS raw_status
          FROM ({LATEST_WALM_ORDERS}))
    FULL JOIN (SELECT marketplace_order_id AS purchase_order_id,
                   coalesce(len(item_list), 0)::INT AS enriched_lines,
                   {walm_status_rollup_sql(extract_item_values("status"))} AS enriched_status
               FROM {CURRENT_PAYLOADS} WHERE marketplace = 'WALM') USING (purchase_order_id)
    WHERE purchase_order_id IS NOT NULL"""


def _connected_components_sql(links_sql: str) -> str:
    """Return SQL that labels each node with the smallest node in its connected component.

    ``links_sql`` must select ``(scope, node, link)``; components are computed per scope.
    """
    return f"""(
    WITH RECURSIVE links AS MATERIALIZED ({links_sql}),
    spokes AS (
        SELECT DISTINCT scope, node, min(node) OVER (PARTITION BY scope, link) AS hub
        FROM links WHERE link IS NOT NULL),
    edges(scope, near, far) AS MATERIALIZED (
        SELECT scope, node, hub FROM spokes UNION SELECT scope, hub, node FROM spokes),
    reached(scope, node, root) AS (
        SELECT DISTINCT scope, node, node FROM links
        WHERE NOT EXISTS (
            SELECT 1 FROM edges WHERE edges.scope = links.scope AND near = node AND far < node)
        UNION
        SELECT reached.scope, far, root
        FROM reached JOIN edges ON edges.scope = reached.scope AND near = node WHERE far > root)
    SELECT scope, node, min(root) AS root FROM reached GROUP BY scope, node)"""


_TRACKING_NUMBER = f"coalesce({value('shipping', 'tracking_number')}, {value('shipping', 'tracking_code')})"
_SHIPMENT_LINKS = f"""
    SELECT DISTINCT '' AS scope, marketplace_order_id AS node,
        IF(marketplace IS NOT NULL AND {trim_whitespace("code")} NOT IN ('', 'N/A'),
           [marketplace, kind, {trim_whitespace("code")}], NULL) AS link
    FROM (SELECT marketplace_order_id, marketplace, unnest(['pack', 'shipment', 'label']) AS kind,
              unnest([{value("custom", "pack_id")}, {value("shipping", "shipping_id")}, {_TRACKING_NUMBER}])
                  AS code
          FROM {_PARSED_SNAPSHOTS} WHERE NOT {blank("marketplace_order_id")})"""

SHIPMENT_GROUPS = f"""
    SELECT node AS marketplace_order_id, root AS group_id,
        count(*) OVER (PARTITION BY root) AS group_size
    FROM {_connected_components_sql(_SHIPMENT_LINKS)}"""

PRODUCT_IDENTITY_GROUPS = f"""
    WITH listings AS MATERIALIZED (
        SELECT company_id AS scope, seller_sku AS node,
            IF({blank("market_place_match_id")}, NULL, [marketplace, market_place_match_id]) AS link
        FROM ({CURRENT_ORDER_LINES}) WHERE NOT {blank("company_id")} AND NOT {blank("seller_sku")})
    SELECT scope AS company_id, node AS seller_sku, root AS product_sku,
        count(*) OVER product AS sku_count, (sum(count(*)) OVER product)::BIGINT AS product_lines
    FROM listings JOIN {_connected_components_sql("SELECT * FROM listings")} USING (scope, node)
    GROUP BY scope, node, root WINDOW product AS (PARTITION BY scope, root)"""

EXACT_ACTIVE_ORDERS = f"""
    SELECT company_id, day, count(*) AS snapshots, count(DISTINCT marketplace_order_id) AS orders
    FROM (SELECT *, {utc_date("processed_at")} AS day FROM orders_enriched
          WHERE marketplace_order_id IS NOT NULL AND company_id IS NOT NULL
              AND processed_at IS NOT NULL)
    GROUP BY CUBE (company_id, day) HAVING count(*) > 0"""

EXACT_INGEST_LAGS = """
    SELECT company_id,
        list_sort(list((epoch_us(created_at) - epoch_us(event_timestamp)) / 1e6)) AS lags
    FROM shipment_tracking WHERE created_at IS NOT NULL
    GROUP BY ROLLUP (company_id) HAVING count(*) > 0"""

EXACT_KEY_COUNTS = f"""
    SELECT dimension, value, count(*) AS occurrences,
        (sum(count(*)) OVER (PARTITION BY dimension))::BIGINT AS total
    FROM (SELECT 'order' AS dimension, marketplace_order_id AS value FROM orders_enriched
          UNION ALL SELECT 'tenant', company_id FROM orders_enriched
          UNION ALL SELECT 'sku', unnest({extract_item_values("seller_sku")}) FROM {_PARSED_SNAPSHOTS})
    WHERE value IS NOT NULL GROUP BY dimension, value"""
