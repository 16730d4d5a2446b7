"""DuckDB SQL equivalents of the queries in :mod:`orderloom.plans.orders`."""

from __future__ import annotations

from orderloom.plans.sql_fragments import (
    AS_OF,
    blank,
    from_millis,
    try_parse_integer,
    latest,
    select_latest_walm,
    parsed,
    join_scheduled_runs,
    time,
    value,
)

LATEST_ORDER_SNAPSHOTS = latest("orders_enriched")
LATEST_WALM_ORDERS = select_latest_walm("walm_raw_orders")


def _is_parseable_sql(raw_expr: str, parsed_expr: str) -> str:
    return f"({raw_expr} IS NULL OR {parsed_expr} IS NOT NULL)"


def _item_value_sql(path: str) -> str:
    return value("item", path)


def _items(snapshots: str, marketplace: str) -> str:
    return f"""(
    SELECT *, unnest(item_list) AS item, generate_subscripts(item_list, 1) AS place
    FROM ({parsed(f"({snapshots})")}) WHERE marketplace = '{marketplace}')"""


def _walm_items_sql(orders: str) -> str:
    return f"""(
    SELECT *, unnest(orderLines.orderLine) AS line,
        generate_subscripts(orderLines.orderLine, 1) AS place
    FROM ({orders}))"""


def _meli_lines_sql(snapshots: str, per: str = "") -> str:
    return f"""
    SELECT DISTINCT {per} 'meli' AS marketplace,
        coalesce({value("custom", "pack_id")}, marketplace_order_id) AS order_id,
        {value("shipping", "shipping_id")} AS shipping_id,
        CASE WHEN logistics IS NULL OR logistics = 'fulfillment' THEN 'full'
             WHEN logistics = 'self_service' THEN 'flex'
             WHEN logistics = 'cross_docking' THEN 'colecta'
             WHEN logistics = 'xd_drop_off' THEN 'centro envio'
             WHEN logistics ILIKE 'blue%' AND logistics ILIKE '%express' THEN 'bluexpress'
             ELSE logistics END AS logistic_type,
        order_status AS status, {value("shipping", "status")} AS shipping_status,
        {_item_value_sql("seller_sku")} AS seller_sku,
        {_item_value_sql("marketplace_item_id")} AS market_place_match_id, {_item_value_sql("title")} AS sku_name,
        {try_parse_integer("amount")} AS quantity, order_created_at,
        order_created_at + INTERVAL 48 HOURS AS shipping_promise_date,
        coalesce({_item_value_sql("variation_id")}, '') AS order_item_id, company_id
    FROM (SELECT *, {value("shipping", "logistic_type")} AS logistics, {_item_value_sql("quantity")} AS amount
          FROM {_items(snapshots, "MELI")})
    WHERE {_is_parseable_sql("amount", try_parse_integer("amount"))}"""


def _fala_lines_sql(snapshots: str, per: str = "") -> str:
    return f"""
    SELECT DISTINCT {per} 'fala' AS marketplace, {value("custom", "order_number")} AS order_id,
        {value("custom", "order_number")} AS shipping_id,
        {value("shipping", "shipment_provider")} AS logistic_type, order_status AS status,
        'active' AS shipping_status, {_item_value_sql("seller_sku")} AS seller_sku,
        {_item_value_sql("marketplace_sku")} AS market_place_match_id, {_item_value_sql("title")} AS sku_name,
        coalesce({try_parse_integer("amount")}, 1) AS quantity, order_created_at,
        coalesce({time("promise")}, order_created_at) AS shipping_promise_date,
        {_item_value_sql("marketplace_item_id")} AS order_item_id, company_id
    FROM (SELECT *, {value("shipping", "promised_shipping_time")} AS promise,
              {_item_value_sql("quantity")} AS amount
          FROM {_items(snapshots, "FALA")})
    WHERE {_is_parseable_sql("amount", try_parse_integer("amount"))} AND {_is_parseable_sql("promise", time("promise"))}"""


def _cenc_lines_sql(snapshots: str, per: str = "") -> str:
    return f"""
    SELECT {per} 'cenc' AS marketplace, marketplace_order_id AS order_id, sub_order AS shipping_id,
        coalesce(carrier, 'Unknown') AS logistic_type, coalesce(state, order_status) AS status,
        'active' AS shipping_status, regexp_replace(sku, '-1$', '') AS seller_sku,
        product AS market_place_match_id, title AS sku_name, coalesce(amount, 1) AS quantity,
        order_created_at, {time("arrival")} AS shipping_promise_date, order_item_id, company_id
    FROM (SELECT DISTINCT {per} marketplace_order_id, order_status, order_created_at, company_id,
              {_item_value_sql("sub_order_id")} AS sub_order, {_item_value_sql("carrier")} AS carrier,
              {_item_value_sql("status_name")} AS state, {_item_value_sql("seller_sku")} AS sku,
              {_item_value_sql("marketplace_product_id")} AS product, {_item_value_sql("product_name")} AS title,
              {try_parse_integer(_item_value_sql("quantity"))} AS amount, {_item_value_sql("arrival_date")} AS arrival,
              {_item_value_sql("order_item_id")} AS order_item_id
          FROM {_items(snapshots, "CENC")}
          WHERE {_is_parseable_sql(_item_value_sql("quantity"), try_parse_integer(_item_value_sql("quantity")))})
    WHERE {_is_parseable_sql("arrival", time("arrival"))}"""


def _walm_lines_sql(orders: str, per: str = "") -> str:
    amount = "line.orderLineQuantity.amount"
    return f"""
    SELECT DISTINCT {per} 'walm' AS marketplace, customerOrderId AS order_id,
        purchaseOrderId AS shipping_id, shippingInfo.methodCode AS logistic_type,
        state.status AS status, state.trackingInfo.packageStatus AS shipping_status,
        line.item.sku AS seller_sku, line.item.sku AS market_place_match_id,
        line.item.productName AS sku_name, {try_parse_integer(amount)} AS quantity,
        {from_millis("orderDate")} AS order_created_at,
        {from_millis("shippingInfo.estimatedShipDate")} AS shipping_promise_date,
        purchaseOrderId AS order_item_id, 'casa_lumerán' AS company_id
    FROM (SELECT *, unnest(line.orderLineStatuses.orderLineStatus) AS state
          FROM {_walm_items_sql(orders)})
    WHERE {_is_parseable_sql(amount, try_parse_integer(amount))}"""


def _feri_lines_sql(snapshots: str, per: str = "") -> str:
    return f"""
    SELECT DISTINCT {per} 'feri' AS marketplace, marketplace_order_id AS order_id,
        {value("shipping", "guia")} AS shipping_id,
        {value("shipping", "transportista")} AS logistic_type, order_status AS status,
        {value("shipping", "estado")} AS shipping_status, {_item_value_sql("producto.codigo")} AS seller_sku,
        {_item_value_sql("producto.aviso")} AS market_place_match_id, {_item_value_sql("producto.nombre")} AS sku_name,
        {try_parse_integer(_item_value_sql("unidades"))} AS quantity, order_created_at,
        {time(value("shipping", "compromiso"))} AS shipping_promise_date,
        {_item_value_sql("linea")} AS order_item_id, company_id
    FROM {_items(snapshots, "FERI")}"""


def _lines(snapshots: str, walm_orders: str, per: str = "") -> str:
    queries = [
        build_sql(snapshots, per)
        for build_sql in (_meli_lines_sql, _fala_lines_sql, _cenc_lines_sql)
    ]
    return " UNION ALL ".join(
        f"({query})" for query in [*queries, _walm_lines_sql(walm_orders, per)]
    )


def _numbered_lines_sql(lines: str, per: str = "") -> str:
    """Build SQL that adds ``line_no`` within each order and the order's rejection ``reason``."""
    return f"""(
    SELECT *, coalesce(seller_sku, 'None') AS sku_key, row_number() OVER ordered AS line_no,
        first_value(marketplace) OVER ordered AS market_place,
        CASE WHEN order_id IS NULL THEN 'missing_order_id'
             WHEN bool_or(quantity IS NULL) OVER whole THEN 'missing_quantity'
             WHEN first_value(order_created_at) OVER ordered IS NULL THEN 'missing_created_at'
             END AS reason,
        count(*) OVER whole AS line_count
    FROM ({lines})
    WINDOW whole AS (PARTITION BY {per} order_id), ordered AS (PARTITION BY {per} order_id ORDER BY
        list_position(['walm', 'cenc', 'fala', 'meli'], marketplace), order_created_at DESC,
        order_item_id NULLS FIRST, shipping_id NULLS FIRST, logistic_type NULLS FIRST,
        status NULLS FIRST, shipping_status NULLS FIRST, seller_sku NULLS FIRST,
        market_place_match_id NULLS FIRST, sku_name NULLS FIRST, quantity NULLS FIRST,
        shipping_promise_date NULLS FIRST, company_id NULLS FIRST))"""


def _santiago_time_sql(timestamp_expr: str) -> str:
    local_time = f"timezone('America/Santiago', {timestamp_expr})"
    utc_offset = f"make_timestamp(epoch_us({timestamp_expr}) - epoch_us({local_time}))"
    return f"strftime({local_time}, '%Y-%m-%dT%H:%M:%S') || strftime({utc_offset}, '-%H:%M')"


def _documents_sql(
    lines: str, per: str = "", quantity: str = "arg_max(quantity, line_no)"
) -> str:
    return f"""
    WITH accepted AS MATERIALIZED (SELECT * FROM {_numbered_lines_sql(lines, per)} WHERE reason IS NULL),
    entries AS (
        SELECT {per} order_id, sku_key, struct_pack(
            seller_sku := sku_key, quantity := {quantity},
            name := arg_max(coalesce(sku_name, 'None'), line_no),
            market_place_match_id := arg_max(coalesce(market_place_match_id, 'None'), line_no),
            order_item_id := arg_max(coalesce(order_item_id, 'None'), line_no)) AS entry
        FROM accepted GROUP BY {per} order_id, sku_key),
    nested AS (
        SELECT {per} order_id, list(entry ORDER BY sku_key) AS sku FROM entries
        GROUP BY {per} order_id HAVING bool_and(entry.quantity IS NOT NULL))
    SELECT {per} order_id, coalesce(shipping_id, 'None') AS shipping_id,
        coalesce(status, 'None') AS status, coalesce(shipping_status, 'None') AS shipping_status,
        coalesce(logistic_type, 'None') AS logistic_type, market_place,
        {_santiago_time_sql("order_created_at")} AS order_created_at,
        {_santiago_time_sql("shipping_promise_date")} AS shipping_promise_date,
        coalesce(company_id, 'None') AS client_id, sku
    FROM accepted JOIN nested USING ({per} order_id) WHERE line_no = 1"""


MELI_ORDER_LINES = _meli_lines_sql(LATEST_ORDER_SNAPSHOTS)
FALA_ORDER_LINES = _fala_lines_sql(LATEST_ORDER_SNAPSHOTS)
CENC_ORDER_LINES = _cenc_lines_sql(LATEST_ORDER_SNAPSHOTS)
WALM_ORDER_LINES = _walm_lines_sql(LATEST_WALM_ORDERS)
CURRENT_ORDER_LINES = _lines(LATEST_ORDER_SNAPSHOTS, LATEST_WALM_ORDERS)

_CUTOFF = f"{AS_OF} - INTERVAL 65 MINUTES"
_RECENT_SNAPSHOTS = (
    f"SELECT * FROM ({LATEST_ORDER_SNAPSHOTS}) WHERE processed_at >= {_CUTOFF}"
)
UNIFIED_ORDER_LINES = _lines(
    _RECENT_SNAPSHOTS,
    f"SELECT * FROM ({LATEST_WALM_ORDERS}) WHERE {from_millis('orderDate')} >= {_CUTOFF}",
)

CUSTOM_MARKETPLACE_LINES = f"""
    {CURRENT_ORDER_LINES} UNION ALL ({_feri_lines_sql(LATEST_ORDER_SNAPSHOTS)})"""

ORDER_DOCUMENTS = _documents_sql(CURRENT_ORDER_LINES)
SUMMED_ORDER_DOCUMENTS = _documents_sql(
    CURRENT_ORDER_LINES, quantity="TRY_CAST(sum(quantity) AS BIGINT)"
)
RECENT_ORDER_DOCUMENTS = _documents_sql(UNIFIED_ORDER_LINES)

_LATEST_PER_RUN = latest(
    join_scheduled_runs("orders_enriched", "processed_at", 65, 60), "run_at,"
)
_WALM_PER_RUN = select_latest_walm(
    join_scheduled_runs("walm_raw_orders", "created_at", 65, 60), "run_at,"
)
REPLAYED_ORDER_DOCUMENTS = _documents_sql(
    _lines(
        _LATEST_PER_RUN,
        f"""SELECT * FROM ({_WALM_PER_RUN})
            WHERE {from_millis("orderDate")} >= run_at - INTERVAL 65 MINUTES""",
        "run_at,",
    ),
    "run_at,",
)

FERI_DOCUMENTS_BY_JOB = f"""
    SELECT 'backfill' AS job, *
    FROM ({_documents_sql(_feri_lines_sql(_LATEST_PER_RUN, "run_at,"), "run_at,")})
    UNION ALL SELECT 'run', {AS_OF}, * FROM ({_documents_sql(_feri_lines_sql(_RECENT_SNAPSHOTS))})
    UNION ALL SELECT 'stream', NULL, * FROM ({_documents_sql(_feri_lines_sql(LATEST_ORDER_SNAPSHOTS))})"""

REJECTED_ORDERS = f"""
    SELECT order_id, marketplace, company_id, reason, line_count
    FROM {_numbered_lines_sql(CURRENT_ORDER_LINES)} WHERE reason IS NOT NULL AND line_no = 1"""

OVERWRITTEN_SKU_QUANTITIES = f"""
    SELECT order_id, sku_key AS seller_sku, market_place, count(*) AS line_count,
        arg_max(quantity, line_no) AS sent_quantity,
        TRY_CAST(sum(quantity) AS BIGINT) AS total_quantity
    FROM {_numbered_lines_sql(CURRENT_ORDER_LINES)} WHERE reason IS NULL
    GROUP BY order_id, sku_key, market_place HAVING count(*) > 1"""

REJECTED_ORDER_ITEMS = f"""
    WITH texts(marketplace, source_order_id, place, amount, promise) AS (
        SELECT 'meli', marketplace_order_id, place, {_item_value_sql("quantity")}, NULL
        FROM {_items(LATEST_ORDER_SNAPSHOTS, "MELI")}
        UNION ALL
        SELECT 'fala', marketplace_order_id, place, {_item_value_sql("quantity")},
            {value("shipping", "promised_shipping_time")}
        FROM {_items(LATEST_ORDER_SNAPSHOTS, "FALA")}
        UNION ALL
        SELECT 'cenc', marketplace_order_id, place, {_item_value_sql("quantity")}, {_item_value_sql("arrival_date")}
        FROM {_items(LATEST_ORDER_SNAPSHOTS, "CENC")}
        UNION ALL
        SELECT 'walm', purchaseOrderId, place, line.orderLineQuantity.amount, NULL
        FROM {_walm_items_sql(LATEST_WALM_ORDERS)}),
    judged AS (SELECT *, {_is_parseable_sql("amount", try_parse_integer("amount"))} AS counts FROM texts)
    SELECT marketplace, source_order_id, place::INT AS "position",
        IF(counts, 'promise', 'quantity') AS field, IF(counts, promise, amount) AS raw_value
    FROM judged WHERE NOT (counts AND {_is_parseable_sql("promise", time("promise"))})"""

ORDER_STATUS_PERIODS = f"""
    WITH versions AS ({latest("orders_enriched", "processed_at,")}),
    islands AS (
        SELECT *, row_number() OVER (PARTITION BY marketplace_order_id ORDER BY processed_at)
            - row_number() OVER (
                PARTITION BY marketplace_order_id, order_status ORDER BY processed_at) AS island
        FROM versions WHERE NOT {blank("marketplace_order_id")} AND processed_at IS NOT NULL)
    SELECT marketplace_order_id, min(processed_at) AS valid_from,
        lead(min(processed_at)) OVER (
            PARTITION BY marketplace_order_id ORDER BY min(processed_at)) AS valid_to,
        order_status, count(*) AS versions
    FROM islands GROUP BY marketplace_order_id, order_status, island"""

CURRENT_ORDERS = latest(
    """(SELECT *, count(*) OVER same_order AS snapshots,
            min(processed_at) OVER same_order AS first_processed_at
        FROM orders_enriched WINDOW same_order AS (PARTITION BY marketplace_order_id))"""
)

_POLLED_SNAPSHOTS = f"""(
    SELECT *, count(*) OVER (PARTITION BY run_at, marketplace_order_id) AS snapshots
    FROM {join_scheduled_runs("orders_enriched", "processed_at", 20, 15)})"""
POLL_WINDOW_SNAPSHOTS = f"""
    SELECT run_at AS window_end, marketplace_order_id, snapshots, marketplace, order_status,
        enrichment_status, processed_at
    FROM ({latest(_POLLED_SNAPSHOTS, "run_at,")})"""
