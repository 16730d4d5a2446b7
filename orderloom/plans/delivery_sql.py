"""DuckDB SQL equivalents of the queries in :mod:`orderloom.plans.delivery`."""

from __future__ import annotations

from orderloom.plans.orders_sql import ORDER_DOCUMENTS
from orderloom.plans.sql_fragments import (
    AS_OF,
    blank,
    try_parse_json,
    elements,
    floor_to_minutes,
    try_parse_integer,
    utc_date,
    value,
)
from orderloom.plans.tracking_sql import EVENT_BATCHES, POLLED_VERSIONS, VERSIONS

ORDER_DELIVERIES = f"""
    SELECT order_id, market_place, coalesce(tries, 1) AS attempts,
        coalesce(waited, 0) AS waited_seconds, coalesce(said LIKE 'Success%', true) AS ok,
        coalesce(said, 'Success: 200') AS message
    FROM ({ORDER_DOCUMENTS}) LEFT JOIN (VALUES
        ('0', 4, 7, 'Failed: 503 - busy'), ('1', 1, 0, 'Failed: 429 - slow down'),
        ('2', 3, 3, 'Success: 200'), ('3', 1, 0, 'Success: 201'), ('4', 4, 7, 'Timeout after 30s'),
        ('5', 1, 0, 'Exception: refused')) AS script(ending, tries, waited, said)
    ON ending = right(order_id, 1)"""

BATCH_DELIVERIES = f"""
    SELECT batch_no, event_count, coalesce(tries, 1) AS attempts,
        coalesce(waited, 0) AS waited_seconds, coalesce(said LIKE 'Success%', true) AS ok,
        IF(ok, event_count, NULL)::BIGINT AS created, coalesce(said, 'Success: 200') AS message
    FROM ({EVENT_BATCHES}) LEFT JOIN (VALUES
        (1, 2, 1, 'Success: 200'), (2, 4, 7, 'Failed: 503 - busy'),
        (3, 1, 0, 'Failed: 201 - queued'), (4, 1, 0, 'Connection error: refused'),
        (5, 4, 7, 'Timeout after 30s')) AS script(ending, tries, waited, said)
    ON ending = batch_no % 10"""

_IS_SUCCESS = (
    "coalesce(http_status = 200 OR http_status = 201 AND feed = 'orders', false)"
)
_SENDS = f"""(
    SELECT *, min(sent_at) OVER (PARTITION BY send_id) AS started_at, {_IS_SUCCESS} AS ok,
        coalesce(IF(http_status IS NULL, error_kind = 'timeout', http_status >= 500), false)
            AS retryable,
        CASE WHEN {_IS_SUCCESS} THEN 'Success: ' || http_status
             WHEN http_status IS NOT NULL THEN concat(
                 'Failed: ', http_status, ' - ', left(response_text, IF(feed = 'orders', 100, 200)))
             WHEN error_kind = 'timeout' THEN 'Timeout after 30s'
             WHEN feed = 'orders' THEN concat('Exception: ', response_text)
             WHEN error_kind = 'connection' THEN concat('Connection error: ', response_text)
             WHEN error_kind = 'request' THEN concat('Request exception: ', response_text)
             ELSE concat('Unexpected exception: ', response_text) END AS message
    FROM delivery_attempts
    QUALIFY row_number() OVER (PARTITION BY send_id ORDER BY attempt_no DESC) = 1)"""

DELIVERY_OUTCOMES = f"""
    SELECT send_id, run_id, feed, started_at, attempt_no AS attempts, ok, retryable, message
    FROM {_SENDS}"""

ORDER_DELIVERY_SUMMARY = f"""
    SELECT run_id, count(*) AS total_orders, count(*) FILTER (ok) AS successful,
        count(*) FILTER (NOT ok) AS failed,
        coalesce(list(
            'Order ' || coalesce(order_id, 'unknown') || ' (' || coalesce(marketplace, 'unknown')
                || '): ' || message
            ORDER BY started_at, send_id) FILTER (NOT ok), [])[:10] AS errors
    FROM {_SENDS} WHERE feed = 'orders' GROUP BY run_id"""


def _response_count_sql(key: str) -> str:
    return f"coalesce({try_parse_integer(value('reply', key))}, 0)::HUGEINT"


BATCH_DELIVERY_SUMMARY = f"""
    WITH replied AS (
        SELECT *, coalesce(event_count, 0) AS events,
            IF(ok AND len(json_keys({try_parse_json("response_text")})) > 0, response_text, NULL)::JSON
                AS reply
        FROM {_SENDS} WHERE feed = 'tracking'),
    described AS (
        SELECT *, CASE WHEN NOT ok
            THEN ['Batch ' || coalesce(batch_no::VARCHAR, 'unknown') || ': ' || message]
            ELSE [e ->> '$' FOR e IN {elements("reply", "$.details.error_messages")}
                  IF json_type(e) = 'VARCHAR'] END AS messages
        FROM replied)
    SELECT run_id, count(*) AS batches, sum(events)::BIGINT AS total_events,
        TRY_CAST(sum(IF(ok AND reply IS NULL, events, {_response_count_sql("created")} + {_response_count_sql("updated")}))
            AS BIGINT) AS successful,
        TRY_CAST(sum({_response_count_sql("skipped")}) AS BIGINT) AS skipped,
        TRY_CAST(sum(IF(ok, {_response_count_sql("errors")}, events)) AS BIGINT) AS failed,
        flatten(list(coalesce(messages, []) ORDER BY started_at, send_id))[:10] AS errors
    FROM described GROUP BY run_id"""

ORDER_REDELIVERY_QUEUE = f"""
    SELECT marketplace, order_id, count(*) AS failed_sends, min(started_at) AS failing_since,
        bool_or(any_ok) AS ever_delivered,
        last(retryable ORDER BY started_at, send_id) AS retryable,
        last(message ORDER BY started_at, send_id) AS message
    FROM (SELECT *, bool_or(ok) OVER (PARTITION BY marketplace, order_id) AS any_ok
          FROM {_SENDS} WHERE feed = 'orders' AND order_id IS NOT NULL
          QUALIFY NOT bool_or(ok) OVER (
              PARTITION BY marketplace, order_id ORDER BY started_at DESC, send_id DESC))
    GROUP BY marketplace, order_id"""

ORDER_REDELIVERY_DOCUMENTS = f"""
    SELECT documents.*, failing_since
    FROM ({ORDER_DOCUMENTS}) AS documents JOIN ({ORDER_REDELIVERY_QUEUE}) AS waiting
        ON waiting.order_id = documents.order_id AND marketplace = market_place"""

REDELIVERED_ORDERS = f"""
    WITH sent AS MATERIALIZED (
        SELECT marketplace, waiting.order_id, attempts, ok, sends.message
        FROM ({ORDER_REDELIVERY_QUEUE}) AS waiting LEFT JOIN ({ORDER_DELIVERIES}) AS sends
            ON waiting.order_id = sends.order_id AND marketplace = market_place),
    extended AS (
        SELECT * FROM delivery_attempts UNION ALL BY NAME
        SELECT (SELECT max(send_id) FROM delivery_attempts) + row_number() OVER () AS send_id,
            'orders' AS feed, {AS_OF} AS sent_at, marketplace, order_id,
            IF(ok, 200, 500) AS http_status
        FROM sent WHERE ok IS NOT NULL),
    remaining AS (WITH delivery_attempts AS (FROM extended) {ORDER_REDELIVERY_QUEUE})
    SELECT sent.marketplace, sent.order_id,
        CASE WHEN ok THEN 'delivered' WHEN NOT ok THEN 'failed' ELSE 'no_document' END AS outcome,
        coalesce(attempts, 0) AS attempts, sent.message, coalesce(failed_sends, 0) AS failed_sends,
        failing_since
    FROM sent LEFT JOIN remaining ON sent.order_id = remaining.order_id
        AND sent.marketplace IS NOT DISTINCT FROM remaining.marketplace"""

RUN_METRICS = f"""
    SELECT * EXCLUDE (mean_query_ms), units / runs AS units_per_run,
        failed_units / nullif(units, 0) AS error_rate,
        failed_units / nullif(units, 0) < 0.01 AS meets_target, mean_query_ms
    FROM (
        SELECT feed, {utc_date("started_at")} AS run_date, count(*) AS runs,
            count(query_error) AS failed_runs,
            count(*) FILTER (ended - epoch_us(started_at) >= 5000000) AS slow_runs,
            sum(coalesce(total_orders, 0) + coalesce(total_events, 0))::BIGINT AS units,
            sum(coalesce(orders.failed, 0) + coalesce(batches.failed, 0))::BIGINT AS failed_units,
            avg(query_ms) AS mean_query_ms
        FROM feed_runs
        LEFT JOIN ({ORDER_DELIVERY_SUMMARY}) AS orders USING (run_id)
        LEFT JOIN ({BATCH_DELIVERY_SUMMARY}) AS batches USING (run_id)
        LEFT JOIN (
            SELECT run_id,
                max(epoch_us(sent_at) + coalesce(duration_ms, 0)::HUGEINT * 1000) AS ended
            FROM delivery_attempts GROUP BY run_id) USING (run_id)
        GROUP BY ALL)"""

SNAPSHOTS_MISSED_BY_RUNS = f"""
    SELECT {utc_date("processed_at")} AS processed_date, count(*) AS versions,
        count(*) FILTER (is_seen) AS seen,
        count(*) FILTER (is_covered AND NOT is_seen) AS superseded,
        count(*) FILTER (NOT is_covered) AS uncovered
    FROM {POLLED_VERSIONS} GROUP BY ALL"""

DELIVERY_ERROR_RATES = f"""
    SELECT *, failed / attempts AS error_rate, 100 * failed >= attempts AS alert FROM (
        SELECT feed, window_start, count(*) AS attempts, count(*) FILTER (NOT {_IS_SUCCESS}) AS failed
        FROM (SELECT *,
                  {floor_to_minutes("sent_at", 15)} - to_minutes(unnest([0, 15, 30, 45])) AS window_start
              FROM (SELECT DISTINCT * FROM delivery_attempts))
        GROUP BY feed, window_start)"""

SYNC_LATENCIES = f"""
    SELECT marketplace_order_id, processed_at, stored_at,
        (epoch_us(stored_at) - epoch_us(processed_at)) / 1e6 AS latency_seconds
    FROM {VERSIONS}
    LEFT JOIN (
        SELECT registry.order_id AS marketplace_order_id, event_timestamp AS processed_at,
            min(created_at) AS stored_at
        FROM shipment_tracking AS stored
        JOIN order_registry AS registry ON registry.id = stored.order_id
        WHERE created_at BETWEEN event_timestamp AND event_timestamp + INTERVAL 24 HOURS
        GROUP BY ALL) USING (marketplace_order_id, processed_at)
    WHERE NOT {blank("marketplace_order_id")}"""
