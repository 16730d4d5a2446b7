"""Map each named query that has an exact expected result to its reference SQL."""

from orderloom.plans import (
    audits,
    audits_sql,
    delivery,
    delivery_sql,
    forecasts,
    forecasts_sql,
    operations,
    orders,
    orders_sql,
    shipments,
    shipments_sql,
    store,
    store_sql,
    tracking,
    tracking_sql,
)

REFERENCE_QUERIES = {
    orders.latest_order_snapshots: orders_sql.LATEST_ORDER_SNAPSHOTS,
    orders.latest_walm_orders: orders_sql.LATEST_WALM_ORDERS,
    orders.order_status_periods: orders_sql.ORDER_STATUS_PERIODS,
    orders.meli_order_lines: orders_sql.MELI_ORDER_LINES,
    orders.fala_order_lines: orders_sql.FALA_ORDER_LINES,
    orders.cenc_order_lines: orders_sql.CENC_ORDER_LINES,
    orders.walm_order_lines: orders_sql.WALM_ORDER_LINES,
    orders.unified_order_lines: orders_sql.UNIFIED_ORDER_LINES,
    orders.custom_marketplace_lines: orders_sql.CUSTOM_MARKETPLACE_LINES,
    orders.order_documents: orders_sql.ORDER_DOCUMENTS,
    orders.summed_order_documents: orders_sql.SUMMED_ORDER_DOCUMENTS,
    orders.rejected_orders: orders_sql.REJECTED_ORDERS,
    orders.rejected_order_items: orders_sql.REJECTED_ORDER_ITEMS,
    orders.overwritten_sku_quantities: orders_sql.OVERWRITTEN_SKU_QUANTITIES,
    orders.order_feed_run: orders_sql.RECENT_ORDER_DOCUMENTS,
    orders.order_feed_backfill: orders_sql.REPLAYED_ORDER_DOCUMENTS,
    orders.order_feed_stream: orders_sql.ORDER_DOCUMENTS,
    orders.current_orders_stream: orders_sql.CURRENT_ORDERS,
    orders.poll_window_snapshots: orders_sql.POLL_WINDOW_SNAPSHOTS,
    tracking.item_status_rollup: tracking_sql.ITEM_STATUS_ROLLUP,
    tracking.meli_tracking_events: tracking_sql.MELI_TRACKING_EVENTS,
    tracking.fala_tracking_events: tracking_sql.FALA_TRACKING_EVENTS,
    tracking.walm_tracking_events: tracking_sql.WALM_TRACKING_EVENTS,
    tracking.cenc_tracking_events: tracking_sql.CENC_TRACKING_EVENTS,
    tracking.unified_tracking_events: tracking_sql.UNIFIED_TRACKING_EVENTS,
    tracking.canonical_tracking_events: tracking_sql.CANONICAL_TRACKING_EVENTS,
    tracking.rejected_tracking_events: tracking_sql.REJECTED_TRACKING_EVENTS,
    tracking.tracking_funnel: tracking_sql.TRACKING_FUNNEL,
    tracking.tracking_number_fallback: tracking_sql.TRACKING_NUMBER_FALLBACK,
    tracking.cenc_facility_couriers: tracking_sql.CENC_FACILITY_COURIERS,
    tracking.status_normalization: tracking_sql.STATUS_NORMALIZATION,
    tracking.unmapped_status_report: tracking_sql.UNMAPPED_STATUS_REPORT,
    tracking.status_alias_catalog: tracking_sql.STATUS_ALIAS_CATALOG,
    tracking.custom_status_mapping: tracking_sql.CUSTOM_STATUS_MAPPING,
    tracking.event_batches: tracking_sql.EVENT_BATCHES,
    tracking.tenant_event_batches: tracking_sql.TENANT_EVENT_BATCHES,
    tracking.tracking_feed_run: tracking_sql.RECENT_BATCHED_EVENTS,
    tracking.tracking_feed_backfill: tracking_sql.REPLAYED_TRACKING_EVENTS,
    tracking.tracking_feed_stream: tracking_sql.CANONICAL_TRACKING_EVENTS,
    store.ingest_request_validation: store_sql.INGEST_REQUEST_VALIDATION,
    store.ingest_event_outcomes: store_sql.INGEST_EVENT_OUTCOMES,
    store.ingest_replies: store_sql.INGEST_REPLIES,
    store.unmatched_event_orders: store_sql.UNMATCHED_EVENT_ORDERS,
    store.tenant_mismatches: store_sql.TENANT_MISMATCHES,
    store.tracking_ingest_run: store_sql.HISTORY_AFTER_INGEST,
    store.tracking_ingest_stream: store_sql.HISTORY_AFTER_INGEST,
    store.tracking_sync_to_history: store_sql.HISTORY_AFTER_SYNC,
    store.dedupe_event_stream: store_sql.FIRST_EVENT_COPIES,
    store.order_id_bridge: store_sql.ORDER_ID_BRIDGE,
    store.tenant_history_export: store_sql.TENANT_EXPORT_MANIFEST,
    store.history_compaction: store_sql.COMPACTED_HISTORY,
    store.history_isolation_audit: store_sql.HISTORY_ISOLATION_AUDIT,
    store.history_reconciliation: store_sql.HISTORY_RECONCILIATION,
    store.history_repair_events: store_sql.HISTORY_REPAIR_EVENTS,
    delivery.deliver_orders: delivery_sql.ORDER_DELIVERIES,
    delivery.deliver_event_batches: delivery_sql.BATCH_DELIVERIES,
    delivery.delivery_outcomes: delivery_sql.DELIVERY_OUTCOMES,
    delivery.order_delivery_summary: delivery_sql.ORDER_DELIVERY_SUMMARY,
    delivery.batch_delivery_summary: delivery_sql.BATCH_DELIVERY_SUMMARY,
    delivery.order_redelivery_queue: delivery_sql.ORDER_REDELIVERY_QUEUE,
    delivery.order_redelivery_documents: delivery_sql.ORDER_REDELIVERY_DOCUMENTS,
    delivery.run_metrics: delivery_sql.RUN_METRICS,
    delivery.snapshots_missed_by_runs: delivery_sql.SNAPSHOTS_MISSED_BY_RUNS,
    delivery.delivery_error_alerts_stream: delivery_sql.DELIVERY_ERROR_RATES,
    delivery.sync_latency_stream: delivery_sql.SYNC_LATENCIES,
    shipments.status_daily_counts: shipments_sql.STATUS_DAILY_COUNTS,
    shipments.tenant_event_counts: shipments_sql.TENANT_EVENT_COUNTS,
    shipments.tracking_coverage: shipments_sql.TRACKING_COVERAGE,
    shipments.order_promise_outcomes: shipments_sql.ORDER_PROMISE_OUTCOMES,
    shipments.on_time_rate: shipments_sql.ON_TIME_RATE,
    shipments.order_timeline: shipments_sql.ORDER_TIMELINE,
    shipments.orders_in_transit: shipments_sql.ORDERS_IN_TRANSIT,
    shipments.status_transitions: shipments_sql.STATUS_TRANSITIONS,
    shipments.courier_scorecard: shipments_sql.COURIER_SCORECARD,
    shipments.daily_shipment_backlog: shipments_sql.DAILY_SHIPMENT_BACKLOG,
    shipments.status_counts_stream: shipments_sql.STATUS_COUNTS,
    shipments.silent_shipments_stream: shipments_sql.SILENT_SHIPMENTS,
    audits.payload_key_drift: audits_sql.PAYLOAD_KEY_DRIFT,
    audits.order_id_collisions: audits_sql.ORDER_ID_COLLISIONS,
    audits.walm_source_reconciliation: audits_sql.WALM_SOURCE_RECONCILIATION,
    audits.shipment_groups: audits_sql.SHIPMENT_GROUPS,
    audits.product_identity_groups: audits_sql.PRODUCT_IDENTITY_GROUPS,
    forecasts.delivery_outcome_odds: forecasts_sql.DELIVERY_OUTCOME_ODDS,
    operations.order_redelivery_run: delivery_sql.REDELIVERED_ORDERS,
    operations.missed_event_recovery: tracking_sql.RECOVERED_EVENTS,
    operations.skipped_event_replay: store_sql.REPLAYED_SKIPPED_EVENTS,
    operations.marketplace_onboarding: orders_sql.FERI_DOCUMENTS_BY_JOB,
}
