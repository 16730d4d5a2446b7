"""Audit queries over the logs: data quality, volume and entity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators import audits, groups, sketches
from orderloom.operators.order_lines import order_lines
from orderloom.plans.orders import load_current_items
from orderloom.plans.results import stored
from orderloom.sources.inputs import Inputs


def payload_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each marketplace's JSON keys were first and last seen, to detect schema drift."""
    return audits.payload_key_drift(
        Inputs(spark, data_dir).read_spread("orders_enriched")
    )


def order_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order ids shared across marketplaces or tenants, which collide during deduplication."""
    return audits.order_id_collisions(_snapshots(spark, data_dir))


def walm_source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the two walm logs; the order feed reads one and the tracking feed the other."""
    inputs = Inputs(spark, data_dir)
    return audits.walm_source_reconciliation(
        inputs.read("orders_enriched"), inputs.read("walm_raw_orders")
    )


def shipment_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group orders connected by shared packs, shipments or tracking numbers."""
    return groups.build_shipment_groups(
        Inputs(spark, data_dir).read_spread("orders_enriched")
    )


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each tenant's renamed and relisted SKUs to their canonical product."""
    return groups.build_product_groups(order_lines(load_current_items(spark, data_dir)))


def approx_active_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active orders per tenant and day, with totals, from stored sketches."""
    daily_sketches = sketches.build_daily_order_sketches(_snapshots(spark, data_dir))
    return sketches.active_orders(stored(daily_sketches, "order-sketches"))


def approx_ingest_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail ingestion lag of events in the tracking history."""
    return sketches.estimate_ingest_lag_quantiles(
        Inputs(spark, data_dir).read("shipment_tracking")
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent orders, tenants and SKUs in the snapshot log, using fixed memory."""
    return sketches.hot_keys(Inputs(spark, data_dir).read_spread("orders_enriched"))


def registered_order_prefilter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag logged orders that may be registered, using a stored Bloom filter of the registry."""
    inputs = Inputs(spark, data_dir)
    bloom_filter = stored(
        sketches.registry_filter(inputs.read("order_registry")), "registry-filter"
    )
    orders = (
        inputs.read("orders_enriched")
        .select("marketplace_order_id")
        .dropna()
        .distinct()
    )
    return sketches.maybe_registered(orders, bloom_filter)


def _snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).read("orders_enriched")
