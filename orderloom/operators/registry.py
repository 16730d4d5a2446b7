"""Look up orders in the tracking store's registry and link marketplace, feed and registry ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, to_json

from orderloom.functions.text import is_blank, derive_uuid
from orderloom.operators.joins import lookup
from orderloom.operators.marketplaces import marketplace_name
from orderloom.operators.order_lines import get_snapshot_feed_order_id
from orderloom.operators.versions import (
    SNAPSHOT_PRECEDENCE,
    get_latest_snapshots,
    get_latest_walm_orders,
)
from orderloom.rules import TRACKING_MARKETPLACES


def get_registered_orders(registry: DataFrame) -> DataFrame:
    """Return the ``order_id`` of each ``marketplace_order_id`` and ``company_id``.

    An order that was entered twice goes by its smallest id.
    """
    return registry.groupBy(
        col("order_id").alias("marketplace_order_id"), "company_id"
    ).agg(F.min("id").alias("order_id"))


def resolve_events(events: DataFrame, registry: DataFrame) -> DataFrame:
    """Add each event's registry ``order_id``, or null if its tenant has no matching order."""
    return lookup(
        events, get_registered_orders(registry), ["marketplace_order_id", "company_id"]
    )


def get_known_order_ids(registry: DataFrame) -> DataFrame:
    """Return each ``marketplace_order_id`` that the registry has, under whichever tenant."""
    return registry.selectExpr("order_id AS marketplace_order_id").distinct()


def build_missing_entries(
    snapshots: DataFrame, tenants: DataFrame, registry: DataFrame
) -> DataFrame:
    """Build registry rows for known tenants' orders whose id is not registered under any tenant."""
    latest_snapshots = get_latest_snapshots(
        snapshots.filter(~is_blank("marketplace_order_id")),
        marketplaces=TRACKING_MARKETPLACES,
        columns=["company_id"],
    )
    return (
        latest_snapshots.join(
            get_known_order_ids(registry), "marketplace_order_id", "left_anti"
        )
        .join(tenants, col("company_id") == col("company_name"))
        .select(
            derive_uuid(to_json(array("company_uuid", "marketplace_order_id"))).alias(
                "id"
            ),
            col("marketplace_order_id").alias("order_id"),
            col("company_uuid").alias("company_id"),
        )
    )


def link_orders(
    snapshots: DataFrame,
    walm_orders: DataFrame,
    tenants: DataFrame,
    registry: DataFrame,
    columns: tuple[str, ...] = SNAPSHOT_PRECEDENCE,
) -> DataFrame:
    """Enrich the latest snapshots with their ``company_uuid``, ``registry_id`` and ``walm`` order.

    ``columns`` lists the snapshot columns to include. Unmatched lookups yield null.
    """
    latest_snapshots = get_latest_snapshots(
        snapshots.filter(~is_blank("marketplace_order_id")),
        marketplaces=TRACKING_MARKETPLACES,
        columns=("marketplace", "company_id", *columns),
    )
    latest_walm = get_latest_walm_orders(walm_orders).selectExpr(
        "purchaseOrderId AS marketplace_order_id",
        "struct(customerOrderId, shippingInfo) AS walm",
    )
    registered_orders = get_registered_orders(registry).selectExpr(
        "marketplace_order_id", "company_id AS company_uuid", "order_id AS registry_id"
    )
    tenant_lookup = tenants.selectExpr("company_name AS company_id", "company_uuid")
    return (
        latest_snapshots.join(tenant_lookup, "company_id", "left")
        .join(latest_walm, "marketplace_order_id", "left")
        .withColumn("walm", expr("IF(marketplace = 'WALM', walm, NULL)"))
        .join(registered_orders, ["marketplace_order_id", "company_uuid"], "left")
    )


def id_bridge(
    snapshots: DataFrame,
    walm_orders: DataFrame,
    tenants: DataFrame,
    registry: DataFrame,
) -> DataFrame:
    """Build a bridge table mapping each marketplace order id to its feed and registry ids."""
    return link_orders(snapshots, walm_orders, tenants, registry).select(
        "marketplace_order_id",
        marketplace_name().alias("marketplace"),
        coalesce("walm.customerOrderId", get_snapshot_feed_order_id()).alias(
            "feed_order_id"
        ),
        "company_uuid",
        "registry_id",
    )
