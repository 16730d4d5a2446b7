"""Group orders into shipments and SKUs into products using connected components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    isnotnull,
    posexplode,
    struct,
    to_json,
    when,
)

from orderloom.functions.json_values import json_object, parse_json_column
from orderloom.functions.text import is_blank, trimmed
from orderloom.operators.columns import compute_once
from orderloom.operators.components import connected_components
from orderloom.operators.joins import lookup
from orderloom.rules import NO_TRACKING_NUMBER
from orderloom.session import checkpointed

_SHIPPING_SCHEMA = json_object("shipping_id", "tracking_number", "tracking_code")


def build_shipment_groups(snapshots: DataFrame) -> DataFrame:
    """Group orders that share a pack id, shipping id or tracking number in any snapshot.

    ``group_id`` is the group's smallest order id. An unlinked order forms its own group.
    """
    parsed = compute_once(
        snapshots.filter(~is_blank("marketplace_order_id")),
        shipping=parse_json_column("shipping_info", _SHIPPING_SCHEMA),
    )
    link_keys = array(
        parse_json_column("custom_fields", json_object("pack_id")).pack_id,
        "shipping.shipping_id",
        coalesce("shipping.tracking_number", "shipping.tracking_code"),
    )
    code = trimmed("code")
    is_valid_link = isnotnull("marketplace") & ~code.isin("", NO_TRACKING_NUMBER)
    link = when(is_valid_link, struct("marketplace", "kind", code.alias("code")))
    links = checkpointed(
        parsed.select("*", posexplode(link_keys).alias("kind", "code"))
        .select(col("marketplace_order_id").alias("node"), link.alias("link"))
        .distinct()
    )
    agg_exprs = [F.min("node").alias("group_id"), count("*").alias("group_size")]
    return _add_component_totals(
        links.select("node").distinct(), links, agg_exprs
    ).selectExpr("node AS marketplace_order_id", "group_id", "group_size")


def build_product_groups(lines: DataFrame) -> DataFrame:
    """Group each tenant's SKUs into products based on shared marketplace listings.

    ``product_sku`` is the product's smallest SKU.
    """
    listing_key = array("company_id", "marketplace", "market_place_match_id")
    link = when(~is_blank("market_place_match_id"), listing_key)
    listings = checkpointed(
        lines.filter(~is_blank("company_id") & ~is_blank("seller_sku"))
        .groupBy("company_id", "seller_sku", link.alias("link"))
        .agg(count("*").alias("lines"))
        .withColumn("node", to_json(array("company_id", "seller_sku")))
    )
    skus = listings.groupBy("node", "company_id", "seller_sku").agg(
        F.sum("lines").alias("lines")
    )
    agg_exprs = [
        F.min("seller_sku").alias("product_sku"),
        count("*").alias("sku_count"),
        F.sum("lines").alias("product_lines"),
    ]
    return _add_component_totals(skus, listings, agg_exprs).select(
        "company_id", "seller_sku", "product_sku", "sku_count", "product_lines"
    )


def _add_component_totals(
    nodes: DataFrame, links: DataFrame, agg_exprs: list[Column]
) -> DataFrame:
    components = connected_components(
        links.filter("link IS NOT NULL").select("node", "link")
    )
    labelled = nodes.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    return lookup(
        labelled, labelled.groupBy("component").agg(*agg_exprs), ["component"]
    )
