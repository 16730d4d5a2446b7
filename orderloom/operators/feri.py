"""Order line adapter for the feri marketplace. Use it as a template for new adapters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from orderloom.functions.json_values import json_array, json_object, parse_json_column
from orderloom.functions.text import read_integer
from orderloom.functions.times import read_time
from orderloom.operators.columns import compute_once

_ITEMS_SCHEMA = json_array(
    "linea", "unidades", "producto.codigo", "producto.aviso", "producto.nombre"
)
_SHIPPING_SCHEMA = json_object("guia", "estado", "transportista", "compromiso")


def feri_lines(latest: DataFrame, *keep: str) -> DataFrame:
    """Explode the latest feri snapshots into one order line per item; invalid values are null."""
    orders = compute_once(
        latest, shipping=parse_json_column("shipping_info", _SHIPPING_SCHEMA)
    )
    return orders.withColumn(
        "item", explode(parse_json_column("items", _ITEMS_SCHEMA))
    ).select(
        *keep,
        lit("feri").alias("marketplace"),
        col("marketplace_order_id").alias("order_id"),
        col("shipping.guia").alias("shipping_id"),
        col("shipping.transportista").alias("logistic_type"),
        col("order_status").alias("status"),
        col("shipping.estado").alias("shipping_status"),
        col("item.producto.codigo").alias("seller_sku"),
        col("item.producto.aviso").alias("market_place_match_id"),
        col("item.producto.nombre").alias("sku_name"),
        read_integer(col("item.unidades")).alias("quantity"),
        "order_created_at",
        read_time(col("shipping.compromiso")).alias("shipping_promise_date"),
        col("item.linea").alias("order_item_id"),
        "company_id",
    )
