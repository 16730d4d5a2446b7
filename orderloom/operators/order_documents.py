"""Aggregate order lines into one nested document per order and report rejected orders."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    sort_array,
    struct,
    to_json,
    transform,
    unix_micros,
    when,
)

from orderloom import rules
from orderloom.functions.times import iso_local
from orderloom.operators.columns import first_matching_case, alias_columns
from orderloom.sources.schemas import (
    ORDER_DOCUMENT,
    ORDER_HEADER,
    ORDER_LINE,
    ORDER_PAYLOAD,
)

# The downstream consumer expects this value in place of null strings.
NULL_PLACEHOLDER = "None"


def assemble_orders(
    lines: DataFrame,
    *,
    per: Sequence[str] = (),
    on_repeated_sku: Literal["last", "sum"] = "last",
    marketplace_order: Sequence[str] = rules.ORDER_MARKETPLACES,
    zone: str = rules.LOCAL_TIMEZONE,
) -> DataFrame:
    """Return one row per ``order_id`` with its document fields and any rejection ``reason``.

    The header comes from the order's first line, with timestamps formatted in time zone ``zone``.
    Each SKU's entry comes from its last line; ``on_repeated_sku="sum"`` sums its quantities
    instead. ``per`` adds columns to the grouping key. Split the result with :func:`documents` and
    :func:`rejected_orders`.

    Lines are pre-aggregated per SKU, including on the map side, so no task holds more data for an
    order than its final document.
    """
    if on_repeated_sku not in ("last", "sum"):
        raise ValueError(f"on_repeated_sku is 'last' or 'sum', not {on_repeated_sku!r}")
    quantity = col(
        "last_line.quantity" if on_repeated_sku == "last" else "total_quantity"
    )
    sku_entry = struct(
        "seller_sku",
        quantity.alias("quantity"),
        _fill_null_text("last_line.sku_name").alias("name"),
        _fill_null_text("last_line.market_place_match_id").alias(
            "market_place_match_id"
        ),
        _fill_null_text("last_line.order_item_id").alias("order_item_id"),
    )
    orders = (
        _group_lines_by_sku(lines, per, marketplace_order)
        .groupBy("order_id", *per)
        .agg(
            F.min("first_line").alias("first_line"),
            bool_or("lacks_quantity").alias("lacks_quantity"),
            bool_or(quantity.isNull()).alias("overflows"),
            F.sum("line_count").alias("line_count"),
            # Skip lines with a null order id: they form one unbounded group that is rejected.
            sort_array(collect_list(when(isnotnull("order_id"), sku_entry))).alias(
                "sku"
            ),
        )
    )
    return orders.select(
        *per,
        "order_id",
        *_build_header_columns(zone),
        "sku",
        "first_line.marketplace",
        "first_line.company_id",
        coalesce(
            _get_rejection_reason(), when(col("overflows"), "quantity_overflow")
        ).alias("reason"),
        "line_count",
    )


def documents(orders: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return the valid assembled orders in the ``schemas.ORDER_DOCUMENT`` schema."""
    return orders.filter("reason IS NULL").select(*per, *ORDER_DOCUMENT.names)


def rejected_orders(orders: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return the assembled orders that failed validation, with the rejection reason."""
    return orders.filter("reason IS NOT NULL").select(
        *per, "order_id", "marketplace", "company_id", "reason", "line_count"
    )


def find_overwritten_sku_quantities(lines: DataFrame) -> DataFrame:
    """Return the SKU entries that merge several lines but keep only the last line's quantity."""
    repeated_sku = expr("""
        IF(order_id IS NOT NULL AND line_count > 1,
           struct(seller_sku, line_count, last_line.quantity AS sent_quantity, total_quantity),
           NULL)
        """)
    orders = (
        _group_lines_by_sku(lines, (), rules.ORDER_MARKETPLACES)
        .groupBy("order_id")
        .agg(
            F.min("first_line").alias("first_line"),
            bool_or("lacks_quantity").alias("lacks_quantity"),
            collect_list(repeated_sku).alias("repeated"),
        )
    )
    return (
        orders.filter(_get_rejection_reason().isNull())
        .select("order_id", "first_line", inline("repeated"))
        .select(
            "order_id",
            "seller_sku",
            _fill_null_text("first_line.marketplace").alias("market_place"),
            "line_count",
            "sent_quantity",
            "total_quantity",
        )
    )


def to_payloads(order_documents: DataFrame) -> DataFrame:
    """Convert documents to the downstream consumer's schema, ``schemas.ORDER_PAYLOAD``."""
    entries = transform(
        "sku", lambda e: struct(e.seller_sku, e.dropFields("seller_sku"))
    )
    return order_documents.select(
        col("order_id").alias("order"),
        *ORDER_HEADER.names,
        map_from_entries(entries).alias("sku"),
    )


def from_payloads(payloads: DataFrame) -> DataFrame:
    """Convert payloads back to documents; the inverse of :func:`to_payloads`."""
    entries_sql = "transform(map_entries(sku), entry -> struct(entry.key AS seller_sku, {}))".format(
        ", ".join(
            f"entry.value.{n} AS {n}"
            for n in ORDER_PAYLOAD["sku"].dataType.valueType.names
        )
    )
    return payloads.selectExpr(
        "`order` AS order_id", *ORDER_HEADER.names, f"sort_array({entries_sql}) AS sku"
    )


def serialize_payload() -> Column:
    """Serialize a payload row to JSON. The consumer needs a null promise date to be explicit."""
    return to_json(struct(*ORDER_PAYLOAD.names), {"ignoreNullFields": "false"})


def _group_lines_by_sku(
    lines: DataFrame, per: Sequence[str], marketplace_order: Sequence[str]
) -> DataFrame:
    return (
        lines.withColumn("line", _build_line_sort_key(tuple(marketplace_order)))
        .groupBy("order_id", *per, _fill_null_text("seller_sku").alias("seller_sku"))
        .agg(
            F.min("line").alias("first_line"),
            F.max("line").alias("last_line"),
            count("*").alias("line_count"),
            expr("bool_or(quantity IS NULL) AS lacks_quantity"),
            expr(
                "try_cast(sum(CAST(quantity AS decimal(28))) AS bigint) AS total_quantity"
            ),
        )
    )


@cache
def _build_line_sort_key(marketplace_order: tuple[str, ...]) -> Column:
    """Build a struct that sorts lines by marketplace, newest first, item id, then other fields."""
    rank = array_position(lit(list(marketplace_order)), col("marketplace"))
    return struct(
        when(rank > 0, rank)
        .otherwise(len(marketplace_order) + 1)
        .alias("marketplace_place"),
        isnull("order_created_at").alias("is_undated"),
        (-unix_micros("order_created_at")).alias("age"),
        "order_item_id",
        *(
            name
            for name in ORDER_LINE.names
            if name not in ("order_id", "order_item_id")
        ),
    )


@cache
def _build_header_columns(zone: str) -> list[Column]:
    return alias_columns(
        {
            "shipping_id": _fill_null_text("first_line.shipping_id"),
            "status": _fill_null_text("first_line.status"),
            "shipping_status": _fill_null_text("first_line.shipping_status"),
            "logistic_type": _fill_null_text("first_line.logistic_type"),
            "market_place": _fill_null_text("first_line.marketplace"),
            "order_created_at": iso_local("first_line.order_created_at", zone),
            "shipping_promise_date": iso_local(
                "first_line.shipping_promise_date", zone
            ),
            "client_id": _fill_null_text("first_line.company_id"),
        }
    )


def _get_rejection_reason() -> Column:
    return first_matching_case(
        {
            "missing_order_id": isnull("order_id"),
            "missing_quantity": col("lacks_quantity"),
            "missing_created_at": col("first_line.is_undated"),
        }
    )


def _fill_null_text(column: str) -> Column:
    return coalesce(column, lit(NULL_PLACEHOLDER))
