"""Normalize every marketplace's orders to a common line schema, ``schemas.ORDER_LINE``.

Normalization has two steps. :func:`extract_snapshot_items` and :func:`extract_walm_items` parse
current orders into *items*: candidate lines annotated with their source and any parse error.
:func:`order_lines` and :func:`unreadable_items` then split these into lines and quarantine rows.
All marketplaces in the snapshot log are read in a single scan.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    regexp_replace,
    struct,
    to_json,
    when,
)

from orderloom import rules
from orderloom.functions.json_values import json_array, json_object, parse_json_column
from orderloom.functions.text import read_integer, map_literal_values
from orderloom.functions.times import from_epoch_millis, read_time, add_duration
from orderloom.operators.columns import compute_once, alias_columns
from orderloom.operators.marketplaces import (
    select_marketplaces,
    is_from_marketplaces,
    switch_on_marketplace,
)
from orderloom.operators.versions import get_latest_snapshots, get_latest_walm_orders
from orderloom.sources.schemas import ORDER_LINE

# Converts a custom marketplace's latest snapshots to order lines, with one order id per snapshot.
# Backfills and streams pass extra arguments: the names of columns the adapter must pass through.
LineAdapter = Callable[..., DataFrame]

SNAPSHOT_MARKETPLACES = ("cenc", "fala", "meli")


def get_current_items(
    snapshots: DataFrame | None,
    walm_orders: DataFrame | None,
    *,
    walm_tenant: str | None,
    marketplaces: Sequence[str] | None = None,
    since: datetime | None = None,
    adapters: Mapping[str, LineAdapter] | None = None,
) -> DataFrame:
    """Return the items of the current orders of ``marketplaces``, by default all.

    With ``since``, only recent orders count: those processed since then, or for walm those ordered
    since then. The walm log names no tenant, so its items belong to ``walm_tenant``. ``adapters``
    add marketplaces by name. A log that no chosen marketplace needs may be None.
    """
    selected = select_order_marketplaces(marketplaces, adapters)
    latest_snapshots = latest_walm = None
    if snapshot_marketplaces := get_snapshot_marketplaces(selected):
        latest_snapshots = get_latest_snapshots(
            snapshots, since=since, marketplaces=snapshot_marketplaces
        )
    if "walm" in selected:
        latest_walm = get_latest_walm_orders(walm_orders, ordered_since=since)
    return extract_items(
        latest_snapshots,
        latest_walm,
        selected,
        walm_tenant=walm_tenant,
        adapters=adapters,
    )


def select_order_marketplaces(
    requested: Sequence[str] | None, adapters: Mapping[str, LineAdapter] | None
) -> tuple[str, ...]:
    """Resolve ``requested`` against the built-in and adapter marketplaces; None selects all."""
    adapter_names = list(adapters or {})
    if conflicts := set(adapter_names) & set(rules.ORDER_MARKETPLACES):
        raise ValueError(
            f"An adapter can't replace a built-in marketplace: {sorted(conflicts)}"
        )
    return select_marketplaces(requested, [*rules.ORDER_MARKETPLACES, *adapter_names])


def get_snapshot_marketplaces(marketplaces: Sequence[str]) -> list[str]:
    """Return the marketplaces whose lines come from the snapshot log; walm has its own log."""
    return [name for name in marketplaces if name != "walm"]


def extract_items(
    latest_snapshots: DataFrame | None,
    latest_walm: DataFrame | None,
    marketplaces: Sequence[str],
    *,
    walm_tenant: str | None,
    adapters: Mapping[str, LineAdapter] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Extract the items of ``marketplaces`` from the latest order versions in both logs."""
    item_dfs = []
    if built_in := [name for name in SNAPSHOT_MARKETPLACES if name in marketplaces]:
        item_dfs.append(extract_snapshot_items(latest_snapshots, built_in, keep))
    if "walm" in marketplaces:
        item_dfs.append(extract_walm_items(latest_walm, walm_tenant, keep))
    for name, adapter in (adapters or {}).items():
        if name in marketplaces:
            item_dfs.append(
                _adapter_lines_to_items(
                    name,
                    adapter(
                        latest_snapshots.filter(is_from_marketplaces([name])), *keep
                    ),
                    keep,
                )
            )
    return reduce(DataFrame.unionByName, item_dfs)


def extract_snapshot_items(
    latest_snapshots: DataFrame,
    marketplaces: Sequence[str] = SNAPSHOT_MARKETPLACES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Explode each snapshot's ``items`` into one row per item; ``keep`` columns pass through."""
    json_columns, draft = _build_snapshot_expressions(tuple(marketplaces))
    orders = latest_snapshots.filter(is_from_marketplaces(marketplaces))
    exploded = compute_once(orders, **json_columns).select(
        "*", posexplode_outer("elements").alias("index", "item")
    )
    drafts = compute_once(exploded.filter("index IS NOT NULL"), draft=draft)
    return _items(drafts, "marketplace_order_id", lit(True), lit(True), keep)


def extract_walm_items(
    latest_walm: DataFrame, tenant: str | None, keep: Sequence[str] = ()
) -> DataFrame:
    """Explode each walm purchase order into one item per line and line status."""
    line_statuses = (
        latest_walm.select(
            "*", posexplode("orderLines.orderLine").alias("index", "line")
        )
        .selectExpr(
            "*",
            "posexplode_outer(line.orderLineStatuses.orderLineStatus) AS (nth, state)",
        )
        .withColumn("draft", _build_walm_draft(tenant))
    )
    # A line without statuses produces no order line, but its quantity is still validated.
    has_status = expr("nth IS NOT NULL")
    is_first = expr("coalesce(nth, 0) = 0")
    return _items(line_statuses, "purchaseOrderId", has_status, is_first, keep)


def order_lines(items: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the valid items as deduplicated order lines."""
    lines = items.filter("is_line").select(*keep, *ORDER_LINE.names, "identity")
    return lines.distinct().drop("identity")


def get_lines_per_source_order(items: DataFrame) -> DataFrame:
    """Like :func:`order_lines`, for lines that include their source order id (cenc and walm).

    Duplicates can then only occur within one snapshot, so deduplication needs no extra shuffle.
    """
    return order_lines(items, ["source_order_id"]).drop("source_order_id")


def lines_with_repeats(items: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Like :func:`order_lines`, but avoids the shuffle for callers that tolerate duplicates."""
    return items.filter("is_line").select(*keep, *ORDER_LINE.names)


def unreadable_items(items: DataFrame, *, strict: bool = False) -> DataFrame:
    """Return the items whose quantity or promise date failed to parse, with the raw value.

    With ``strict``, check eagerly and raise ``ValueError`` if there are any.
    """
    rejected = items.filter("unreadable IS NOT NULL").select(
        "marketplace", "source_order_id", "position", "unreadable.*"
    )
    if strict and (example := rejected.first()):
        raise ValueError(f"Unreadable order item: {example.asDict()}")
    return rejected


def get_snapshot_feed_order_id() -> Column:
    """Return the id of the order document that a snapshot's items belong to."""
    custom_fields = parse_json_column(
        "custom_fields", json_object("pack_id", "order_number")
    )
    return switch_on_marketplace(
        {
            name: _get_feed_order_id(name, custom_fields)
            for name in SNAPSHOT_MARKETPLACES
        }
    )


def get_meli_logistic_label(logistic_type: Column) -> Column:
    """Map a meli logistic type to its short label; null defaults to fulfillment."""
    return coalesce(
        map_literal_values(logistic_type, rules.MELI_LOGISTIC_LABELS),
        when(
            logistic_type.ilike("blue%") & logistic_type.ilike("%express"), "bluexpress"
        ),
        logistic_type,
        lit(rules.MELI_LOGISTIC_LABELS["fulfillment"]),
    )


def clean_seller_sku(sku: Column) -> Column:
    """Strip the single ``-1`` suffix that cenc appends to a seller's SKU."""
    return regexp_replace(sku, r"-1\z", "")


def _get_feed_order_id(marketplace: str, custom_fields: Column) -> Column:
    if marketplace == "meli":
        return coalesce(custom_fields.pack_id, "marketplace_order_id")
    return (
        custom_fields.order_number
        if marketplace == "fala"
        else col("marketplace_order_id")
    )


def _build_draft_line(
    marketplace: str,
    *,
    quantity_text: Column | str,
    default_quantity: int | None = None,
    promise_text: Column | str | None = None,
    default_promise: Column | str | None = None,
    identity: Column | None = None,
    **line_fields: Column | str,
) -> Column:
    """Build a draft line struct with the unparsed quantity and promise date and their defaults.

    Items with identical line fields are duplicates unless their ``identity`` differs.
    """
    null_string = expr("CAST(NULL AS string)")
    null_timestamp = expr("CAST(NULL AS timestamp)")
    line_fields = {"marketplace": lit(marketplace), **line_fields}
    draft_fields = {
        **{name: line_fields.get(name, name) for name in _COPIED_FIELDS},
        "quantity_text": quantity_text,
        "default_quantity": lit(default_quantity).cast("bigint"),
        "promise_text": null_string if promise_text is None else promise_text,
        "default_promise": (
            null_timestamp if default_promise is None else default_promise
        ),
        "identity": null_string if identity is None else identity,
    }
    return struct(*alias_columns(draft_fields))


_COPIED_FIELDS = [
    n for n in ORDER_LINE.names if n not in ("quantity", "shipping_promise_date")
]


def _build_meli_draft() -> Column:
    return _build_draft_line(
        "meli",
        order_id=_get_feed_order_id("meli", col("custom")),
        shipping_id="shipping.shipping_id",
        logistic_type=get_meli_logistic_label(col("shipping.logistic_type")),
        status="order_status",
        shipping_status="shipping.status",
        seller_sku="item.seller_sku",
        market_place_match_id="item.marketplace_item_id",
        sku_name="item.title",
        quantity_text="item.quantity",
        default_promise=add_duration("order_created_at", rules.MELI_PROMISE_DURATION),
        order_item_id=coalesce("item.variation_id", lit("")),
    )


def _build_fala_draft() -> Column:
    return _build_draft_line(
        "fala",
        order_id=_get_feed_order_id("fala", col("custom")),
        shipping_id="custom.order_number",
        logistic_type="shipping.shipment_provider",
        status="order_status",
        shipping_status=lit("active"),
        seller_sku="item.seller_sku",
        market_place_match_id="item.marketplace_sku",
        sku_name="item.title",
        quantity_text="item.quantity",
        default_quantity=1,
        promise_text="shipping.promised_shipping_time",
        default_promise="order_created_at",
        order_item_id="item.marketplace_item_id",
    )


def _build_cenc_draft() -> Column:
    # Deduplicate on raw values so items that match only after defaults or SKU cleaning are kept.
    raw_values = struct(
        "item.carrier",
        "item.status_name",
        "item.seller_sku",
        "item.arrival_date",
        isnull("item.quantity"),
    )
    return _build_draft_line(
        "cenc",
        order_id=_get_feed_order_id("cenc", col("custom")),
        shipping_id="item.sub_order_id",
        logistic_type=coalesce("item.carrier", lit("Unknown")),
        status=coalesce("item.status_name", "order_status"),
        shipping_status=lit("active"),
        seller_sku=clean_seller_sku(col("item.seller_sku")),
        market_place_match_id="item.marketplace_product_id",
        sku_name="item.product_name",
        quantity_text="item.quantity",
        default_quantity=1,
        promise_text="item.arrival_date",
        order_item_id="item.order_item_id",
        identity=to_json(raw_values),
    )


@cache
def _build_walm_draft(tenant: str | None) -> Column:
    return _build_draft_line(
        "walm",
        order_id="customerOrderId",
        shipping_id="purchaseOrderId",
        logistic_type="shippingInfo.methodCode",
        status="state.status",
        shipping_status="state.trackingInfo.packageStatus",
        seller_sku="line.item.sku",
        market_place_match_id="line.item.sku",
        sku_name="line.item.productName",
        quantity_text="line.orderLineQuantity.amount",
        order_created_at=from_epoch_millis(col("orderDate")),
        default_promise=from_epoch_millis(col("shippingInfo.estimatedShipDate")),
        order_item_id="purchaseOrderId",
        company_id=lit(tenant).cast("string"),
    )


@dataclass(frozen=True)
class _MarketplaceFormat:
    """A marketplace's draft line builder and the snapshot JSON keys it reads."""

    draft: Callable[[], Column]
    item: tuple[str, ...]
    shipping: tuple[str, ...] = ()
    custom: tuple[str, ...] = ()


_MARKETPLACE_FORMATS = {
    "meli": _MarketplaceFormat(
        _build_meli_draft,
        item=("seller_sku", "marketplace_item_id", "title", "quantity", "variation_id"),
        shipping=("shipping_id", "status", "logistic_type"),
        custom=("pack_id",),
    ),
    "fala": _MarketplaceFormat(
        _build_fala_draft,
        item=(
            "seller_sku",
            "marketplace_sku",
            "marketplace_item_id",
            "title",
            "quantity",
        ),
        shipping=("shipment_provider", "promised_shipping_time"),
        custom=("order_number",),
    ),
    "cenc": _MarketplaceFormat(
        _build_cenc_draft,
        item=(
            "order_item_id",
            "sub_order_id",
            "seller_sku",
            "marketplace_product_id",
            "product_name",
            "quantity",
            "status_name",
            "carrier",
            "arrival_date",
        ),
    ),
}


@cache
def _build_snapshot_expressions(
    marketplaces: tuple[str, ...],
) -> tuple[dict[str, Column], Column]:
    formats = [_MARKETPLACE_FORMATS[name] for name in marketplaces]
    json_columns = {
        "elements": parse_json_column(
            "items", json_array(*(k for f in formats for k in f.item))
        )
    }
    if keys := [key for f in formats for key in f.shipping]:
        json_columns["shipping"] = parse_json_column(
            "shipping_info", json_object(*keys)
        )
    if keys := [key for f in formats for key in f.custom]:
        json_columns["custom"] = parse_json_column("custom_fields", json_object(*keys))
    return json_columns, switch_on_marketplace(
        {name: _MARKETPLACE_FORMATS[name].draft() for name in marketplaces}
    )


@cache
def _parse_draft_fields() -> dict[str, Column]:
    return {
        "read_quantity": read_integer(col("draft.quantity_text")),
        "read_promise": read_time(col("draft.promise_text")),
    }


def _items(
    drafts: DataFrame,
    source_id_col: str,
    emit_line: Column,
    report_error: Column,
    keep: Sequence[str],
) -> DataFrame:
    """Parse each draft's quantity and promise date. Defaults never mask a parse error."""
    parse_error = expr("""
        CASE WHEN draft.quantity_text IS NOT NULL AND read_quantity IS NULL
             THEN named_struct('field', 'quantity', 'raw_value', draft.quantity_text)
             WHEN draft.promise_text IS NOT NULL AND read_promise IS NULL
             THEN named_struct('field', 'promise', 'raw_value', draft.promise_text) END
        """)
    return compute_once(drafts, **_parse_draft_fields()).select(
        *keep,
        *(f"draft.{name}" for name in (*_COPIED_FIELDS, "identity")),
        expr("coalesce(read_quantity, draft.default_quantity) AS quantity"),
        expr("coalesce(read_promise, draft.default_promise) AS shipping_promise_date"),
        col(source_id_col).alias("source_order_id"),
        expr("index + 1 AS position"),
        (emit_line & parse_error.isNull()).alias("is_line"),
        when(report_error, parse_error).alias("unreadable"),
    )


def _adapter_lines_to_items(
    marketplace: str, lines: DataFrame, keep: Sequence[str]
) -> DataFrame:
    expected_dtypes = [
        (field.name, field.dataType.simpleString()) for field in ORDER_LINE
    ]
    if sorted(lines.drop(*keep).dtypes) != sorted(expected_dtypes) or not {*keep} <= {
        *lines.columns
    }:
        raise ValueError(
            f"The adapter for {marketplace!r} must return {ORDER_LINE.simpleString()}"
            f" and keep {list(keep)}, not {lines.schema.simpleString()}"
        )
    return lines.selectExpr(
        "*",
        "CAST(NULL AS string) AS identity",
        "CAST(NULL AS string) AS source_order_id",
        "CAST(NULL AS int) AS position",
        "true AS is_line",
        "CAST(NULL AS struct<field: string, raw_value: string>) AS unreadable",
    )
