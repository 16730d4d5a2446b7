"""Extract each order's raw shipment event, before its marketplace status is normalized.

Item statuses are rolled up within each row using array functions, and all marketplaces are read in
one pass, so selecting the latest snapshot is the only shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    nullif,
    struct,
    transform,
    when,
)

from orderloom import rules
from orderloom.functions.json_values import json_array, json_object, parse_json_column
from orderloom.functions.statuses import roll_up_status
from orderloom.functions.text import (
    first_non_null_element,
    format_cancel_notes,
    format_location,
    read_integer,
    map_literal_values,
)
from orderloom.operators.columns import compute_once, alias_columns
from orderloom.operators.joins import lookup
from orderloom.operators.marketplaces import (
    select_marketplaces,
    is_from_marketplaces,
    marketplace_name,
    switch_on_marketplace,
)
from orderloom.operators.versions import get_latest_snapshots
from orderloom.sources.schemas import EVENT_DETAILS, RAW_EVENT

# The JSON key that holds an item's status, by marketplace.
ITEM_STATUS_KEYS = {"fala": "status", "walm": "status", "cenc": "status_name"}

EVENT_SOURCE_COLUMNS = (
    "marketplace",
    "company_id",
    "enrichment_status",
    "processed_at",
    "items",
    "shipping_info",
    "buyer_info",
)


def get_current_events(
    snapshots: DataFrame,
    *,
    marketplaces: Sequence[str] | None = None,
    since: datetime | None = None,
    ladders: Mapping[str, rules.StatusPriority] | None = None,
    per: Sequence[str] = (),
) -> DataFrame:
    """Return the raw event of each order's latest snapshot, as ``schemas.RAW_EVENT``.

    An order has no event if that snapshot is incomplete or has no known status; there is no
    fallback to older snapshots. ``since`` and ``per`` are passed to :func:`get_latest_snapshots`,
    and ``ladders`` overrides the built-in status priorities by marketplace.
    """
    selected_marketplaces = select_marketplaces(
        marketplaces, rules.TRACKING_MARKETPLACES
    )
    latest = get_latest_snapshots(
        snapshots,
        since=since,
        marketplaces=selected_marketplaces,
        columns=EVENT_SOURCE_COLUMNS,
        per=per,
    )
    candidates = build_event_candidates(
        latest, selected_marketplaces, ladders=ladders, keep=per
    )
    return candidates.filter("has_event").select(*per, *RAW_EVENT.names)


def build_event_candidates(
    latest: DataFrame,
    marketplaces: Sequence[str] = rules.TRACKING_MARKETPLACES,
    *,
    ladders: Mapping[str, rules.StatusPriority] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row per snapshot, with the raw event columns and a ``has_event`` flag.

    ``is_enriched`` indicates whether the snapshot has a trackable enrichment status, and
    ``shipment_id`` is the marketplace's shipment id, if any.
    """
    ladders = {**rules.STATUS_PRIORITIES, **(ladders or {})}
    is_enriched, payloads, event = _build_event_expressions(
        tuple(marketplaces), tuple(ladders.items())
    )
    parsed = compute_once(latest.withColumn("is_enriched", is_enriched), **payloads)
    return compute_once(parsed, event=event).select(
        *keep,
        "marketplace_order_id",
        "company_id",
        col("processed_at").alias("event_timestamp"),
        marketplace_name().alias("marketplace"),
        "event.*",
        "is_enriched",
        isnotnull("event.event_status").alias("has_event"),
    )


def roll_up_item_statuses(
    snapshots: DataFrame, ladders: Mapping[str, rules.StatusPriority] | None = None
) -> DataFrame:
    """Roll up item statuses into a single status for each current order with an item list."""
    ladders = {**rules.STATUS_PRIORITIES, **(ladders or {})}
    latest = get_latest_snapshots(
        snapshots, marketplaces=ladders, columns=["marketplace", "items"]
    )
    status = switch_on_marketplace(
        {
            marketplace: coalesce(
                _roll_up_status(marketplace, priority), lit(priority.unknown)
            )
            for marketplace, priority in ladders.items()
        }
    )
    return (
        compute_once(
            latest,
            elements=parse_json_column("items", json_array(*ITEM_STATUS_KEYS.values())),
        )
        .filter("elements IS NOT NULL")
        .select(
            "marketplace_order_id",
            marketplace_name().alias("marketplace"),
            array_size("elements").alias("item_count"),
            status.alias("event_status"),
        )
    )


def fill_missing_tracking_numbers(snapshots: DataFrame) -> DataFrame:
    """Return each current event's tracking number, falling back to shipment id, then ``N/A``."""
    latest = get_latest_snapshots(
        snapshots,
        marketplaces=rules.TRACKING_MARKETPLACES,
        columns=EVENT_SOURCE_COLUMNS,
    )
    reported_number = nullif("tracking_number", lit(""))
    tracking_number = coalesce(
        reported_number, "shipment_id", lit(rules.NO_TRACKING_NUMBER)
    )
    source = (
        when(reported_number.isNotNull(), "tracking_number")
        .when(isnull("shipment_id"), "none")
        .when(col("marketplace") == "meli", "shipping_id")
        .otherwise("sub_order")
    )
    return (
        build_event_candidates(latest)
        .filter("has_event")
        .select(
            "marketplace_order_id",
            "marketplace",
            tracking_number.alias("tracking_number"),
            source.alias("source"),
        )
    )


def resolve_facility_couriers(snapshots: DataFrame, facilities: DataFrame) -> DataFrame:
    """Return each current cenc order's facility, that facility's courier and the reported carrier.

    ``facilities`` extends and overrides the built-in facility-to-courier mapping.
    """
    latest = get_latest_snapshots(
        snapshots, marketplaces=["cenc"], columns=["items", "shipping_info"]
    )
    items = parse_json_column("items", json_array("facility_config_id"))
    orders = compute_once(
        latest, facility=first_non_null_element(items.facility_config_id)
    ).select(
        "marketplace_order_id",
        read_integer(col("facility")).alias("facility_id"),
        parse_json_column("shipping_info", json_object("carrier")).carrier.alias(
            "carrier"
        ),
    )
    built_in = {
        str(facility_id): name for facility_id, name in rules.CENC_FACILITIES.items()
    }
    courier = coalesce(
        "courier_name", map_literal_values(col("facility_id").cast("string"), built_in)
    )
    return lookup(orders, facilities, ["facility_id"]).select(
        "marketplace_order_id",
        "facility_id",
        courier.alias("facility_courier"),
        "carrier",
    )


def get_meli_courier_name(logistic_type: Column) -> Column:
    """Map a meli logistic type to its courier name; unknown types pass through unchanged."""
    return _coalesce_courier(
        "meli", map_literal_values(logistic_type, rules.MELI_COURIERS), logistic_type
    )


def _coalesce_courier(marketplace: str, *candidates: Column | str) -> Column:
    return coalesce(*candidates, lit(rules.DEFAULT_COURIERS[marketplace]))


def _roll_up_status(marketplace: str, ladder: rules.StatusPriority) -> Column:
    return roll_up_status(col(f"elements.{ITEM_STATUS_KEYS[marketplace]}"), ladder)


def _get_first_item_value(item_path: str) -> Column:
    return first_non_null_element(f"elements.{item_path}")


def _build_meli_event() -> dict[str, Column | str]:
    status = col("shipping.status")
    address = col("shipping.receiver_address")
    is_shipment = isnotnull("marketplace_order_id") & isnotnull("shipping.shipping_id")
    return {
        "event_status": when(is_shipment & ~status.isin("", "null"), status),
        "event_location": format_location(address.city, address.state),
        "courier_name": get_meli_courier_name(col("shipping.logistic_type")),
        "tracking_number": "shipping.tracking_number",
        "notes": "shipping.substatus",
        "shipment_id": "shipping.shipping_id",
    }


def _build_fala_event() -> dict[str, Column | str]:
    address = col("buyer.shipping_address")
    providers = ("shipping.shipping_provider_type", "shipping.shipment_provider")
    return {
        "event_location": format_location(address.City, address.State),
        "courier_name": _coalesce_courier("fala", *providers),
        "tracking_number": "shipping.tracking_code",
        "notes": format_cancel_notes(
            _get_first_item_value("cancel_reason"),
            _get_first_item_value("reason_detail"),
        ),
    }


def _build_walm_event() -> dict[str, Column | str]:
    address = col("shipping.postal_address")
    return {
        "event_location": format_location(address.city, address.state),
        "courier_name": _coalesce_courier(
            "walm", _get_first_item_value("carrier_name"), "shipping.method_code"
        ),
        "tracking_number": coalesce(
            _get_first_item_value("tracking_number"), "shipping.tracking_number"
        ),
        "notes": _get_first_item_value("cancellation_reason"),
    }


def _build_cenc_event() -> dict[str, Column | str]:
    notes = transform(
        "elements",
        lambda item: coalesce(item.status_description, item.fulfillment.notes),
    )
    city = _get_first_item_value("shipping_address.city")
    region = _get_first_item_value("shipping_address.region")
    return {
        "event_location": format_location(city, region),
        "courier_name": "shipping.carrier",
        "tracking_number": _get_first_item_value("tracking_number"),
        "notes": first_non_null_element(notes),
        "shipment_id": _get_first_item_value("sub_order_id"),
    }


@dataclass(frozen=True)
class _MarketplaceFormat:
    """A marketplace's event builder and the JSON paths it reads from a snapshot."""

    event: Callable[[], dict[str, Column | str]]
    shipping: tuple[str, ...]
    item: tuple[str, ...] = ()
    buyer: tuple[str, ...] = ()


_MARKETPLACE_FORMATS = {
    "meli": _MarketplaceFormat(
        _build_meli_event,
        shipping=(
            "shipping_id",
            "status",
            "substatus",
            "logistic_type",
            "tracking_number",
            "receiver_address.city",
            "receiver_address.state",
        ),
    ),
    "fala": _MarketplaceFormat(
        _build_fala_event,
        shipping=("shipping_provider_type", "shipment_provider", "tracking_code"),
        item=("status", "cancel_reason", "reason_detail"),
        buyer=("shipping_address.City", "shipping_address.State"),
    ),
    "walm": _MarketplaceFormat(
        _build_walm_event,
        shipping=(
            "method_code",
            "tracking_number",
            "postal_address.city",
            "postal_address.state",
        ),
        item=("status", "carrier_name", "tracking_number", "cancellation_reason"),
    ),
    "cenc": _MarketplaceFormat(
        _build_cenc_event,
        shipping=("carrier",),
        item=(
            "status_name",
            "status_description",
            "sub_order_id",
            "tracking_number",
            "shipping_address.city",
            "shipping_address.region",
            "fulfillment.notes",
        ),
    ),
}


@cache
def _build_event_expressions(
    marketplaces: tuple[str, ...], ladders: tuple[tuple[str, rules.StatusPriority], ...]
) -> tuple[Column, dict[str, Column], Column]:
    """Return expressions for the enrichment check, the parsed payloads and the event struct."""
    enrichment_status = col("enrichment_status")
    is_enriched = switch_on_marketplace(
        {
            m: enrichment_status.isin(*rules.TRACKABLE_ENRICHMENT_STATUSES[m])
            for m in marketplaces
        }
    )

    payloads = {}
    for name, column, build_schema, paths_by_marketplace in (
        (
            "shipping",
            "shipping_info",
            json_object,
            {m: _MARKETPLACE_FORMATS[m].shipping for m in marketplaces},
        ),
        (
            "elements",
            "items",
            json_array,
            {m: _MARKETPLACE_FORMATS[m].item for m in marketplaces},
        ),
        (
            "buyer",
            "buyer_info",
            json_object,
            {m: _MARKETPLACE_FORMATS[m].buyer for m in marketplaces},
        ),
    ):
        if marketplaces_to_parse := [
            m for m in paths_by_marketplace if paths_by_marketplace[m]
        ]:
            should_parse = col("is_enriched") & is_from_marketplaces(
                marketplaces_to_parse
            )
            schema = build_schema(
                *(path for paths in paths_by_marketplace.values() for path in paths)
            )
            payloads[name] = when(should_parse, parse_json_column(column, schema))

    event = switch_on_marketplace(
        {m: _build_event_struct(m, dict(ladders).get(m)) for m in marketplaces}
    )
    return coalesce(is_enriched, lit(False)), payloads, when(col("is_enriched"), event)


@cache
def _build_event_struct(
    marketplace: str, ladder: rules.StatusPriority | None
) -> Column:
    fields = {
        "shipment_id": expr("CAST(NULL AS string)"),
        **_MARKETPLACE_FORMATS[marketplace].event(),
    }
    if marketplace in ITEM_STATUS_KEYS:
        fields["event_status"] = _roll_up_status(marketplace, ladder)
    field_order = ("event_status", *EVENT_DETAILS.names, "shipment_id")
    return struct(*alias_columns({name: fields[name] for name in field_order}))
